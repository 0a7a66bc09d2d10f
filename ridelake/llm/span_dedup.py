"""Removing passages that a corpus repeats, sentence by sentence.

A text is cut into sentences, and sentences at their commas, so that a
passage lines up wherever it was pasted.  Of any ``WINDOW`` words within a
sentence, it is also cut behind the one with the smallest hash.  That depends
on these words alone, so a passage is cut alike between any neighbours, and no
two cuts are further apart.  From each cut starts a run of consecutive
sentences, the shortest that is long enough to matter; its hash is that of its
words, wherever else they are cut.  Runs with equal hashes are found over the
whole corpus; the first occurrence stays, and sentences covered by any later
one are removed.

A shared passage has a common cut within its first ``WINDOW`` words, and is cut
alike up to its last ``WINDOW``.  So ``3 * WINDOW + MIN_WORDS - 2`` shared words,
49 of them, always hold a whole run.

Chinese and Japanese are written without spaces.  There each character is cut
and hashed like a word, and two of them are as long as one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ridelake.llm.batches import text_slices, texts_of, type_of

MIN_SENTENCES = 2
MIN_WORDS = 15
#: Words of a sentence among which there is always a cut.
WINDOW = 12
_END = re.compile(r"[.!?:;,…]+\s+|[。！？、，：；]+\s*|\s*\n\s*")
_WORD = re.compile(r"\S+\s*")
#: Characters of Chinese and Japanese, their punctuation included.
_UNSPACED = "\u3001-\u30ff\u3400-\u9fff\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff"
_CHARACTER = re.compile(f"[{_UNSPACED}]")
_CHARACTER_OR_WORD = re.compile(rf"(?:[{_UNSPACED}]|[^\s{_UNSPACED}]+)\s*")
#: Odd, so that its powers have inverses modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word and the white space behind it end, the words' hashes, and twice the length in words before each word and in all."""
    unspaced = not text.isascii() and _CHARACTER.search(text)
    words = (_CHARACTER_OR_WORD if unspaced else _WORD).findall(text)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) + len(text) - sum(map(len, words))
    plain = "\n".join(map(str.rstrip, words)).encode("utf-8", "replace").split(b"\n")
    sizes = np.fromiter((1 if _CHARACTER.match(w) else 2 for w in words), np.int64, len(words)) if unspaced else np.full(len(words), 2)
    return ends, np.fromiter(map(xxhash.xxh64_intdigest, plain), np.uint64, len(plain))[: len(words)], np.concatenate([[0], np.cumsum(sizes)])


def sentence_bounds(text: str) -> list[int]:
    """Where each sentence starts, and the text's length."""
    bounds = [0, *(m.end() for m in _END.finditer(text))]
    if bounds[-1] < len(text) or len(bounds) == 1:
        bounds.append(len(text))
    ends, hashes, _ = _words(text)
    if len(ends) <= WINDOW:
        return bounds
    closing = np.concatenate([[0], np.cumsum(np.isin(ends, bounds))])
    inside = np.flatnonzero(closing[WINDOW:] == closing[:-WINDOW])
    cuts = inside + np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)[inside].argmin(1)
    return sorted({*bounds, *ends[cuts].tolist()}) if len(cuts) else bounds


def sentence_runs(text: str, bounds: list[int], min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First sentence, sentence after the last, and hash of every run.

    White space between words doesn't count.  The last sentences of a text
    start no run of their own if too few words follow.
    """
    word_ends, hashes, lengths = _words(text)
    n = len(bounds) - 1
    words = np.searchsorted(word_ends, bounds, "right")  # before each bound
    starts = np.arange(n)
    before = lengths[words]
    ends = np.maximum(np.searchsorted(before, before[:-1] + 2 * min_words), starts + min_sentences)
    fits = ends <= n
    starts, ends = starts[fits], ends[fits]
    first, last = words[starts], words[ends]
    powers = np.full(len(hashes) + 1, _BASE, np.uint64)
    powers[0] = 1
    back = np.full(len(hashes) + 1, _INVERSE, np.uint64)
    back[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers)[:-1])])
    return starts, ends, (sums[last] - sums[first]) * np.cumprod(back)[first] + (last - first).astype(np.uint64)


def _later_ones(runs: np.ndarray, places: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which runs have an equal one before them, by the ranks of their ids and then by place."""
    order = np.lexsort((places, ids, runs))
    runs, places, ids = runs[order], places[order], ids[order]
    heads = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]])[: len(runs)])
    head = np.repeat(heads, np.diff([*heads, len(runs)]))
    later = np.empty(len(runs), bool)
    later[order] = (ids != ids[head]) | (places != places[head])
    return later


def _runs(batches: Iterable[pa.RecordBatch], min_sentences: int, min_words: int) -> Iterator[pa.RecordBatch]:
    """Every run with its document and place.

    A run with an equal one before it in the same slice is ``later`` for sure.
    It gets a key of its own, so that a very common run is not gathered whole.
    """
    for part in text_slices(batches):
        owners, places, found = [], [], []
        for i, text in enumerate(texts_of(part)):
            starts, _, hashes = sentence_runs(text, sentence_bounds(text), min_sentences, min_words)
            owners.append(np.full(len(starts), i))
            places.append((zlib.crc32(text.encode("utf-8", "replace")) << 31) + starts)
            found.append(hashes)
        owner, place, run = map(np.concatenate, (owners, places, found))
        ranks = pc.rank(part.column(0), null_placement="at_start", tiebreaker="dense").to_numpy()
        later = _later_ones(run, place, ranks[owner])
        run = np.where(later, run + (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE), run)
        yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), part.column(0).take(pa.array(owner)), pa.array(place), pa.array(later)], ["run", "id", "place", "later"])


def without_sentences(text: str, removed_starts: Iterable[int], min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> tuple[str, list[dict]]:
    """The text without the sentences of the runs that start at the given sentences, and the spans of characters removed."""
    bounds = sentence_bounds(text)
    starts, ends, _ = sentence_runs(text, bounds, min_sentences, min_words)
    change = np.zeros(len(bounds), np.int64)
    gone = np.isin(starts, np.fromiter(removed_starts, np.int64))
    np.add.at(change, starts[gone], 1)
    np.add.at(change, ends[gone], -1)
    covered = np.concatenate([[0], (np.cumsum(change)[:-1] > 0).astype(np.int64), [0]])
    edges = np.flatnonzero(np.diff(covered))
    spans = [(bounds[a], bounds[b]) for a, b in edges.reshape(-1, 2)]
    kept = [text[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(text)], strict=True)]
    return "".join(kept).strip() if spans else text, [{"start": a, "end": b} for a, b in spans]


def _cleaned(batches: Iterable[pa.RecordBatch], min_sentences: int, min_words: int) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for part in text_slices(batches):
        pairs = zip(part.column("text").to_pylist(), part.column("repeated").to_pylist(), strict=True)
        texts, spans = zip(*(without_sentences(t, r, min_sentences, min_words) if r else (t, []) for t, r in pairs), strict=True)
        yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string()), pa.array(spans, spans_type)], ["row", "clean_text", "removed"])


def _without_later_runs(docs: DataFrame, row_cols: list[str], id_col: str, text_col: str, min_sentences: int, min_words: int) -> DataFrame:
    """``row, clean_text, removed`` for each row of ``docs``, with ``row_cols`` in ``row``."""
    kind = type_of(docs, id_col)
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.struct(*row_cols).alias("row"))
    runs = plain.select("id", "text").mapInArrow(lambda batches: _runs(batches, min_sentences, min_words), f"run long not null, id {kind}, place long not null, later boolean not null")
    runs = runs.repartition("run")  # Both uses below share this shuffle.
    place = F.struct("id", "place")
    groups = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.max("later").alias("known"))
    first = groups.where("known or first <> last").select(F.col("run").alias("of"), "first")
    later = runs.join(first, F.col("run") == F.col("of")).where(F.col("later") | ~place.eqNullSafe(F.col("first")))
    # A document's own places only, so the list is bounded by its length.
    by_document = later.groupBy("id", F.shiftright("place", 31).alias("check")).agg(F.collect_set(F.col("place").bitwiseAND((1 << 31) - 1)).alias("repeated"))
    lists = by_document.select(F.col("id").alias("of_id"), "check", "repeated")
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.crc32(F.coalesce("text", F.lit("")).cast("binary")) == F.col("check"))
    marked = plain.join(lists, same, "left").select("row", "text", "repeated")
    spans = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))
    schema = StructType([marked.schema["row"], StructField("clean_text", StringType()), StructField("removed", spans)])
    return marked.mapInArrow(lambda batches: _cleaned(batches, min_sentences, min_words), schema)


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """``<id_col>, clean_text, removed`` for each row; ``removed`` lists the spans of characters that are gone.

    A run has ``min_sentences`` sentences and ``min_words`` words at least.
    Its first occurrence is the one in the document with the smallest id (a
    null id comes first), and within a document the earliest.  What repeats
    inside one document is removed as well.

    Ids are numbers, texts or times.  Null texts stay null, a table without rows
    gives none, and texts of any length are searched whole.  Store ``docs``
    before if its rows can come in another order when a task is run again.  Rows that are equal in id and text count as one
    document, so none of them loses text to another.  Other columns are
    ignored.
    """
    found = _without_later_runs(docs, [id_col], id_col, text_col, min_sentences, min_words)
    return found.select(F.col("row")[id_col].alias(id_col), "clean_text", "removed")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """The columns of ``docs`` with repeated passages removed from the texts; documents of which nothing is left are dropped."""
    others = [c for c in docs.columns if c != text_col]
    found = _without_later_runs(docs, others, id_col, text_col, min_sentences, min_words).where("size(removed) = 0 or clean_text <> ''")
    return found.select(*(F.col("clean_text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
