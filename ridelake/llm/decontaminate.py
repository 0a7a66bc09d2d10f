"""Finding benchmark items in a corpus with a BM25 index of the items.

The benchmark is what is indexed, and every passage of the corpus is a query.
An item's score is the share of its own BM25 weight that a passage's words
bring together, so one threshold suits all items.  Passages are cut so that
every item falls whole into one of them.

Retrieval is exact and skips like block-max WAND: a passage whose words could
not reach the threshold even with every word's highest weight is skipped
whole; for the others, blocks of items whose highest weights can't reach it are
skipped; only what is left is scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import text_slices, texts_of, type_of

#: Share of an item's weight at which a passage is looked at closer.
THRESHOLD = 0.6
#: Share of the question's and of the answer's word triples that the passage must hold.
OVERLAP = 0.6
K1, B = 1.2, 0.75
BLOCK_ITEMS = 32
#: Items per index; a larger benchmark is searched index by index.
INDEX_ITEMS = 4096
_SEPARATORS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-cased words; ASCII punctuation and white space separate them."""
    return text.lower().encode("utf-8", "replace").translate(_SEPARATORS).split()


def _triples(words: list[bytes]) -> set[tuple[bytes, ...]]:
    size = min(3, len(words))
    return set(zip(*(words[i:] for i in range(size)))) if size else set()


@dataclass(frozen=True)
class ItemIndex:
    """Postings of the items, sorted by term; weights are shares of an item's total."""

    ids: list
    parts: list[tuple[set, set]]  # word triples of question and answer; of an item without an answer all are in the first
    passage_words: int
    terms: dict[bytes, int]
    first: np.ndarray  # of each term's postings
    items: np.ndarray
    weights: np.ndarray
    highest: np.ndarray  # weight of each term in any item; the last is of unknown words
    block_highest: np.ndarray  # by term and block of items


@dataclass(frozen=True)
class ItemStatistics:
    """What an item's weights depend on besides its own words, over all items with a word."""

    items: int
    words: int
    longest: int
    having: dict[bytes, int]  # items that have a word


def _word_statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many items have each word; a null word has the number of items, of their words, and of the longest one's."""
    having: Counter = Counter()
    items, total, longest = 0, 0, 0
    for part in batches:
        for question, answer in zip(texts_of(part, "question"), texts_of(part, "answer"), strict=True):
            words = words_of(question) + words_of(answer)
            having.update(set(words))
            items, total, longest = items + bool(words), total + len(words), max(longest, len(words))
    yield pa.RecordBatch.from_arrays([pa.array([*having, None], pa.binary()), pa.array([*having.values(), items]), pa.array([0] * len(having) + [total]), pa.array([0] * len(having) + [longest])], ["word", "items", "words", "longest"])


def item_statistics(items: DataFrame) -> ItemStatistics:
    """Statistics over ``question, answer``; the driver gets one row for each word of the benchmark."""
    parts = items.select("question", "answer").mapInArrow(_word_statistics, "word binary, items long, words long, longest long")
    rows = {r["word"] and bytes(r["word"]): r for r in parts.groupBy("word").agg(F.sum("items").alias("items"), F.sum("words").alias("words"), F.max("longest").alias("longest")).collect()}
    if None not in rows:
        return ItemStatistics(0, 0, 0, {})
    whole = rows.pop(None)
    return ItemStatistics(whole["items"], whole["words"], whole["longest"], {w: r["items"] for w, r in rows.items()})


def build_index(rows: list[tuple], whole: ItemStatistics) -> ItemIndex | None:
    """An index over ``(id, question, answer)``; with a null answer the question is the whole item.  None if there are no words.

    ``whole`` has the statistics of the benchmark that the rows are part of,
    so an item's weights don't depend on how the benchmark is divided.
    """
    kept, parts = [], []
    for item, question, answer in rows:
        q, a = words_of(question or ""), words_of(answer or "")
        if not q and not a:
            continue
        kept.append((item, q, a))
        if answer is None:
            # Without the triples across the cut, an item is found whenever each of its two pieces would be.
            cut = len(q) - len(q) // 3
            parts.append((_triples(q[:cut]) | _triples(q[cut:]), set()))
        else:
            parts.append((_triples(q), _triples(a)))
    if not kept:
        return None
    terms: dict[bytes, int] = {}
    postings = [(terms.setdefault(w, len(terms)), i, (q + a).count(w)) for i, (_, q, a) in enumerate(kept) for w in dict.fromkeys(q + a)]
    term, item, count = np.array(sorted(postings), np.int64).T
    having = np.array([whole.having[w] for w in terms])
    lengths = np.array([len(q) + len(a) for _, q, a in kept])
    idf = np.log(1 + (whole.items - having + 0.5) / (having + 0.5))
    weights = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[item] * whole.items / whole.words))
    weights /= np.bincount(item, weights, len(kept))[item]
    blocks = np.zeros((len(terms), -(-len(kept) // BLOCK_ITEMS)))
    np.maximum.at(blocks, (term, item // BLOCK_ITEMS), weights)
    first = np.append(np.searchsorted(term, np.arange(len(terms))), len(term))
    return ItemIndex([k[0] for k in kept], parts, whole.longest, terms, first, item, weights, np.append(blocks.max(1), 0), blocks)


def _retrieve(index: ItemIndex, terms: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
    """Every item whose score for the query's distinct terms reaches the threshold."""
    alive = index.block_highest[terms].sum(0) >= threshold
    if not alive.any():
        return
    first, n = index.first[terms], index.first[terms + 1] - index.first[terms]
    at = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
    at = at[alive[index.items[at] // BLOCK_ITEMS]]
    scores = np.bincount(index.items[at], index.weights[at], len(index.ids))
    for item in np.flatnonzero(scores >= threshold):
        yield int(item), float(scores[item])


def search_text(text: str, index: ItemIndex, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> list[tuple]:
    """``(id, score, question overlap, answer overlap, first word of the passage)`` of every item found in the text, by its best passage."""
    words = words_of(text)
    if not words:
        return []
    codes = np.fromiter(map(index.terms.get, words, repeat(-1)), np.int64, len(words))
    step = index.passage_words
    starts = np.arange(0, len(words), step)
    sums = np.concatenate([[0], np.cumsum(index.highest[codes])])
    possible = sums[np.minimum(starts + 2 * step, len(words))] - sums[starts] >= threshold - 1e-9
    best: dict[int, tuple] = {}
    for start in starts[possible].tolist():
        terms = np.unique(codes[start : start + 2 * step])
        hits = list(_retrieve(index, terms[terms >= 0], threshold - 1e-9))
        triples = _triples(words[start : start + 2 * step]) if hits else set()
        for item, score in hits:
            shares = [len(part & triples) / len(part) if part else 1.0 for part in index.parts[item]]
            if min(shares) >= overlap and (item not in best or score > best[item][1]):
                best[item] = (index.ids[item], min(score, 1.0), *shares, start)
    return list(best.values())


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
    threshold: float = THRESHOLD,
    overlap: float = OVERLAP,
) -> DataFrame:
    """``<id_col>, <item_col>, score, question_overlap, answer_overlap, first_word``: one row per document and item found in it.

    With ``answer_col``, question and answer must each overlap with the
    passage.  Without it, or where the answer is null, the item is compared as
    a whole, so that a changed word weighs the same wherever it stands, and the
    answer's overlap is 1.
    The benchmark is indexed about ``INDEX_ITEMS`` items at a time, which
    bounds what is broadcast; each index is searched with all passages.  Words
    are weighted over the whole benchmark, so this changes no result.

    Null or empty texts and items find nothing, and empty tables give no rows.
    Repeated documents are reported once each, repeated items under each of
    their ids.  Other columns are ignored.
    """
    spark = docs.sparkSession
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_col).alias("item"), F.col(question_col).cast("string").alias("question"), answer.alias("answer"))
    whole = item_statistics(items)
    shards = max(1, -(-whole.items // INDEX_ITEMS))
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    columns = f"id {type_of(docs, id_col)}, item {type_of(benchmark, item_col)}, score double, question_overlap double, answer_overlap double, first_word long"
    found = None
    for shard in range(shards):  # Without items the one index is empty.
        rows = items.where(F.pmod(F.xxhash64("item", "question"), F.lit(shards)) == shard).collect() if shards > 1 else items.collect()
        index = spark.sparkContext.broadcast(build_index([tuple(r) for r in rows], whole))

        def search(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                hits = [(i, *hit) for i, text in enumerate(texts_of(part)) for hit in (search_text(text, index.value, threshold, overlap) if index.value else ())]
                if hits:
                    at, item, *rest = zip(*hits, strict=True)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at)), pa.array(item), *(pa.array(c) for c in rest)], ["id", "item", "score", "question_overlap", "answer_overlap", "first_word"])

        hits = plain.mapInArrow(search, columns)
        found = hits if found is None else found.unionByName(hits)
    return found.withColumnRenamed("id", id_col).withColumnRenamed("item", item_col)
