"""Packing documents into training sequences of several context sizes.

Every partition packs its own documents, so nothing is shuffled and a lost
task is simply run again.  A document is routed to the smallest context size
that holds it, and longer ones are first cut at the largest size.  A sequence
starts with the longest waiting document of its size; the gap behind it is
filled with the longest shorter documents that fit, and what no document fits
is closed with a piece of the shortest one.  Sequences are therefore full, but
for one rest at the end of a partition.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, count, groupby, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import text_slices, texts_of, type_of

CONTEXT_SIZES = (512, 1024, 2048, 4096)
END_OF_TEXT = 2
#: Sequences of a step hold this many tokens together, whatever their size.
STEP_TOKENS = 32 * 4096
#: Tokens that wait for a place in a task before sequences are closed.
WAITING_TOKENS = 1_000_000
KNOWN_PARTS = 700_000
#: Contractions, special tokens and combining characters may reach over parts; words with them stay whole.
_PARTS = regex.compile(r"[^\n]*(?:['\p{M}]|<\|)[^\n]*|\p{L}+|[^\p{L}\n]+|\n")


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


class WordTokenizer:
    """Token ids of whole texts, with each distinct part of a word tokenised once.

    For tokenizers that drop white space and never join letters with other
    characters, a text's ids are those of its parts in a row.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every core has a task of its own
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        words = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(words.values()) + 1, bool)
        self.ends_word[[i for word, i in words.items() if word.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.parts: dict[str, int] = defaultdict(count().__next__)
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts; encoded in one go if each of them turns out to be one word to the tokenizer."""
        ids = np.array(self.tokenizer.encode(" ".join(parts), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids])
        if len(ends) == len(parts) and all(map(str.isalpha, parts)):
            return np.diff(ends, prepend=-1), ids
        found = [x.ids for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(chain.from_iterable(found), np.uint32)

    def _ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all of them in a row."""
        if len(self.parts) > KNOWN_PARTS:
            self._forget()
        end = self.parts["\n"]
        codes = np.fromiter(map(self.parts.__getitem__, _PARTS.findall("\n".join(words) + "\n")), np.int64)
        new = list(islice(self.parts, len(self.lengths), None))
        found = [self._encode(list(some)) for letters, group in groupby(new, str.isalpha) for some in batched(group, 1000)]
        self.lengths = np.concatenate([self.lengths, *(n for n, _ in found)])
        self.ids = np.concatenate([self.ids, *(ids for _, ids in found)])
        lengths = self.lengths[codes]
        ends = np.flatnonzero(codes == end)
        return np.diff(np.cumsum(lengths)[ends], prepend=0), self.ids[_ranges((np.cumsum(self.lengths) - self.lengths)[codes], lengths)]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        codes: dict[bytes, int] = defaultdict(count().__next__)
        rows = [t.encode("utf-8", "replace").split() for t in texts]
        at = np.fromiter(map(codes.__getitem__, chain.from_iterable(rows)), np.int64)
        row_ends = np.cumsum([len(r) for r in rows])
        del rows  # one object per word
        if not len(at):
            return [np.zeros(0, np.uint32) for _ in texts]
        lengths, ids = self._ids_of([w.decode() for w in codes])
        flat = ids[_ranges((np.cumsum(lengths) - lengths)[at], lengths[at])]
        before = np.concatenate([[0], np.cumsum(lengths[at])])
        return np.split(flat, before[row_ends[:-1]])


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class _Waiting:
    """Pieces of documents by length; a bit of ``lengths`` tells which lengths there are."""

    def __init__(self):
        self.by_length: dict[int, list] = {}
        self.lengths = self.tokens = 0

    def put(self, doc: tuple, start: int, ids: np.ndarray) -> None:
        n = len(ids)
        self.by_length.setdefault(n, []).append((doc, start, ids))
        self.lengths |= 1 << n
        self.tokens += n

    def _take(self, n: int) -> tuple:
        pieces = self.by_length[n]
        piece = pieces.pop()
        if not pieces:
            self.lengths ^= 1 << n
        self.tokens -= n
        return piece

    def longest(self, at_most: int) -> int:
        """Length of the longest piece of at most that length; 0 if there is none."""
        return max(0, (self.lengths & ((2 << at_most) - 1)).bit_length() - 1)

    def fill(self, size: int) -> list[tuple]:
        """Pieces that fill ``size`` tokens, or all there are."""
        window, gap = [], size
        while gap and self.tokens:
            if n := self.longest(gap):
                window.append(self._take(n))
            else:
                doc, start, ids = self._take((self.lengths & -self.lengths).bit_length() - 1)
                window.append((doc, start, ids[:gap]))
                self.put(doc, start + gap, ids[gap:])
            gap -= len(window[-1][2])
        return window


class _Sequences:
    """Numbers sequences and the steps they belong to, and turns them into rows."""

    def __init__(self, task: int, step_tokens: int):
        self.next_sequence = self.next_step = task << 32
        self.step_tokens = step_tokens
        self.open_steps: dict[int, tuple[int, int]] = {}
        self.rows: list[tuple] = []

    def add(self, size: int, window: list[tuple]) -> None:
        step, room = self.open_steps.get(size, (None, 0))
        if room < size:
            step, room, self.next_step = self.next_step, max(self.step_tokens, size), self.next_step + 1
        self.open_steps[size] = step, room - size
        offset = 0
        for (doc, doc_tokens), start, ids in window:
            self.rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), doc_tokens, self.next_sequence, offset, size, step))
            offset += len(ids)
        self.next_sequence += 1


def _packed(batches: Iterable[pa.RecordBatch], path: str, sizes: tuple[int, ...], end_id: int, step_tokens: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    tokenizer, waiting, done = _tokenizer(path), _Waiting(), _Sequences(TaskContext.get().partitionId(), step_tokens)
    largest = sizes[-1]

    def close(down_to: int) -> None:
        while waiting.tokens > down_to:
            longest = waiting.longest(largest)
            size = next(s for s in sizes if s >= longest)
            if waiting.tokens < size:
                size = max((s for s in sizes if s <= waiting.tokens), default=sizes[0])
            if waiting.tokens < sizes[0]:
                size = largest  # the rest of the partition, padded
            done.add(size, waiting.fill(size))

    def rows() -> Iterator[pa.RecordBatch]:
        for i in range(0, len(done.rows), 4000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done.rows[i : i + 4000]), schema, strict=True)], schema=schema)
        done.rows.clear()

    for part in text_slices(batches):
        for doc, ids in zip(part.column(0).to_pylist(), tokenizer(texts_of(part)), strict=True):
            ids = np.append(ids, np.uint32(end_id))
            whole = len(ids) // largest * largest
            for start in range(0, whole, largest):
                done.add(largest, [((doc, len(ids)), start, ids[start : start + largest])])
            if whole < len(ids):
                waiting.put((doc, len(ids)), whole, ids[whole:].copy())
        if waiting.tokens > WAITING_TOKENS:
            close(WAITING_TOKENS // 2)
        yield from rows()
    close(0)
    yield from rows()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    context_sizes: tuple[int, ...] = CONTEXT_SIZES,
    end_id: int = END_OF_TEXT,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """One row per piece of a document, placed in a sequence.

    Columns: ``<id_col>``; ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with
    the end token), ``sequence_id``, ``offset`` (of the piece in its
    sequence), ``context_size``, ``step_id``.  Each token lies in exactly one
    piece.  Sequences are full, except for the last of a partition if fewer
    tokens than the smallest size are left; it counts as one of the largest
    size and is to be padded.  A step groups sequences of one size up to
    ``step_tokens``, so full steps cost the same.

    A null text is empty and has only its end token.  Repeated rows and null
    ids are packed like any others; other columns are ignored.  An empty
    table gives no rows.  The input's partitions should be the same when a
    task is run again, as they are when it is read from files.
    """
    kind = type_of(docs, id_col)
    columns = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context_size int, step_id long"
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sizes = tuple(sorted(context_sizes))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches := iter(batches), None)
        if first is not None:
            long = pa.int64()
            types = (first.schema.field(0).type, long, long, pa.binary(), long, long, long, pa.int32(), long)
            names = ("id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context_size", "step_id")
            yield from _packed((b for part in ([first], batches) for b in part), tokenizer_path, sizes, end_id, step_tokens, pa.schema(list(zip(names, types, strict=True))))

    return plain.mapInArrow(pack, columns).withColumnRenamed("id", id_col)
