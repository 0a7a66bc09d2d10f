"""Near-duplicate documents: SimHash fingerprints linked through the Golay code.

A document's 64-bit fingerprint is cut into three segments.  Two fingerprints
that differ in at most two bits agree fully in one segment at least, and
differ in at most two bits in the next one.  That next segment is decoded to
the codewords of the perfect (23, 12) Golay code that lie near it: one to six
indices of 12 bits, of which two segments within two bits always share one.
The free segment and an index make a key; fingerprints without a partner on
any key drop out there.

What remains is verified exactly and without comparing pairs: two fingerprints
are at most two bits apart just when one of them, or it with one bit flipped,
equals the other, or that with one bit flipped.  At most 65 different
fingerprints can meet in one such value, however many near copies there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import text_slices, texts_of, type_of
from ridelake.llm.components import connected_components
from ridelake.session import materialize

SHINGLE_WORDS = 3
SEED = 42
#: Generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: Lowest bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles; 0 for a text without words.

    Words are split at ASCII white space and A-Z is lower-cased.  A text of
    fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _remainder(values: np.ndarray) -> np.ndarray:
    """What is left of 23-bit values after division by the generator polynomial."""
    left = values.copy()
    for bit in range(22, 10, -1):
        left ^= ((left >> bit) & 1) * (GENERATOR << (bit - 11))
    return left


def _error_patterns() -> np.ndarray:
    """By remainder: the one pattern of at most three flipped bits that leaves it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], np.int64)
    table = np.empty(1 << 11, np.int64)
    table[_remainder(patterns)] = patterns
    return table


ERRORS = _error_patterns()


def codeword_index(values: np.ndarray) -> np.ndarray:
    """Number (12 bits) of the codeword nearest to each 23-bit value."""
    return (values ^ ERRORS[_remainder(values)]) >> 11


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``fingerprints`` (unsigned 64-bit) and keys; any two within two bits share a key."""
    segments = [((fingerprints >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    rows, keys = [], []
    for i, exact in enumerate(segments):
        j = (i + 1) % 3
        flips = np.array([0, *(1 << b for b in range(SEGMENTS[j][1]))], np.int64)
        indices = np.sort(codeword_index(segments[j][:, None] ^ flips), axis=1)
        new = np.ones(indices.shape, bool)
        new[:, 1:] = indices[:, 1:] != indices[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append((i << 34) | (exact[row] << 12) | indices[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _fingerprints(batches: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        marks = np.fromiter((fingerprint(t, shingle_words) for t in texts_of(part)), "<u8", part.num_rows)
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(marks.view("<i8"))], ["id", "fingerprint"])


def _keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, keys = fuzzy_keys(batch.column("fingerprint").to_numpy().view("<u8"))
        where = pa.array(rows)
        yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("id").take(where), batch.column("fingerprint").take(where)], ["key", "id", "fingerprint"])


def _one_bit_off(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    flips = np.array([0, *(1 << b for b in range(64))], np.uint64)
    for batch in batches:
        for i in range(0, batch.num_rows, 2000):
            part = batch.slice(i, 2000)
            middles = (part.column("fingerprint").to_numpy().view("<u8")[:, None] ^ flips).reshape(-1).view("<i8")
            where = pa.array(np.repeat(np.arange(part.num_rows), len(flips)))
            yield pa.RecordBatch.from_arrays([pa.array(middles), part.column("id").take(where)], ["middle", "id"])


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``<id_col>, fingerprint (long), component`` for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most two bits;
    ``component`` is the smallest id that links lead to, the document's own
    included.  Null texts count as empty, and all texts without words have
    fingerprint 0.  Repeated rows stay and get equal results.  A row with a
    null id belongs to the component of its fingerprint if a document with an
    id has the same one, and has none otherwise.  Other columns are ignored.
    """
    kind = type_of(docs, id_col)
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    marks = plain.mapInArrow(lambda batches: _fingerprints(batches, shingle_words), f"id {kind}, fingerprint long")
    marks = materialize(marks, "fingerprints")
    unique = marks.groupBy("fingerprint").agg(F.min("id").alias("id")).where("id is not null")

    keyed = unique.mapInArrow(_keyed, f"key long, id {kind}, fingerprint long")
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
    met = keyed.join(shared, "key", "left_semi").select("id", "fingerprint").distinct()
    middles = met.mapInArrow(_one_bit_off, f"middle long, id {kind}")
    meeting = middles.groupBy("middle").agg(F.min("id").alias("a"), F.collect_set("id").alias("near")).where(F.size("near") > 1)
    links = meeting.select("a", F.explode("near").alias("b")).where("a <> b")

    components = connected_components(links)
    named = unique.join(components, F.col("id") == F.col("node"), "left").select(F.col("fingerprint").alias("of"), F.coalesce("component", "id").alias("component"))
    return marks.join(named, marks["fingerprint"] == named["of"], "left").select(F.col("id").alias(id_col), "fingerprint", "component")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Repeated rows with one id and text count as one document, and different
    texts under one id as several.  Rows with a null id all stay.
    """
    row = F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    keyed = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"), row.alias("row"))  # Names of columns can't clash.
    groups = near_duplicate_groups(keyed, "row", "text", shingle_words)
    chosen = groups.where(F.col("row") == F.col("component")).select(F.col("row").alias("chosen"))
    kept = keyed.join(chosen, keyed["row"] == chosen["chosen"], "left_semi").dropDuplicates(["row"]).select("doc.*")
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
