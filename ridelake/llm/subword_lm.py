"""Scoring texts by a language model over all their segmentations into subwords.

An existing vocabulary gives the subwords; how likely each is comes from the
corpus.  A word's probability is the sum over every way to put it together
from subwords, found by the forward recursion in log space, and a text's
probability is the product over its words and its end.

Beside it stands a plain word model with add-one smoothing.  Its counts grow
with the corpus and are never broadcast whole: the most frequent words, a
fixed number, are looked up where the text is, and all others by a join.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import text_slices, texts_of, type_of
from ridelake.session import materialize

#: At most so many words have their counts looked up without a join.
FREQUENT_WORDS = 1 << 18
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 400_000
WORD_START = "▁"


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.encode("utf-8", "replace").lower().split()


def _hashes(words: Iterable[bytes], n: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n).view(np.int64)


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def _counts(batches: Iterable[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word (by hash) and of each subword (by id), as far as a task has read."""
    encode = _vocabulary(vocabulary).encode

    def so_far(words: Counter, texts: int) -> Iterator[pa.RecordBatch]:
        counts = np.fromiter(words.values(), np.int64, len(words))
        yield pa.RecordBatch.from_arrays([pa.array([False]).take(pa.array(np.zeros(len(words), np.int64))), pa.array(_hashes(words, len(words))), pa.array(counts)], ["subword", "key", "n"])
        pieces = encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
        ids = np.fromiter((i for p in pieces for i in p), np.int64)
        sums = np.bincount(ids, np.repeat(counts, np.fromiter(map(len, pieces), np.int64, len(pieces)))).astype(np.int64)
        used = np.flatnonzero(sums)
        keys, n = np.append(used, -1), np.append(sums[used], texts)  # -1: ends of texts
        yield pa.RecordBatch.from_arrays([pa.array([True]).take(pa.array(np.zeros(len(keys), np.int64))), pa.array(keys), pa.array(n)], ["subword", "key", "n"])

    words: Counter = Counter()
    texts = 0
    for part in text_slices(batches):
        for text in texts_of(part):
            words.update(words_of(text))
        texts += part.num_rows
        if len(words) > COUNTED_WORDS:
            yield from so_far(words, texts)
            words, texts = Counter(), 0
    if texts:
        yield from so_far(words, texts)


class Lattice:
    """Log probabilities of words, summed over all their segmentations."""

    def __init__(self, vocabulary: str, counts: dict[int, int]):
        processor = _vocabulary(vocabulary)
        size = processor.get_piece_size()
        total = sum(counts.values()) + size + 1
        scores = {i: math.log((counts.get(i, 0) + 1) / total) for i in range(-1, size)}
        self.end = scores[-1]
        self.subwords = {processor.id_to_piece(i): scores[i] for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))}
        self.bytes = {int(processor.id_to_piece(i)[3:-1], 16): scores[i] for i in range(size) if processor.is_byte(i)}
        self.floor = -math.log(total)
        self.spelt = np.full(0x110000, np.nan)  # by character, filled as they occur

        # A trie of the subwords: node and next character lead to the next node.
        nodes = {p[:n]: 0 for p in self.subwords for n in range(1, len(p) + 1)}
        nodes = {"": 0} | {prefix: k for k, prefix in enumerate(nodes, 1)}
        steps = sorted((nodes[p[:-1]] << 21 | ord(p[-1]), k) for p, k in nodes.items() if p)
        self.steps, self.next = (np.array(c, np.int64) for c in zip(*steps))
        self.scores = np.array([self.subwords.get(p, -np.inf) for p in nodes])

    def _spelt(self, codes: np.ndarray) -> np.ndarray:
        """Log probabilities of characters spelt byte by byte."""
        for code in np.unique(codes[np.isnan(self.spelt[codes])]).tolist():
            self.spelt[code] = sum(self.bytes.get(b, self.floor) for b in chr(code).encode("utf-8", "replace"))
        return self.spelt[codes]

    def log_probabilities(self, words: Iterable[bytes]) -> np.ndarray:
        """Forward recursion over all words at once, character by character."""
        texts = [WORD_START + w.decode("utf-8", "replace") for w in words]
        if not texts:
            return np.zeros(0)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64)
        first = np.cumsum(lengths) - lengths
        place = np.arange(len(codes)) - np.repeat(first, lengths)
        left = np.repeat(lengths, lengths) - place
        node = np.arange(len(codes)) + np.repeat(np.arange(len(texts)), lengths)  # a word has a node before each character and one at its end

        # Subwords that start at each character; a single one may also be spelt in bytes.
        single = self._spelt(codes)
        starts, sizes, scores = [np.arange(len(codes))], [np.ones(len(codes), np.int64)], [single]
        at, state, size = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0
        while len(at):
            steps = state << 21 | codes[at + size]
            found = np.minimum(np.searchsorted(self.steps, steps), len(self.steps) - 1)
            known = self.steps[found] == steps
            at, state, size = at[known], self.next[found[known]], size + 1
            score = self.scores[state]
            if size == 1:
                single[at] = np.logaddexp(single[at], score)
            else:
                whole = score > -np.inf
                starts.append(at[whole])
                sizes.append(np.full(whole.sum(), size))
                scores.append(score[whole])
            further = left[at] > size
            at, state = at[further], state[further]

        start, size, score = map(np.concatenate, (starts, sizes, scores))
        order = np.argsort(place[start], kind="stable")
        source, target, score = node[start[order]], (node[start] + size)[order], score[order]
        forward = np.full(len(codes) + len(texts), -np.inf)
        forward[node[first]] = 0
        low = 0
        for high in np.cumsum(np.bincount(place[start])).tolist():
            to = target[low:high]
            forward[to] = np.logaddexp(forward[to], forward[source[low:high]] + score[low:high])
            low = high
        return forward[node[first] + lengths]


_lattices: dict[str, Lattice] = {}


def _lattice(key: str, vocabulary: str, counts: dict[int, int]) -> Lattice:
    """One lattice per worker and model."""
    if key not in _lattices:
        _lattices.clear()
        _lattices[key] = Lattice(vocabulary, counts)
    return _lattices[key]


def _scores(batches: Iterable[pa.RecordBatch], lattice: Lattice, frequent: np.ndarray, frequent_counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per text: words, its log10 probability, what frequent words add to the word model, and the hashes of all other words."""
    log_counts = np.log10(frequent_counts + 1.0)
    for part in text_slices(batches):
        codes: dict[bytes, int] = {}
        rows = [[codes.setdefault(w, len(codes)) for w in words_of(t)] for t in texts_of(part)]
        hashes = _hashes(codes, len(codes))
        at = np.minimum(np.searchsorted(frequent, hashes), max(0, len(frequent) - 1))
        is_frequent = frequent[at] == hashes if len(frequent) else np.zeros(len(codes), bool)
        base = np.where(is_frequent, log_counts[at] if len(frequent) else 0.0, 0.0)
        logs = np.concatenate([np.zeros(0), *(lattice.log_probabilities(some) for some in batched(codes, 50_000))])
        n_words, known, base_sums, sums, others = [], [], [], [], []
        for row in rows:
            at_row = np.array(row, np.int64)
            found = is_frequent[at_row]
            n_words.append(len(row))
            known.append(int(found.sum()))
            base_sums.append(float(base[at_row].sum()))
            sums.append((float(logs[at_row].sum()) + lattice.end) / math.log(10))
            others.append(hashes[at_row[~found]])
        offsets = np.concatenate([[0], np.cumsum([len(o) for o in others])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(others)))
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n_words, pa.int64()), pa.array(known, pa.int64()), pa.array(base_sums, pa.float64()), pa.array(sums, pa.float64()), lists], ["id", "n_words", "known", "base", "score", "others"])


def score_documents(docs: DataFrame, training: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    ``vocabulary`` is the path of a SentencePiece file; its subwords are used,
    and their probabilities come from ``training``.  ``score`` is the log10
    probability of the text over all segmentations.  ``base_score`` is that of
    a model of whole words with add-one smoothing.  The end of a text counts as
    a token.

    A null text is empty and has only its end.  Repeated rows get equal
    results, null ids are scored too, and other columns are ignored.  Without
    training texts every subword is equally likely.
    """
    spark = docs.sparkSession
    learnt = training.select(F.col(text_col).cast("string").alias("text"))
    counted = learnt.mapInArrow(lambda batches: _counts(batches, vocabulary), "subword boolean, key long, n long")
    counts = materialize(counted.groupBy("subword", "key").agg(F.sum("n").alias("n")), "word-counts")
    subwords = {r["key"]: r["n"] for r in counts.where("subword").collect()}  # at most the vocabulary's size
    words = counts.where("not subword").select("key", "n")
    texts = subwords.get(-1, 0)
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    tokens, distinct = totals["n"] + texts, totals["distinct"] + (texts > 0)

    # The lowest count that few enough words reach.
    above, least = 0, None
    for n, having in words.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        above += having
        if above > FREQUENT_WORDS:
            break
        least = n
    top = sorted(map(tuple, words.where(F.col("n") >= least).collect())) if least else []
    frequent, frequent_counts = np.array([k for k, _ in top], np.int64), np.array([n for _, n in top], np.int64)
    shared = spark.sparkContext.broadcast((subwords, frequent, frequent_counts))
    key = uuid.uuid4().hex

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, frequent, frequent_counts = shared.value
        return _scores(batches, _lattice(key, vocabulary, subwords), frequent, frequent_counts)

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = plain.mapInArrow(score, f"id {type_of(docs, id_col)}, n_words long, known long, base double, score double, others array<long>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.explode("others").alias("key")).join(words, "key")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_base"))
    n_tokens = F.col("n_words") + 1
    end = math.log10(texts + 1)
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + end - n_tokens * math.log10(tokens + distinct + 1)
    known = F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)
    return scored.join(rare, "row", "left").select(F.col("id").alias(id_col), n_tokens.alias("n_tokens"), known.alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
