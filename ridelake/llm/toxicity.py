"""Toxicity scores by sparse logistic regression over hashed words.

A text is the set of its words, pairs of neighbouring words and pairs with one
word between them, each hashed to a feature.  The weights are learnt by
FTRL-proximal: every feature has a learning rate of its own, and an L1 penalty
keeps features without clear evidence at exactly zero.  What is left is small
enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import text_slices, texts_of, type_of

FEATURE_BITS = 22
#: Labelled texts that weights are learnt from, and how many of them one task takes.
SAMPLE = 60_000
SHARD = 6_000
PASSES = 3
#: Learning rate, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 3.0, 1.0, 6.0, 0.1
#: Hash values that texts are chosen by.
KEYS = 1 << 40
#: Characters that are hashed at once.
PIECE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray  # sorted ids of the features with a weight
    weights: np.ndarray
    bias: float


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    return np.array([chr(c).isalnum() for c in range(0x110000)])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def _hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every word, pair and spaced pair, repeats included."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "replace"), "<u4")
    inside = _word_characters()[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum(np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1)
    owners = np.searchsorted(text_ends, starts, "left")
    # A word's hash is a difference of running sums, moved to the same power wherever the word stands.
    powers = np.multiply.accumulate(np.full(len(codes), _BASE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(codes.astype(np.uint64) + np.uint64(1)) * powers)])
    back = np.multiply.accumulate(np.full(len(codes), _INVERSE))
    words = _mixed((sums[ends] - sums[starts]) * back[starts])
    found = [(owners, words)]
    for gap, factor in ((1, np.uint64(0xD6E8FEB86659FD93)), (2, np.uint64(0xA0761D6478BD642F))):
        same = owners[gap:] == owners[:-gap]
        found.append((owners[gap:][same], _mixed(words[:-gap][same] * factor + words[gap:][same])))
    owner, value = (np.concatenate(x) for x in zip(*found, strict=True))
    return owner, (value >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _pieces(text: str) -> Iterator[str]:
    """Parts of a long text, cut at blanks; neighbours share three words, so that no pair is lost."""
    start = 0
    while (cut := text.find(" ", start + PIECE)) >= 0:
        yield text[start:cut]
        back = cut
        for _ in range(3):
            back = max(text.rfind(" ", start + 1, back), start + 1)
        start = back
    yield text[start:]


def _grouped(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of texts with the number of the text each is from, about ``PIECE`` characters at a time."""
    numbers, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for piece in _pieces(text):
            if parts and size + len(piece) > PIECE:
                yield numbers, parts
                numbers, parts, size = [], [], 0
            numbers.append(i)
            parts.append(piece)
            size += len(piece)
    if parts:
        yield numbers, parts


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def text_features(texts: list[str], only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature, each pair once and in order; ``only`` keeps the features of a sorted list."""
    found = [np.zeros(0, np.int64)]
    for numbers, parts in _grouped(texts):
        owner, feature = _hashed(parts)
        if only is not None:
            kept = np.zeros(1 << FEATURE_BITS, bool)
            kept[only] = True
            owner, feature = owner[kept[feature]], feature[kept[feature]]
        found.append(_distinct((np.array(numbers, np.int64)[owner] << FEATURE_BITS) | feature))
    pairs = _distinct(np.concatenate(found))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def _probability(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def learn(texts: list[str], toxic: np.ndarray, passes: int = PASSES) -> tuple[np.ndarray, np.ndarray, float]:
    """Features with a weight, their weights, and the bias, after some passes over the texts in order."""
    owner, feature = text_features(texts)
    # An error is below 1, so a feature of fewer texts can't overcome the L1 penalty: leaving it out changes nothing.
    often = np.bincount(feature, minlength=1 << FEATURE_BITS) * passes > L1
    owner, feature = owner[often[feature]], feature[often[feature]]
    used, feature = np.unique(feature, return_inverse=True)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    z, n = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    penalty = np.full(len(used) + 1, L1)
    penalty[-1] = 0  # The last one is the bias.

    def weights(at):
        return np.where(np.abs(z[at]) <= penalty[at], 0.0, (np.sign(z[at]) * penalty[at] - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(passes):
        for i, label in enumerate(toxic):
            at = np.append(feature[bounds[i] : bounds[i + 1]], len(used))
            now = weights(at)
            error = _probability(now.sum()) - label
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA * now
            n[at] += error * error
    final = weights(np.arange(len(used) + 1))
    some = np.flatnonzero(final[:-1])
    return used[some], final[some], float(final[-1])


def _learn_shard(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["key", "text", "toxic"])
    features, weights, bias = learn(group["text"].tolist(), group["toxic"].to_numpy(np.float64))
    return pd.DataFrame({"feature": np.append(features, -1), "weight": np.append(weights, bias)})


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """A model of ``label_col`` (1 is toxic, 0 isn't).

    About ``sample`` different texts, chosen by a hash and each taken once, are
    dealt to tasks of at most about ``SHARD``.  Each task learns weights of its
    own, and Spark averages them by feature; only weights that aren't zero
    reach the driver.  Rows without a text or a label are left out, and without
    any rows every text scores practically 0.
    """
    known = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("toxic")).dropna()
    texts = known.agg(F.approx_count_distinct("text").alias("n")).first()["n"]
    if not texts:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float("-inf"))
    share, shards = min(1.0, sample / texts), max(1, -(-min(texts, sample) // SHARD))
    key = F.pmod(F.xxhash64("text"), F.lit(KEYS))
    dealt = known.select("text", "toxic", key.alias("key")).where(F.col("key") < share * KEYS).distinct()
    dealt = dealt.withColumn("shard", F.col("key") % shards)
    learnt = dealt.groupBy("shard").applyInPandas(_learn_shard, "feature long, weight double")
    mean = sorted(learnt.groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).collect())
    return ToxicityModel(np.array([r["feature"] for r in mean[1:]], np.int64), np.array([r["weight"] for r in mean[1:]]), mean[0]["weight"])


def toxicity(texts: list[str], model: ToxicityModel) -> np.ndarray:
    owner, feature = text_features(texts, model.features)
    weights = model.weights[np.searchsorted(model.features, feature)] if len(feature) else np.zeros(0)
    return _probability(model.bias + np.bincount(owner, weights, minlength=len(texts)))


def _scores(batches: Iterable[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(toxicity(texts_of(part), model))], ["id", "score"])


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score`` for each row: how likely the text is toxic, from 0 to 1.

    Only the text decides, and all of it counts, however long: long texts are
    hashed in pieces.  Null and empty texts get the model's score for a text
    without words.  Repeated rows get equal scores, other columns are ignored,
    and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = plain.mapInArrow(lambda batches: _scores(batches, shared.value), f"id {type_of(docs, id_col)}, score double")
    return scored.withColumnRenamed("id", id_col)
