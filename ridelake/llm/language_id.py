"""Language identification by the nearest centroid.

A text becomes a unit vector of hashed letter n-grams, weighted by TF-IDF.
The texts of each language are clustered into several centroids, so that one
language may hold different kinds of text.  A text gets the language of the
centroid with the highest cosine, and is rejected when it is farther from that
centroid than nearly all texts the centroid was made of.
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

UNKNOWN = "und"
#: Number of n-gram counters that n-grams are hashed to.
DIMENSIONS = 4096
CENTROIDS = 4
#: Texts per language that the centroids are clustered from.
SAMPLE = 500
#: Share of a centroid's own texts that lies beyond its rejection distance.
OUTLIERS = 0.01


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    least_cosine: np.ndarray
    idf: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Per text: how often each hashed n-gram of one to three letters occurs; other characters only mark where words end."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n\n").encode("utf-32-le", "replace"), "<u4").copy()
    owners = np.repeat(np.arange(len(texts)), np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1)
    codes[~_letters()[codes]] = 0
    at = np.flatnonzero(codes[1 : 1 + len(owners)]) + 1
    before, here, after = (codes[at + k].astype(np.uint32) for k in (-1, 0, 1))
    base, found = owners[at - 1] * DIMENSIONS, []
    for mixed in (here * np.uint32(2654435761), here * np.uint32(2654435761) + (before + np.uint32(7)) * np.uint32(2246822519), here * np.uint32(3266489917) + before * np.uint32(668265263) + (after + np.uint32(3)) * np.uint32(374761393)):
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822519)
        found.append(base + (mixed >> np.uint32(20)))
    return np.bincount(np.concatenate(found), minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS)


def vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Unit vectors (zero for texts without letters)."""
    weights = np.log1p(ngram_counts(texts).astype(np.float32)) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)


def _some(texts: list[str], n: int = 64) -> Iterator[list[str]]:
    return (texts[i : i + n] for i in range(0, len(texts), n))


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    having, n = np.zeros(DIMENSIONS + 1, np.int64), 0
    for part in text_slices(batches):
        for texts in _some(texts_of(part)):
            having[:-1] += (ngram_counts(texts) > 0).sum(0)
            n += len(texts)
    having[-1] = n
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(having)], ["gram", "documents"])


def cluster(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, begun with points far from each other."""
    chosen = [points[0]]
    while len(chosen) < min(k, len(points)):
        chosen.append(points[np.argmin((points @ np.array(chosen).T).max(1))])
    centres = np.array(chosen)
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(1)
        sums = np.array([points[nearest == i].sum(0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def _centroids(idf: np.ndarray, k: int):
    def of_language(group: pd.DataFrame) -> pd.DataFrame:
        texts = group.sort_values(["key", "text"])["text"].tolist()
        points = np.concatenate([vectors(t, idf) for t in _some(texts)])
        points = points[points.any(1)]
        if not len(points):
            return pd.DataFrame({"language": [], "centroid": [], "least": []})
        centres = cluster(points, k)
        cosines = points @ centres.T
        nearest, best = cosines.argmax(1), cosines.max(1)
        least = [float(np.quantile(best[nearest == i], OUTLIERS)) if (nearest == i).any() else 1.0 for i in range(len(centres))]
        return pd.DataFrame({"language": group["language"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in centres], "least": least})

    return of_language


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", centroids: int = CENTROIDS, sample: int = SAMPLE) -> LanguageModel:
    """A model of the languages in ``lang_col``.

    N-gram weights come from all texts.  Centroids come from about ``sample``
    different texts of each language, chosen by a hash and each taken once, so
    that copies can't fill the task that clusters them.
    Rows without a text or a language are left out.
    """
    known = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("language")).dropna()
    counts = {r["gram"]: r["n"] for r in known.select("text").mapInArrow(_document_counts, "gram long, documents long").groupBy("gram").agg(F.sum("documents").alias("n")).collect()}
    having = np.array([counts.get(i, 0) for i in range(DIMENSIONS)])
    idf = np.log((1 + counts.get(DIMENSIONS, 0)) / (1 + having)).astype(np.float32) + np.float32(0.1)

    sizes = {r["language"]: r["count"] for r in known.groupBy("language").agg(F.approx_count_distinct("text").alias("count")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.zeros(0), idf)
    share = F.create_map(*(F.lit(x) for language, n in sizes.items() for x in (language, min(1.0, sample / n))))
    key = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    chosen = known.select("text", "language", key.alias("key")).where(F.col("key") < share[F.col("language")] * (1 << 30)).distinct()
    rows = chosen.groupBy("language").applyInPandas(_centroids(idf, centroids), "language string, centroid binary, least double").collect()
    rows = sorted(rows, key=lambda r: (r["language"], bytes(r["centroid"])))
    return LanguageModel([r["language"] for r in rows], np.array([np.frombuffer(r["centroid"], np.float32) for r in rows]).reshape(-1, DIMENSIONS), np.array([r["least"] for r in rows]), idf)


def _predictions(batches: Iterable[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        names, scores, accepted = [], [], []
        for texts in _some(texts_of(part)):
            found = vectors(texts, model.idf)
            cosines = found @ model.centroids.T if model.languages else np.zeros((len(texts), 1))
            nearest, best = cosines.argmax(1), cosines.max(1)
            lettered = found.any(1) & bool(model.languages)
            names += [model.languages[i] if ok else UNKNOWN for i, ok in zip(nearest, lettered, strict=True)]
            scores += np.where(lettered, best.clip(0, 1), 0).tolist()
            accepted += (lettered & (best >= (model.least_cosine[nearest] if model.languages else 2))).tolist()
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())], ["id", "language", "score", "accepted"])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, language, score, accepted`` for each row.

    ``language`` is that of the nearest centroid, or ``und`` for null texts,
    texts without a letter and an empty model; ``score`` is the cosine (0 to
    1), and ``accepted`` is false beyond the centroid's rejection distance.
    Only the text decides.  Repeated rows get equal results; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = plain.mapInArrow(lambda batches: _predictions(batches, shared.value), f"id {type_of(docs, id_col)}, language string, score double, accepted boolean")
    return found.withColumnRenamed("id", id_col)
