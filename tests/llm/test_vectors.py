"""Clusters and codes of vectors against plain versions that compare everything."""

import hashlib
import math
import random

import numpy as np
import pytest

from ridelake.llm import centroids, vector_codes


def floor_all(vector, scale):
    return [math.floor(scale * x) for x in vector]


def usable(vector, dims=None):
    return vector is not None and (dims is None or len(vector) == dims) and all(x is not None and math.isfinite(x) for x in vector)


def gap(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def nearest(vector, centres):
    return min(range(len(centres)), key=lambda i: (gap(vector, centres[i]), i))


def mean(members):
    return [sum(x) // len(members) for x in zip(*members, strict=True)]


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Groups of vectors around a few centres, with copies, ties and rows that can't be used."""
    rng = random.Random(5)
    middles = [[rng.uniform(-0.3, 0.3) for _ in range(64)] for _ in range(12)]
    found = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(middles)], i % 3 if i % 7 else None) for i in range(400)]
    found += [(1000 + i, found[0][1], 1) for i in range(60)] + [(2000, [0.0] * 64, 0), (2001, [0.0] * 64, 0), (None, found[3][1], 2), (5, found[5][1], 2)]
    return found + [(3000, None, 1), (3001, [None] + [0.1] * 63, 1), (3002, [float("nan")] * 64, 1), (3003, [float("inf")] * 64, None), (3004, [], 1), (3005, [0.5] * 8, 1)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, label int, cluster int, id string").repartition(5)


def as_floats(vector):
    return None if vector is None else [None if x is None else float(np.float32(x)) for x in vector]


def test_clusters_equal_those_of_comparing_all(vectors, rows):
    kept = [(i, floor_all(v, 256)) for i, v, _ in ((i, as_floats(v), x) for i, v, x in rows) if usable(v, 64)]
    seeds = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centres = [v for _, v in seeds[:40]]
    for _ in range(5):
        members = [[] for _ in centres]
        for _, v in kept:
            members[nearest(v, centres)].append(v)
        centres = [mean(m) if m else c for m, c in zip(members, centres, strict=True)]
    expected = [(i, c, gap(v, centres[c])) for i, v in kept for c in [nearest(v, centres)]]
    total = {c: sum(d for _, k, d in expected if k == c) for c in range(len(centres))}
    expected = [(i, c, d, total[c], sum(total.values()), digest(centres[c])) for i, c, d in expected]
    assert sorted(map(tuple, centroids.cluster_vectors(vectors).collect()), key=str) == sorted(expected, key=str)


def test_few_vectors_and_none(spark, vectors):
    assert centroids.cluster_vectors(vectors.limit(0)).collect() == []
    few = centroids.cluster_vectors(vectors.where("vec_id in (1, 2, 3)")).collect()
    assert sorted((r["vec_id"], r["distance"]) for r in few) == [(1, 0), (2, 0), (3, 0)]


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(3)
    for spread in (1, 1000, centroids.PIVOTS << 20):
        points, centres = (rng.integers(-spread, spread + 1, (n, 64)) for n in (300, 20))
        pivots = centroids.choose_pivots(centres)
        least = centroids.least_distances(centroids.pivot_distances(points, pivots), centres, pivots)
        true = np.stack([centroids.squared_distances(points, c) for c in centres], axis=1)
        assert (least <= true).all()


def test_codes_equal_those_of_comparing_all(vectors, rows):
    kept = [(i, floor_all(v, 4096), label) for i, v, label in ((i, as_floats(v), x) for i, v, x in rows) if usable(v, 64)]
    cut = lambda v: [v[8 * p : 8 * p + 8] for p in range(8)]
    seeds = [v for _, v in sorted((i, v) for i, v, _ in kept if i is not None)[:16]]
    books = [[cut(v)[p] for v in seeds] for p in range(8)]
    for _ in range(6):
        members = [[[] for _ in seeds] for _ in books]
        for _, v, _ in kept:
            for p, x in enumerate(cut(v)):
                members[p][nearest(x, books[p])].append(x)
        books = [[mean(m) if m else e for m, e in zip(members[p], books[p], strict=True)] for p in range(8)]
    expected, totals = [], {}
    for i, v, label in kept:
        entries = [nearest(x, books[p]) for p, x in enumerate(cut(v))]
        error = sum(gap(x, books[p][e]) for p, (x, e) in enumerate(zip(cut(v), entries, strict=True)))
        totals[label] = totals.get(label, 0) + error
        expected.append((i, "".join(f"{e:02x}" for e in entries), error, label))
    sha = digest([x for book in books for entry in book for x in entry])
    expected = [(i, code, error, totals[label], sha) for i, code, error, label in expected]
    assert sorted(map(tuple, vector_codes.encode_vectors(vectors).collect()), key=str) == sorted(expected, key=str)


def test_codes_of_few_vectors_and_none(vectors):
    assert vector_codes.encode_vectors(vectors.limit(0)).collect() == []
    assert [r["code"] for r in vector_codes.encode_vectors(vectors.where("vec_id = 1")).collect()] == ["00" * 8]


@pytest.mark.parametrize("spread", [1, 40, 5000])
def test_subtrees_get_the_nearest_entry_wherever_rows_are_cut(spread):
    rng = np.random.default_rng(spread)
    points = np.concatenate([rng.integers(-spread, spread + 1, (500, 3)), np.full((40, 3), spread), np.zeros((1, 3), np.int64)])
    part = np.repeat([0, 1], [300, 241])
    order, level = vector_codes.cover_trees(points, part)
    assert sorted(order) == list(range(541)) and (np.diff(part[order]) >= 0).all()
    books = rng.integers(-spread, spread + 1, (2, 7, 3))
    books[:, 3] = books[:, 1]
    expected = np.array([nearest(points[i], books[part[i]]) for i in order])
    for start, stop in [(0, 541), (1, 541), (0, 17), (250, 400), (299, 301), (520, 541), (530, 531)]:
        at = slice(start, stop)
        assert (vector_codes.nearest_entries(points[order][at], part[order][at], level[at], books) == expected[at]).all()
