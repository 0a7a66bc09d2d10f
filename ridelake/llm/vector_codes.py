"""Product quantisation with cover trees.

Vectors are cut into parts, and each part gets the index of the nearest entry
in a codebook of its position.  Codebooks are learnt by Lloyd's method.  Each
task sorts its parts into cover trees once: a node at level L leads parts that
lie within 2^L of its own.  When one entry is nearer to a node than any other
by more than twice that radius, the whole subtree gets this entry, and running
sums give the subtree's total.  Only unsure nodes are opened, and single parts
are compared last.

A tree is stored as its parts in depth-first order, each with the highest
level that it leads.  A node then reaches up to the next part of its level or
above.  So every stretch of rows is a set of whole trees, wherever Spark cuts
a file or a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.vectors import as_lists, matrix, whole_vectors
from ridelake.plans.storage import remove_created
from ridelake.session import materialize

#: Vectors whose parts share a tree.
BLOCK = 4096
#: Relative error that a distance may have; far above that of 64-bit floats.
SLACK = 1e-9
#: Level of a part that equals the one before, and of a part that leads a tree.
COPY, ROOT = -1, 64


def cover_trees(points: np.ndarray, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Depth-first order of the points, tree by tree, and the highest level that each point leads, in that order.

    ``tree`` numbers each point's tree and is sorted.  Each level splits the
    groups of the one above: the first point that no leader covers leads the
    next group, until all are covered.
    """
    order = np.arange(len(points))
    level = np.full(len(points), COPY)
    first = np.flatnonzero(np.diff(tree, prepend=-1))
    level[first] = ROOT
    lead = np.repeat(first, np.diff(np.append(first, len(points))))  # Place of each point's leader.
    farthest = int(((points - points[lead]) ** 2).sum(1).max(initial=0))
    for now in range(max(farthest.bit_length() // 2, 0), -1, -1):
        reach = 4**now if now else 0
        rank, fresh = np.zeros(len(points), np.int64), lead.copy()
        left = np.flatnonzero(((points[order] - points[order[lead]]) ** 2).sum(1) > reach)
        turn = 0
        while len(left):
            turn += 1
            leads = np.flatnonzero(np.diff(lead[left], prepend=-1))
            leader = np.repeat(left[leads], np.diff(np.append(leads, len(left))))
            level[left[leads]] = now
            near = ((points[order[left]] - points[order[leader]]) ** 2).sum(1) <= reach
            rank[left[near]], fresh[left[near]] = turn, leader[near]
            left = left[~near]
        if turn:
            moved = np.lexsort((np.arange(len(points)), rank, lead))
            place = np.empty_like(moved)
            place[moved] = np.arange(len(points))
            order, level, lead = order[moved], level[moved], place[fresh[moved]]
    return order, level


def nearest_entries(points: np.ndarray, part: np.ndarray, level: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """Index of each point's nearest entry, the lowest on ties, for points in the order of their trees."""
    entry, done = np.zeros(len(points), np.int64), np.zeros(len(points), bool)
    nearest, margin = np.zeros(len(points), np.int64), np.full(len(points), -1.0)  # -1: not compared yet
    level = np.append(max(level[0], 0), level[1:])  # Copies at the start may have lost the part that they equal.
    for now in range(int(level[level < ROOT].max(initial=0)) + 1, -1, -1):
        starts = np.flatnonzero(level >= now)
        if not len(starts):
            continue
        sizes = np.diff(np.append(starts, len(points)))
        unsure = ~done[starts]
        new = starts[unsure & (margin[starts] < 0)]
        if len(new):
            apart = ((points[new, None] - codebooks[part[new]]) ** 2).sum(2)
            nearest[new] = apart.argmin(1)
            two = np.sqrt(np.partition(apart, 1, axis=1)[:, :2]) if apart.shape[1] > 1 else np.array([[0, np.inf]])
            margin[new] = np.maximum(two[:, 1] * (1 - SLACK) - two[:, 0] * (1 + SLACK), 0)
        sure = unsure & (margin[starts] > 2.0 ** (now + 1)) if now else unsure
        whole = np.repeat(sure, sizes)
        entry[starts[0] :][whole] = np.repeat(nearest[starts], sizes)[whole]
        done[starts[0] :] |= whole
    return entry


def _trees(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in (batch.slice(i, BLOCK) for batch in batches for i in range(0, batch.num_rows, BLOCK)):
        n = batch.num_rows
        points = matrix(batch).reshape(n, parts, -1).transpose(1, 0, 2).reshape(n * parts, -1)
        order, level = cover_trees(points, np.repeat(np.arange(parts), n))
        rows = batch.drop_columns(["vector"]).take(pa.array(order % n))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(order // n), pa.array(level), as_lists(points[order].astype(np.int32))], [*rows.schema.names, "part", "level", "vector"])


def _entries(batch: pa.RecordBatch, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points, part = matrix(batch), batch.column("part").to_numpy()
    return points, part, nearest_entries(points, part, batch.column("level").to_numpy(), codebooks)


def _sums(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per codebook entry that has parts: their number and their sum."""
    parts, entries, width = codebooks.shape
    sums, sizes = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
    for batch in batches:
        if batch.num_rows:
            points, part, entry = _entries(batch, codebooks)
            running = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(points, axis=0)])
            of = part * entries + entry
            starts = np.flatnonzero(np.diff(of, prepend=-1))  # Whole subtrees with one entry.
            ends = np.append(starts[1:], len(of))
            np.add.at(sums, of[starts], running[ends] - running[starts])
            np.add.at(sizes, of[starts], ends - starts)
    some = np.flatnonzero(sizes)
    if len(some):
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(some, width)), pa.array(np.tile(np.arange(width), len(some))), pa.array(sums[some].ravel()), pa.array(np.repeat(sizes[some], width))], ["entry", "place", "total", "size"])


def _codes(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            points, part, entry = _entries(batch, codebooks)
            errors = ((points - codebooks[part, entry]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "id", "label", "part")), pa.array(entry), pa.array(errors)], ["row", "id", "label", "part", "entry", "error"])


def encode_vectors(df: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, dims: int = 64, scale: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``<id_col>, code, error, label_error, codebooks_sha256`` for each vector.

    Components are ``floor(scale * x)``, and a vector has ``parts`` equal
    parts.  A codebook (at most 256 entries) begins with the parts of the
    vectors with the smallest ids.  After each round an entry is the mean of
    its parts, rounded down; one without parts stays.  ``code`` has two hex
    digits per part, ``error`` is the squared distance between a vector and
    its code, and ``label_error`` adds it up over equal labels (null beyond 64
    bits).  Rows without a label count as one label.

    Vectors that are null, of another length, or hold a null or non-finite
    component are left out.  Rows without an id start no entry, repeated rows
    all count, fewer rows than entries give as many entries as rows, and no
    rows give no rows.  Other columns are ignored.
    """
    spark, created = df.sparkSession, []
    kinds = {c: df.schema[c].dataType.simpleString() for c in (id_col, label_col)}
    points = whole_vectors(df, vector_col, dims, scale, id=id_col, label=label_col)
    first = points.where("id is not null").orderBy("id", "vector").limit(entries).collect()
    if not first:
        return spark.createDataFrame([], f"{id_col} {kinds[id_col]}, code string, error long, label_error long, codebooks_sha256 string")
    codebooks = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()

    columns = f"row long, id {kinds[id_col]}, label {kinds[label_col]}, part long"
    numbered = points.select(F.monotonically_increasing_id().alias("row"), "id", "label", "vector")
    trees = materialize(numbered.mapInArrow(lambda b: _trees(b, parts), f"{columns}, level long, vector array<int>"), "trees", created)
    for _ in range(rounds):
        now = codebooks.copy()
        sums = trees.mapInArrow(lambda b, c=now: _sums(b, c), "entry long, place long, total long, size long")
        for r in sums.groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
            codebooks[*divmod(r["entry"], len(first)), r["place"]] = r["total"] // r["size"]

    found = trees.mapInArrow(lambda b: _codes(b, codebooks), f"{columns}, entry long, error long")
    code = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "entry"))), lambda x: F.lpad(F.lower(F.hex(x["entry"])), 2, "0")), "")
    coded = materialize(found.groupBy("row", "id", "label").agg(code.alias("code"), F.sum("error").alias("error")), "codes")
    remove_created(spark, created)
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
    sha = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return joined.select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(sha).alias("codebooks_sha256"))
