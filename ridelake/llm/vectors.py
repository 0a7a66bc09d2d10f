"""Vectors as whole numbers, so that distances and means are exact on any number of machines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components beyond this, after scaling, count as this: squared distances of 64 components then fit into 64 bits.
LARGEST = 1 << 27


def _scaled(batches: Iterable[pa.RecordBatch], dims: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("vector")), dims), False))
        values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
        whole = np.isfinite(values).all(1)  # A null component reads as NaN.
        values = np.clip(np.floor(values[whole] * scale), -LARGEST, LARGEST).astype(np.int32)
        batch = batch.filter(pa.array(whole))
        yield batch.set_column(batch.schema.get_field_index("vector"), "vector", as_lists(values))


def as_lists(values: np.ndarray) -> pa.Array:
    """A matrix as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def matrix(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    """A column of equally long lists of numbers as a matrix of 64-bit integers."""
    lists = batch.column(column)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(lists), -1) if len(lists) else np.zeros((0, 1), np.int64)


def whole_vectors(df: DataFrame, vector_col: str, dims: int, scale: int, **columns: str) -> DataFrame:
    """``vector`` as ``floor(scale * x)`` of each component, and ``columns`` (new name: old name).

    Rows whose vector is null, has another length than ``dims``, or holds a
    null or non-finite component are left out.
    """
    plain = df.select(*(F.col(old).alias(new) for new, old in columns.items()), F.col(vector_col).cast("array<double>").alias("vector"))
    kept = ", ".join(f"{new} {df.schema[old].dataType.simpleString()}" for new, old in columns.items())
    return plain.mapInArrow(lambda batches: _scaled(batches, dims, scale), f"{kept}, vector array<int>")
