"""What changed between two versions of the gold tables.

Both versions are cut into buckets by key, and each bucket gets one hash over
its rows.  Only buckets whose hashes differ are compared row by row, so tables
that hardly changed cost two scans and a small join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.gold import gold_refresh, read_gold
from ridelake.schemas import GOLD_TABLES

#: Columns that name a row; for all other tables it is the first one.
ROW_KEYS = {
    "fact_driver_daily_metrics": ("driver_sk", "region_sk", "date_sk"),
    "fact_user_daily_metrics": ("user_sk", "date_sk"),
    "fact_surge_events": ("region", "hour_bucket"),
}
BUCKETS = 4096
#: Relative difference up to which floats count as equal.
TOLERANCE = 1e-9
INSERT, UPDATE, DELETE = "insert", "update", "delete"


def _unequal(old: Column, new: Column, kind: str) -> Column:
    same = old.eqNullSafe(new)
    if kind in ("double", "float"):
        same = same | F.coalesce(F.abs(old - new) <= TOLERANCE * F.greatest(F.abs(old), F.abs(new)), F.lit(False))
    return ~same


def _bucketed(table: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return table.select(F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).alias("bucket"), F.struct(*keys).alias("key"), F.struct("*").alias("row"))


def _differing_buckets(old: DataFrame, new: DataFrame) -> list[int]:
    """Buckets, of at most ``BUCKETS``, whose rows aren't all equal."""
    hashed = lambda rows, sign: rows.select("bucket", (F.xxhash64("row").cast("decimal(38,0)") * sign).alias("h"), F.lit(sign).alias("n"))
    sums = hashed(old, -1).unionByName(hashed(new, 1)).groupBy("bucket").agg(F.sum("h").alias("h"), F.sum("n").alias("n"))
    return [r["bucket"] for r in sums.where("h <> 0 or n <> 0").select("bucket").collect()]


def table_changes(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``key, change, changed_columns, row`` of every row that only one version has or that differs; ``row`` has the new values.

    ``keys`` must be unique in both versions; null is a value like others.
    """
    old, new = _bucketed(old, keys), _bucketed(new, keys)
    buckets = _differing_buckets(old, new)
    of = lambda rows, name: rows.where(F.col("bucket").isin(buckets)).select(F.col("key").alias(f"{name}_key"), F.col("row").alias(name))
    both = of(old, "old").join(of(new, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    fields = [f for f in new.schema["row"].dataType if f.name not in keys]
    changed = F.array_compact(F.array(*(F.when(_unequal(F.col("old")[f.name], F.col("new")[f.name], f.dataType.simpleString()), f.name) for f in fields)).cast("array<string>"))
    change = F.when(F.col("old_key").isNull(), INSERT).when(F.col("new_key").isNull(), DELETE).otherwise(UPDATE)
    columns = F.when(change == UPDATE, changed).otherwise(F.array().cast("array<string>"))
    rows = both.select(F.coalesce("new_key", "old_key").alias("key"), change.alias("change"), columns.alias("changed_columns"), F.col("new").alias("row"))
    return rows.where((F.col("change") != UPDATE) | (F.size("changed_columns") > 0))


def apply_changes(old: DataFrame, changes: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The new version of a table, from the old one and :func:`table_changes`."""
    kept = old.join(changes.select("key"), F.struct(*keys).eqNullSafe(F.col("key")), "left_anti")
    return kept.unionByName(changes.where(F.col("change") != DELETE).select("row.*"))


def _as_text(key: Column, kind: str) -> Column:
    return F.date_format(key, "yyyy-MM-dd HH:mm:ss") if kind == "timestamp" else key.cast("string")


def gold_version_changes(spark: SparkSession, before: DataFrame, after: DataFrame, store: str) -> DataFrame:
    """Write gold from two states of bronze, and what changed: ``table_name, row_key, change, changed_columns``.

    Gold is built from one row per event.  Below ``store``, ``changes`` has a
    table for each gold table, with the new values of its changed rows.  The
    changes are then applied to the old version; if that doesn't give the new
    one, a ValueError says which table is wrong.
    """
    for name, bronze in (("before", before), ("after", after)):
        gold_refresh(spark, bronze, f"{store}/{name}", dedup=True)
    found = []
    for table in GOLD_TABLES:
        old, new = (read_gold(spark, f"{store}/{name}", table) for name in ("before", "after"))
        keys = ROW_KEYS.get(table, new.columns[:1])
        table_changes(old, new, keys).write.parquet(f"{store}/changes/{table}")
        changes = spark.read.parquet(f"{store}/changes/{table}")
        if not table_changes(apply_changes(old, changes, keys), new, keys).isEmpty():
            raise ValueError(f"the changes of {table} don't lead to its new version")
        row_key = F.array(*(_as_text(F.col("key")[k], new.schema[k].dataType.simpleString()) for k in keys))
        found.append(changes.select(F.lit(table).alias("table_name"), row_key.alias("row_key"), "change", "changed_columns"))
    return reduce(DataFrame.unionByName, found)
