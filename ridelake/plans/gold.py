"""Batch jobs from bronze to gold.

A refresh writes silver once, then builds every dimension and fact from the
written silver (not from a recomputed plan).  Each run writes a new version
folder and publishes it last with a new marker file, so a failed run leaves
the previous tables readable and a rerun never exposes a partial table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from ridelake.functions.timestamps import parse_event_ts, utc_day
from ridelake.operators import dimensions as D
from ridelake.operators import facts as FA
from ridelake.operators.quality import quality_report, repeated_keys
from ridelake.operators.silver import silver_dedup, silver_events, silver_reject_quarantine
from ridelake.plans import storage
from ridelake.schemas import BRONZE_SCHEMA, GOLD_TABLES, SILVER_NAMES
from ridelake.session import materialize

_SILVER = StructType([StructField(c, TimestampType()) if c == "event_ts" else BRONZE_SCHEMA[c] for c in SILVER_NAMES])
DRIVER_DAYS = "fact_driver_daily_metrics"
REFRESH_COLUMNS = "table_name string, row_count bigint"

BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_user": D.dim_user,
    "dim_driver": D.dim_driver,
    "dim_region": D.dim_region,
    "dim_date": D.dim_date,
    "fact_trips": FA.fact_trips,
    "fact_trips_completed": FA.fact_trips_completed,
    "fact_driver_daily_metrics": FA.fact_driver_daily_metrics,
    "fact_user_daily_metrics": FA.fact_user_daily_metrics,
    "fact_surge_events": FA.fact_surge_events,
}


def _write_counted(df: DataFrame, path: str) -> int:
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
    return int(obs.get["n"])


def current_version(spark: SparkSession, target: str) -> str | None:
    return storage.latest(spark, target)


def read_gold(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Read a table of the currently published refresh."""
    version = current_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no published refresh under {target}")
    return spark.read.parquet(f"{target.rstrip('/')}/{version}/{table}")


def gold_refresh(spark: SparkSession, bronze: DataFrame, target: str, dedup: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Write silver, four dimensions and five facts as a new version; report row counts.

    With ``dedup`` silver is first reduced to one row per event_id, and every
    table is built from that.  Silver also gets the bronze columns in ``keep``.
    Returns (table_name, row_count) for the ten
    tables written.
    """
    version = f"run-{uuid.uuid4().hex[:16]}"
    base = f"{target.rstrip('/')}/{version}"
    silver = silver_events(bronze, keep)
    if dedup:
        silver = silver_dedup(silver)
    counts = _write_tables(silver, base)
    storage.publish(spark, target, version)
    return spark.createDataFrame(counts, REFRESH_COLUMNS)


def _write_tables(silver: DataFrame, base: str) -> list[tuple[str, int]]:
    """Write silver and the gold tables built from it; their row counts."""
    counts = [("silver", _write_counted(silver, f"{base}/silver"))]
    stored = silver.sparkSession.read.parquet(f"{base}/silver")
    return counts + [(name, _write_counted(BUILDERS[name](stored), f"{base}/{name}")) for name in GOLD_TABLES]


def check_tables(bronze: DataFrame, base: str, driver_days: bool = False) -> DataFrame:
    """Check bronze and the gold tables written under ``base``; the results are stored beside them as ``quality``.

    ``driver_days`` adds a check of the full key of the daily driver fact: its
    first column leaves out the region, so drivers who cross regions repeat it.
    """
    read = bronze.sparkSession.read
    tables = {name: read.parquet(f"{base}/{name}") for name in GOLD_TABLES}
    results = quality_report(bronze, tables)
    if driver_days:
        results = results.unionByName(repeated_keys(tables[DRIVER_DAYS], DRIVER_DAYS, ("driver_sk", "region_sk", "date_sk")))
    results.write.parquet(f"{base}/quality")
    return read.parquet(f"{base}/quality")


def publish_checked(spark: SparkSession, bronze: DataFrame, target: str) -> DataFrame:
    """Rebuild silver and gold from clean, deduplicated rows and publish them only if their keys are sound.

    Rows that break a silver rule are stored as ``rejects`` and further copies
    of an event as ``surplus``.  A repeated key or a fact whose dimension row is
    missing stops the run with a ValueError; readers keep the earlier tables.
    Returns, per day and event type, how many bronze rows went where.
    """
    version = f"run-{uuid.uuid4().hex[:16]}"
    base = f"{target.rstrip('/')}/{version}"
    silver_reject_quarantine(bronze).write.parquet(f"{base}/rejects")
    created: list[str] = []
    silver = materialize(silver_events(bronze), "silver", created)
    _write_tables(silver_dedup(silver), base)
    kept = spark.read.parquet(f"{base}/silver")
    silver.exceptAll(kept).write.parquet(f"{base}/surplus")
    storage.remove_created(spark, created)
    must_hold = F.col("check_name").rlike("^(duplicate|orphan)_") & ~((F.col("table_name") == DRIVER_DAYS) & (F.col("check_name") == "duplicate_key"))
    broken = check_tables(bronze, base, driver_days=True).where(must_hold & (F.col("failed") > 0)).collect()
    if broken:
        raise ValueError("not published: " + ", ".join(f"{r.table_name} {r.check_name} ({r.failed} rows)" for r in broken))
    storage.publish(spark, target, version)
    rejects, surplus = (spark.read.parquet(f"{base}/{name}") for name in ("rejects", "surplus"))
    went = [("rejected", rejects, parse_event_ts(F.col("timestamp"))), ("surplus", surplus, F.col("event_ts")), ("published", kept, F.col("event_ts"))]
    rows = reduce(DataFrame.unionByName, (df.select(utc_day(ts).alias("day"), "event_type", F.lit(name).alias("went")) for name, df, ts in went))
    return rows.groupBy("day", "event_type").agg(F.count("*").alias("bronze_rows"), *(F.count_if(F.col("went") == name).alias(name) for name, _, _ in went))


def silver_partitioned_write(silver: DataFrame, path: str, from_day: str | None = None, to_day: str | None = None) -> None:
    """Store silver partitioned by UTC event day; a ranged run replaces exactly its days.

    Each run writes a folder of its own, named by its number and range, and is
    published last.  Readers take every day from the newest run whose range
    holds it, so a day that no longer has rows is empty, and a failed run
    changes nothing.  Busy days are split into several files.
    """
    spark = silver.sparkSession
    rows = silver.withColumn("day", F.to_date("event_ts"))
    low, high = from_day or "0001-01-01", to_day or "9999-12-31"
    run = f"{len(storage.published(spark, path)):06d}_{low}_{high}_{uuid.uuid4().hex[:8]}"
    days = F.col("day").between(F.lit(low).cast("date"), F.lit(high).cast("date"))
    rows.where(days).hint("rebalance", "day").write.partitionBy("day").parquet(f"{path.rstrip('/')}/run={run}")
    storage.publish(spark, path, run)


def read_partitioned_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver as the runs of :func:`silver_partitioned_write` have left it."""
    newest = F.lit(None).cast("string")
    runs = storage.published(spark, path)
    for run in runs:
        _, low, high, _ = run.split("_")
        newest = F.when(F.col("day").between(F.lit(low).cast("date"), F.lit(high).cast("date")), run).otherwise(newest)
    schema = StructType([*(f for f in _SILVER.fields), StructField("day", DateType()), StructField("run", StringType())])
    return spark.read.schema(schema).parquet(path).where(F.col("run") == newest).drop("run")
