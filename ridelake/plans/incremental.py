"""Tables kept current from a stream of bronze rows.

Every micro-batch adds one small part to each table: its own sums, keys, rows
or latest values.  Reading a table folds the parts together, which gives the
same result as a rebuild from all rows, however they were cut into batches.
Late rows need no special care, and no batch reads or rewrites what earlier
ones stored.

Parts are merged in levels, as in a log-structured merge tree: ``FANOUT``
parts make one larger part, and as many of those make the next.  So readers
open few parts however many batches there were, and each row is rewritten once
a level.  Merged parts replace nothing on disk; readers skip what they cover.

Exactly once: a part's folder is named after the stream's checkpoint and the
batch, so a batch that is run again replaces its own part and nothing else,
and a new checkpoint never meets the parts of an old one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.timestamps import utc_day, utc_hour
from ridelake.operators import dimensions as D
from ridelake.operators import drivers as DR
from ridelake.operators import facts as FA
from ridelake.operators import trips as TR
from ridelake.operators.silver import silver_events
from ridelake.plans import storage
from ridelake.schemas import SILVER_NAMES
from ridelake.session import materialize
from ridelake.streaming.common import run_available

Transform = Callable[[DataFrame], DataFrame]
#: Parts of one level that make a part of the next.
FANOUT = 8
_PART = re.compile(r"batch=(.+)-([0-9]+)(?:_([0-9]+))?")


def _same(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StoredTable:
    """``part`` makes what a batch adds from its silver rows (its bronze rows if ``raw``); ``result`` makes the table from all parts, and ``merge`` makes one part of several."""

    name: str
    part: Transform
    result: Transform = _same
    raw: bool = False
    merge: Transform = _same


def additive(name: str, sums: Transform, keys: tuple[str, ...], adds: tuple[str, ...], finish: Transform = _same, maxes: tuple[str, ...] = ()) -> StoredTable:
    """A table of counts, sums and maxima by key."""

    def fold(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in adds), *(F.max(c).alias(c) for c in maxes))

    return StoredTable(name, sums, lambda parts: finish(fold(parts)), merge=fold)


def _keys(column: str) -> Transform:
    return lambda silver: silver.select(column).dropna().distinct()


def _surrogates(column: str, surrogate: str) -> Transform:
    return lambda parts: parts.distinct().select(F.md5(column).alias(surrogate), column)


def _first_arrivals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_id").agg(F.min(F.struct("arrival", *(c for c in SILVER_NAMES if c != "event_id"))).alias("first")).select("event_id", "first.*")


FACTS = (
    additive("fact_user_daily_metrics", FA.user_day_sums, ("user_id", "day"),
             ("total_events", "requests", "starts", "completions", "total_distance", "total_fare", "fare_n"), FA.user_daily_from_sums),
    additive("fact_driver_daily_metrics", FA.driver_day_region_sums, ("driver_id", "day", "region"),
             ("trips_completed", "total_distance", "total_trip_minutes", "total_revenue", "fare_n", "distance_n"), FA.driver_daily_from_sums),
    additive("fact_surge_events", FA.region_hour_sums, ("region", "hour_bucket"), ("surge_sum", "surge_n", "surge_event_count"), FA.surge_from_sums, ("max_surge",)),
)
DIMENSIONS = (
    StoredTable("dim_user", _keys("user_id"), _surrogates("user_id", "user_sk"), merge=DataFrame.distinct),
    StoredTable("dim_driver", _keys("driver_id"), _surrogates("driver_id", "driver_sk"), merge=DataFrame.distinct),
    StoredTable("dim_region", _keys("region"), _surrogates("region", "region_sk"), merge=DataFrame.distinct),
    StoredTable("dim_date", lambda silver: silver.select(utc_day(F.col("event_ts")).alias("day")).distinct(), lambda parts: D.dim_date_from_days(parts.distinct()), merge=DataFrame.distinct),
)
ROWS = (
    StoredTable("bronze", _same, raw=True),
    StoredTable("silver", _same),
    StoredTable("fact_trips", FA.fact_trips),
    StoredTable("fact_trips_completed", FA.fact_trips_completed),
)


def _latest_positions(parts: DataFrame) -> DataFrame:
    return DR.latest_position(parts.withColumnRenamed("last_ts", "event_ts"))


DRIVER_LOCATIONS = StoredTable("driver_locations", DR.driver_last_location, _latest_positions, merge=_latest_positions)
DRIVER_SESSIONS = StoredTable("driver_sessions", DR.session_pings, lambda pings: DR.chain_pieces(DR.session_pieces(pings)))
HOURLY_COUNTS = additive(
    "event_type_hourly_counts", lambda silver: silver.groupBy(utc_hour(F.col("event_ts")).alias("hour"), "event_type").agg(F.count("*").alias("events")), ("hour", "event_type"), ("events",))
#: Needs trip events, whose rows have a ``trip_id``.
OPEN_TRIPS = StoredTable("open_trips", TR.trip_stage_times, TR.open_trips, raw=True, merge=TR.merge_stage_times)
#: Needs bronze rows with their ``arrival`` (see ``bronze_stream``), of which the smallest wins.
FIRST_ARRIVALS = StoredTable(
    "silver_dedup", lambda bronze: _first_arrivals(silver_events(bronze, ("arrival",))), lambda parts: _first_arrivals(parts).select(*SILVER_NAMES), raw=True, merge=_first_arrivals)


def add_batch(bronze: DataFrame, tables: Iterable[StoredTable], store: str, batch: str) -> None:
    """Store what one batch of bronze rows adds to each table; ``batch`` names it, and the same name replaces it."""
    created: list[str] = []
    tables = tuple(tables)
    silver = None if all(table.raw for table in tables) else silver_events(bronze)
    if len(tables) > 1:
        bronze = materialize(bronze, "batch", created)
        silver = silver and materialize(silver_events(bronze), "batch-silver", created)
    for table in tables:
        table.part(bronze if table.raw else silver).write.mode("overwrite").parquet(f"{store.rstrip('/')}/{table.name}/batch={batch}")
    storage.remove_created(bronze.sparkSession, created)


def current_parts(spark: SparkSession, store: str, table: StoredTable, stream: str | None = None, start: int = 0) -> list[str]:
    """Folders of the fewest parts that hold everything, or all batches of one stream from number ``start``."""
    folder = f"{store.rstrip('/')}/{table.name}"
    found, reached = [], defaultdict(int)
    for name in storage.folders(spark, folder):
        if name.startswith("batch="):
            match = _PART.fullmatch(name)
            of, first, end = match.groups() if match else (name, 0, None)
            found.append((of, int(first), -int(end or int(first) + 1), name, end is not None))
    chosen = []
    for of, first, end, name, merged in sorted(found):
        inside = stream is None or (of == stream and first >= start)
        if inside and first >= reached[of] and (not merged or storage.exists(spark, f"{folder}/{name}/_SUCCESS")):
            reached[of] = -end
            chosen.append(f"{folder}/{name}")
    return chosen


def merge_parts(spark: SparkSession, tables: Iterable[StoredTable], store: str, stream: str, batch_id: int) -> None:
    """Merge the levels that a batch has filled up.  Doing it again changes nothing."""
    size, end = FANOUT, batch_id + 1
    while end % size == 0:
        for table in tables:
            target = f"{store.rstrip('/')}/{table.name}/batch={stream}-{end - size}_{end}"
            if not storage.exists(spark, f"{target}/_SUCCESS"):
                parts = spark.read.parquet(*current_parts(spark, store, table, stream, end - size))
                merged = table.merge(parts).select(*(F.col(f.name).cast(f.dataType) for f in parts.schema))
                merged.hint("rebalance").write.mode("overwrite").parquet(target)
        size *= FANOUT


def read_stored(spark: SparkSession, store: str, table: StoredTable) -> DataFrame:
    """The table as it is after all batches so far."""
    return table.result(spark.read.parquet(*current_parts(spark, store, table)))


def keep_current(bronze_stream: DataFrame, tables: Iterable[StoredTable], store: str, checkpoint: str):
    """Add every micro-batch of a bronze stream to the tables, each exactly once."""
    tables = tuple(tables)

    def apply(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")  # kept in the checkpoint
        add_batch(batch, tables, store, f"{stream}-{batch_id}")
        merge_parts(batch.sparkSession, tables, store, stream, batch_id)

    return run_available(bronze_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
