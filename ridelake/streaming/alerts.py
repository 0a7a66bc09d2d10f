"""Alerts on trips that stay in one stage for too long.

The times of each trip's stages are kept as a stored table.  After every batch
only trips that it touched, and those whose time ran out with it, are looked at
again.  What changed about their alerts is added to a log: an alert is raised,
gets the time at which the trip went on, or is withdrawn because a late row
shows that the trip went on in time.  No row is ever too late.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.trips import STAGE_MINUTES, stalled_trips
from ridelake.plans.incremental import OPEN_TRIPS, StoredTable, add_batch, current_parts, merge_parts
from ridelake.streaming.common import run_available

_ALERT = ("since", "due_at", "resumed_at")


def _newest_entries(log: DataFrame) -> DataFrame:
    return log.groupBy("trip_id", "stage").agg(F.max_by(F.struct(*_ALERT, "active", "entry"), "entry").alias("last")).select("trip_id", "stage", "last.*")


#: Changes of alerts, numbered by batch; the table has the alerts that stand.
ALERTS = StoredTable("alerts", lambda log: log, lambda log: _newest_entries(log).where("active").select("trip_id", "stage", *_ALERT), raw=True, merge=_newest_entries)
#: Latest event of any trip, one row a batch.
NEWEST = StoredTable("newest", lambda times: times.agg(F.max("latest").alias("latest")), lambda parts: parts.agg(F.max("latest").alias("latest")), raw=True, merge=lambda parts: parts.agg(F.max("latest").alias("latest")))


def _newest(parts: DataFrame):
    return parts.agg(F.max("latest")).first()[0]


def _changes(spark: SparkSession, store: str, batch: str, entry: int) -> DataFrame:
    """What a batch, whose stage times are stored, changes about the alerts."""
    own = f"{store}/{OPEN_TRIPS.name}/batch={batch}"
    others = lambda table: [p for p in current_parts(spark, store, table) if not p.endswith(f"batch={batch}")]
    earlier = others(NEWEST)
    before = _newest(spark.read.parquet(*earlier)) if earlier else None
    newest = max((t for t in (before, _newest(spark.read.parquet(own))) if t), default=None)
    times = spark.read.parquet(*current_parts(spark, store, OPEN_TRIPS))
    # Stages whose time ran out since the batch before; the filter prunes files by their times.
    due = [(F.col(s) >= F.lit(before) - F.expr(f"INTERVAL {m} MINUTES")) & (F.col(s) < F.lit(newest) - F.expr(f"INTERVAL {m} MINUTES")) for s, m in STAGE_MINUTES.items()]
    ids = spark.read.parquet(own).select("trip_id")
    ids = (ids.unionByName(times.where(reduce(lambda a, b: a | b, due)).select("trip_id")) if before else ids).distinct()
    now = stalled_trips(times.join(ids, "trip_id", "left_semi"), F.lit(newest)).withColumn("active", F.lit(True))
    logged = others(ALERTS)
    if logged:
        known = _newest_entries(spark.read.parquet(*logged)).where("active").join(ids, "trip_id", "left_semi").drop("entry").withColumn("active", F.lit(False))
        now = now.unionByName(known)
        # An alert that is in both and equal is no change; of two that differ, the present one counts.
        alert = Window.partitionBy("trip_id", "stage")
        same = (F.count("*").over(alert) == 2) & (F.size(F.collect_set(F.struct("since", F.coalesce("resumed_at", F.lit(0).cast("timestamp")))).over(alert)) == 1)
        now = now.select("*", same.alias("same"), F.max("active").over(alert).alias("stands")).where("not same and active = stands").drop("same", "stands")
    return now.withColumn("entry", F.lit(entry).cast("long"))


def stalled_trip_alerts(trip_events: DataFrame, store: str, checkpoint: str) -> None:
    """Keep the alerts under ``store`` current; read them with ``read_stored(spark, store, ALERTS)``.

    A batch that is run again replaces its own entries in the log.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        name = f"{stream}-{batch_id}"
        add_batch(batch, [OPEN_TRIPS], store, name)
        add_batch(_changes(spark, store, name, batch_id), [ALERTS], store, name)
        add_batch(spark.read.parquet(f"{store}/{OPEN_TRIPS.name}/batch={name}"), [NEWEST], store, name)
        merge_parts(spark, [OPEN_TRIPS, ALERTS, NEWEST], store, stream, batch_id)

    run_available(trip_events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
