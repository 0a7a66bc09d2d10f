"""Streaming jobs over the event topic and the bronze table.

All jobs use ``trigger(availableNow=True)``: each run drains whatever input is
there, in as many micro-batches as the source rate limits allow, and stops;
scheduling the same job again continues from its checkpoint.  Sinks are
Parquet file sinks (exactly-once through their commit log) or tables that every
batch adds a part to (``ridelake.plans.incremental``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.keys import composite_key, date_key, hour_text, md5_key
from ridelake.functions.timestamps import utc_day
from ridelake.operators.silver import silver_events
from ridelake.operators.surge import merge_surge_and_requests, surge_and_requests, surge_response
from ridelake.plans.incremental import DIMENSIONS, FACTS, FIRST_ARRIVALS, ROWS, StoredTable, additive, keep_current
from ridelake.schemas import SURGE_EVENT
from ridelake.sources.landing import bronze_conform, land_partitioned
from ridelake.sources.topic import event_payloads, events_decode
from ridelake.sources.bronze import bronze_rows
from ridelake.streaming.common import run_available


def _parquet_sink(df: DataFrame, path: str, checkpoint: str, mode: str = "append"):
    return run_available(df.writeStream.format("parquet").outputMode(mode)
                         .option("checkpointLocation", checkpoint)
                         .trigger(availableNow=True).start(path))


def topic_to_landing(messages: DataFrame, landing_path: str, checkpoint: str, max_rows: int = 10):
    """Decode the topic and land accepted messages by arrival date and hour."""
    return run_available(land_partitioned(events_decode(messages), landing_path, checkpoint, max_rows))


def topic_to_bronze(messages: DataFrame, bronze_path: str, checkpoint: str):
    """Decode, conform to the 19 bronze columns and append to the bronze table."""
    rows = bronze_rows(bronze_conform(event_payloads(messages), keep=()))
    return _parquet_sink(rows, bronze_path, checkpoint)


def surge_hourly(silver_stream: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """The hourly surge fact from a stream, each region-hour emitted once when it closes.

    Surge rows are selected before the watermark is set, so other event types
    do not move it.  Rows later than the watermark are dropped here; the batch
    fact remains the complete answer.
    """
    w = (silver_stream.where(F.col("event_type") == SURGE_EVENT)
         .withWatermark("event_ts", watermark)
         .groupBy(F.window("event_ts", "1 hour").alias("w"), "region")
         .agg(F.avg("surge_multiplier").alias("avg_surge"), F.max("surge_multiplier").alias("max_surge"),
              F.count(F.lit(1)).alias("surge_event_count")))
    hour = F.col("w.start")
    return w.select(composite_key(F.col("region"), hour_text(hour)).alias("surge_sk"),
                    md5_key(F.col("region")).alias("region_sk"), date_key(utc_day(hour)).alias("date_sk"),
                    "region", hour.alias("hour_bucket"), "avg_surge", "max_surge", "surge_event_count")


def stream_surge_hourly(bronze_stream: DataFrame, path: str, checkpoint: str, watermark: str = "1 hour"):
    return _parquet_sink(surge_hourly(silver_events(bronze_stream), watermark), path, checkpoint)


def surge_sliding(silver: DataFrame, length: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """Surge level per region over sliding windows (15 minutes, every 5 by default)."""
    return surge_windows_from_sums(surge_window_sums(silver, length, slide))


def silver_dedup_stream(bronze_stream: DataFrame, store: str, checkpoint: str):
    """Keep the first arrival of each event id; the stream needs ``arrival``.

    No state store: each batch adds its own first arrivals, and the table is
    read with ``read_stored(spark, store, FIRST_ARRIVALS)``.
    """
    return keep_current(bronze_stream, [FIRST_ARRIVALS], store, checkpoint)


def topic_to_gold(messages: DataFrame, store: str, checkpoint: str):
    """Decode and conform the topic, and keep bronze, silver and all gold tables current."""
    rows = bronze_rows(bronze_conform(event_payloads(messages), keep=()))
    return keep_current(rows, TOPIC_TABLES, store, checkpoint)


TOPIC_TABLES = (*ROWS, *DIMENSIONS, *FACTS)


def surge_window_sums(silver: DataFrame, length: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """Additive surge state per (region, sliding window): counts, sum and maximum."""
    return (silver.where(F.col("event_type") == SURGE_EVENT)
            .groupBy("region", F.window("event_ts", length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum("surge_multiplier").alias("surge_sum"),
                 F.count("surge_multiplier").alias("surge_n"), F.max("surge_multiplier").alias("max_surge"))
            .select("region", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events", "surge_sum", "surge_n", "max_surge"))


def surge_windows_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select("region", "window_start", "window_end", "events",
                       F.try_divide(F.col("surge_sum"), F.col("surge_n")).alias("avg_surge"), "max_surge")


#: Sliding-window surge kept current from a stream; a late row updates its own windows.
SURGE_WINDOWS = additive(
    "surge_sliding_windows", surge_window_sums, ("region", "window_start", "window_end"), ("events", "surge_sum", "surge_n"), surge_windows_from_sums, ("max_surge",))


#: Trip requests around each surge announcement, kept current from a stream; late rows count like others.
SURGE_RESPONSE = StoredTable("surge_response", surge_and_requests, surge_response, merge=merge_surge_and_requests)

# Reference SQL (DuckDB dialect) for the sliding windows, over a view named silver.
SURGE_SLIDING_WINDOWS_SQL = """
WITH r AS (SELECT region, surge_multiplier,
                  unnest([time_bucket(INTERVAL 5 MINUTE, event_ts),
                          time_bucket(INTERVAL 5 MINUTE, event_ts) - INTERVAL 5 MINUTE,
                          time_bucket(INTERVAL 5 MINUTE, event_ts) - INTERVAL 10 MINUTE]) AS window_start
           FROM silver WHERE event_type = 'surge_pricing')
SELECT region, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS events,
       avg(surge_multiplier) AS avg_surge, max(surge_multiplier) AS max_surge
FROM r GROUP BY region, window_start
"""
