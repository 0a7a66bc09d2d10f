"""Bronze to silver: typed event time, required fields, rejects and dedup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.timestamps import parse_event_ts
from ridelake.schemas import BRONZE_NAMES, SILVER_NAMES


def _silver_projection(bronze: DataFrame) -> list[Column]:
    cols = []
    for name in SILVER_NAMES:
        if name == "event_ts":
            cols.append(parse_event_ts(F.col("timestamp")).alias("event_ts"))
        else:
            cols.append(F.col(name))
    return cols


def silver_events(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean bronze rows.

    ``timestamp`` text becomes the instant ``event_ts`` (third column) and
    ``region`` moves last.  Rows whose event_id, event_type or event_ts is NULL
    are dropped; everything else passes unchanged (no trimming, case folding or
    dedup), so empty-string ids and odd event types survive.  Columns named in
    ``keep`` are added at the end.  Narrow: no shuffle.
    """
    return (bronze.select(*_silver_projection(bronze), *keep)
            .where(F.col("event_id").isNotNull() & F.col("event_type").isNotNull()
                   & F.col("event_ts").isNotNull()))


def silver_reject_quarantine(bronze: DataFrame) -> DataFrame:
    """Every bronze row that silver drops, unchanged, with the rules it breaks.

    ``reasons`` lists null_event_id, null_event_type and bad_timestamp in that
    order.  Together with silver_events this partitions bronze exactly.
    """
    ts = parse_event_ts(F.col("timestamp"))
    reasons = F.filter(F.array(
        F.when(F.col("event_id").isNull(), F.lit("null_event_id")),
        F.when(F.col("event_type").isNull(), F.lit("null_event_type")),
        F.when(ts.isNull(), F.lit("bad_timestamp")),
    ), lambda r: r.isNotNull())
    return (bronze.select(*[F.col(c) for c in BRONZE_NAMES], reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def silver_dedup(silver: DataFrame) -> DataFrame:
    """One silver row per event_id, chosen deterministically.

    The kept row has the earliest event_ts; ties go to the smallest row by the
    remaining silver columns in order, ascending with NULLs first.  Implemented
    as a ``min`` over a struct (one hash aggregate with map-side partial
    aggregation), not a window sort, so a hot id costs one partial row per task
    instead of a giant sorted partition.  Idempotent.
    """
    rest = ["event_ts"] + [c for c in SILVER_NAMES if c not in ("event_id", "event_ts")]
    # Struct ordering compares fields left to right with NULLs first, which is
    # exactly the tie-break order.
    best = F.min(F.struct(*[F.col(c) for c in rest])).alias("best")
    return (silver.groupBy("event_id").agg(best)
            .select(*[F.col("event_id") if c == "event_id" else F.col("best")[c].alias(c)
                      for c in SILVER_NAMES]))


def silver_dedup_window(silver: DataFrame) -> DataFrame:
    """Same result as :func:`silver_dedup` with a ``row_number`` window; kept as a cross-check."""
    rest = ["event_ts"] + [c for c in SILVER_NAMES if c not in ("event_id", "event_ts")]
    w = Window.partitionBy("event_id").orderBy(*[F.col(c).asc_nulls_first() for c in rest])
    return (silver.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


# Reference SQL (DuckDB dialect) over a view named bronze_events; used by the
# tests to cross-check the DataFrame code above.
SILVER_EVENTS_SQL = r"""
SELECT * FROM (
  SELECT event_id, event_type,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN timestamp
                            ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS event_ts,
    user_id, driver_id, vehicle_type, pickup_lat, pickup_lng, dropoff_lat, dropoff_lng,
    trip_distance, trip_minutes, fare_amount, payment_type, surge_multiplier, lat, lng, status, region
  FROM bronze_events)
WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
"""

SILVER_REJECT_QUARANTINE_SQL = r"""
SELECT * FROM (
  SELECT b.*, list_filter([
      CASE WHEN event_id IS NULL THEN 'null_event_id' END,
      CASE WHEN event_type IS NULL THEN 'null_event_type' END,
      CASE WHEN (CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN timestamp
                            ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END) IS NULL THEN 'bad_timestamp' END], lambda x: x IS NOT NULL) AS reasons
  FROM bronze_events b)
WHERE len(reasons) > 0
"""

SILVER_DEDUP_SQL = r"""
WITH silver AS (""" + SILVER_EVENTS_SQL + r""")
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY
    event_ts ASC NULLS FIRST, event_type ASC NULLS FIRST, user_id ASC NULLS FIRST, driver_id ASC NULLS FIRST,
    vehicle_type ASC NULLS FIRST, pickup_lat ASC NULLS FIRST, pickup_lng ASC NULLS FIRST,
    dropoff_lat ASC NULLS FIRST, dropoff_lng ASC NULLS FIRST, trip_distance ASC NULLS FIRST,
    trip_minutes ASC NULLS FIRST, fare_amount ASC NULLS FIRST, payment_type ASC NULLS FIRST,
    surge_multiplier ASC NULLS FIRST, lat ASC NULLS FIRST, lng ASC NULLS FIRST, status ASC NULLS FIRST,
    region ASC NULLS FIRST) AS rn
  FROM silver)
WHERE rn = 1
"""


def over_silver(sql: str) -> str:
    """Prefix reference SQL with silver as a common table expression over bronze_events."""
    body = sql.lstrip()
    head = "WITH silver AS (" + SILVER_EVENTS_SQL + ")"
    if body[:5].upper() == "WITH ":
        return head + ",\n" + body[5:]
    return head + "\n" + body
