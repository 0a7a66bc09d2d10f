"""Driver views: last position, status shares, activity sessions, vehicle and rating checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.timestamps import utc_day
from ridelake.schemas import LOCATION_EVENT

SESSION_GAP_MINUTES = 30


def _session_window(ts: str, gap_minutes: int) -> F.Column:
    """Spark's session_window with a strict gap.

    ``session_window`` also merges windows that only touch, so a ping exactly
    one gap after the previous one would join its session.  A gap one
    microsecond shorter makes exactly-one-gap start a new session; callers add
    the microsecond back to the session end.
    """
    return F.session_window(ts, f"{gap_minutes * 60_000_000 - 1} microseconds")


def _one_us() -> F.Column:
    return F.expr("INTERVAL 1 MICROSECOND")


def location_rows(silver: DataFrame) -> DataFrame:
    """Silver location updates that name a driver."""
    return silver.where((F.col("event_type") == LOCATION_EVENT) & F.col("driver_id").isNotNull())


def _status_norm() -> F.Column:
    return F.lower(F.trim(F.col("status")))


def latest_position(rows: DataFrame) -> DataFrame:
    """One row per driver: the update with the latest event_ts.

    Among updates sharing that time the smallest (lat, lng, status), NULLs
    first, wins.  Computed as ``min`` over a struct whose first field is the
    negated time, so the choice is one aggregate with map-side partial results
    (a hot fleet account is reduced per task) and it merges associatively,
    which lets batches be folded into a stored table.
    """
    best = F.min(F.struct((-F.unix_micros("event_ts")).alias("k"), "lat", "lng", "status",
                          F.col("event_ts").alias("ts"))).alias("b")
    return (rows.groupBy("driver_id").agg(best)
            .select("driver_id", F.col("b.ts").alias("last_ts"), F.col("b.lat").alias("lat"),
                    F.col("b.lng").alias("lng"), F.col("b.status").alias("status")))


def driver_last_location(silver: DataFrame) -> DataFrame:
    """Latest known position and status of every driver from location updates."""
    return latest_position(location_rows(silver))


def driver_status_share(silver: DataFrame) -> DataFrame:
    """Location pings per driver and UTC day by status, and the share on trips.

    Status is compared after trimming and lower-casing; NULL and unknown
    statuses count as ``other``.
    """
    s = _status_norm()
    return (location_rows(silver)
            .groupBy("driver_id", utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("pings"),
                 F.count_if(s == "online").alias("online"),
                 F.count_if(s == "offline").alias("offline"),
                 F.count_if(s == "on_trip").alias("on_trip"))
            .withColumn("other", F.col("pings") - F.col("online") - F.col("offline") - F.col("on_trip"))
            .withColumn("on_trip_share", F.col("on_trip") / F.col("pings")))


def session_pings(silver: DataFrame) -> DataFrame:
    """Location pings reduced to what sessions need: driver, time and on-trip flag."""
    return location_rows(silver).select(
        "driver_id", "event_ts", F.when(_status_norm() == "on_trip", 1).otherwise(0).alias("on_trip"))


def session_pieces(pings: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions inside each (driver, hour), flagged when they touch the hour's first or last ping."""
    hour = F.date_trunc("hour", "event_ts").alias("hour")
    pieces = (pings.groupBy("driver_id", hour, _session_window("event_ts", gap_minutes).alias("s"))
              .agg(F.count(F.lit(1)).alias("pings"), F.sum("on_trip").alias("on_trip_pings"))
              .select("driver_id", "hour", F.col("s.start").alias("session_start"),
                      (F.col("s.end") + _one_us()).alias("session_end"), "pings", "on_trip_pings"))
    in_hour = Window.partitionBy("driver_id", "hour")
    return (pieces.withColumn("edge", (F.col("session_start") == F.min("session_start").over(in_hour))
                              | (F.col("session_start") == F.max("session_start").over(in_hour))))


def chain_pieces(pieces: DataFrame) -> DataFrame:
    """Whole sessions from per-hour pieces: only edge pieces can continue in another hour.

    One pass: the chaining window is keyed by (driver, group), where all edge
    pieces of a driver share one group and every inner piece is its own group,
    so inner pieces pass through untouched and only the (at most two per
    driver-hour) edge pieces are ordered together.
    """
    group = F.when(F.col("edge"), F.lit(None).cast("timestamp")).otherwise(F.col("session_start"))
    keyed = pieces.withColumn("_group", group)
    chain = Window.partitionBy("driver_id", "_group").orderBy("session_start")
    starts = F.coalesce((F.col("session_start") >= F.lag("session_end").over(chain)).cast("int"), F.lit(1))
    return (keyed.withColumn("_new", starts)
            .withColumn("_sid", F.sum("_new").over(chain.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("driver_id", "_group", "_sid")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("pings").cast("bigint").alias("pings"),
                 F.sum("on_trip_pings").cast("bigint").alias("on_trip_pings"))
            .select("driver_id", "session_start", "session_end", "pings", "on_trip_pings"))


def driver_online_sessions(silver: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Activity sessions of each driver: pings less than ``gap_minutes`` apart belong together.

    A ping exactly one gap after the previous one starts a new session;
    session_end is the last ping plus the gap.

    Skew-safe in two levels, because one fleet account can hold a large share
    of all pings:

    1. Sessions are first built inside each (driver, hour) with Spark's
       ``session_window``, so a busy driver is spread over all its hours.
    2. Only the first and last piece of each driver-hour can continue in
       another.  Those edge pieces (at most two per driver-hour) are chained
       per driver: a piece continues the previous one when it starts before
       the previous piece's end.  Inner pieces are already complete.

    The result equals sessionising each driver's whole ping history at once.
    """
    return chain_pieces(session_pieces(session_pings(silver), gap_minutes))


def driver_online_sessions_direct(silver: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """The same sessions from one ``session_window`` per driver (simpler, but a hot driver is one task)."""
    return (location_rows(silver)
            .groupBy("driver_id", _session_window("event_ts", gap_minutes).alias("s"))
            .agg(F.count(F.lit(1)).alias("pings"),
                 F.count_if(_status_norm() == "on_trip").alias("on_trip_pings"))
            .select("driver_id", F.col("s.start").alias("session_start"),
                    (F.col("s.end") + _one_us()).alias("session_end"), "pings", "on_trip_pings"))


def driver_vehicle_conflicts(silver: DataFrame, roster: DataFrame) -> DataFrame:
    """Drivers whose events report several vehicle types, or one type that differs from the roster.

    rows_off_roster counts the driver's rows whose type differs from the roster
    type (0 when the driver is not in the roster).
    """
    per_type = (silver.where(F.col("driver_id").isNotNull() & F.col("vehicle_type").isNotNull())
                .groupBy("driver_id", "vehicle_type").agg(F.count(F.lit(1)).alias("n")))
    r = roster.select("driver_id", F.col("vehicle_type").alias("roster_vehicle_type"))
    joined = per_type.join(r, "driver_id", "left")
    per_driver = (joined.groupBy("driver_id", "roster_vehicle_type")
                  .agg(F.array_sort(F.collect_list("vehicle_type")).alias("vehicle_types"),
                       F.sum(F.when(F.col("roster_vehicle_type").isNotNull()
                                    & (F.col("vehicle_type") != F.col("roster_vehicle_type")),
                                    F.col("n")).otherwise(0)).cast("bigint").alias("rows_off_roster")))
    conflict = ((F.size("vehicle_types") > 1)
                | (F.col("roster_vehicle_type").isNotNull()
                   & (F.col("vehicle_types")[0] != F.col("roster_vehicle_type"))))
    return (per_driver.where(conflict)
            .select("driver_id", "vehicle_types", "roster_vehicle_type", "rows_off_roster"))


def driver_rating_recovery(decoded: DataFrame, roster: DataFrame) -> DataFrame:
    """Each driver's rating recovered from raw messages and compared with the roster.

    ``decoded`` holds accepted messages with typed ``driver_id`` (JSON string)
    and ``driver_rating`` (JSON number) and their ``broker_ts``.  The rating of
    the latest message (ties: larger rating) is compared with the roster.
    """
    rows = decoded.where(F.col("driver_id").isNotNull() & F.col("driver_rating").isNotNull())
    per_driver = (rows.groupBy("driver_id")
                  .agg(F.count_distinct("driver_rating").alias("ratings_seen"),
                       F.max(F.struct("broker_ts", "driver_rating")).alias("_last")))
    r = roster.select("driver_id", F.col("rating").alias("roster_rating"))
    return (per_driver.join(r, "driver_id", "left")
            .select("driver_id", "ratings_seen",
                    F.col("_last.driver_rating").alias("message_rating"), "roster_rating",
                    (F.col("_last.driver_rating") == F.col("roster_rating")).alias("matches")))


# Reference SQL (DuckDB dialect); each expects a view named silver (and driver_roster where used).
_LOC = "(SELECT * FROM silver WHERE event_type = 'driver_location_update' AND driver_id IS NOT NULL)"

DRIVER_LAST_LOCATION_SQL = f"""
SELECT driver_id, event_ts AS last_ts, lat, lng, status FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY event_ts DESC, lat ASC NULLS FIRST,
                               lng ASC NULLS FIRST, status ASC NULLS FIRST) AS rn
  FROM {_LOC}) WHERE rn = 1
"""
DRIVER_STATUS_SHARE_SQL = f"""
SELECT driver_id, CAST(event_ts AS DATE) AS day, count(*) AS pings,
       count(*) FILTER (WHERE lower(trim(status)) = 'online') AS online,
       count(*) FILTER (WHERE lower(trim(status)) = 'offline') AS offline,
       count(*) FILTER (WHERE lower(trim(status)) = 'on_trip') AS on_trip,
       count(*) - count(*) FILTER (WHERE lower(trim(status)) IN ('online', 'offline', 'on_trip')) AS other,
       count(*) FILTER (WHERE lower(trim(status)) = 'on_trip') / count(*) AS on_trip_share
FROM {_LOC} GROUP BY 1, 2
"""
DRIVER_ONLINE_SESSIONS_SQL = f"""
WITH g AS (
  SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY driver_id ORDER BY event_ts) IS NULL
                   OR event_ts >= lag(event_ts) OVER (PARTITION BY driver_id ORDER BY event_ts) + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM {_LOC}),
s AS (SELECT *, sum(starts) OVER (PARTITION BY driver_id ORDER BY event_ts
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT driver_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS pings, count(*) FILTER (WHERE lower(trim(status)) = 'on_trip') AS on_trip_pings
FROM s GROUP BY driver_id, sid
"""
DRIVER_VEHICLE_CONFLICTS_SQL = """
WITH t AS (SELECT driver_id, vehicle_type, count(*) AS n FROM silver
           WHERE driver_id IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY 1, 2),
d AS (SELECT t.driver_id, list_sort(list(t.vehicle_type)) AS vehicle_types, r.vehicle_type AS roster_vehicle_type,
             CAST(coalesce(sum(t.n) FILTER (WHERE r.vehicle_type IS NOT NULL AND t.vehicle_type <> r.vehicle_type), 0) AS BIGINT)
               AS rows_off_roster
      FROM t LEFT JOIN driver_roster r ON r.driver_id = t.driver_id GROUP BY t.driver_id, r.vehicle_type)
SELECT * FROM d WHERE len(vehicle_types) > 1
   OR (roster_vehicle_type IS NOT NULL AND vehicle_types[1] <> roster_vehicle_type)
"""
