"""Linking trip-stage events into trips.

Events of newer app versions carry a trip id (``trips_by_id``).  For all others
(``trip_stage_stitching``) stages are linked by rule: within one
(rider, driver) pair, ordered by time, every ``trip_requested`` opens a trip,
and the assignment, start and completion that follow it (before the next
request of the pair) belong to it if they happen within ``max_span`` of the
request.  Events that cannot be linked this way are left out.  The windows
are partitioned by (rider, driver), so a busy rider or a fleet account is
spread over all its partners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.text import region_key_udf
from ridelake.functions.timestamps import parse_event_ts, utc_day
from ridelake.schemas import TRIP_EVENT_TYPES

#: Minutes after which a trip should have left a stage.
STAGE_MINUTES = {"trip_requested": 10, "driver_assigned": 20, "trip_started": 40}


def trip_stage_stitching(silver: DataFrame, max_span: str = "2 hours") -> DataFrame:
    """One row per linked trip: stage times, wait (request to assignment) and ride (start to completion).

    Stage times are the first event of each stage inside the trip; a stage
    out of order (e.g. a start before the assignment) is ignored for the
    duration it would break.  ``complete`` marks trips with all four stages.
    """
    rows = (silver.where(F.col("event_type").isin(*TRIP_EVENT_TYPES)
                         & F.col("user_id").isNotNull() & F.col("driver_id").isNotNull())
            .select("user_id", "driver_id", "event_type", "event_ts", "event_id", "fare_amount"))
    w = (Window.partitionBy("user_id", "driver_id").orderBy("event_ts", "event_type", "event_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    is_req = F.col("event_type") == "trip_requested"
    seq = (rows.withColumn("trip_no", F.sum(is_req.cast("int")).over(w))
           .withColumn("requested_ts", F.max(F.when(is_req, F.col("event_ts"))).over(w)))
    inside = seq.where((F.col("trip_no") > 0)
                       & (F.col("event_ts") <= F.col("requested_ts") + F.expr(f"INTERVAL {max_span}")))

    def first(stage):
        return F.min(F.when(F.col("event_type") == stage, F.col("event_ts")))

    done = F.col("event_type") == "trip_completed"
    out = inside.groupBy("user_id", "driver_id", "trip_no").agg(
        F.max(F.when(is_req, F.col("event_id"))).alias("request_id"),
        F.min("requested_ts").alias("requested_ts"),
        first("driver_assigned").alias("assigned_ts"), first("trip_started").alias("started_ts"),
        first("trip_completed").alias("completed_ts"),
        F.min_by(F.col("fare_amount"), F.when(done, F.col("event_ts"))).alias("fare_amount"))

    def secs(a, b):
        return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1e6)

    return out.select(
        "request_id", "user_id", "driver_id", "requested_ts", "assigned_ts", "started_ts",
        "completed_ts", "fare_amount",
        F.when(F.col("assigned_ts") >= F.col("requested_ts"),
               secs(F.col("requested_ts"), F.col("assigned_ts"))).alias("wait_seconds"),
        F.when(F.col("completed_ts") >= F.col("started_ts"),
               secs(F.col("started_ts"), F.col("completed_ts"))).alias("ride_seconds"),
        (F.col("assigned_ts").isNotNull() & F.col("started_ts").isNotNull()
         & F.col("completed_ts").isNotNull()).alias("complete"))


def _stage_rows(events: DataFrame, *keep: str) -> DataFrame:
    """Rows of the four trip stages that have a trip id, an event id and a readable time (``ts``)."""
    rows = events.select("trip_id", "event_id", "event_type", *keep, parse_event_ts(F.col("timestamp")).alias("ts")).dropna(subset=["trip_id", "event_id", "ts"])
    return rows.where(F.col("event_type").isin(*TRIP_EVENT_TYPES))


def trips_by_id(events: DataFrame) -> DataFrame:
    """One row per trip id: when each stage began, the furthest stage and its driver, wait and ride in seconds.

    The earliest row of a stage counts.  The driver is that of the latest row
    of the furthest stage that names one.  One aggregation, so repeated rows
    and their order don't matter.
    """
    rows = _stage_rows(events, "driver_id")
    latest = F.struct((-F.unix_micros("ts")).alias("k"), "driver_id")
    of = lambda stage: F.col("event_type") == stage
    times = [F.min(F.when(of(s), F.col("ts"))).alias(s) for s in TRIP_EVENT_TYPES]
    drivers = [F.min(F.when(of(s) & F.col("driver_id").isNotNull(), latest))["driver_id"].alias(f"{s}_driver") for s in TRIP_EVENT_TYPES]
    trips = rows.groupBy("trip_id").agg(*times, *drivers)
    furthest = TRIP_EVENT_TYPES[::-1]
    last_stage = F.coalesce(*(F.when(F.col(s).isNotNull(), s) for s in furthest))
    driver = F.coalesce(*(F.when(last_stage == s, F.col(f"{s}_driver")) for s in furthest))
    seconds = lambda a, b: (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1e6)
    names = ("requested_at", "assigned_at", "started_at", "completed_at")
    return trips.select(
        "trip_id", *(F.col(s).alias(n) for s, n in zip(TRIP_EVENT_TYPES, names)), last_stage.alias("last_stage"), driver.alias("driver_id"),
        seconds("trip_requested", "trip_started").alias("wait_seconds"), seconds("trip_started", "trip_completed").alias("ride_seconds"))


def trip_wait_by_region(events: DataFrame) -> DataFrame:
    """Per day and region of the request: trips that reach each stage, and the median and 90th percentile wait for the pickup.

    Region names are normalised once per spelling.  Waits are counted per value
    before they are ranked, so no task holds all trips of a region.
    """
    asked = _stage_rows(events, "region").where((F.col("event_type") == "trip_requested") & F.col("region").isNotNull())
    spellings = asked.select("region").distinct().withColumn("region_key", region_key_udf()(F.col("region")))
    regions = asked.join(spellings, "region").groupBy("trip_id").agg(F.min(F.struct("ts", "region_key"))["region_key"].alias("region_key"))
    stage = F.array_position(F.array(*map(F.lit, TRIP_EVENT_TYPES)), F.col("last_stage"))
    trips = trips_by_id(events).where("requested_at is not null").join(regions, "trip_id", "left")
    keys = [utc_day(F.col("requested_at")).alias("day"), "region_key"]
    reached = {name: F.count_if(stage >= i) for i, name in enumerate(("requested", "assigned", "started", "completed"), 1)}
    per_wait = trips.groupBy(*keys, "wait_seconds").agg(*(n.alias(name) for name, n in reached.items()))
    group = Window.partitionBy("day", "region_key")
    waits = F.when(F.col("wait_seconds").isNotNull(), F.col("requested"))
    ranked = per_wait.withColumns({"upto": F.sum(waits).over(group.orderBy("wait_seconds")), "waits": F.sum(waits).over(group)})
    at = lambda tenths: F.min(F.when(F.col("upto") * 10 >= F.col("waits") * tenths, F.col("wait_seconds")))
    return ranked.groupBy("day", "region_key").agg(*(F.sum(name).alias(name) for name in reached), at(5).alias("median_wait"), at(9).alias("p90_wait"))


def trip_stage_times(events: DataFrame) -> DataFrame:
    """Per trip id the earliest time of each stage, and the latest of all; may be folded over parts of the events."""
    times = [F.min(F.when(F.col("event_type") == s, F.col("ts"))).alias(s) for s in TRIP_EVENT_TYPES]
    return _stage_rows(events).groupBy("trip_id").agg(*times, F.max("ts").alias("latest"))


def merge_stage_times(times: DataFrame) -> DataFrame:
    """One row per trip id from those of several parts."""
    return times.groupBy("trip_id").agg(*(F.min(s).alias(s) for s in TRIP_EVENT_TYPES), F.max("latest").alias("latest"))


def stalled_trips(times: DataFrame, newest: Column) -> DataFrame:
    """``trip_id, stage, since, due_at, resumed_at`` of every stage that a trip stayed in for too long.

    A stage is due some minutes after its earliest row (``STAGE_MINUTES``).  A
    trip stalled in it if ``newest``, the latest event of any trip, is later
    than that and no later stage had begun by then.
    """
    stages = []
    for i, (stage, minutes) in enumerate(STAGE_MINUTES.items()):
        due = F.col(stage) + F.expr(f"INTERVAL {minutes} MINUTES")
        after = [F.col(s) for s in TRIP_EVENT_TYPES[i + 1 :]]
        resumed = F.least(*after) if len(after) > 1 else after[0]
        stalled = (due < newest) & (resumed.isNull() | (resumed > due))
        stages.append(F.when(stalled, F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("since"), due.alias("due_at"), resumed.alias("resumed_at"))))
    return merge_stage_times(times).select("trip_id", F.inline(F.array_compact(F.array(*stages))))


def open_trips(times: DataFrame) -> DataFrame:
    """Trips without a completion: the stage each is in, since when, and for how long up to the newest event of any trip."""
    trips = times.groupBy("trip_id").agg(*(F.min(s).alias(s) for s in TRIP_EVENT_TYPES)).where("trip_completed is null")
    stages = TRIP_EVENT_TYPES[2::-1]
    since = F.coalesce(*stages)
    newest = times.agg(F.max("latest")).scalar()
    return trips.select("trip_id", F.coalesce(*(F.when(F.col(s).isNotNull(), s) for s in stages)).alias("stage"), since.alias("since"),
                        ((F.unix_micros(newest) - F.unix_micros(since)) / F.lit(1e6)).alias("open_seconds"))
