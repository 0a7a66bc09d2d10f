"""How long drivers are on trips, and how many trips one account runs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR = 3_600_000_000


def driver_trip_time_daily(trips: DataFrame) -> DataFrame:
    """``driver_id, day, trips, trip_seconds, busy_seconds, most_at_once`` from ``driver_id, started_at, completed_at``.

    ``trip_seconds`` adds up all trips of the UTC day, ``busy_seconds`` counts
    overlaps once.  A trip that begins as another ends doesn't overlap it.
    Trips without a driver, a start or a later end are left out.

    Trips are cut at full hours, and starts and ends are counted in order
    within each hour, so an account that many cars share is spread over time.
    """
    start, end = F.unix_micros("started_at"), F.unix_micros("completed_at")
    whole = trips.where(F.col("driver_id").isNotNull() & (end > start)).select("driver_id", start.alias("start"), end.alias("end"))
    cut = whole.withColumn("hour", F.explode(F.sequence(F.floor(F.col("start") / _HOUR), F.floor((F.col("end") - 1) / _HOUR))))
    since, until = F.greatest("start", F.col("hour") * _HOUR), F.least("end", (F.col("hour") + 1) * _HOUR)
    new_in_day = ((since == F.col("start")) | (F.col("hour") % 24 == 0)).cast("long")
    begin = F.struct(since.alias("at"), F.lit(1).alias("step"), new_in_day.alias("trips"), (until - since).alias("length"))
    finish = F.struct(until.alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("trips"), F.lit(0).cast("long").alias("length"))
    marks = cut.select("driver_id", "hour", F.inline(F.array(begin, finish)))
    moments = marks.groupBy("driver_id", "hour", "at").agg(*(F.sum(c).alias(c) for c in ("step", "trips", "length")))

    in_hour = Window.partitionBy("driver_id", "hour").orderBy("at")
    running = moments.withColumns({"running": F.sum("step").over(in_hour), "lasts": F.lead("at").over(in_hour) - F.col("at")})
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day")
    return running.groupBy("driver_id", day).agg(
        F.sum("trips").alias("trips"), (F.sum("length") / 1e6).alias("trip_seconds"),
        (F.sum(F.when(F.col("running") > 0, F.col("lasts")).otherwise(0)) / 1e6).alias("busy_seconds"), F.max("running").alias("most_at_once"))
