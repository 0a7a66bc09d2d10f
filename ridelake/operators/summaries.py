"""Daily summaries per region that answer questions about any period without the events.

A summary has exact counts and three sketches: of the riders who completed
trips, of all riders, and of the fares.  Sketches of several days and regions
merge like sums do, so a period is answered from as many small rows as it has
region-days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.text import region_key_udf
from ridelake.functions.timestamps import utc_day
from ridelake.operators.facts import COMPLETED

#: Log of the hashes that a sketch of riders keeps: counts are within about 3 % nearly always.
RIDER_BITS = 13
#: Size of a sketch of fares: ranks are within about half a percent nearly always.
FARE_SIZE = 800


def with_region_key(rows: DataFrame) -> DataFrame:
    """Rows with the ``region_key`` that all spellings of a region share.  The Python helper sees each spelling once."""
    spellings = rows.where("region is not null").select(F.col("region").alias("spelling")).distinct()
    keys = spellings.withColumn("region_key", region_key_udf()(F.col("spelling")))
    return rows.join(keys, F.col("region") == F.col("spelling"), "left").drop("spelling")


def region_day_summaries(silver: DataFrame) -> DataFrame:
    """``region_key, day, trips, fares, fare_sketch, trip_rider_sketch, rider_sketch``.

    ``trips`` and ``fares`` count completed rows and those with a fare.  Rows
    without a region have a summary of their own.  Sketches are built in each
    task first, so a busy region is no hot key.
    """
    done = F.col("event_type") == COMPLETED
    riders = lambda rows: F.theta_sketch_agg(rows, RIDER_BITS)
    rows = with_region_key(silver.select("region", "event_type", "event_ts", "user_id", "fare_amount"))
    return rows.groupBy("region_key", utc_day(F.col("event_ts")).alias("day")).agg(
        F.count_if(done).alias("trips"), F.count(F.when(done, F.col("fare_amount"))).alias("fares"),
        F.kll_sketch_agg_double(F.when(done, F.col("fare_amount")), FARE_SIZE).alias("fare_sketch"),
        riders(F.when(done, F.col("user_id"))).alias("trip_rider_sketch"), riders(F.col("user_id")).alias("rider_sketch"))


def _estimate(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch).cast("long")


def region_rolling_days(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Per region and day with completed trips: trips, riders and fare percentiles of the ``days`` up to it.

    ``region_key, day, trips, fares, est_riders, fare_p50, fare_p90, fare_p99``.
    """
    some = summaries.where("trips > 0")
    reached = some.select("*", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("until"))
    merged = reached.groupBy("region_key", "until").agg(
        F.max(F.col("day") == F.col("until")).alias("wanted"), F.sum("trips").alias("trips"), F.sum("fares").alias("fares"),
        F.theta_union_agg("trip_rider_sketch", RIDER_BITS).alias("riders"), F.kll_merge_agg_double(F.when(F.col("fares") > 0, F.col("fare_sketch")), FARE_SIZE).alias("fare_sketch"))
    at = lambda p: F.when(F.col("fares") > 0, F.kll_sketch_get_quantile_double("fare_sketch", F.lit(p)))
    return merged.where("wanted").select(
        "region_key", F.col("until").alias("day"), "trips", "fares", _estimate(F.col("riders")).alias("est_riders"),
        at(0.5).alias("fare_p50"), at(0.9).alias("fare_p90"), at(0.99).alias("fare_p99"))


def rider_overlap(summaries: DataFrame) -> DataFrame:
    """``week, region_a, region_b, est_either, est_shared`` for each week (its Monday) and pair of regions with riders in it.

    Days are merged into weeks first, so pairs are formed of one row per region.
    """
    known = summaries.where(F.col("region_key").isNotNull() & (F.theta_sketch_estimate("rider_sketch") > 0))
    weeks = known.groupBy(F.date_trunc("week", "day").cast("date").alias("week"), "region_key").agg(F.theta_union_agg("rider_sketch", RIDER_BITS).alias("riders"))
    other = weeks.select(F.col("week").alias("same_week"), F.col("region_key").alias("region_b"), F.col("riders").alias("others"))
    pairs = weeks.join(other, (F.col("week") == F.col("same_week")) & (F.col("region_key") < F.col("region_b")))
    either = _estimate(F.theta_union("riders", "others", RIDER_BITS))
    shared = _estimate(F.theta_intersection("riders", "others"))
    return pairs.select("week", F.col("region_key").alias("region_a"), "region_b", either.alias("est_either"), F.least(shared, either).alias("est_shared"))
