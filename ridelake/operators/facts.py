"""Gold facts.

Surrogate keys are hashed inline from the natural keys (see
:mod:`ridelake.functions.keys`); this equals the left joins to the dimensions
because every dimension is built from the same silver rows, and it keeps the
facts free of joins and shuffles.  The aggregated facts group on natural keys
first and hash afterwards, so the MD5 work runs once per group, not per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.keys import composite_key, date_key, day_text, hour_text, md5_key
from ridelake.functions.timestamps import utc_day, utc_hour
from ridelake.schemas import SURGE_EVENT

COMPLETED = "trip_completed"


def completed_rows(silver: DataFrame) -> DataFrame:
    """Silver rows whose event_type is exactly 'trip_completed' (repeats kept)."""
    return silver.where(F.col("event_type") == COMPLETED)


def fact_trips_completed(silver: DataFrame, ordered: bool = False) -> DataFrame:
    """One row per completed silver row with four dimension keys and natural ids."""
    day = utc_day(F.col("event_ts"))
    out = completed_rows(silver).select(
        md5_key(F.col("event_id")).alias("trip_sk"),
        "event_id",
        md5_key(F.col("user_id")).alias("user_sk"),
        md5_key(F.col("driver_id")).alias("driver_sk"),
        md5_key(F.col("region")).alias("region_sk"),
        date_key(day).alias("date_sk"),
        "user_id", "driver_id", "region", "vehicle_type",
        "trip_distance", "trip_minutes", "fare_amount", "event_ts",
    )
    return out.orderBy(F.col("event_ts").desc()) if ordered else out


def fact_trips(silver: DataFrame, ordered: bool = False) -> DataFrame:
    """fact_trips_completed without the natural user and driver ids."""
    out = fact_trips_completed(silver).select(
        "trip_sk", "user_sk", "driver_sk", "region_sk", "date_sk", "event_id", "region",
        "vehicle_type", "trip_distance", "trip_minutes", "fare_amount", "event_ts")
    return out.orderBy(F.col("event_ts").desc()) if ordered else out


def driver_day_region_sums(silver: DataFrame) -> DataFrame:
    """Completed-trip sums per (driver_id, day, region); the mergeable state of the driver fact."""
    return (completed_rows(silver)
            .groupBy("driver_id", utc_day(F.col("event_ts")).alias("day"), "region")
            .agg(F.count(F.lit(1)).alias("trips_completed"),
                 F.sum("trip_distance").alias("total_distance"),
                 F.sum("trip_minutes").alias("total_trip_minutes"),
                 F.sum("fare_amount").alias("total_revenue"),
                 F.count("fare_amount").alias("fare_n"),
                 F.count("trip_distance").alias("distance_n")))


def driver_daily_from_sums(sums: DataFrame, ordered: bool = False) -> DataFrame:
    out = sums.select(
        composite_key(F.col("driver_id"), day_text(F.col("day"))).alias("driver_daily_sk"),
        md5_key(F.col("driver_id")).alias("driver_sk"),
        md5_key(F.col("region")).alias("region_sk"),
        date_key(F.col("day")).alias("date_sk"),
        "trips_completed", "total_distance", "total_trip_minutes", "total_revenue",
        F.try_divide(F.col("total_revenue"), F.col("fare_n")).alias("avg_fare"),
        F.try_divide(F.col("total_distance"), F.col("distance_n")).alias("avg_distance"),
        "day",
    )
    if ordered:
        out = out.orderBy(F.col("day").desc())
    return out.drop("day")


def fact_driver_daily_metrics(silver: DataFrame, ordered: bool = False) -> DataFrame:
    """Completed trips per driver, UTC day and region.

    driver_daily_sk hashes driver and day only, so it repeats across regions;
    the row key is (driver_sk, region_sk, date_sk).  Averages are sums over
    counts of non-NULL values.
    """
    return driver_daily_from_sums(driver_day_region_sums(silver), ordered)


def user_day_sums(silver: DataFrame) -> DataFrame:
    """Per (user_id, day) counts and sums over all event types; mergeable state of the user fact."""
    et = F.col("event_type")
    return (silver.where(F.col("user_id").isNotNull())
            .groupBy("user_id", utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.count_if(et == "trip_requested").alias("requests"),
                 F.count_if(et == "trip_started").alias("starts"),
                 F.count_if(et == COMPLETED).alias("completions"),
                 F.sum("trip_distance").alias("total_distance"),
                 F.sum("fare_amount").alias("total_fare"),
                 F.count("fare_amount").alias("fare_n")))


def user_daily_from_sums(sums: DataFrame, ordered: bool = False) -> DataFrame:
    out = sums.select(
        composite_key(F.col("user_id"), day_text(F.col("day"))).alias("user_daily_sk"),
        md5_key(F.col("user_id")).alias("user_sk"),
        date_key(F.col("day")).alias("date_sk"),
        "total_events", "requests", "starts", "completions", "total_distance", "total_fare",
        F.try_divide(F.col("total_fare"), F.col("fare_n")).alias("avg_fare"),
        "day",
    )
    if ordered:
        out = out.orderBy(F.col("day").desc())
    return out.drop("day")


def fact_user_daily_metrics(silver: DataFrame, ordered: bool = False) -> DataFrame:
    """Per user and UTC day over all event types.

    avg_fare is per event, not per trip: unfinished stages carry fare 0 and pull
    it down.  driver_assigned has no counter of its own.
    """
    return user_daily_from_sums(user_day_sums(silver), ordered)


def region_hour_sums(silver: DataFrame) -> DataFrame:
    """Surge sums per (region, hour_bucket); mergeable state of the surge fact."""
    return (silver.where(F.col("event_type") == SURGE_EVENT)
            .groupBy("region", utc_hour(F.col("event_ts")).alias("hour_bucket"))
            .agg(F.sum("surge_multiplier").alias("surge_sum"),
                 F.count("surge_multiplier").alias("surge_n"),
                 F.max("surge_multiplier").alias("max_surge"),
                 F.count(F.lit(1)).alias("surge_event_count")))


def surge_from_sums(sums: DataFrame, ordered: bool = False) -> DataFrame:
    out = sums.select(
        composite_key(F.col("region"), hour_text(F.col("hour_bucket"))).alias("surge_sk"),
        md5_key(F.col("region")).alias("region_sk"),
        date_key(utc_day(F.col("hour_bucket"))).alias("date_sk"),
        "region", "hour_bucket",
        F.try_divide(F.col("surge_sum"), F.col("surge_n")).alias("avg_surge"),
        "max_surge", "surge_event_count",
    )
    return out.orderBy(F.col("hour_bucket").desc()) if ordered else out


def fact_surge_events(silver: DataFrame, ordered: bool = False) -> DataFrame:
    """Surge rows per region and UTC event hour: average, maximum and count.

    surge_event_count counts every row, NULL multipliers included.
    """
    return surge_from_sums(region_hour_sums(silver), ordered)


# Reference SQL (DuckDB dialect); each expects a view named silver.
FACT_TRIPS_COMPLETED_SQL = r"""
SELECT md5(event_id) AS trip_sk, event_id, md5(user_id) AS user_sk, md5(driver_id) AS driver_sk,
       md5(region) AS region_sk, md5(strftime(CAST(event_ts AS DATE), '%Y-%m-%d')) AS date_sk,
       user_id, driver_id, region, vehicle_type, trip_distance, trip_minutes, fare_amount, event_ts
FROM silver WHERE event_type = 'trip_completed'
"""
FACT_TRIPS_SQL = r"""
SELECT trip_sk, user_sk, driver_sk, region_sk, date_sk, event_id, region, vehicle_type,
       trip_distance, trip_minutes, fare_amount, event_ts
FROM (""" + FACT_TRIPS_COMPLETED_SQL + ")"
FACT_DRIVER_DAILY_METRICS_SQL = r"""
SELECT md5(driver_id || strftime(day, '%Y-%m-%d')) AS driver_daily_sk, md5(driver_id) AS driver_sk,
       md5(region) AS region_sk, md5(strftime(day, '%Y-%m-%d')) AS date_sk,
       CAST(count(*) AS BIGINT) AS trips_completed, sum(trip_distance) AS total_distance,
       sum(trip_minutes) AS total_trip_minutes, sum(fare_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM (SELECT *, CAST(event_ts AS DATE) AS day FROM silver WHERE event_type = 'trip_completed')
GROUP BY driver_id, day, region
"""
FACT_USER_DAILY_METRICS_SQL = r"""
SELECT md5(user_id || strftime(day, '%Y-%m-%d')) AS user_daily_sk, md5(user_id) AS user_sk,
       md5(strftime(day, '%Y-%m-%d')) AS date_sk, CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(*) FILTER (WHERE event_type = 'trip_requested') AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE event_type = 'trip_started') AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE event_type = 'trip_completed') AS BIGINT) AS completions,
       sum(trip_distance) AS total_distance, sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare
FROM (SELECT *, CAST(event_ts AS DATE) AS day FROM silver WHERE user_id IS NOT NULL)
GROUP BY user_id, day
"""
FACT_SURGE_EVENTS_SQL = r"""
SELECT md5(region || strftime(hour_bucket, '%Y-%m-%d %H:%M:%S')) AS surge_sk, md5(region) AS region_sk,
       md5(strftime(CAST(hour_bucket AS DATE), '%Y-%m-%d')) AS date_sk, region, hour_bucket,
       avg(surge_multiplier) AS avg_surge, max(surge_multiplier) AS max_surge,
       CAST(count(*) AS BIGINT) AS surge_event_count
FROM (SELECT *, date_trunc('hour', event_ts) AS hour_bucket FROM silver WHERE event_type = 'surge_pricing')
GROUP BY region, hour_bucket
"""
