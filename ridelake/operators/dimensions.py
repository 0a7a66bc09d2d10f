"""Dimensions of the star schema, each read from all silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.keys import date_key, md5_key
from ridelake.functions.timestamps import utc_day


def _natural_dim(silver: DataFrame, key: str, sk: str, ordered: bool) -> DataFrame:
    out = (silver.select(key).where(F.col(key).isNotNull()).distinct()
           .select(md5_key(F.col(key)).alias(sk), F.col(key)))
    return out.orderBy(key) if ordered else out


def dim_user(silver: DataFrame, ordered: bool = False) -> DataFrame:
    """Distinct non-NULL user_id of any event type, with user_sk = md5(user_id)."""
    return _natural_dim(silver, "user_id", "user_sk", ordered)


def dim_driver(silver: DataFrame, ordered: bool = False) -> DataFrame:
    """Distinct non-NULL driver_id, including drivers seen only in location updates."""
    return _natural_dim(silver, "driver_id", "driver_sk", ordered)


def dim_region(silver: DataFrame, ordered: bool = False) -> DataFrame:
    """Distinct non-NULL region text, byte for byte (no trimming or case folding)."""
    return _natural_dim(silver, "region", "region_sk", ordered)


def dim_date(silver: DataFrame, ordered: bool = False) -> DataFrame:
    """One row per observed UTC day (no gap filling) with calendar parts.

    weekday counts from Sunday = 0; week_num is the ISO-8601 week while year is
    the calendar year, so 2025-12-29 is year 2025, week 1.  Never group weeks
    by (year, week_num).
    """
    days = silver.select(utc_day(F.col("event_ts")).alias("day")).distinct()
    out = dim_date_from_days(days)
    return out.orderBy("day") if ordered else out


def dim_date_from_days(days: DataFrame) -> DataFrame:
    """Calendar parts of distinct days (column ``day``)."""
    return days.select(
        date_key(F.col("day")).alias("date_sk"),
        "day",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        F.dayofmonth("day").alias("date"),
        (F.dayofweek("day") - 1).alias("weekday"),
        F.weekofyear("day").alias("week_num"),
    )


def dim_driver_enriched(silver: DataFrame, roster: DataFrame) -> DataFrame:
    """dim_driver with the roster's vehicle type and rating.

    ``event_vehicle_types`` counts distinct non-NULL vehicle types the driver
    reported in silver.  The roster is one row per driver (a few thousand rows),
    so Spark may broadcast it; the event side is aggregated before the join.
    """
    per_driver = (silver.where(F.col("driver_id").isNotNull())
                  .groupBy("driver_id")
                  .agg(F.count_distinct("vehicle_type").alias("event_vehicle_types")))
    r = roster.select("driver_id", F.col("vehicle_type").alias("roster_vehicle_type"),
                      "rating", F.lit(True).alias("_hit"))
    return (per_driver.join(r, "driver_id", "left")
            .select(md5_key(F.col("driver_id")).alias("driver_sk"), "driver_id",
                    "roster_vehicle_type", "rating",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("in_roster"),
                    "event_vehicle_types"))


# Reference SQL (DuckDB dialect); each expects a view named silver.
DIM_USER_SQL = "SELECT DISTINCT md5(user_id) AS user_sk, user_id FROM silver WHERE user_id IS NOT NULL"
DIM_DRIVER_SQL = "SELECT DISTINCT md5(driver_id) AS driver_sk, driver_id FROM silver WHERE driver_id IS NOT NULL"
DIM_REGION_SQL = "SELECT DISTINCT md5(region) AS region_sk, region FROM silver WHERE region IS NOT NULL"
DIM_DATE_SQL = r"""
SELECT md5(strftime(day, '%Y-%m-%d')) AS date_sk, day,
       CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(day(day) AS INTEGER) AS date, CAST(dayofweek(day) AS INTEGER) AS weekday,
       CAST(weekofyear(day) AS INTEGER) AS week_num
FROM (SELECT DISTINCT CAST(event_ts AS DATE) AS day FROM silver)
"""
DIM_DRIVER_ENRICHED_SQL = r"""
SELECT md5(s.driver_id) AS driver_sk, s.driver_id, r.vehicle_type AS roster_vehicle_type, r.rating,
       r.driver_id IS NOT NULL AS in_roster, s.n AS event_vehicle_types
FROM (SELECT driver_id, count(DISTINCT vehicle_type) AS n FROM silver WHERE driver_id IS NOT NULL GROUP BY driver_id) s
LEFT JOIN driver_roster r ON r.driver_id = s.driver_id
"""


def dim_driver_history(silver: DataFrame) -> DataFrame:
    """Which vehicle type each driver drove from when to when, one row per period.

    Of several types at one time the smallest counts.  Changes are found within
    hours first, so that only they, not all events, of a driver come together.
    """
    seen = silver.where(F.col("driver_id").isNotNull() & F.col("vehicle_type").isNotNull())
    changes = seen.groupBy("driver_id", "event_ts").agg(F.min("vehicle_type").alias("vehicle_type")).withColumn("hour", F.date_trunc("hour", "event_ts"))
    for span in (["driver_id", "hour"], ["driver_id"]):
        before = F.lag("vehicle_type").over(Window.partitionBy(*span).orderBy("event_ts"))
        changes = changes.withColumn("before", before).where(~F.col("vehicle_type").eqNullSafe(F.col("before")))
    driver = Window.partitionBy("driver_id").orderBy("event_ts")
    until = F.lead("event_ts").over(driver)
    return changes.select(md5_key(F.col("driver_id")).alias("driver_sk"), "driver_id", F.row_number().over(driver).alias("version"), "vehicle_type",
                          F.col("event_ts").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


DIM_DRIVER_HISTORY_SQL = """
WITH t AS (SELECT driver_id, event_ts, min(vehicle_type) AS vehicle_type FROM silver
           WHERE driver_id IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY ALL),
c AS (SELECT * FROM t QUALIFY vehicle_type IS DISTINCT FROM lag(vehicle_type) OVER (PARTITION BY driver_id ORDER BY event_ts))
SELECT md5(driver_id) AS driver_sk, driver_id, CAST(row_number() OVER w AS INTEGER) AS version, vehicle_type, event_ts AS valid_from,
       lead(event_ts) OVER w AS valid_to, lead(event_ts) OVER w IS NULL AS is_current
FROM c WINDOW w AS (PARTITION BY driver_id ORDER BY event_ts)
"""
