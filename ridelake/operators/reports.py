"""Dashboard reports over completed trips, surge rows and riders.

All of them aggregate with map-side partial aggregation before one shuffle;
hot keys (a fleet driver, a frequent rider) are therefore reduced per task
before they reach the exchange.  Ratios are computed from sums, never by
averaging averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.timestamps import utc_day
from ridelake.operators.facts import completed_rows
from ridelake.schemas import SURGE_EVENT

GRAINS = ("day", "week", "month")


def report_revenue_trend(silver: DataFrame, grain: str = "day") -> DataFrame:
    """Completed trips and revenue per day, ISO week (Monday) or month.

    Weeks spanning a year end are one period because a week is identified by
    its Monday, not by (year, week number).
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    day = utc_day(F.col("event_ts"))
    period = day if grain == "day" else F.date_trunc(grain, day).cast("date")
    return (completed_rows(silver).groupBy(period.alias("period"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("fare_amount").alias("revenue"),
                 F.avg("fare_amount").alias("avg_fare"),
                 F.sum("trip_distance").alias("total_distance")))


def report_region_demand(silver: DataFrame, region_col: str = "region") -> DataFrame:
    """Completed trips, distinct riders and revenue per region (NULL region is a row).

    Distinct riders use a two-level aggregation (region, user) then region, which
    keeps a hot rider to one partial row per task.
    """
    done = completed_rows(silver)
    per_user = (done.groupBy(F.col(region_col).alias("region"), "user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("rev")))
    return (per_user.groupBy("region")
            .agg(F.sum("n").cast("bigint").alias("trips"),
                 F.count("user_id").alias("riders"),
                 F.sum("rev").alias("revenue")))


def report_driver_performance(driver_daily_sums: DataFrame) -> DataFrame:
    """Per known driver: trips, active days, revenue, average fare and revenue per minute.

    Input: the per (driver_id, day, region) sums of the driver fact, whose
    non-NULL driver ids are exactly the drivers of dim_driver that completed
    trips; both ratios divide sums.
    """
    return (driver_daily_sums.where(F.col("driver_id").isNotNull())
            .groupBy("driver_id")
            .agg(F.sum("trips_completed").cast("bigint").alias("trips"),
                 F.count_distinct("day").alias("active_days"),
                 F.sum("total_revenue").alias("revenue"),
                 F.sum("total_trip_minutes").alias("_minutes"))
            .select("driver_id", "trips", "active_days", "revenue",
                    F.try_divide(F.col("revenue"), F.col("trips")).alias("avg_fare"),
                    F.when(F.col("_minutes") != 0,
                           F.try_divide(F.col("revenue"), F.col("_minutes")))
                    .alias("revenue_per_minute")))


def report_surge_intensity(silver: DataFrame) -> DataFrame:
    """Surge rows per region and UTC hour of day: count, maximum and row-weighted average."""
    return (silver.where(F.col("event_type") == SURGE_EVENT)
            .groupBy("region", F.hour("event_ts").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("surge_events"),
                 F.max("surge_multiplier").alias("max_surge"),
                 F.avg("surge_multiplier").alias("avg_surge")))


def revenue_by_payment_type(silver: DataFrame) -> DataFrame:
    """Completed trips and revenue per payment type with its share of all revenue."""
    done = completed_rows(silver)
    agg = (done.groupBy("payment_type")
           .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("revenue")))
    # One row per payment type is left here, so a window over all of them stays small.
    total = F.sum("revenue").over(Window.partitionBy())
    return agg.select("payment_type", "trips", "revenue", F.try_divide(F.col("revenue"), total).alias("revenue_share"))


def revenue_by_vehicle_type(silver: DataFrame) -> DataFrame:
    """Completed trips, revenue and averages per (region, vehicle_type)."""
    return (completed_rows(silver).groupBy("region", "vehicle_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("fare_amount").alias("revenue"),
                 F.avg("fare_amount").alias("avg_fare"),
                 F.avg("trip_distance").alias("avg_distance")))


def hourly_demand_heatmap(silver: DataFrame) -> DataFrame:
    """Completed trips and revenue per region, weekday (Sunday 0) and UTC hour of day."""
    return (completed_rows(silver)
            .groupBy("region",
                     (F.dayofweek("event_ts") - 1).alias("weekday"),
                     F.hour("event_ts").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("revenue")))


def daily_active_riders(silver: DataFrame) -> DataFrame:
    """Distinct active, requesting and completing riders per UTC day.

    First one row per (day, rider) with flags, then counts per day: two cheap
    aggregations instead of three distinct counts.
    """
    et = F.col("event_type")
    per_rider = (silver.where(F.col("user_id").isNotNull())
                 .groupBy(utc_day(F.col("event_ts")).alias("day"), "user_id")
                 .agg(F.max((et == "trip_requested").cast("int")).alias("req"),
                      F.max((et == "trip_completed").cast("int")).alias("done")))
    return (per_rider.groupBy("day")
            .agg(F.count(F.lit(1)).alias("riders"),
                 F.sum("req").cast("bigint").alias("requesting_riders"),
                 F.sum("done").cast("bigint").alias("completing_riders")))


def trip_stage_funnel_daily(silver: DataFrame) -> DataFrame:
    """Per UTC day with trip-stage rows: rows of each stage and completed / requested.

    Stages are matched exactly; odd spellings are not counted.  The ratio is
    NULL on days without requests.  Stages are counted, not linked (the events
    carry no trip id), so the ratio can exceed 1.
    """
    et = F.col("event_type")
    return (silver.where(et.isin("trip_requested", "driver_assigned", "trip_started", "trip_completed"))
            .groupBy(utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count_if(et == "trip_requested").alias("requested"),
                 F.count_if(et == "driver_assigned").alias("assigned"),
                 F.count_if(et == "trip_started").alias("started"),
                 F.count_if(et == "trip_completed").alias("completed"))
            .withColumn("completion_ratio",
                        F.when(F.col("requested") > 0,
                               F.col("completed") / F.col("requested"))))


def user_first_last_seen(silver: DataFrame) -> DataFrame:
    """Per rider: first and last event time, active UTC days, completed trips and lifetime fare.

    Lifetime fare sums fares of completed rows only.
    """
    done = F.col("event_type") == "trip_completed"
    per_day = (silver.where(F.col("user_id").isNotNull())
               .groupBy("user_id", utc_day(F.col("event_ts")).alias("day"))
               .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
                    F.count_if(done).alias("done"),
                    F.sum(F.when(done, F.col("fare_amount"))).alias("fare")))
    return (per_day.groupBy("user_id")
            .agg(F.min("first_ts").alias("first_event_ts"), F.max("last_ts").alias("last_event_ts"),
                 F.count(F.lit(1)).alias("active_days"),
                 F.sum("done").cast("bigint").alias("completed_trips"),
                 F.sum("fare").alias("lifetime_fare")))


def top_drivers_by_region(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-earning drivers of each region by completed-trip revenue.

    Revenue is the sum of non-NULL fares (0 when all are NULL); ties go to the
    smaller driver_id.  Revenue is aggregated per (region, driver) first; the
    per-region rank then runs on that small result, and Spark applies the rank
    limit inside each task before the shuffle.
    """
    rev = (completed_rows(silver).where(F.col("driver_id").isNotNull() & F.col("region").isNotNull())
           .groupBy("region", "driver_id")
           .agg(F.count(F.lit(1)).alias("trips"),
                F.coalesce(F.sum("fare_amount"), F.lit(0.0)).alias("revenue")))
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc(), "driver_id")
    return (rev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("region", "rank", "driver_id", "trips", "revenue"))


def top_riders_by_spend(silver: DataFrame, k: int = 100) -> DataFrame:
    """The k riders with the highest total completed-trip fare (0 when all NULL), ties to the smaller user_id.

    A per-rider aggregate followed by a top-k, which Spark runs as a per-task
    top-k plus a final merge rather than a full sort.
    """
    spend = (completed_rows(silver).where(F.col("user_id").isNotNull())
             .groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("trips"),
                  F.coalesce(F.sum("fare_amount"), F.lit(0.0)).alias("spend")))
    order = [F.col("spend").desc(), F.col("user_id")]
    top = spend.orderBy(*order).limit(k)
    # Ranking runs on the k rows that survive the top-k, never on the whole table.
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "user_id", "trips", "spend"))


# Reference SQL (DuckDB dialect); each expects a view named silver.
_DONE = "(SELECT * FROM silver WHERE event_type = 'trip_completed')"

REPORT_REVENUE_TREND_DAY_SQL = f"""
SELECT CAST(event_ts AS DATE) AS period, count(*) AS trips, sum(fare_amount) AS revenue,
       avg(fare_amount) AS avg_fare, sum(trip_distance) AS total_distance
FROM {_DONE} GROUP BY 1
"""
REPORT_REVENUE_TREND_WEEK_SQL = REPORT_REVENUE_TREND_DAY_SQL.replace(
    "CAST(event_ts AS DATE) AS period", "CAST(date_trunc('week', CAST(event_ts AS DATE)) AS DATE) AS period")
REPORT_REVENUE_TREND_MONTH_SQL = REPORT_REVENUE_TREND_DAY_SQL.replace(
    "CAST(event_ts AS DATE) AS period", "CAST(date_trunc('month', CAST(event_ts AS DATE)) AS DATE) AS period")
REPORT_REGION_DEMAND_SQL = f"""
SELECT region, count(*) AS trips, count(DISTINCT user_id) AS riders, sum(fare_amount) AS revenue
FROM {_DONE} GROUP BY region
"""
REPORT_DRIVER_PERFORMANCE_SQL = f"""
SELECT driver_id, count(*) AS trips, count(DISTINCT CAST(event_ts AS DATE)) AS active_days,
       sum(fare_amount) AS revenue, sum(fare_amount) / count(*) AS avg_fare,
       CASE WHEN sum(trip_minutes) <> 0 THEN sum(fare_amount) / sum(trip_minutes) END AS revenue_per_minute
FROM {_DONE} WHERE driver_id IS NOT NULL GROUP BY driver_id
"""
REPORT_SURGE_INTENSITY_SQL = """
SELECT region, CAST(hour(event_ts) AS INTEGER) AS hour_of_day, count(*) AS surge_events,
       max(surge_multiplier) AS max_surge, avg(surge_multiplier) AS avg_surge
FROM silver WHERE event_type = 'surge_pricing' GROUP BY 1, 2
"""
REVENUE_BY_PAYMENT_TYPE_SQL = f"""
SELECT payment_type, count(*) AS trips, sum(fare_amount) AS revenue,
       CASE WHEN (SELECT sum(fare_amount) FROM {_DONE}) <> 0
            THEN sum(fare_amount) / (SELECT sum(fare_amount) FROM {_DONE}) END AS revenue_share
FROM {_DONE} GROUP BY payment_type
"""
REVENUE_BY_VEHICLE_TYPE_SQL = f"""
SELECT region, vehicle_type, count(*) AS trips, sum(fare_amount) AS revenue,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM {_DONE} GROUP BY region, vehicle_type
"""
HOURLY_DEMAND_HEATMAP_SQL = f"""
SELECT region, CAST(dayofweek(event_ts) AS INTEGER) AS weekday, CAST(hour(event_ts) AS INTEGER) AS hour_of_day,
       count(*) AS trips, sum(fare_amount) AS revenue
FROM {_DONE} GROUP BY 1, 2, 3
"""
DAILY_ACTIVE_RIDERS_SQL = """
SELECT CAST(event_ts AS DATE) AS day, count(DISTINCT user_id) AS riders,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'trip_requested') AS requesting_riders,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'trip_completed') AS completing_riders
FROM silver WHERE user_id IS NOT NULL GROUP BY 1
"""
TRIP_STAGE_FUNNEL_DAILY_SQL = """
SELECT CAST(event_ts AS DATE) AS day,
       count(*) FILTER (WHERE event_type = 'trip_requested') AS requested,
       count(*) FILTER (WHERE event_type = 'driver_assigned') AS assigned,
       count(*) FILTER (WHERE event_type = 'trip_started') AS started,
       count(*) FILTER (WHERE event_type = 'trip_completed') AS completed,
       CASE WHEN count(*) FILTER (WHERE event_type = 'trip_requested') > 0 THEN
         count(*) FILTER (WHERE event_type = 'trip_completed') / count(*) FILTER (WHERE event_type = 'trip_requested') END
         AS completion_ratio
FROM silver WHERE event_type IN ('trip_requested', 'driver_assigned', 'trip_started', 'trip_completed')
GROUP BY 1
"""
USER_FIRST_LAST_SEEN_SQL = """
SELECT user_id, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       count(DISTINCT CAST(event_ts AS DATE)) AS active_days,
       count(*) FILTER (WHERE event_type = 'trip_completed') AS completed_trips,
       sum(fare_amount) FILTER (WHERE event_type = 'trip_completed') AS lifetime_fare
FROM silver WHERE user_id IS NOT NULL GROUP BY user_id
"""
TOP_DRIVERS_BY_REGION_SQL = f"""
SELECT region, rank, driver_id, trips, revenue FROM (
  SELECT region, driver_id, count(*) AS trips, coalesce(sum(fare_amount), 0.0) AS revenue,
         CAST(row_number() OVER (PARTITION BY region ORDER BY coalesce(sum(fare_amount), 0.0) DESC, driver_id) AS INTEGER) AS rank
  FROM {_DONE} WHERE driver_id IS NOT NULL AND region IS NOT NULL GROUP BY region, driver_id)
WHERE rank <= 10
"""
TOP_RIDERS_BY_SPEND_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(sum(fare_amount), 0.0) DESC, user_id) AS INTEGER) AS rank,
         user_id, count(*) AS trips, coalesce(sum(fare_amount), 0.0) AS spend
  FROM {_DONE} WHERE user_id IS NOT NULL GROUP BY user_id)
WHERE rank <= 100
"""


#: What a dashboard's trip totals can be sliced by.
SLICERS = ("day", "region", "vehicle_type", "payment_type")


def dashboard_cube(silver: DataFrame) -> DataFrame:
    """Completed trips, riders and revenue for every combination of the slicers, from the grand total to all four.

    ``grouped_by`` names the slicers of a row, since a NULL may be a missing
    value as well as a slicer left out.  Trips are summed per rider first, and
    only these sums are repeated for the 16 combinations.
    """
    trips = completed_rows(silver).withColumn("day", utc_day(F.col("event_ts")))
    per_rider = trips.groupBy(*SLICERS, "user_id").agg(F.count("*").alias("n"), F.sum("fare_amount").alias("fares"), F.count("fare_amount").alias("fare_n"))
    sets = [[c for i, c in enumerate(SLICERS) if bits >> i & 1] for bits in range(1 << len(SLICERS))]
    names = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in SLICERS))
    sums = [F.sum(c).alias(c) for c in ("n", "fares", "fare_n")]
    cube = per_rider.groupingSets([[*s, "user_id"] for s in sets], *SLICERS, "user_id").agg(names.alias("grouped_by"), *sums)
    totals = cube.groupBy("grouped_by", *SLICERS).agg(F.count("user_id").alias("riders"), *sums)
    return totals.select("grouped_by", *SLICERS, F.col("n").alias("trips"), "riders", F.col("fares").alias("revenue"), F.try_divide("fares", "fare_n").alias("avg_fare"))


DASHBOARD_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
                 CASE WHEN grouping(vehicle_type) = 0 THEN 'vehicle_type' END, CASE WHEN grouping(payment_type) = 0 THEN 'payment_type' END) AS grouped_by,
       day, region, vehicle_type, payment_type, count(*) AS trips, count(DISTINCT user_id) AS riders, sum(fare_amount) AS revenue, avg(fare_amount) AS avg_fare
FROM (SELECT CAST(event_ts AS DATE) AS day, * FROM silver WHERE event_type = 'trip_completed')
GROUP BY CUBE (day, region, vehicle_type, payment_type)
"""
