"""Trip analytics: percentiles, rolling and running totals, grids, models of fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.geo import grid_cell, haversine_km
from ridelake.functions.timestamps import utc_day, utc_hour
from ridelake.operators.facts import COMPLETED as COMPLETED_TYPE
from ridelake.operators.facts import completed_rows
from ridelake.schemas import SURGE_EVENT

# Percentiles reported by the fare queries, as (column, numerator, denominator).
PERCENTILES = (("p50", 50, 100), ("p90", 90, 100), ("p99", 99, 100))


def _completed_fares(silver: DataFrame) -> DataFrame:
    return completed_rows(silver).where(F.col("fare_amount").isNotNull())


def fare_percentiles_by_region(silver: DataFrame) -> DataFrame:
    """Exact nearest-rank median, p90 and p99 of completed fares per region.

    The percentile for p is the smallest fare v with at least p * n fares <= v,
    i.e. the fare at rank ceil(p * n), computed with integers so 0.9 * 10 is 9.
    Instead of gathering every fare of a region in one task, fares are first
    counted per (region, fare) value with partial aggregation; the running
    count then walks that histogram, whose size is bounded by the number of
    distinct fares rather than by trips.
    """
    hist = _completed_fares(silver).groupBy("region", "fare_amount").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("region").orderBy("fare_amount").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy("region")
    cum = (hist.withColumn("cum", F.sum("c").over(w))
           .withColumn("n", F.sum("c").over(wall)))
    aggs = [F.max("n").cast("bigint").alias("fares")]
    for name, num, den in PERCENTILES:
        rank = F.floor((F.col("n") * num + (den - 1)) / den)
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col("fare_amount"))).alias(name))
    return cum.groupBy("region").agg(*aggs)


def approx_fare_quantiles(silver: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, p90 and p99 of completed fares per region.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so memory
    per group is bounded whatever the data size; the rank error is about
    n / accuracy (0.1 % of the group's fares by default).
    """
    probs = [num / den for _, num, den in PERCENTILES]
    q = F.percentile_approx("fare_amount", probs, accuracy)
    return (_completed_fares(silver).groupBy("region")
            .agg(F.count(F.lit(1)).alias("fares"), q.alias("_q"))
            .select("region", "fares", *[F.col("_q")[i].alias(name)
                                          for i, (name, _, _) in enumerate(PERCENTILES)]))


def approx_distinct_riders_daily(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct riders per UTC day and region with a HyperLogLog++ sketch.

    The sketch has a fixed size per group (relative standard error ``rsd``) and
    merges map-side, so keeping it for every day costs the same at any scale.
    """
    return (silver.where(F.col("user_id").isNotNull())
            .groupBy(utc_day(F.col("event_ts")).alias("day"), "region")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("user_id", rsd).alias("est_riders")))


def heavy_hitter_drivers(silver: DataFrame, share: float = 0.05) -> DataFrame:
    """Drivers holding at least ``share`` of all driver rows, with their counts and shares.

    A per-driver count with partial aggregation is exact and cheap (a hot driver
    becomes one partial count per task), so the counts reported are exact.  The
    total is a subquery over the same counts, for which Spark reuses their shuffle.
    """
    per_driver = silver.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(F.count(F.lit(1)).alias("est_rows"))
    n = per_driver.agg(F.sum("est_rows")).scalar()
    return (per_driver.withColumn("est_share", F.col("est_rows") / n).where(F.col("est_rows") >= share * n)
            .select("driver_id", "est_rows", "est_share"))


def fare_rate_regression(silver: DataFrame) -> DataFrame:
    """Least-squares line fare = intercept + slope * distance per vehicle type.

    Uses Spark's streaming-stable moment aggregates (covariance and variances),
    which merge across partitions.  intercept, slope and r2 are NULL with fewer
    than two rows or when all distances are equal.
    """
    rows = (completed_rows(silver)
            .where(F.col("fare_amount").isNotNull() & F.col("trip_distance").isNotNull()
                   & F.col("vehicle_type").isNotNull()))
    g = (rows.groupBy("vehicle_type")
         .agg(F.count(F.lit(1)).alias("n"),
              F.covar_pop("trip_distance", "fare_amount").alias("sxy"),
              F.var_pop("trip_distance").alias("sxx"),
              F.var_pop("fare_amount").alias("syy"),
              F.avg("trip_distance").alias("mx"),
              F.avg("fare_amount").alias("my")))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return g.select(
        "vehicle_type", "n",
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(ok & (F.col("syy") > 0),
               F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
    )


def fare_rule_violations(silver: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Completed rows breaking the app's pricing ranges, with the rules they break.

    Ranges: distance 1-15 km, minutes 5-35, fare between 3 + 1.2 * distance and
    3 + 2.0 * distance; each bound is widened by ``tolerance``.
    """
    d, m, f = F.col("trip_distance"), F.col("trip_minutes"), F.col("fare_amount")
    t = F.lit(tolerance)
    checks = F.array(
        F.when(d.isNull() | m.isNull() | f.isNull(), F.lit("missing_measure")),
        F.when((d < 1 - t) | (d > 15 + t), F.lit("distance_out_of_range")),
        F.when((m < 5 - t) | (m > 35 + t), F.lit("minutes_out_of_range")),
        F.when(f.isNotNull() & d.isNotNull()
               & ((f < 3 + 1.2 * d - t) | (f > 3 + 2.0 * d + t)), F.lit("fare_out_of_range")),
    )
    return (completed_rows(silver)
            .select("event_id", "event_ts", "driver_id", "trip_distance", "trip_minutes",
                    "fare_amount", F.filter(checks, lambda c: c.isNotNull()).alias("violations"))
            .where(F.size("violations") > 0))


def trip_distance_vs_straight_line(silver: DataFrame) -> DataFrame:
    """Reported distance of each completed trip against the great-circle distance.

    Rows need all four coordinates.  ratio = trip_distance / straight_km, NULL
    when the points coincide or the distance is missing; below 1 the reported
    distance is shorter than physically possible.
    """
    coords = ["pickup_lat", "pickup_lng", "dropoff_lat", "dropoff_lng"]
    rows = completed_rows(silver)
    for c in coords:
        rows = rows.where(F.col(c).isNotNull())
    km = haversine_km(*[F.col(c) for c in coords])
    return (rows.select("event_id", "event_ts", "trip_distance", km.alias("straight_km"))
            .withColumn("ratio", F.when(F.col("straight_km") != 0,
                                        F.col("trip_distance") / F.col("straight_km"))))


def pickup_grid_demand(silver: DataFrame) -> DataFrame:
    """Trip requests and distinct riders per 0.01-degree pickup cell and UTC day."""
    req = silver.where((F.col("event_type") == "trip_requested")
                       & F.col("pickup_lat").isNotNull() & F.col("pickup_lng").isNotNull())
    per_user = (req.groupBy(utc_day(F.col("event_ts")).alias("day"),
                            grid_cell(F.col("pickup_lat")).alias("lat_cell"),
                            grid_cell(F.col("pickup_lng")).alias("lng_cell"), "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_user.groupBy("day", "lat_cell", "lng_cell")
            .agg(F.sum("n").cast("bigint").alias("requests"), F.count("user_id").alias("riders")))


def origin_destination_matrix(silver: DataFrame) -> DataFrame:
    """Completed trips between pickup and dropoff cells with average distance and fare."""
    coords = ["pickup_lat", "pickup_lng", "dropoff_lat", "dropoff_lng"]
    rows = completed_rows(silver)
    for c in coords:
        rows = rows.where(F.col(c).isNotNull())
    return (rows.groupBy(grid_cell(F.col("pickup_lat")).alias("origin_lat_cell"),
                         grid_cell(F.col("pickup_lng")).alias("origin_lng_cell"),
                         grid_cell(F.col("dropoff_lat")).alias("dest_lat_cell"),
                         grid_cell(F.col("dropoff_lng")).alias("dest_lng_cell"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.avg("fare_amount").alias("avg_fare")))


def driver_rolling_7day_revenue(silver: DataFrame) -> DataFrame:
    """Per driver and day with completed trips: trips and revenue over that day and the six before.

    Trips are first summed per (driver, day), so the window sorts at most one
    row per active day of a driver; a range frame over the day number counts
    calendar days, gaps included.
    """
    per_day = (completed_rows(silver).where(F.col("driver_id").isNotNull())
               .groupBy("driver_id", utc_day(F.col("event_ts")).alias("day"))
               .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("revenue")))
    w = (Window.partitionBy("driver_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return per_day.select("driver_id", "day",
                          F.sum("trips").over(w).cast("bigint").alias("trips_7d"),
                          F.sum("revenue").over(w).alias("revenue_7d"))


def region_cumulative_revenue(silver: DataFrame) -> DataFrame:
    """Daily revenue and its running total per region (NULL region is its own series)."""
    per_day = (completed_rows(silver)
               .groupBy("region", utc_day(F.col("event_ts")).alias("day"))
               .agg(F.coalesce(F.sum("fare_amount"), F.lit(0.0)).alias("day_revenue")))
    w = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative_revenue", F.sum("day_revenue").over(w))


def user_weekly_retention(silver: DataFrame) -> DataFrame:
    """Weekly rider retention by cohort.

    A rider's cohort is the ISO week (its Monday) of their first completed trip.
    For every cohort and week offset >= 0 with activity: the cohort size and
    the cohort's riders with a completed trip that week.  One scan: rows are
    reduced to distinct (rider, week) pairs, a per-rider window (at most one
    row per active week) finds the cohort, and the cohort size is the count at
    offset 0, where every cohort rider is active by definition.
    """
    weeks = (completed_rows(silver).where(F.col("user_id").isNotNull())
             .select("user_id", F.date_trunc("week", F.col("event_ts")).cast("date").alias("week"))
             .distinct())
    cohort = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    counts = (cohort.groupBy("cohort_week",
                             (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .agg(F.count(F.lit(1)).alias("active_riders")))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_riders"))).over(
        Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "week_offset", size.alias("cohort_size"), "active_riders")


def surge_demand_correlation(silver: DataFrame) -> DataFrame:
    """Per region: Pearson correlation of hourly average surge with hourly completed trips.

    Hours are the UTC event hours in which the region had surge rows with a
    multiplier; an hour without completed trips counts as 0 trips.  NULL when
    fewer than two hours or a series is constant (up to rounding errors).
    """
    surge = (silver.where((F.col("event_type") == SURGE_EVENT) & F.col("region").isNotNull())
             .groupBy("region", utc_hour(F.col("event_ts")).alias("hour"))
             .agg(F.avg("surge_multiplier").alias("avg_surge"))
             .where(F.col("avg_surge").isNotNull()))
    trips = (completed_rows(silver).where(F.col("region").isNotNull())
             .groupBy("region", utc_hour(F.col("event_ts")).alias("hour"))
             .agg(F.count(F.lit(1)).alias("trips")))
    joined = surge.join(trips, ["region", "hour"], "left").fillna(0, ["trips"])
    return (joined.groupBy("region")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.covar_pop("avg_surge", "trips").alias("_c"),
                 F.var_pop("avg_surge").alias("_vx"), F.var_pop("trips").alias("_vy"), F.avg("avg_surge").alias("_m"))
            .select("region", "hours",
                    F.when((F.col("hours") >= 2) & (F.col("_vx") > 1e-20 * F.col("_m") * F.col("_m")) & (F.col("_vy") > 0),
                           F.col("_c") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("correlation")))


def trip_surge_asof(silver: DataFrame, lookback_minutes: int = 60, bucket_minutes: int = 60) -> DataFrame:
    """Attach to each completed trip the latest surge announced in its region within the hour before.

    An as-of join without pairing rows, in one scan: completed trips and surge
    rows are merged into one stream keyed by (region, time bucket).  A surge
    row is copied into its own bucket and the next ceil(lookback / bucket)
    buckets, so every trip sees all surges of its lookback inside its own
    bucket.  A running ``last`` over the bucket, ordered by time (surges before
    trips at equal times, then by multiplier so ties go to the largest), gives
    the latest surge at or before each trip; it counts only if it is at most
    ``lookback_minutes`` old.  Trips with a NULL region share no bucket with
    any surge and get none.  Partitions are (region, bucket), so a busy region
    is spread over its buckets; narrower buckets spread a hot hour further at
    the price of more surge copies.
    """
    copies = -(-lookback_minutes // bucket_minutes) + 1
    width = F.expr(f"INTERVAL {bucket_minutes} MINUTES")
    secs = bucket_minutes * 60
    own = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("event_ts")) / secs) * secs)
    is_trip = F.col("event_type") == COMPLETED_TYPE
    is_surge = ((F.col("event_type") == SURGE_EVENT) & F.col("region").isNotNull()
                & F.col("surge_multiplier").isNotNull())
    both = (silver.where(is_trip | is_surge)
            .select("event_id", "event_ts", "region", "fare_amount",
                    F.when(is_trip, 1).otherwise(0).alias("_kind"),
                    F.explode(F.when(is_trip, F.array(own))
                              .otherwise(F.array(*[own + width * F.lit(i) for i in range(copies)])))
                    .alias("_bucket"),
                    F.when(~is_trip, F.struct(F.col("event_ts").alias("ts"),
                                              F.col("surge_multiplier").alias("m"))).alias("_surge")))
    w = (Window.partitionBy("region", "_bucket")
         .orderBy("event_ts", "_kind", F.col("_surge.m"))
         .rowsBetween(Window.unboundedPreceding, 0))
    tagged = (both.withColumn("_last", F.last("_surge", ignorenulls=True).over(w))
              .where(F.col("_kind") == 1))
    fresh = F.col("_last.ts") >= F.col("event_ts") - F.expr(f"INTERVAL {lookback_minutes} MINUTES")
    return tagged.select(
        "event_id", "event_ts", "region", "fare_amount",
        F.when(fresh, F.col("_last.m")).alias("surge_multiplier"),
        F.when(fresh, F.col("_last.ts")).alias("surge_ts"))


# Reference SQL (DuckDB dialect); each expects a view named silver.
_DONE = "(SELECT * FROM silver WHERE event_type = 'trip_completed')"

FARE_PERCENTILES_BY_REGION_SQL = f"""
WITH f AS (SELECT region, fare_amount,
                  row_number() OVER (PARTITION BY region ORDER BY fare_amount) AS rk,
                  count(*) OVER (PARTITION BY region) AS n
           FROM {_DONE} WHERE fare_amount IS NOT NULL)
SELECT region, max(n) AS fares,
       min(fare_amount) FILTER (WHERE rk = (n * 50 + 99) // 100) AS p50,
       min(fare_amount) FILTER (WHERE rk = (n * 90 + 99) // 100) AS p90,
       min(fare_amount) FILTER (WHERE rk = (n * 99 + 99) // 100) AS p99
FROM f GROUP BY region
"""
HEAVY_HITTER_DRIVERS_SQL = """
SELECT driver_id, count(*) AS est_rows,
       count(*) / (SELECT count(*) FROM silver WHERE driver_id IS NOT NULL) AS est_share
FROM silver WHERE driver_id IS NOT NULL GROUP BY driver_id
HAVING count(*) >= 0.05 * (SELECT count(*) FROM silver WHERE driver_id IS NOT NULL)
"""
FARE_RATE_REGRESSION_SQL = f"""
SELECT vehicle_type, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(trip_distance) > 0 THEN regr_intercept(fare_amount, trip_distance) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(trip_distance) > 0 THEN regr_slope(fare_amount, trip_distance) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(trip_distance) > 0 AND var_pop(fare_amount) > 0
            THEN regr_r2(fare_amount, trip_distance) END AS r2
FROM {_DONE} WHERE fare_amount IS NOT NULL AND trip_distance IS NOT NULL AND vehicle_type IS NOT NULL
GROUP BY vehicle_type
"""
FARE_RULE_VIOLATIONS_SQL = f"""
SELECT * FROM (
  SELECT event_id, event_ts, driver_id, trip_distance, trip_minutes, fare_amount,
    list_filter([
      CASE WHEN trip_distance IS NULL OR trip_minutes IS NULL OR fare_amount IS NULL THEN 'missing_measure' END,
      CASE WHEN trip_distance < 1 - 0.005 OR trip_distance > 15 + 0.005 THEN 'distance_out_of_range' END,
      CASE WHEN trip_minutes < 5 - 0.005 OR trip_minutes > 35 + 0.005 THEN 'minutes_out_of_range' END,
      CASE WHEN fare_amount IS NOT NULL AND trip_distance IS NOT NULL AND
                (fare_amount < 3 + 1.2 * trip_distance - 0.005 OR fare_amount > 3 + 2.0 * trip_distance + 0.005)
           THEN 'fare_out_of_range' END], lambda x: x IS NOT NULL) AS violations
  FROM {_DONE})
WHERE len(violations) > 0
"""
PICKUP_GRID_DEMAND_SQL = """
SELECT CAST(event_ts AS DATE) AS day,
       CAST(floor(CAST(round(pickup_lat * 1000000) AS BIGINT) / 10000) AS BIGINT) AS lat_cell,
       CAST(floor(CAST(round(pickup_lng * 1000000) AS BIGINT) / 10000) AS BIGINT) AS lng_cell,
       count(*) AS requests, count(DISTINCT user_id) AS riders
FROM silver WHERE event_type = 'trip_requested' AND pickup_lat IS NOT NULL AND pickup_lng IS NOT NULL
GROUP BY 1, 2, 3
"""
ORIGIN_DESTINATION_MATRIX_SQL = f"""
SELECT CAST(floor(CAST(round(pickup_lat * 1000000) AS BIGINT) / 10000) AS BIGINT) AS origin_lat_cell,
       CAST(floor(CAST(round(pickup_lng * 1000000) AS BIGINT) / 10000) AS BIGINT) AS origin_lng_cell,
       CAST(floor(CAST(round(dropoff_lat * 1000000) AS BIGINT) / 10000) AS BIGINT) AS dest_lat_cell,
       CAST(floor(CAST(round(dropoff_lng * 1000000) AS BIGINT) / 10000) AS BIGINT) AS dest_lng_cell,
       count(*) AS trips, avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare
FROM {_DONE} WHERE pickup_lat IS NOT NULL AND pickup_lng IS NOT NULL
  AND dropoff_lat IS NOT NULL AND dropoff_lng IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
DRIVER_ROLLING_7DAY_REVENUE_SQL = f"""
WITH d AS (SELECT driver_id, CAST(event_ts AS DATE) AS day, count(*) AS trips, sum(fare_amount) AS revenue
           FROM {_DONE} WHERE driver_id IS NOT NULL GROUP BY 1, 2)
SELECT a.driver_id, a.day, CAST(sum(b.trips) AS BIGINT) AS trips_7d, sum(b.revenue) AS revenue_7d
FROM d a JOIN d b ON a.driver_id = b.driver_id AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY 1, 2
"""
REGION_CUMULATIVE_REVENUE_SQL = f"""
WITH d AS (SELECT region, CAST(event_ts AS DATE) AS day, coalesce(sum(fare_amount), 0.0) AS day_revenue
           FROM {_DONE} GROUP BY 1, 2)
SELECT region, day, day_revenue,
       sum(day_revenue) OVER (PARTITION BY region ORDER BY day ROWS UNBOUNDED PRECEDING) AS cumulative_revenue
FROM d
"""
TRIP_DISTANCE_VS_STRAIGHT_LINE_SQL = f"""
SELECT event_id, event_ts, trip_distance, straight_km,
       CASE WHEN straight_km <> 0 THEN trip_distance / straight_km END AS ratio
FROM (SELECT *, 2 * 6371.0088 * asin(sqrt(least(1.0,
        pow(sin((radians(dropoff_lat) - radians(pickup_lat)) / 2), 2)
        + cos(radians(pickup_lat)) * cos(radians(dropoff_lat))
          * pow(sin((radians(dropoff_lng) - radians(pickup_lng)) / 2), 2)))) AS straight_km
      FROM {_DONE} WHERE pickup_lat IS NOT NULL AND pickup_lng IS NOT NULL
        AND dropoff_lat IS NOT NULL AND dropoff_lng IS NOT NULL)
"""
USER_WEEKLY_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(event_ts AS DATE)) AS DATE) AS week
           FROM {_DONE} WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT f.cohort_week, CAST((w.week - f.cohort_week) // 7 AS INTEGER) AS week_offset, s.cohort_size,
       count(*) AS active_riders
FROM w JOIN f USING (user_id) JOIN s USING (cohort_week)
GROUP BY f.cohort_week, week_offset, s.cohort_size
"""
SURGE_DEMAND_CORRELATION_SQL = f"""
WITH x AS (SELECT region, date_trunc('hour', event_ts) AS hour, avg(surge_multiplier) AS avg_surge
           FROM silver WHERE event_type = 'surge_pricing' AND region IS NOT NULL AND surge_multiplier IS NOT NULL
           GROUP BY 1, 2),
y AS (SELECT region, date_trunc('hour', event_ts) AS hour, count(*) AS trips
      FROM {_DONE} WHERE region IS NOT NULL GROUP BY 1, 2)
SELECT region, count(*) AS hours,
       CASE WHEN count(*) >= 2 AND var_pop(avg_surge) > 0 AND var_pop(coalesce(trips, 0)) > 0
            THEN corr(avg_surge, coalesce(trips, 0)) END AS correlation
FROM x LEFT JOIN y USING (region, hour) GROUP BY region
"""
TRIP_SURGE_ASOF_SQL = f"""
WITH s AS (SELECT region, event_ts AS surge_ts, max(surge_multiplier) AS surge_multiplier
           FROM silver WHERE event_type = 'surge_pricing' AND region IS NOT NULL AND surge_multiplier IS NOT NULL
           GROUP BY 1, 2)
SELECT t.event_id, t.event_ts, t.region, t.fare_amount,
       CASE WHEN s.surge_ts >= t.event_ts - INTERVAL 1 HOUR THEN s.surge_multiplier END AS surge_multiplier,
       CASE WHEN s.surge_ts >= t.event_ts - INTERVAL 1 HOUR THEN s.surge_ts END AS surge_ts
FROM {_DONE} t ASOF LEFT JOIN s ON t.region = s.region AND t.event_ts >= s.surge_ts
"""


def surge_exposure_daily(silver: DataFrame) -> DataFrame:
    """Per region and UTC day: completed trips, trips under an announced surge, share and mean multiplier.

    A trip counts as surged when :func:`trip_surge_asof` finds a surge of its
    region within the hour before it.  Trips with a NULL region form their own
    row and are never surged.
    """
    t = trip_surge_asof(silver)
    surged = F.col("surge_multiplier").isNotNull()
    return (t.groupBy("region", utc_day(F.col("event_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(surged).alias("surged_trips"),
                 F.avg("surge_multiplier").alias("avg_multiplier"))
            .withColumn("surged_share", F.col("surged_trips") / F.col("trips")))


def revenue_as_known(arrivals: DataFrame) -> DataFrame:
    """How much of each day's trips and revenue was known at the end of every later day on which more came in.

    ``arrivals`` are silver rows with ``broker_ts, part_no, msg_offset``.  Of
    several messages with one event id the first to arrive counts.
    """
    first = F.min(F.struct("broker_ts", "part_no", "msg_offset", "event_ts", "fare_amount")).alias("first")
    trips = completed_rows(arrivals).groupBy("event_id").agg(first).select("first.*")
    daily = trips.groupBy(utc_day(F.col("event_ts")).alias("event_day"), utc_day(F.col("broker_ts")).alias("known_day")).agg(F.count("*").alias("n"), F.sum("fare_amount").alias("fares"))
    day = Window.partitionBy("event_day")
    so_far = day.orderBy("known_day")
    return daily.select("event_day", "known_day", F.sum("n").over(so_far).alias("trips_known"), F.sum("fares").over(so_far).alias("revenue_known"),
                        (F.sum("n").over(so_far) / F.sum("n").over(day)).alias("share_known"))
