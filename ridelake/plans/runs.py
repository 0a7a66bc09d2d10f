"""Each query of the library as a function of (spark, folder of tables).

The folder holds one Parquet table per name (``bronze_events.parquet``,
``topic_messages.parquet``, ``landing_lines.parquet``, ``driver_roster.parquet``).
These functions only wire inputs to operators; the operators do the work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import analytics as AN
from ridelake.operators import dimensions as dims
from ridelake.operators import drivers as DR
from ridelake.operators import facts
from ridelake.operators import quality as QU
from ridelake.operators import regions as RG
from ridelake.operators import reports as RP
from ridelake.operators import silver as silver_ops
from ridelake.session import materialize, read_table, scratch_dir, spread, use_utc
from ridelake.sources import landing as LA
from ridelake.sources import topic as TP


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, base_dir, "topic_messages"), spark)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, base_dir, "landing_lines"), spark)


def bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw event table, with the session pinned to UTC."""
    use_utc(spark)
    return read_table(spark, base_dir, "bronze_events")


def silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean bronze rows."""
    return silver_ops.silver_events(bronze(spark, base_dir))


def silver_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean bronze: parsed UTC event time, region last, rows missing id, type or time dropped."""
    return materialize(silver(spark, base_dir), "silver-events")


def silver_reject_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bronze row that silver drops, unchanged, with the rules it breaks."""
    return materialize(silver_ops.silver_reject_quarantine(bronze(spark, base_dir)), "silver-rejects")


def silver_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One silver row per event_id, chosen deterministically."""
    return materialize(silver_ops.silver_dedup(silver(spark, base_dir)), "silver-dedup")


def dim_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-NULL user_id of any event type, with user_sk = md5(user_id)."""
    return materialize(dims.dim_user(silver(spark, base_dir)), "dim-user")


def dim_driver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-NULL driver_id, including drivers seen only in location updates."""
    return materialize(dims.dim_driver(silver(spark, base_dir)), "dim-driver")


def dim_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-NULL region text, byte for byte (no trimming or case folding)."""
    return materialize(dims.dim_region(silver(spark, base_dir)), "dim-region")


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per observed UTC day (no gap filling) with calendar parts."""
    return materialize(dims.dim_date(silver(spark, base_dir)), "dim-date")


def dim_driver_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """dim_driver with the roster's vehicle type and rating."""
    return dims.dim_driver_enriched(silver(spark, base_dir),
                                    read_table(spark, base_dir, "driver_roster"))


def fact_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """fact_trips_completed without the natural user and driver ids."""
    return materialize(facts.fact_trips(silver(spark, base_dir)), "fact-trips")


def fact_trips_completed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per completed silver row with four dimension keys and natural ids."""
    return materialize(facts.fact_trips_completed(silver(spark, base_dir)), "fact-trips-completed")


def fact_driver_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed trips per driver, UTC day and region."""
    return materialize(facts.fact_driver_daily_metrics(silver(spark, base_dir)), "fact-driver-daily-metrics")


def fact_user_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and UTC day over all event types."""
    return materialize(facts.fact_user_daily_metrics(silver(spark, base_dir)), "fact-user-daily-metrics")


def fact_surge_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surge rows per region and UTC event hour: average, maximum and count."""
    return materialize(facts.fact_surge_events(silver(spark, base_dir)), "fact-surge-events")




def report_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed trips and revenue per UTC day (the dashboard's default grain)."""
    return RP.report_revenue_trend(silver(spark, base_dir), "day")


def report_revenue_trend_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed trips and revenue per ISO week, each week named by its Monday."""
    return RP.report_revenue_trend(silver(spark, base_dir), "week")


def report_revenue_trend_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed trips and revenue per calendar month."""
    return RP.report_revenue_trend(silver(spark, base_dir), "month")


def report_region_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed trips, distinct riders and revenue per region (NULL region is a row)."""
    return RP.report_region_demand(silver(spark, base_dir))


def report_driver_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per known driver: trips, active days, revenue, average fare and revenue per minute."""
    return RP.report_driver_performance(facts.driver_day_region_sums(silver(spark, base_dir)))


def report_surge_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surge rows per region and UTC hour of day: count, maximum and row-weighted average."""
    return RP.report_surge_intensity(silver(spark, base_dir))


def revenue_by_payment_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed trips and revenue per payment type with its share of all revenue."""
    return RP.revenue_by_payment_type(silver(spark, base_dir))


def revenue_by_vehicle_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed trips, revenue and averages per (region, vehicle_type)."""
    return RP.revenue_by_vehicle_type(silver(spark, base_dir))


def hourly_demand_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed trips and revenue per region, weekday (Sunday 0) and UTC hour of day."""
    return RP.hourly_demand_heatmap(silver(spark, base_dir))


def daily_active_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct active, requesting and completing riders per UTC day."""
    return RP.daily_active_riders(silver(spark, base_dir))


def trip_stage_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day with trip-stage rows: rows of each stage and completed / requested."""
    return RP.trip_stage_funnel_daily(silver(spark, base_dir))


def user_first_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rider: first and last event time, active UTC days, completed trips and lifetime fare."""
    return RP.user_first_last_seen(silver(spark, base_dir))


def top_drivers_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """The k highest-earning drivers of each region by completed-trip revenue."""
    return RP.top_drivers_by_region(silver(spark, base_dir))


def top_riders_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The k riders with the highest total completed-trip fare (0 when all NULL), ties to the smaller user_id."""
    return RP.top_riders_by_spend(silver(spark, base_dir))


def fare_percentiles_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact nearest-rank median, p90 and p99 of completed fares per region."""
    return AN.fare_percentiles_by_region(silver(spark, base_dir))


def approx_fare_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of completed fares per region."""
    return AN.approx_fare_quantiles(silver(spark, base_dir))


def approx_distinct_riders_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct riders per UTC day and region with a HyperLogLog++ sketch."""
    return AN.approx_distinct_riders_daily(silver(spark, base_dir))


def heavy_hitter_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drivers holding at least ``share`` of all driver rows, with their counts and shares."""
    return AN.heavy_hitter_drivers(silver(spark, base_dir))


def fare_rate_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line fare = intercept + slope * distance per vehicle type."""
    return AN.fare_rate_regression(silver(spark, base_dir))


def fare_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed rows breaking the app's pricing ranges, with the rules they break."""
    return AN.fare_rule_violations(silver(spark, base_dir))


def trip_distance_vs_straight_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported distance of each completed trip against the great-circle distance."""
    return AN.trip_distance_vs_straight_line(silver(spark, base_dir))


def pickup_grid_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip requests and distinct riders per 0.01-degree pickup cell and UTC day."""
    return AN.pickup_grid_demand(silver(spark, base_dir))


def origin_destination_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed trips between pickup and dropoff cells with average distance and fare."""
    return AN.origin_destination_matrix(silver(spark, base_dir))


def driver_rolling_7day_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver and day with completed trips: trips and revenue over that day and the six before."""
    return AN.driver_rolling_7day_revenue(silver(spark, base_dir))


def region_cumulative_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue and its running total per region (NULL region is its own series)."""
    return AN.region_cumulative_revenue(silver(spark, base_dir))


def user_weekly_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly rider retention by cohort."""
    return AN.user_weekly_retention(silver(spark, base_dir))


def surge_demand_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region: Pearson correlation of hourly average surge with hourly completed trips."""
    return AN.surge_demand_correlation(silver(spark, base_dir))


def trip_surge_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attach to each completed trip the latest surge announced in its region within the hour before."""
    return AN.trip_surge_asof(silver(spark, base_dir))


def driver_last_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest known position and status of every driver from location updates."""
    return DR.driver_last_location(silver(spark, base_dir))


def driver_status_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location pings per driver and UTC day by status, and the share on trips."""
    return DR.driver_status_share(silver(spark, base_dir))


def driver_online_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity sessions of each driver: pings less than ``gap_minutes`` apart belong together."""
    return DR.driver_online_sessions(silver(spark, base_dir))


def driver_vehicle_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drivers whose events report several vehicle types, or one type that differs from the roster."""
    return DR.driver_vehicle_conflicts(silver(spark, base_dir), read_table(spark, base_dir, "driver_roster"))


def driver_rating_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each driver's rating recovered from raw topic messages and compared with the roster."""
    use_utc(spark)
    decoded = TP.decode_driver_ratings(_messages(spark, base_dir))
    return DR.driver_rating_recovery(decoded, read_table(spark, base_dir, "driver_roster"))


def duplicate_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids present in two or more bronze rows, with copies and distinct versions."""
    return QU.duplicate_event_report(bronze(spark, base_dir))


def conflicting_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For ids whose copies disagree: each differing column and its number of distinct values."""
    return QU.conflicting_duplicates(bronze(spark, base_dir))


def timestamp_format_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How bronze event times are written: rows per format class."""
    return QU.timestamp_format_profile(bronze(spark, base_dir))


def unknown_event_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze rows whose event_type is not one of the six known types, per raw value."""
    return QU.unknown_event_types(bronze(spark, base_dir))


def freshness_check(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Freshness as of ``as_of`` (default: the newest silver event time, i.e. "as of the data")."""
    s = silver(spark, base_dir)
    if as_of is None:
        as_of = s.agg(F.max("event_ts").alias("m")).first()["m"] or dt.datetime(1970, 1, 1)
    return QU.freshness_check(spark, s, as_of)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival hour: accepted messages with a valid event time, late counts and worst lag."""
    use_utc(spark)
    return QU.late_arrival_report(TP.events_decode(_messages(spark, base_dir)))


def schema_drift_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level keys and their JSON types across accepted messages."""
    use_utc(spark)
    return QU.schema_drift_keys(_messages(spark, base_dir))


def region_name_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map each raw region text to a normalised key and a canonical spelling."""
    return RG.region_name_conform(silver(spark, base_dir))


def report_region_demand_conformed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed trips, distinct riders and revenue per canonical region."""
    s = silver(spark, base_dir)
    return RG.report_region_demand_conformed(s, RG.region_name_conform(s))


def events_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON object per row holding every column by name, NULLs written as JSON null; published as text files and read from there."""
    path = scratch_dir(spark, "messages")
    TP.publish_text(TP.events_encode(bronze(spark, base_dir)), path)
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "message")


def landing_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per landing object: folder date and hour, whether the loader reads it, line counts."""
    use_utc(spark)
    return LA.landing_file_inventory(_lines(spark, base_dir))


def landing_malformed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of a .json object that the bronze load skips, with the reason."""
    use_utc(spark)
    return materialize(LA.landing_malformed_quarantine(_lines(spark, base_dir)), "landing-rejects")


# ------------------------------------------------------------------------
# Jobs that write: each run uses a fresh folder under the checkpoint root.

def _scratch(spark: SparkSession, label: str) -> str:
    from ridelake.session import scratch_dir
    return scratch_dir(spark, label)


def _topic_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    from ridelake.session import table_path
    from ridelake.streaming.common import stream_glob
    use_utc(spark)
    return TP.message_table_stream(spark, stream_glob(table_path(base_dir, "topic_messages")))


def events_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode the recorded topic as a stream into a checkpointed Parquet sink and read it back."""
    from ridelake.streaming.common import run_available
    work = _scratch(spark, "events_decode")
    q = (TP.events_decode(_topic_stream(spark, base_dir)).writeStream.format("parquet")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
         .start(f"{work}/decoded"))
    run_available(q)
    return spark.read.parquet(f"{work}/decoded")


def land_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the accepted topic messages by arrival hour and read the landed lines back."""
    from ridelake.streaming.jobs import topic_to_landing as job
    work = _scratch(spark, "land_partitioned")
    job(_topic_stream(spark, base_dir), f"{work}/landing", f"{work}/checkpoint")
    return LA.read_landed(spark, f"{work}/landing", small=True)


def topic_to_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole topic-to-landing stream (decode, then land by arrival hour); landed lines."""
    return land_partitioned(spark, base_dir)


def topic_landing_to_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole scheduled job from topic to gold: what became of the messages of each arrival hour."""
    from ridelake.plans.pipeline import topic_landing_to_gold as job
    return job(_topic_stream(spark, base_dir), _scratch(spark, "topic_landing_to_gold"))


def topic_to_bronze_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topic straight into a bronze table and read the table back."""
    from ridelake.sources.bronze import read_bronze
    from ridelake.streaming.jobs import topic_to_bronze
    work = _scratch(spark, "topic_to_bronze")
    topic_to_bronze(_topic_stream(spark, base_dir), f"{work}/bronze", f"{work}/checkpoint")
    return read_bronze(spark, f"{work}/bronze")


def bronze_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conform the accepted lines of the landing zone's .json objects to bronze columns."""
    use_utc(spark)
    lines = _lines(spark, base_dir).where(F.col("object_key").endswith(".json"))
    return LA.bronze_conform(LA.accept_lines(lines))


def gold_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write silver, four dimensions and five facts as a new published version; row counts."""
    from ridelake.plans.gold import gold_refresh as job
    return job(spark, bronze(spark, base_dir), _scratch(spark, "gold"))


def gold_refresh_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """As gold_refresh, on silver reduced to one row per event_id, so replays stop inflating counts."""
    from ridelake.plans.gold import gold_refresh as job
    return job(spark, bronze(spark, base_dir), _scratch(spark, "gold_dedup"), dedup=True)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality checks of bronze and of the gold tables written from it, stored beside those tables."""
    from ridelake.plans import gold
    b, target = bronze(spark, base_dir), _scratch(spark, "gold")
    gold.gold_refresh(spark, b, target)
    return gold.check_tables(b, f"{target}/{gold.current_version(spark, target)}")


def gold_publish_checked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold with quality enforced: where each day's bronze rows went before the tables were tested and published."""
    from ridelake.plans.gold import publish_checked
    return publish_checked(spark, bronze(spark, base_dir), _scratch(spark, "gold_checked"))


def silver_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write silver partitioned by day, rerun a one-week range, and read the table back."""
    from ridelake.plans.gold import read_partitioned_silver
    from ridelake.plans.gold import silver_partitioned_write as job
    path = _scratch(spark, "silver_by_day")
    s = silver(spark, base_dir)
    job(s, path)
    first = s.agg(F.min("event_ts").alias("m")).first()["m"]
    if first is not None:
        start = first.date()
        job(s, path, str(start), str(start + dt.timedelta(days=6)))
    return read_partitioned_silver(spark, path)


def surge_sliding_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the sliding-window surge level (every window, nothing dropped)."""
    from ridelake.streaming.jobs import surge_sliding
    return surge_sliding(silver(spark, base_dir))


def trip_minutes_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip-duration predictions from distance, region, vehicle type and hour, with a hash split."""
    from ridelake.operators.models import trip_minutes_model as model
    return model(silver(spark, base_dir))


def surge_forecast_next_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-hour average surge per region from recent hourly surge and requests."""
    from ridelake.operators.models import surge_forecast_next_hour as model
    return model(silver(spark, base_dir))


def pickup_hotspot_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup hotspots of requested trips from k-means over pickup coordinates."""
    from ridelake.operators.models import pickup_hotspot_clusters as model
    return model(silver(spark, base_dir))


def trip_stage_stitching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole trips from their stages: when each began, how long riders waited and rode."""
    from ridelake.operators.trips import trips_by_id
    use_utc(spark)
    return trips_by_id(read_table(spark, base_dir, "trip_events"))


def driver_trip_time_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each driver is on trips per UTC day, overlaps counted once, and the most trips at one time."""
    from ridelake.operators.trip_time import driver_trip_time_daily as trip_time
    return trip_time(trip_stage_stitching(spark, base_dir))


def surge_exposure_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and UTC day: completed trips, trips under an announced surge, share and mean multiplier."""
    return AN.surge_exposure_daily(silver(spark, base_dir))


def event_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event type: how far broker arrival lags event time, for accepted messages with a valid time."""
    return QU.event_lag_profile(TP.events_decode(_messages(spark, base_dir)))


def trip_wait_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and region: how many requested trips reach each stage, and how long riders wait for the pickup."""
    from ridelake.operators.trips import trip_wait_by_region as waits
    use_utc(spark)
    return waits(read_table(spark, base_dir, "trip_events"))


def open_trips_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The board of trips not yet completed, kept current from the stream of trip events."""
    from ridelake.plans.incremental import OPEN_TRIPS, keep_current, read_stored
    from ridelake.session import table_path
    from ridelake.streaming.common import stream_glob, trip_event_stream
    use_utc(spark)
    work = _scratch(spark, "open_trips")
    keep_current(trip_event_stream(spark, stream_glob(table_path(base_dir, "trip_events"))), [OPEN_TRIPS], work, f"{work}-checkpoint")
    return read_stored(spark, work, OPEN_TRIPS)


def stalled_trip_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips that stayed in one stage for too long, and when they went on, from the stream of trip events."""
    from ridelake.plans.incremental import read_stored
    from ridelake.session import table_path
    from ridelake.streaming import alerts
    from ridelake.streaming.common import stream_glob, trip_event_stream
    use_utc(spark)
    work = _scratch(spark, "stalled_trips")
    alerts.stalled_trip_alerts(trip_event_stream(spark, stream_glob(table_path(base_dir, "trip_events"))), work, f"{work}-checkpoint")
    return read_stored(spark, work, alerts.ALERTS)


def _region_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored daily summaries of all regions."""
    from ridelake.operators.summaries import region_day_summaries
    return materialize(region_day_summaries(silver(spark, base_dir)), "region-days")


def region_rolling_28day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Riders, trips and fare percentiles per region over the 28 days up to each day, from daily summaries."""
    from ridelake.operators.summaries import region_rolling_days
    return region_rolling_days(_region_days(spark, base_dir))


def rider_overlap_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """About how many riders any two regions share in each week, from daily summaries."""
    from ridelake.operators.summaries import rider_overlap
    return rider_overlap(_region_days(spark, base_dir))


def gold_version_changes(spark: SparkSession, base_dir: str, since: dt.datetime = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Every gold row that messages arriving from ``since`` on add, remove or change."""
    from ridelake.plans.changes import gold_version_changes as job
    rows = materialize(LA.bronze_conform(TP.event_payloads(_messages(spark, base_dir), ("broker_ts",)), keep=("broker_ts",)), "arrived")
    return job(spark, rows.where(F.col("broker_ts") < F.lit(since)), rows, _scratch(spark, "gold_versions"))


def trip_table_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns of the trip events identify a row, and which determine others."""
    from ridelake.operators.dependencies import table_dependencies
    use_utc(spark)
    return table_dependencies(read_table(spark, base_dir, "trip_events"))


def dashboard_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed trips, riders and revenue for every combination of day, region, vehicle and payment type."""
    return RP.dashboard_cube(silver(spark, base_dir))


def revenue_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """How complete each day's trips and revenue were as late messages came in."""
    use_utc(spark)
    arrival = ("broker_ts", "part_no", "msg_offset")
    accepted = TP.event_payloads(_messages(spark, base_dir), arrival)
    return AN.revenue_as_known(silver_ops.silver_events(LA.bronze_conform(accepted, keep=arrival), arrival))


def dim_driver_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The driver dimension with history, written as a table: which vehicle type each driver drove when."""
    return materialize(dims.dim_driver_history(silver(spark, base_dir)), "dim-driver-history")


def nearest_driver_at_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each trip request: the free drivers within 5 km, and the nearest."""
    from ridelake.operators.nearby import nearest_driver_at_request as nearest
    return nearest(silver(spark, base_dir))
