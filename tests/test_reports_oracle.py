"""Reports, analytics, driver views and quality checks against reference SQL run by DuckDB."""

import pytest

from ridelake.operators import analytics as AN
from ridelake.operators import dimensions as D
from ridelake.operators import drivers as DR
from ridelake.operators import quality as QU
from ridelake.operators import reports as RP
from ridelake.operators import silver as S
from ridelake.plans import runs
from ridelake.streaming.jobs import SURGE_SLIDING_WINDOWS_SQL
from tests.support import assert_matches_sql, data_dir, duck

WITH_SILVER = "WITH silver AS (" + S.SILVER_EVENTS_SQL + ")\n"

CASES = [
    ("report_revenue_trend", RP.REPORT_REVENUE_TREND_DAY_SQL),
    ("report_revenue_trend_week", RP.REPORT_REVENUE_TREND_WEEK_SQL),
    ("report_revenue_trend_month", RP.REPORT_REVENUE_TREND_MONTH_SQL),
    ("report_region_demand", RP.REPORT_REGION_DEMAND_SQL),
    ("report_driver_performance", RP.REPORT_DRIVER_PERFORMANCE_SQL),
    ("report_surge_intensity", RP.REPORT_SURGE_INTENSITY_SQL),
    ("revenue_by_payment_type", RP.REVENUE_BY_PAYMENT_TYPE_SQL),
    ("revenue_by_vehicle_type", RP.REVENUE_BY_VEHICLE_TYPE_SQL),
    ("hourly_demand_heatmap", RP.HOURLY_DEMAND_HEATMAP_SQL),
    ("daily_active_riders", RP.DAILY_ACTIVE_RIDERS_SQL),
    ("trip_stage_funnel_daily", RP.TRIP_STAGE_FUNNEL_DAILY_SQL),
    ("user_first_last_seen", RP.USER_FIRST_LAST_SEEN_SQL),
    ("top_drivers_by_region", RP.TOP_DRIVERS_BY_REGION_SQL),
    ("top_riders_by_spend", RP.TOP_RIDERS_BY_SPEND_SQL),
    ("fare_percentiles_by_region", AN.FARE_PERCENTILES_BY_REGION_SQL),
    ("heavy_hitter_drivers", AN.HEAVY_HITTER_DRIVERS_SQL),
    ("fare_rate_regression", AN.FARE_RATE_REGRESSION_SQL),
    ("fare_rule_violations", AN.FARE_RULE_VIOLATIONS_SQL),
    ("pickup_grid_demand", AN.PICKUP_GRID_DEMAND_SQL),
    ("origin_destination_matrix", AN.ORIGIN_DESTINATION_MATRIX_SQL),
    ("driver_rolling_7day_revenue", AN.DRIVER_ROLLING_7DAY_REVENUE_SQL),
    ("region_cumulative_revenue", AN.REGION_CUMULATIVE_REVENUE_SQL),
    ("driver_last_location", DR.DRIVER_LAST_LOCATION_SQL),
    ("driver_status_share", DR.DRIVER_STATUS_SHARE_SQL),
    ("driver_online_sessions", DR.DRIVER_ONLINE_SESSIONS_SQL),
    ("driver_vehicle_conflicts", DR.DRIVER_VEHICLE_CONFLICTS_SQL),
    ("freshness_check", QU.FRESHNESS_CHECK_SQL),
    ("trip_distance_vs_straight_line", AN.TRIP_DISTANCE_VS_STRAIGHT_LINE_SQL),
    ("user_weekly_retention", AN.USER_WEEKLY_RETENTION_SQL),
    ("surge_demand_correlation", AN.SURGE_DEMAND_CORRELATION_SQL),
    ("trip_surge_asof", AN.TRIP_SURGE_ASOF_SQL),
    ("dashboard_cube", RP.DASHBOARD_CUBE_SQL),
    ("dim_driver_history", D.DIM_DRIVER_HISTORY_SQL),
    ("surge_sliding_windows", SURGE_SLIDING_WINDOWS_SQL),
]
BRONZE_CASES = [
    ("duplicate_event_report", QU.DUPLICATE_EVENT_REPORT_SQL),
    ("conflicting_duplicates", QU.CONFLICTING_DUPLICATES_SQL),
    ("timestamp_format_profile", QU.TIMESTAMP_FORMAT_PROFILE_SQL),
    ("unknown_event_types", QU.UNKNOWN_EVENT_TYPES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    base = data_dir(folder)
    df = getattr(runs, name)(spark, base)
    assert_matches_sql(df, duck(base), S.over_silver(sql), tol=1e-7, label=f"{name}@{folder}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", BRONZE_CASES, ids=[c[0] for c in BRONZE_CASES])
def test_bronze_checks_match_reference_sql(spark, folder, name, sql):
    base = data_dir(folder)
    df = getattr(runs, name)(spark, base)
    assert_matches_sql(df, duck(base), sql, label=f"{name}@{folder}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_two_level_sessions_equal_direct(spark, folder):
    from ridelake.operators.drivers import driver_online_sessions, driver_online_sessions_direct
    from tests.support import assert_same_rows, rows_of
    s = runs.silver(spark, data_dir(folder))
    assert_same_rows(rows_of(driver_online_sessions(s)), rows_of(driver_online_sessions_direct(s)))


def test_sessions_cross_midnight(spark):
    import datetime as dt
    from ridelake.operators.drivers import driver_online_sessions
    from ridelake.operators.silver import SILVER_NAMES
    # Made-up pings: a session running across two midnights, one ping exactly 30 minutes later.
    ts = [dt.datetime(2025, 12, 1, 23, 50), dt.datetime(2025, 12, 2, 0, 10), dt.datetime(2025, 12, 2, 23, 45),
          dt.datetime(2025, 12, 3, 0, 5), dt.datetime(2025, 12, 3, 0, 35), dt.datetime(2025, 12, 3, 0, 35)]
    rows = [{c: None for c in SILVER_NAMES} | {"event_id": f"e{i}", "event_type": "driver_location_update",
                                               "event_ts": t, "driver_id": "d", "status": "on_trip"}
            for i, t in enumerate(ts)]
    schema = ("event_id string, event_type string, event_ts timestamp, user_id string, driver_id string, "
              "vehicle_type string, pickup_lat double, pickup_lng double, dropoff_lat double, dropoff_lng double, "
              "trip_distance double, trip_minutes double, fare_amount double, payment_type string, "
              "surge_multiplier double, lat double, lng double, status string, region string")
    df = spark.createDataFrame([tuple(r[c] for c in SILVER_NAMES) for r in rows], schema)
    got = sorted(tuple(r) for r in driver_online_sessions(df).collect())
    m30 = dt.timedelta(minutes=30)
    assert got == [("d", ts[0], ts[1] + m30, 2, 2), ("d", ts[2], ts[3] + m30, 2, 2), ("d", ts[4], ts[5] + m30, 2, 2)]
