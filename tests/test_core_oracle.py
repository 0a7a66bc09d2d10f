"""Silver, dimensions and facts against reference SQL run by DuckDB on the same tables."""

import pytest

from ridelake.operators import dimensions as D
from ridelake.operators import facts as FA
from ridelake.operators import silver as S
from ridelake.plans import runs
from tests.support import assert_matches_sql, data_dir, duck

WITH_SILVER = "WITH silver AS (" + S.SILVER_EVENTS_SQL + ")\n"

CASES = [
    ("silver_events", S.SILVER_EVENTS_SQL),
    ("silver_reject_quarantine", S.SILVER_REJECT_QUARANTINE_SQL),
    ("silver_dedup", S.SILVER_DEDUP_SQL),
    ("dim_user", WITH_SILVER + D.DIM_USER_SQL),
    ("dim_driver", WITH_SILVER + D.DIM_DRIVER_SQL),
    ("dim_region", WITH_SILVER + D.DIM_REGION_SQL),
    ("dim_date", WITH_SILVER + D.DIM_DATE_SQL),
    ("dim_driver_enriched", WITH_SILVER + D.DIM_DRIVER_ENRICHED_SQL),
    ("fact_trips", WITH_SILVER + FA.FACT_TRIPS_SQL),
    ("fact_trips_completed", WITH_SILVER + FA.FACT_TRIPS_COMPLETED_SQL),
    ("fact_driver_daily_metrics", WITH_SILVER + FA.FACT_DRIVER_DAILY_METRICS_SQL),
    ("fact_user_daily_metrics", WITH_SILVER + FA.FACT_USER_DAILY_METRICS_SQL),
    ("fact_surge_events", WITH_SILVER + FA.FACT_SURGE_EVENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    base = data_dir(folder)
    df = getattr(runs, name)(spark, base)
    assert_matches_sql(df, duck(base), sql, label=f"{name}@{folder}")


def test_dedup_by_struct_minimum_equals_window(spark):
    from tests.support import assert_same_rows, rows_of
    s = runs.silver(spark, data_dir("odd"))
    assert_same_rows(rows_of(S.silver_dedup(s)), rows_of(S.silver_dedup_window(s)))
    once = S.silver_dedup(s)
    assert_same_rows(rows_of(S.silver_dedup(once)), rows_of(once))
