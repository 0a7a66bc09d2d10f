"""A hand-written set of sixteen landing lines with hand-computed gold results.

The events below are made up for the test; natural keys stand in for ids.
"""

import datetime as dt
import hashlib

import pytest

from ridelake.operators import dimensions as D
from ridelake.operators import facts as FA
from ridelake.operators.silver import silver_dedup, silver_events
from ridelake.sources import landing as LA
from ridelake.sources.bronze import bronze_rows

LINES = [
    '{"event_id":"e01","event_type":"trip_requested","timestamp":"2025-12-07T10:00:00.000001Z","user_id":"u1","driver_id":"d1","driver_rating":4.5,"region":"North","trip_distance":0,"trip_minutes":0,"fare_amount":0,"payment_type":null}',
    '{"event_id":"e02","event_type":"driver_assigned","timestamp":"2025-12-07T10:01:00Z","user_id":"u1","driver_id":"d1","region":"North","trip_distance":0,"trip_minutes":0,"fare_amount":0}',
    '{"event_id":"e03","event_type":"trip_started","timestamp":"2025-12-07T10:05:00Z","user_id":"u1","driver_id":"d1","region":"North","trip_distance":0,"trip_minutes":0,"fare_amount":0}',
    '{"event_id":"e04","event_type":"trip_completed","timestamp":"2025-12-07T10:25:00Z","user_id":"u1","driver_id":"d1","region":"North","trip_distance":10.0,"trip_minutes":20,"fare_amount":20.0,"payment_type":"cash"}',
    '{"event_id":"e05","event_type":"trip_completed","timestamp":"2025-12-07T11:00:00Z","user_id":"u2","driver_id":"d1","region":"South","trip_distance":5.0,"trip_minutes":10,"fare_amount":10.0}',
    '{"event_id":"e05","event_type":"trip_completed","timestamp":"2025-12-07T11:00:00Z","user_id":"u2","driver_id":"d1","region":"South","trip_distance":5.0,"trip_minutes":10,"fare_amount":10.0}',
    '{"event_id":"e06","event_type":"trip_completed","timestamp":"2025-12-29T09:00:00Z","user_id":"u2","trip_distance":2.0,"trip_minutes":5,"fare_amount":6.0}',
    '{"event_id":"e07","event_type":"surge_pricing","timestamp":"2025-12-07T10:10:00Z","region":"North","surge_multiplier":1.5}',
    '{"event_id":"e08","event_type":"surge_pricing","timestamp":"2025-12-07T10:59:59.999999Z","region":"North","surge_multiplier":2.5}',
    '{"event_id":"e09","event_type":"surge_pricing","timestamp":"2025-12-07T11:00:00Z","region":"North","surge_multiplier":1.25}',
    '{"event_id":"e10","event_type":"driver_location_update","timestamp":"2025-12-07T10:30:00Z","driver_id":"d2","lat":43.65,"lng":-79.38,"status":"online"}',
    '{"event_id":"e11","event_type":"something_new","timestamp":"2025-12-07T10:40:00Z","user_id":"u3"}',
    '{"event_id":null,"event_type":"trip_completed","timestamp":"2025-12-07T12:00:00Z","user_id":"u9"}',
    '{"event_id":"e12","timestamp":"2025-12-07T12:00:00Z","user_id":"u9"}',
    '{"event_id":"e13","event_type":"trip_completed","timestamp":"not-a-time","user_id":"u9"}',
    '{"event_id":"e14","event_type":"trip_comp',
]


def md5(s):
    return hashlib.md5(s.encode("utf-8")).hexdigest()


@pytest.fixture(scope="module")
def silver(spark):
    lines = spark.createDataFrame([("landing/golden.json", i + 1, t) for i, t in enumerate(LINES)],
                                  LA.LINES_SCHEMA)
    bronze = bronze_rows(LA.bronze_conform(LA.accept_lines(lines)))
    assert bronze.count() == 15
    return silver_events(bronze).cache()


def test_counts(silver):
    assert silver.count() == 12
    assert silver_dedup(silver).count() == 11
    assert D.dim_user(silver).count() == 3
    assert D.dim_driver(silver).count() == 2
    assert D.dim_region(silver).count() == 2
    assert FA.fact_trips(silver).count() == 4
    assert FA.fact_trips_completed(silver).count() == 4


def test_dim_date(silver):
    rows = sorted((tuple(r) for r in D.dim_date(silver).collect()), key=lambda r: r[1])
    assert rows == [
        (md5("2025-12-07"), dt.date(2025, 12, 7), 2025, 12, 7, 0, 49),
        (md5("2025-12-29"), dt.date(2025, 12, 29), 2025, 12, 29, 1, 1),
    ]


def test_driver_daily(silver):
    rows = {(r.driver_sk, r.region_sk): r for r in FA.fact_driver_daily_metrics(silver).collect()}
    north = rows[(md5("d1"), md5("North"))]
    assert north.driver_daily_sk == md5("d12025-12-07")
    assert (north.trips_completed, north.total_distance, north.total_revenue, north.avg_fare) == (1, 10.0, 20.0, 20.0)
    south = rows[(md5("d1"), md5("South"))]
    assert south.driver_daily_sk == md5("d12025-12-07")
    assert (south.trips_completed, south.total_distance, south.total_trip_minutes, south.avg_fare,
            south.avg_distance) == (2, 10.0, 20.0, 10.0, 5.0)
    none = rows[(None, None)]
    assert none.driver_daily_sk is None and none.date_sk == md5("2025-12-29")
    assert (none.trips_completed, none.total_revenue) == (1, 6.0)


def test_user_daily(silver):
    rows = {(r.user_sk, r.date_sk): r for r in FA.fact_user_daily_metrics(silver).collect()}
    u1 = rows[(md5("u1"), md5("2025-12-07"))]
    assert (u1.total_events, u1.requests, u1.starts, u1.completions, u1.total_fare, u1.avg_fare) == (4, 1, 1, 1, 20.0, 5.0)
    u3 = rows[(md5("u3"), md5("2025-12-07"))]
    assert (u3.total_events, u3.completions, u3.total_fare, u3.avg_fare) == (1, 0, None, None)
    assert len(rows) == 4


def test_surge(silver):
    rows = sorted((r.hour_bucket, r.avg_surge, r.max_surge, r.surge_event_count, r.surge_sk)
                  for r in FA.fact_surge_events(silver).collect())
    assert rows == [
        (dt.datetime(2025, 12, 7, 10), 2.0, 2.5, 2, md5("North2025-12-07 10:00:00")),
        (dt.datetime(2025, 12, 7, 11), 1.25, 1.25, 1, md5("North2025-12-07 11:00:00")),
    ]


def test_invariants(silver):
    trips = FA.fact_trips(silver)
    dd = FA.fact_driver_daily_metrics(silver)
    ud = FA.fact_user_daily_metrics(silver)
    assert dd.agg({"trips_completed": "sum"}).first()[0] == trips.count()
    assert ud.agg({"completions": "sum"}).first()[0] == trips.where("user_sk is not null").count()
    full = FA.fact_trips_completed(silver).drop("user_id", "driver_id").select(*trips.columns)
    assert sorted(map(tuple, full.collect()), key=str) == sorted(map(tuple, trips.collect()), key=str)
