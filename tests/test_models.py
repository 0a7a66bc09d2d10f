"""Model-style queries: held-out accuracy against trivial baselines, and brute-force stitching."""

import collections
import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ridelake.operators import models as M
from ridelake.operators.silver import silver_dedup
from ridelake.operators.trips import trip_stage_stitching, trips_by_id
from ridelake.plans import runs
from tests.support import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def silver(spark):
    return runs.silver(spark, data_dir("sf0.01"))


def test_trip_minutes_model_beats_mean_on_held_out_rows(silver):
    pred = M.trip_minutes_model(silver)
    train_mean = pred.where("split = 'train'").agg(F.avg("trip_minutes")).first()[0]
    test = pred.where("split = 'test'")
    assert test.count() > 50
    model_mae = test.agg(F.avg(F.abs(F.col("predicted_minutes") - F.col("trip_minutes")))).first()[0]
    base_mae = test.agg(F.avg(F.abs(F.lit(train_mean) - F.col("trip_minutes")))).first()[0]
    assert model_mae <= base_mae * 1.05
    assert pred.count() == silver.where("event_type = 'trip_completed' and trip_minutes is not null "
                                        "and trip_distance is not null").count()


def _trip_errors(spark, minutes_of):
    """Mean errors on held-out trips of the model and of the mean; the trips are made up."""
    rng = random.Random(11)
    start = dt.datetime(2025, 12, 1)
    rows = []
    for i in range(1500):
        km, region, vehicle = rng.uniform(1, 30), rng.choice(["north", "south", None]), rng.choice(["sedan", "bike"])
        rows.append((f"e{i}", "trip_completed", start + dt.timedelta(minutes=17 * i), km, minutes_of(rng, km, region), region, vehicle))
    pred = M.trip_minutes_model(spark.createDataFrame(
        rows, "event_id string, event_type string, event_ts timestamp, trip_distance double, trip_minutes double, region string, vehicle_type string"))
    mean = pred.where("split = 'train'").agg(F.avg("trip_minutes")).first()[0]
    error = lambda c: F.avg(F.abs(c - F.col("trip_minutes")))
    return pred.where("split = 'test'").agg(error(F.col("predicted_minutes")), error(F.lit(mean))).first()


def test_trip_minutes_model_learns_distance_and_region_but_not_noise(spark):
    model, mean = _trip_errors(spark, lambda rng, km, region: 2.0 * km + (15 if region == "south" else 0) + rng.uniform(-1, 1))
    assert model < mean / 10
    model, mean = _trip_errors(spark, lambda rng, km, region: rng.uniform(5, 60))
    assert model > mean * 0.9


def _surge_rows(spark, levels):
    """Made-up surge events: one an hour in one region, the third hour of every fifty left out."""
    start = dt.datetime(2025, 12, 1, 0, 30)
    rows = [("surge_pricing", start + dt.timedelta(hours=h), "north", level) for h, level in enumerate(levels) if h % 50 != 3]
    return spark.createDataFrame(rows, "event_type string, event_ts timestamp, region string, surge_multiplier double")


def _held_out_errors(forecast):
    """Mean errors on later hours of the forecast and of repeating the last value."""
    test = forecast.where("split = 'test' and actual_next_surge is not null")
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_next_surge")))
    return test.agg(error("forecast_surge"), error("avg_surge")).first()


def test_surge_forecast_learns_a_wave_but_not_noise(spark):
    wave = [1.5 + 0.5 * math.sin(h / 3) for h in range(400)]
    forecast = M.surge_forecast_next_hour(_surge_rows(spark, wave))
    model, last_value = _held_out_errors(forecast)
    assert model < last_value / 3
    assert forecast.where("actual_next_surge is null").count() == 8 + 1  # before each gap, and at the end
    random.Random(5).shuffle(wave)
    shuffled, _ = _held_out_errors(M.surge_forecast_next_hour(_surge_rows(spark, wave)))
    assert shuffled > 5 * model


def test_surge_forecast_on_events(silver):
    forecast = M.surge_forecast_next_hour(silver)
    model, last_value = _held_out_errors(forecast)
    assert model < last_value


def test_hotspot_clusters_cover_every_pickup(silver):
    k = M.pickup_hotspot_clusters(silver, k=5)
    n = silver.where("event_type = 'trip_requested' and pickup_lat is not null and pickup_lng is not null "
                     "and not (pickup_lat = 0 and pickup_lng = 0)").count()
    rows = k.collect()
    assert sum(r.pickups for r in rows) == n
    assert len(rows) <= 5
    lat_lo, lat_hi = silver.where("pickup_lat <> 0").agg(F.min("pickup_lat"), F.max("pickup_lat")).first()
    assert all(lat_lo <= r.center_lat <= lat_hi for r in rows)


def test_stitching_matches_python_rule(spark):
    s = silver_dedup(runs.silver(spark, data_dir("odd")))
    rows = s.where("event_type in ('trip_requested','driver_assigned','trip_started','trip_completed') "
                   "and user_id is not null and driver_id is not null").collect()
    by_pair = collections.defaultdict(list)
    for r in rows:
        by_pair[(r.user_id, r.driver_id)].append(r)
    want = []
    for (u, d), evs in by_pair.items():
        evs.sort(key=lambda r: (r.event_ts, r.event_type, r.event_id))
        trips = []
        for r in evs:
            if r.event_type == "trip_requested":
                trips.append([r])
            elif trips:
                trips[-1].append(r)
        for t in trips:
            req = t[0]
            inside = [r for r in t if r.event_ts <= req.event_ts + dt.timedelta(hours=2)]

            def first(stage):
                ts = [r.event_ts for r in inside if r.event_type == stage]
                return min(ts) if ts else None

            a, st, c = first("driver_assigned"), first("trip_started"), first("trip_completed")
            want.append((req.event_id, u, d, req.event_ts, a, st, c,
                         (a - req.event_ts).total_seconds() if a and a >= req.event_ts else None,
                         (c - st).total_seconds() if c and st and c >= st else None,
                         a is not None and st is not None and c is not None))
    got = [(r.request_id, r.user_id, r.driver_id, r.requested_ts, r.assigned_ts, r.started_ts,
            r.completed_ts, r.wait_seconds, r.ride_seconds, r.complete)
           for r in trip_stage_stitching(s).collect()]
    assert_same_rows(got, want)


def test_trips_by_id(spark):
    rows = [
        (1, "a", "trip_requested", None, "2025-12-01T10:00:00Z"), (1, "b", "trip_started", "d2", "2025-12-01T10:05:00.5Z"), (1, "c", "trip_started", "d1", "2025-12-01T10:05:00.5Z"),
        (1, "c", "trip_started", "d1", "2025-12-01T10:05:00.5Z"), (1, "d", "trip_started", None, "2025-12-01T10:06:00Z"), (2, "e", "trip_completed", None, "2025-12-01T11:00:00Z"),
        (2, "f", "driver_assigned", "d3", "2025-12-01T10:00:00Z"), (3, "g", "surge_pricing", "d", "2025-12-01T10:00:00Z"), (4, "h", "trip_started", "d", "never"), (None, "i", "trip_started", "d", "2025-12-01T10:00:00Z"),
    ]
    events = spark.createDataFrame(rows, "trip_id long, event_id string, event_type string, driver_id string, timestamp string")
    got = {r.trip_id: (r.last_stage, r.driver_id, r.wait_seconds, r.ride_seconds) for r in trips_by_id(events).collect()}
    assert got == {1: ("trip_started", "d1", 300.5, None), 2: ("trip_completed", None, None, None)}
