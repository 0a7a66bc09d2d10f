"""Region summaries, surge responses and typos against plain versions of their definitions."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ridelake.functions.text import region_key_text
from ridelake.operators import summaries as SU
from ridelake.operators.regions import repair_region_names
from ridelake.operators.silver import silver_events
from ridelake.operators.surge import merge_surge_and_requests, surge_and_requests, surge_response
from tests.support import assert_same_rows, data_dir, rows_of


@pytest.fixture(scope="module")
def silver(spark):
    return silver_events(spark.read.parquet(f"{data_dir('odd')}/bronze_events.parquet")).cache()


@pytest.fixture(scope="module")
def summaries(silver):
    return SU.region_day_summaries(silver).cache()


def near(estimate, exact, share, of):
    assert abs(estimate - exact) <= max(1, share * of), (estimate, exact)


def test_rolling_days(silver, summaries):
    rows = [(region_key_text(r["region"]), r["event_ts"].date(), r["user_id"], r["fare_amount"]) for r in silver.where("event_type = 'trip_completed'").collect()]
    got = {(r["region_key"], r["day"]): r for r in SU.region_rolling_days(summaries).collect()}
    assert set(got) == {(k, d) for k, d, _, _ in rows}
    for (key, day), r in got.items():
        inside = [x for x in rows if x[0] == key and day - dt.timedelta(days=27) <= x[1] <= day]
        fares = sorted(f for *_, f in inside if f is not None)
        riders = len({u for _, _, u, _ in inside if u is not None})
        assert (r["trips"], r["fares"]) == (len(inside), len(fares))
        near(r["est_riders"], riders, 0.08, riders)
        for p, value in ((0.5, r["fare_p50"]), (0.9, r["fare_p90"]), (0.99, r["fare_p99"])):
            if fares:
                target = math.ceil(p * len(fares))
                low, high = sum(f < value for f in fares) + 1, sum(f <= value for f in fares)
                assert low <= high and low - 0.01 * len(fares) <= target <= high + 0.01 * len(fares)
            else:
                assert value is None


def test_rider_overlap(silver, summaries):
    riders = collections.defaultdict(set)
    for r in silver.where("user_id is not null and region is not null").select("region", "user_id", "event_ts").collect():
        day = r["event_ts"].date()
        riders[day - dt.timedelta(days=day.weekday()), region_key_text(r["region"])].add(r["user_id"])
    got = {tuple(r)[:3]: r for r in SU.rider_overlap(summaries).collect()}
    assert set(got) == {(w, a, b) for w, a in riders for v, b in riders if v == w and a < b}
    for (week, a, b), r in got.items():
        either = len(riders[week, a] | riders[week, b])
        near(r["est_either"], either, 0.08, either)
        near(r["est_shared"], len(riders[week, a] & riders[week, b]), 0.05, either)
        assert 0 <= r["est_shared"] <= r["est_either"]


def test_surge_response(spark, silver):
    # Made up for the test: requests at the edges of half hours, under one id several times, and in another spelling of the region.
    t0 = dt.datetime(2025, 12, 1, 10)
    at = lambda minutes: t0 + dt.timedelta(minutes=minutes)
    rows = [("s", "surge_pricing", at(m), "North", x) for m, x in ((0, 1.5), (0, 1.7), (12, 1.2), (30, 1.1))]
    rows += [(i, "trip_requested", at(m), " north", None) for i, m in (("a", -30), ("a", -1), ("b", -29), ("b", -2), ("b", 0), ("b", 13), ("c", 30), ("d", 29.999), ("e", 12), ("", 5), ("", 6), ("", 7), ("", 40))]
    made_up = spark.createDataFrame(rows, "event_id string, event_type string, event_ts timestamp, region string, surge_multiplier double")
    columns = made_up.columns
    for table in (made_up, silver.select(*columns).limit(4000)):
        surges, requests = collections.defaultdict(float), collections.defaultdict(list)
        for i, kind, ts, region, multiplier in table.collect():
            if region is not None and kind == "trip_requested":
                requests[region_key_text(region)].append((ts, i))
            elif region is not None and kind == "surge_pricing" and multiplier is not None:
                surges[region_key_text(region), ts] = max(surges[region_key_text(region), ts], multiplier)
        half = dt.timedelta(minutes=30)
        want = [(k, ts, m, len({i for t, i in requests[k] if ts - half <= t < ts}), len({i for t, i in requests[k] if ts <= t < ts + half})) for (k, ts), m in surges.items()]
        whole = surge_and_requests(table)
        assert_same_rows(rows_of(surge_response(whole)), want)
        parts = [surge_and_requests(table.where(F.pmod(F.hash("event_ts", "region"), F.lit(3)) == i)) for i in range(3)]
        assert_same_rows(rows_of(merge_surge_and_requests(parts[0].unionByName(parts[1]).unionByName(parts[2]))), rows_of(whole))


def one_edit(a, b):
    if a == b:
        return 0
    letters = set(b)
    near = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters} | {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
    return 1 if b in near else None


def test_typos_within_one_edit_are_all_found(spark):
    known = ["north", "nort", "south", "süd", "a", "ab", "中心"]
    typed = ["north", "norht", "orth", "northh", "nxrth", "sud", "", "b", "ba", "中", "中x", "aaaa", "zzz"]
    got = repair_region_names(spark.createDataFrame([(t, 2) for t in typed], "typed_name string, rows long"), spark.createDataFrame([(k,) for k in known], "region_key string"))
    want = []
    for t in typed:
        found = [(t, k, one_edit(t, k), 2) for k in known if one_edit(t, k) is not None]
        want += found or [(t, None, None, 2)]
    assert_same_rows(rows_of(got), want)
