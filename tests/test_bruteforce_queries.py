"""Queries without reference SQL, checked against brute-force Python over the same rows."""

import collections
import datetime as dt
import json
import math
import unicodedata
import re

import pytest
from pyspark.sql import functions as F

from ridelake.plans import runs
from ridelake.schemas import BRONZE_NAMES, WIRE_FIELDS
from ridelake.sources import topic as TP
from tests.support import assert_same_rows, data_dir, rows_of

WS = " \t\n\r\x0b\x0c"


def py_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text.strip(WS))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def completed(spark, base):
    return runs.silver(spark, base).where("event_type = 'trip_completed'").collect()


def test_approx_fare_quantiles_within_rank_bound(spark, base):
    fares = collections.defaultdict(list)
    for r in completed(spark, base):
        if r.fare_amount is not None:
            fares[r.region].append(r.fare_amount)
    got = {r.region: r for r in runs.approx_fare_quantiles(spark, base).collect()}
    assert set(got) == set(fares)
    for region, vals in fares.items():
        vals.sort()
        n = len(vals)
        assert got[region].fares == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            v = got[region][name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (region, name, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (region, name)


def test_approx_distinct_riders_within_error(spark, base):
    exact = collections.defaultdict(set)
    rows = collections.Counter()
    for r in runs.silver(spark, base).where("user_id is not null").collect():
        key = (r.event_ts.date(), r.region)
        exact[key].add(r.user_id)
        rows[key] += 1
    got = {(r.day, r.region): r for r in runs.approx_distinct_riders_daily(spark, base).collect()}
    assert set(got) == set(exact)
    for k, users in exact.items():
        n = len(users)
        assert got[k].rows == rows[k]
        assert abs(got[k].est_riders - n) <= max(0.08 * n, 1), (k, n, got[k].est_riders)


def test_trip_surge_asof_brute_force(spark, base):
    silver = runs.silver(spark, base).collect()
    surges = collections.defaultdict(list)
    for r in silver:
        if r.event_type == "surge_pricing" and r.region is not None and r.surge_multiplier is not None:
            surges[r.region].append((r.event_ts, r.surge_multiplier))
    want = []
    for r in silver:
        if r.event_type != "trip_completed":
            continue
        cands = [s for s in surges.get(r.region, []) if r.event_ts - dt.timedelta(hours=1) <= s[0] <= r.event_ts]
        best = max(cands) if cands else (None, None)
        want.append((r.event_id, r.event_ts, best[1], best[0]))
    got = [(r.event_id, r.event_ts, r.surge_multiplier, r.surge_ts)
           for r in runs.trip_surge_asof(spark, base).collect()]
    assert_same_rows(got, want)


def test_region_name_conform_python(spark, base):
    counts = collections.Counter(r.region for r in runs.silver(spark, base).collect() if r.region is not None)

    def key(s):
        return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", s)).strip().casefold()

    groups = collections.defaultdict(list)
    for raw, n in counts.items():
        groups[key(raw)].append((-n, raw))
    canon = {k: min(v)[1] for k, v in groups.items()}
    want = [(raw, key(raw), canon[key(raw)], n) for raw, n in counts.items()]
    assert_same_rows(rows_of(runs.region_name_conform(spark, base)), want)


def test_schema_drift_keys_python(spark, base):
    msgs = spark.read.parquet(f"{base}/topic_messages.parquet").collect()
    counter = collections.Counter()

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        if isinstance(v, str):
            return "string"
        return "object" if isinstance(v, dict) else "array"

    for m in msgs:
        obj = py_object(m.message)
        if obj is not None:
            for k, v in obj.items():
                counter[(k, kind(v))] += 1
    want = [(k, t, n, k in WIRE_FIELDS) for (k, t), n in counter.items()]
    assert_same_rows(rows_of(runs.schema_drift_keys(spark, base)), want)


def test_late_arrival_python(spark, base):
    from ridelake.functions.timestamps import EVENT_TS_PATTERN
    msgs = TP.events_decode(spark.read.parquet(f"{base}/topic_messages.parquet"))
    parsed = msgs.select("broker_ts", runs.silver_ops.parse_event_ts(F.col("timestamp")).alias("ev")).collect()
    agg = collections.defaultdict(list)
    for r in parsed:
        if r.ev is not None:
            agg[r.broker_ts.replace(minute=0, second=0, microsecond=0)].append((r.broker_ts - r.ev).total_seconds())
    want = [(h, len(v), sum(x > 3600 for x in v), sum(x > 86400 for x in v), max(v)) for h, v in agg.items()]
    assert_same_rows(rows_of(runs.late_arrival_report(spark, base)), want, tol=1e-6)
    assert EVENT_TS_PATTERN


def test_events_encode_round_trip(spark, base):
    bronze = spark.read.parquet(f"{base}/bronze_events.parquet")
    msgs = runs.events_encode(spark, base).collect()
    decoded = []
    for m in msgs:
        obj = json.loads(m.message)
        assert list(obj) == list(BRONZE_NAMES)
        decoded.append(tuple(obj[c] for c in BRONZE_NAMES))
    assert_same_rows(decoded, rows_of(bronze), tol=0)


def test_landing_inventory_python(spark, base):
    lines = spark.read.parquet(f"{base}/landing_lines.parquet").collect()
    per = collections.defaultdict(lambda: [0, 0])
    for r in lines:
        per[r.object_key][0] += 1
        per[r.object_key][1] += py_object(r.line) is not None
    got = {r.object_key: r for r in runs.landing_file_inventory(spark, base).collect()}
    assert set(got) == set(per)
    for k, (n, ok) in per.items():
        m = re.search(r"date=(\d{4}-\d{2}-\d{2})/hour=(\d+)/", k)
        g = got[k]
        assert (g.lines, g.accepted, g.rejected, g.loaded) == (n, ok, n - ok, k.endswith(".json"))
        assert (g.date, g.hour) == (dt.date.fromisoformat(m.group(1)), int(m.group(2)))


def test_driver_rating_recovery_python(spark, base):
    msgs = spark.read.parquet(f"{base}/topic_messages.parquet").collect()
    roster = {r.driver_id: r.rating for r in spark.read.parquet(f"{base}/driver_roster.parquet").collect()}
    seen = collections.defaultdict(list)
    for m in msgs:
        obj = py_object(m.message)
        if obj is None:
            continue
        d, rt = obj.get("driver_id"), obj.get("driver_rating")
        if isinstance(d, str) and isinstance(rt, (int, float)) and not isinstance(rt, bool):
            seen[d].append((m.broker_ts, float(rt)))
    want = []
    for d, v in seen.items():
        last = max(v)[1]
        rr = roster.get(d)
        want.append((d, len({x for _, x in v}), last, rr, None if rr is None else last == rr))
    assert_same_rows(rows_of(runs.driver_rating_recovery(spark, base)), want)


def test_surge_exposure_daily_python(spark, base):
    trips = runs.trip_surge_asof(spark, base).collect()
    agg = collections.defaultdict(list)
    for r in trips:
        agg[(r.region, r.event_ts.date())].append(r.surge_multiplier)
    want = []
    for (region, day), ms in agg.items():
        hit = [m for m in ms if m is not None]
        want.append((region, day, len(ms), len(hit), sum(hit) / len(hit) if hit else None, len(hit) / len(ms)))
    assert_same_rows(rows_of(runs.surge_exposure_daily(spark, base)), want)


def test_event_lag_profile_within_rank_bound(spark, base):
    msgs = TP.events_decode(spark.read.parquet(f"{base}/topic_messages.parquet"))
    rows = msgs.select("event_type", "broker_ts",
                       runs.silver_ops.parse_event_ts(F.col("timestamp")).alias("ev")).collect()
    lags = collections.defaultdict(list)
    for r in rows:
        if r.ev is not None:
            lags[r.event_type].append((r.broker_ts - r.ev).total_seconds())
    got = {r.event_type: r for r in runs.event_lag_profile(spark, base).collect()}
    assert set(got) == set(lags)
    for k, v in lags.items():
        v.sort()
        g = got[k]
        assert (g.messages, g.late_1h) == (len(v), sum(x > 3600 for x in v))
        assert abs(g.max_lag_seconds - v[-1]) < 1e-6
        for p, val in ((0.5, g.p50_lag_seconds), (0.95, g.p95_lag_seconds), (0.99, g.p99_lag_seconds)):
            ranks = [i + 1 for i, x in enumerate(v) if abs(x - val) < 1e-6]
            assert ranks and min(abs(rk - math.ceil(p * len(v))) for rk in ranks) <= 0.01 * len(v) + 1


@pytest.mark.parametrize("bucket", [7, 15, 60])
def test_asof_bucket_width_does_not_change_result(spark, base, bucket):
    from ridelake.operators.analytics import trip_surge_asof
    s = runs.silver(spark, base)
    assert_same_rows(rows_of(trip_surge_asof(s, bucket_minutes=bucket)), rows_of(trip_surge_asof(s)))
