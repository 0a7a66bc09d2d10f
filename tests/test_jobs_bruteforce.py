"""Trip boards, arrivals, nearby drivers and checked publishing against plain Python over the odd rows."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ridelake.functions.text import region_key_text
from ridelake.operators import quality as QU
from ridelake.operators.nearby import nearest_driver_at_request
from ridelake.operators.silver import silver_dedup, silver_events
from ridelake.operators.trips import trips_by_id
from ridelake.plans import gold, runs
from ridelake.plans.incremental import OPEN_TRIPS, keep_current, read_stored
from ridelake.schemas import SILVER_NAMES
from ridelake.streaming.common import trip_event_stream
from tests.support import assert_same_rows, data_dir, rows_of, write_chunks

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def trip_events(spark):
    return spark.read.parquet(f"{data_dir('odd')}/trip_events.parquet")


def test_open_trips_are_those_without_completion(spark, trip_events, scratch):
    trips = trips_by_id(trip_events).collect()
    newest = max(t for r in silver_like(trip_events) for t in [r.ts])
    want = []
    for r in trips:
        if r.completed_at is None:
            since = r.started_at or r.assigned_at or r.requested_at
            want.append((r.trip_id, r.last_stage, since, (newest - since).total_seconds()))
    assert_same_rows(rows_of(runs.open_trips_stream(spark, data_dir("odd"))), want)
    feed = write_chunks(spark, trip_events, f"{scratch}/feed", 3)
    for _ in range(2):  # the second run finds nothing new
        keep_current(trip_event_stream(spark, f"{feed}/*", 1), [OPEN_TRIPS], f"{scratch}/store", f"{scratch}/checkpoint")
    assert_same_rows(rows_of(read_stored(spark, f"{scratch}/store", OPEN_TRIPS)), want)


def silver_like(trip_events):
    from ridelake.operators.trips import _stage_rows
    return _stage_rows(trip_events, "region").collect()


def test_trip_wait_by_region(spark, trip_events):
    asked = collections.defaultdict(list)
    for r in silver_like(trip_events):
        if r.event_type == "trip_requested" and r.region is not None:
            asked[r.trip_id].append((r.ts, region_key_text(r.region)))
    groups = collections.defaultdict(list)
    for r in trips_by_id(trip_events).where("requested_at is not null").collect():
        groups[r.requested_at.date(), min(asked[r.trip_id])[1] if asked[r.trip_id] else None].append(r)
    order = ["trip_requested", "driver_assigned", "trip_started", "trip_completed"]
    want = []
    for key, trips in groups.items():
        waits = sorted(t.wait_seconds for t in trips if t.wait_seconds is not None)
        at = lambda tenths: waits[-(-len(waits) * tenths // 10) - 1] if waits else None
        want.append((*key, *(sum(order.index(t.last_stage) >= i for t in trips) for i in range(4)), at(5), at(9)))
    assert_same_rows(rows_of(runs.trip_wait_by_region(spark, data_dir("odd"))), want)


def test_revenue_as_known_counts_first_arrivals(spark):
    at = lambda day, hour=0: dt.datetime(2025, 12, day, hour)
    row = lambda i, event, arrived, offset, fare, kind="trip_completed": {c: None for c in SILVER_NAMES} | {
        "event_id": i, "event_type": kind, "event_ts": event, "fare_amount": fare, "broker_ts": arrived, "part_no": 0, "msg_offset": offset}
    rows = [row("a", at(1), at(1, 5), 1, 10.0), row("a", at(1), at(3), 9, 10.0), row("b", at(1), at(2), 2, None), row("c", at(1), at(4), 3, 5.0),
            row("d", at(2), at(4), 4, None), row("e", at(1), at(1), 5, 99.0, "trip_started")]
    kinds = {"event_ts": "timestamp", "broker_ts": "timestamp", "fare_amount": "double", "part_no": "int", "msg_offset": "long"}
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in rows[0]))
    from ridelake.operators.analytics import revenue_as_known
    day = lambda n: dt.date(2025, 12, n)
    assert_same_rows(rows_of(revenue_as_known(frame)), [
        (day(1), day(1), 1, 10.0, 1 / 3), (day(1), day(2), 2, 10.0, 2 / 3), (day(1), day(4), 3, 15.0, 1.0), (day(2), day(4), 1, None, 1.0)])
    known = runs.revenue_as_known(spark, data_dir("odd"))
    last = known.groupBy("event_day").agg(F.max_by("share_known", "known_day").alias("s"))
    assert known.count() > 0 and last.where("s <> 1").count() == 0


def _km(lat1, lng1, lat2, lng2):
    p, q = math.radians(lat1), math.radians(lat2)
    a = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1, a)))


@pytest.mark.parametrize("folder,busy", [("odd", False), ("sf0.001", True)])
def test_nearest_driver(spark, folder, busy):
    silver = runs.silver(spark, data_dir(folder))
    if busy:  # the same events packed into three hours, so that drivers and requests meet often
        start = dt.datetime(2025, 12, 1)
        silver = silver.withColumn("event_ts", F.timestamp_micros(F.lit(int(start.replace(tzinfo=UTC).timestamp()) * 1_000_000) + F.unix_micros("event_ts") % 10_800_000_000))
    rows = silver.where("event_type in ('trip_requested', 'driver_location_update')").collect()
    pings = collections.defaultdict(list)
    for r in rows:
        if r.event_type == "driver_location_update" and None not in (r.driver_id, r.lat, r.lng):
            pings[r.driver_id].append((r.event_ts, r.lat, r.lng, r.status))
    want = []
    for r in rows:
        if r.event_type != "trip_requested" or None in (r.pickup_lat, r.pickup_lng):
            continue
        near = []
        for driver, seen in pings.items():
            recent = [p for p in seen if r.event_ts - dt.timedelta(minutes=30) <= p[0] <= r.event_ts]
            if recent:
                newest = max(p[0] for p in recent)
                _, lat, lng, status = min((p for p in recent if p[0] == newest), key=lambda p: (p[1], p[2], p[3] is not None, p[3] or ""))
                km = _km(r.pickup_lat, r.pickup_lng, lat, lng)
                if (status or "").strip(" ").lower() == "online" and km <= 5:
                    near.append((km, driver))
        want.append((r.event_id, r.event_ts, len(near), *(min(near)[::-1] if near else (None, None))))
    assert not busy or sum(w[2] for w in want) > 20
    assert_same_rows(rows_of(nearest_driver_at_request(silver)), want, tol=1e-6)


def test_missing_dimension_row_is_an_orphan_and_stops_publishing(spark, scratch, monkeypatch):
    bronze = runs.bronze(spark, data_dir("odd"))
    gone = silver_events(bronze).where("event_type = 'trip_completed' and user_id is not null").first()["user_id"]
    ledger = gold.publish_checked(spark, bronze, scratch).collect()
    before = gold.current_version(spark, scratch)
    assert all(r.bronze_rows == r.rejected + r.surplus + r.published for r in ledger)
    assert sum(r.bronze_rows for r in ledger) == bronze.count()
    assert sum(r.published for r in ledger) == silver_events(bronze).select("event_id").distinct().count()

    dim_user = gold.BUILDERS["dim_user"]
    monkeypatch.setitem(gold.BUILDERS, "dim_user", lambda silver: dim_user(silver).where(F.col("user_id") != gone))
    with pytest.raises(ValueError, match="fact_trips orphan_user_sk"):
        gold.publish_checked(spark, bronze, scratch)
    assert gold.current_version(spark, scratch) == before
    kept = silver_dedup(silver_events(bronze))
    tables = {name: build(kept) for name, build in gold.BUILDERS.items()}
    orphans = QU.quality_report(bronze, tables).where("table_name = 'fact_trips' and check_name = 'orphan_user_sk'").first()
    assert orphans.failed == kept.where((F.col("event_type") == "trip_completed") & (F.col("user_id") == gone)).count() > 0
