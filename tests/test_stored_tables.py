"""Tables kept current over many batches, against a rebuild from all rows."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.operators import facts as FA
from ridelake.operators.silver import silver_events
from ridelake.operators.trips import STAGE_MINUTES, _stage_rows
from ridelake.plans import incremental as INC
from ridelake.schemas import TRIP_EVENT_TYPES
from ridelake.streaming import alerts
from ridelake.streaming.common import bronze_stream, trip_event_stream
from tests.support import assert_same_rows, data_dir, rows_of, write_chunks


@pytest.fixture()
def narrow(monkeypatch):
    monkeypatch.setattr(INC, "FANOUT", 3)


def test_merged_parts_equal_a_rebuild_and_stay_few(spark, scratch, narrow):
    bronze = spark.read.parquet(f"{data_dir('odd')}/bronze_events.parquet").limit(3000).cache()
    write_chunks(spark, bronze, f"{scratch}/feed", 11)
    tables = [INC.FACTS[0], INC.FACTS[2], INC.DIMENSIONS[0], INC.FIRST_ARRIVALS]
    for _ in range(2):  # The second run has nothing to do.
        INC.keep_current(bronze_stream(spark, f"{scratch}/feed/*", 1, arrival=True), tables, f"{scratch}/store", f"{scratch}/ck")
    silver = silver_events(bronze)
    expected = [FA.fact_user_daily_metrics(silver), FA.fact_surge_events(silver), INC.DIMENSIONS[0].result(INC.DIMENSIONS[0].part(silver))]
    for table, want in zip(tables, expected, strict=False):
        assert len(INC.current_parts(spark, f"{scratch}/store", table)) <= 5, table.name  # 11 batches: 9 merged, 2 single
        assert_same_rows(rows_of(INC.read_stored(spark, f"{scratch}/store", table)), rows_of(want), label=table.name)
    kept = INC.read_stored(spark, f"{scratch}/store", INC.FIRST_ARRIVALS)
    assert kept.count() == silver.select("event_id").distinct().count()


def test_an_unfinished_merge_is_ignored_and_done_again(spark, scratch, narrow):
    table = INC.DIMENSIONS[0]
    row = lambda i: silver_events(spark.read.parquet(f"{data_dir('odd')}/bronze_events.parquet")).limit(1).withColumn("user_id", F.lit(f"u{i}"))
    for i in range(3):
        table.part(row(i)).write.parquet(f"{scratch}/{table.name}/batch=s-{i}")
    spark.range(1).write.parquet(f"{scratch}/{table.name}/batch=s-0_3")
    import os
    os.remove(f"{scratch}/{table.name}/batch=s-0_3/_SUCCESS")
    assert len(INC.current_parts(spark, scratch, table)) == 3
    INC.merge_parts(spark, [table], scratch, "s", 2)
    assert len(INC.current_parts(spark, scratch, table)) == 1 and INC.read_stored(spark, scratch, table).count() == 3


def expected_alerts(events):
    """By the definition, row by row."""
    times, newest = collections.defaultdict(list), None
    for r in _stage_rows(events).collect():
        times[r["trip_id"]].append((r["event_type"], r["ts"]))
        newest = max(newest or r["ts"], r["ts"])
    found = []
    for trip, rows in times.items():
        for i, (stage, minutes) in enumerate(STAGE_MINUTES.items()):
            since = min((t for s, t in rows if s == stage), default=None)
            if since is None:
                continue
            due = since + dt.timedelta(minutes=minutes)
            later = [t for s, t in rows if s in TRIP_EVENT_TYPES[i + 1 :]]
            if newest > due and not any(t <= due for t in later):
                found.append((trip, stage, since, due, min(later, default=None)))
    return found


@pytest.mark.parametrize("backwards", [False, True])
def test_alerts_are_raised_once_due_and_withdrawn_by_late_rows(spark, scratch, narrow, backwards):
    events = spark.read.parquet(f"{data_dir('odd')}/trip_events.parquet").limit(1500).cache()
    order = events.withColumn("i", F.monotonically_increasing_id())
    rows = order.orderBy(F.desc("i") if backwards else "i").drop("i")
    write_chunks(spark, spark.createDataFrame(rows.collect(), events.schema), f"{scratch}/feed", 5)
    run = lambda: alerts.stalled_trip_alerts(trip_event_stream(spark, f"{scratch}/feed/*", 1), f"{scratch}/store", f"{scratch}/ck")
    run()
    run()
    want = expected_alerts(events)
    assert len(want) > 10
    assert_same_rows(rows_of(INC.read_stored(spark, f"{scratch}/store", alerts.ALERTS)), want)
