"""Streaming and incremental jobs: each must equal its batch answer and survive restarts."""

import collections
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ridelake.operators import facts as FA
from ridelake.operators.drivers import driver_last_location, driver_online_sessions
from ridelake.operators.silver import silver_events
from ridelake.plans import incremental as INC
from ridelake.plans.gold import BUILDERS
from ridelake.schemas import BRONZE_SCHEMA
from ridelake.streaming import jobs
from ridelake.streaming.common import bronze_stream
from tests.support import assert_same_rows, data_dir, rows_of, write_chunks


@pytest.fixture(scope="module")
def bronze(spark):
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{data_dir('odd')}/bronze_events.parquet")


@pytest.fixture(scope="module")
def feed(spark, bronze, tmp_path_factory):
    """The odd-rows bronze table as three ordered chunks, one file each."""
    folder = str(tmp_path_factory.mktemp("feed") / "bronze")
    write_chunks(spark, bronze, folder, 3)
    return folder


def _stream(spark, feed):
    # Chunk folders are read through a glob so each file is one micro-batch.
    return bronze_stream(spark, f"{feed}/chunk=*", max_files_per_trigger=1)


def test_feed_keeps_table_order(spark, bronze, feed):
    files = sorted(glob.glob(f"{feed}/chunk=*/*.parquet"))
    assert len(files) == 3
    streamed = [tuple(r) for f in files for r in spark.read.parquet(f).collect()]
    assert streamed == [tuple(r) for r in bronze.collect()]


def test_silver_dedup_stream_keeps_first_arrival(spark, bronze, feed, scratch):
    first = {}
    for r in silver_events(bronze).collect():
        first.setdefault(r.event_id, tuple(r))
    for files in (1, 2, None):
        out = f"{scratch}/out-{files}"
        for _ in range(2):  # the second run has no new input
            jobs.silver_dedup_stream(bronze_stream(spark, f"{feed}/chunk=*", files, arrival=True), out, f"{out}-ck")
        assert_same_rows(rows_of(INC.read_stored(spark, out, INC.FIRST_ARRIVALS)), list(first.values()))


def test_hourly_counts_stream_equals_batch(spark, bronze, feed, scratch):
    got = kept(spark, feed, INC.HOURLY_COUNTS, scratch)
    counts = collections.Counter((r.event_ts.replace(minute=0, second=0, microsecond=0), r.event_type) for r in silver_events(bronze).collect())
    assert_same_rows(got, [(*key, n) for key, n in counts.items()])


def test_surge_hourly_stream_emits_closed_hours(spark, bronze, feed, scratch):
    jobs.stream_surge_hourly(_stream(spark, feed), f"{scratch}/out", f"{scratch}/ck")
    got = rows_of(spark.read.parquet(f"{scratch}/out"))
    batch = FA.fact_surge_events(silver_events(bronze))
    assert got, "some hours must close"
    # Every emitted hour is a batch hour; it equals the batch row unless late rows were dropped.
    want = {(r.region, r.hour_bucket): tuple(r) for r in batch.collect()}
    complete = [g for g in got if g[7] == want[(g[3], g[4])][7]]
    assert all(g[7] <= want[(g[3], g[4])][7] for g in got)
    assert len(complete) >= 0.5 * len(got)
    assert_same_rows(complete, [want[(g[3], g[4])] for g in complete])


def test_incremental_merge_equals_rebuild(spark, bronze, feed, scratch):
    store = f"{scratch}/store"
    silver = silver_events(bronze)
    # The first batch is empty and the second has neither surges nor completed trips.
    INC.add_batch(bronze.limit(0), jobs.TOPIC_TABLES, store, "a-0")
    INC.add_batch(bronze.where("event_type = 'trip_requested'"), jobs.TOPIC_TABLES, store, "a-1")
    rest = bronze.where("event_type is distinct from 'trip_requested'")
    INC.add_batch(rest.limit(100), jobs.TOPIC_TABLES, store, "a-2")  # an attempt that is run again
    INC.add_batch(rest, jobs.TOPIC_TABLES, store, "a-2")
    for table in jobs.TOPIC_TABLES:
        want = {"bronze": bronze, "silver": silver}.get(table.name)
        want = BUILDERS[table.name](silver) if want is None else want
        assert_same_rows(rows_of(INC.read_stored(spark, store, table)), rows_of(want), label=table.name)


def test_a_second_checkpoint_adds_its_rows(spark, bronze, feed, scratch):
    for checkpoint in ("one", "one", "two"):
        INC.keep_current(_stream(spark, feed), [INC.HOURLY_COUNTS], f"{scratch}/store", f"{scratch}/{checkpoint}")
    events = INC.read_stored(spark, f"{scratch}/store", INC.HOURLY_COUNTS).agg(F.sum("events")).first()[0]
    assert events == 2 * silver_events(bronze).count()


def test_old_files_are_read(spark, bronze, feed, scratch):
    copy = f"{scratch}/aged"
    shutil.copytree(feed, copy)
    old = sorted(glob.glob(f"{copy}/chunk=*/*.parquet"))[0]
    os.utime(old, (os.path.getmtime(old) - 8 * 86400,) * 2)
    INC.keep_current(bronze_stream(spark, f"{copy}/chunk=*", 1), [INC.HOURLY_COUNTS], f"{scratch}/store", f"{scratch}/ck")
    assert INC.read_stored(spark, f"{scratch}/store", INC.HOURLY_COUNTS).agg(F.sum("events")).first()[0] == silver_events(bronze).count()


def kept(spark, feed, table, scratch):
    for _ in range(2):  # the second run has no new input
        INC.keep_current(_stream(spark, feed), [table], f"{scratch}/kept", f"{scratch}/kept-ck")
    return rows_of(INC.read_stored(spark, f"{scratch}/kept", table))


def test_location_upsert_equals_batch(spark, bronze, feed, scratch):
    assert_same_rows(kept(spark, feed, INC.DRIVER_LOCATIONS, scratch), rows_of(driver_last_location(silver_events(bronze))))


def test_sliding_windows_stream_equals_batch(spark, bronze, feed, scratch):
    assert_same_rows(kept(spark, feed, jobs.SURGE_WINDOWS, scratch), rows_of(jobs.surge_sliding(silver_events(bronze))))


def test_session_stream_equals_batch(spark, bronze, feed, scratch):
    assert_same_rows(kept(spark, feed, INC.DRIVER_SESSIONS, scratch), rows_of(driver_online_sessions(silver_events(bronze))))
