"""Landing-zone jobs over objects written by the test, and the batch gold jobs."""

import collections
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from ridelake.operators.silver import silver_events
from ridelake.plans.gold import gold_refresh, read_gold
from ridelake.sources import bronze as BR
from ridelake.sources import landing as LA
from ridelake.sources import topic as TP
from ridelake.streaming.common import stream_glob
from ridelake.streaming.jobs import topic_to_landing
from tests.support import assert_same_rows, data_dir, rows_of, write_objects


def objects_of(spark, folder):
    lines = spark.read.parquet(f"{data_dir(folder)}/landing_lines.parquet").collect()
    objs = collections.defaultdict(list)
    for r in sorted(lines, key=lambda r: (r.object_key, r.line_no)):
        objs[r.object_key].append(r.line)
    return objs


def lines_by_hour(objs):
    """Date, hour and line of every line in .json objects."""
    hours = {k: (dt.date.fromisoformat(k.split("/")[1][5:]), int(k.split("/")[2][5:])) for k in objs if k.endswith(".json")}
    return [(*hour, line) for k, hour in hours.items() for line in objs[k]]


def test_scan_landing_reads_json_objects_only(spark, scratch):
    objs = objects_of(spark, "sf0.001")
    write_objects(scratch, objs)
    got = rows_of(LA.scan_landing(spark, scratch))
    table = spark.read.parquet(f"{data_dir('sf0.001')}/landing_lines.parquet")
    want = rows_of(LA.accept_lines(table.where(F.col("object_key").endswith(".json"))))
    assert_same_rows(got, want)


def test_bronze_append_twice_doubles(spark, scratch):
    objs = objects_of(spark, "sf0.001")
    write_objects(f"{scratch}/root", objs)
    rows = BR.bronze_rows(LA.bronze_conform(LA.scan_landing(spark, f"{scratch}/root")))
    n = rows.count()
    assert BR.bronze_append(spark, rows, f"{scratch}/bronze").first()[0] == n
    assert BR.bronze_append(spark, rows, f"{scratch}/bronze").first()[0] == n
    assert BR.read_bronze(spark, f"{scratch}/bronze").count() == 2 * n
    empty = rows.where(F.lit(False))
    assert BR.bronze_append(spark, empty, f"{scratch}/never").first()[0] == 0
    import os
    assert not os.path.exists(f"{scratch}/never")


def test_bronze_incremental_loads_each_object_once(spark, scratch):
    objs = objects_of(spark, "sf0.001")
    keys = sorted(objs)
    root, table, ck = f"{scratch}/root", f"{scratch}/bronze", f"{scratch}/ck"
    write_objects(root, {k: objs[k] for k in keys[: len(keys) // 2]})
    BR.bronze_incremental(spark, root, table, ck)
    write_objects(root, {k: objs[k] for k in keys[len(keys) // 2:]})
    BR.bronze_incremental(spark, root, table, ck)
    BR.bronze_incremental(spark, root, table, ck)
    got = rows_of(BR.read_bronze(spark, table))
    want = rows_of(BR.bronze_rows(LA.bronze_conform(LA.scan_landing(spark, root))))
    assert_same_rows(got, want)


def test_land_partitioned_by_arrival_hour(spark, scratch):
    src = f"{data_dir('sf0.001')}/topic_messages.parquet"
    stream = TP.message_table_stream(spark, stream_glob(src))
    topic_to_landing(stream, f"{scratch}/landing", f"{scratch}/ck")
    topic_to_landing(TP.message_table_stream(spark, stream_glob(src)), f"{scratch}/landing", f"{scratch}/ck")
    got = rows_of(LA.read_landed(spark, f"{scratch}/landing"))
    decoded = TP.events_decode(spark.read.parquet(src))
    want = rows_of(decoded.select(F.to_date("broker_ts").alias("date"), F.hour("broker_ts").alias("hour"),
                                  F.col("message").alias("line")))
    assert_same_rows(got, want)
    files = spark.read.text(f"{scratch}/landing").groupBy(F.input_file_name()).count().collect()
    assert max(r[1] for r in files) <= 10


def test_gold_refresh_laws(spark, scratch):
    bronze = spark.read.parquet(f"{data_dir('odd')}/bronze_events.parquet")
    first = dict(rows_of(gold_refresh(spark, bronze, f"{scratch}/gold")))
    second = dict(rows_of(gold_refresh(spark, bronze, f"{scratch}/gold")))
    assert first == second
    assert first["silver"] == silver_events(bronze).count()
    dd = read_gold(spark, f"{scratch}/gold", "fact_driver_daily_metrics")
    ud = read_gold(spark, f"{scratch}/gold", "fact_user_daily_metrics")
    trips = read_gold(spark, f"{scratch}/gold", "fact_trips")
    assert dd.agg(F.sum("trips_completed")).first()[0] == trips.count() == first["fact_trips"]
    assert ud.agg(F.sum("completions")).first()[0] == trips.where("user_sk is not null").count()
    dedup = dict(rows_of(gold_refresh(spark, bronze, f"{scratch}/gold2", dedup=True)))
    assert all(dedup[k] <= first[k] for k in first)
    t2 = read_gold(spark, f"{scratch}/gold2", "fact_trips")
    assert t2.count() == t2.select("trip_sk").distinct().count()


def test_bronze_incremental_in_small_batches(spark, scratch):
    objs = objects_of(spark, "sf0.001")
    write_objects(f"{scratch}/root", objs)
    BR.bronze_incremental(spark, f"{scratch}/root", f"{scratch}/bronze", f"{scratch}/ck", max_files_per_trigger=7)
    got = rows_of(BR.read_bronze(spark, f"{scratch}/bronze"))
    want = rows_of(BR.bronze_rows(LA.bronze_conform(LA.scan_landing(spark, f"{scratch}/root"))))
    assert_same_rows(got, want)


def test_many_small_files_are_written_by_tasks_alone(spark, scratch):
    # Made up for the test: 300 messages over three hours.
    rows = [(f"line {i}" if i else None, "2025-01-01", f"{i % 3:02d}") for i in range(300)]
    lines = spark.createDataFrame(rows, "value string, date string, hour string")
    for _ in range(2):
        LA.write_by_hour(lines, f"{scratch}/landing", "first", 10)
    LA.write_by_hour(lines.limit(5), f"{scratch}/landing", "second", 10)
    want = [(dt.date(2025, 1, 1), int(h), v or "") for v, _, h in rows + rows[:5]]
    assert_same_rows(rows_of(LA.read_landed(spark, f"{scratch}/landing")), want)
    assert_same_rows(rows_of(LA.read_landed(spark, f"{scratch}/landing", small=True)), want)
    # Hadoop would put a checksum file beside each, and start processes for both.
    files = [f for _, _, names in os.walk(f"{scratch}/landing/date=2025-01-01") for f in names]
    assert 33 <= len(files) <= 60 and not [f for f in files if f.endswith(".crc")]


def test_a_landing_that_stops_half_way_is_completed(spark, scratch, monkeypatch):
    lines = spark.range(200).selectExpr("string(id) value", "'2025-01-01' date", "lpad(string(id % 4), 2, '0') hour")
    moved = LA.storage.move_files

    def stop_half_way(spark, pattern, target):
        moved(spark, pattern.replace("hour=*", "hour=0[12]"), target)
        raise OSError("lost")

    monkeypatch.setattr(LA.storage, "move_files", stop_half_way)
    with pytest.raises(OSError):
        LA.write_by_hour(lines, scratch, "batch", 10)
    monkeypatch.undo()
    LA.write_by_hour(lines.repartition(3), scratch, "batch", 10)
    assert sorted(int(r.line) for r in LA.read_landed(spark, scratch).collect()) == list(range(200))


def test_bronze_load_looks_up_many_objects_with_few_tasks(spark, scratch):
    most = 4 * spark.sparkContext.defaultParallelism
    write_objects(scratch, {f"landing/date=2025-01-01/hour=00/{i}.json": ['{"event_id":"a"}'] for i in range(most + 40)})
    q = BR.bronze_incremental(spark, scratch, f"{scratch}/bronze", f"{scratch}/ck")
    assert BR.read_bronze(spark, f"{scratch}/bronze").count() == most + 40
    seen = spark.sparkContext.statusTracker()
    stages = [seen.getStageInfo(s) for j in seen.getJobIdsForGroup(str(q.runId)) for s in seen.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= most


def test_bronze_load_of_many_objects_writes_few_files(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    write_objects(scratch, {f"landing/date=2025-01-01/hour=00/{i}.json": ['{"event_id":"a"}'] for i in range(100 * cores)})
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    BR.bronze_incremental(spark, scratch, f"{scratch}/bronze", f"{scratch}/ck")
    assert BR.read_bronze(spark, f"{scratch}/bronze").count() == 100 * cores
    assert len(glob.glob(f"{scratch}/bronze/*.parquet")) <= cores + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == cost
