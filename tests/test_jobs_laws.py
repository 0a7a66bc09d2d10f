"""Laws of the writing jobs and checks not covered by reference SQL."""

import collections
import datetime as dt
import math
import re
import unicodedata

from pyspark.sql import functions as F

from ridelake.operators import quality as QU
from ridelake.operators.analytics import surge_demand_correlation
from ridelake.operators.silver import silver_events
from ridelake.plans import runs
from ridelake.plans.gold import BUILDERS, read_partitioned_silver, silver_partitioned_write
from ridelake.schemas import BRONZE_SCHEMA
from ridelake.sources import bronze as BR
from ridelake.sources import landing as LA
from ridelake.sources import topic as TP
from ridelake.streaming.common import stream_glob
from ridelake.streaming.jobs import topic_to_bronze, topic_to_landing
from tests.support import assert_same_rows, data_dir, rows_of


def test_partitioned_silver_survives_range_reruns(spark, scratch):
    s = runs.silver(spark, data_dir("odd"))
    path = f"{scratch}/silver"
    silver_partitioned_write(s, path)
    silver_partitioned_write(s, path, "2025-12-01", "2025-12-07")
    silver_partitioned_write(s, path, "2025-12-05", "2026-01-02")
    want = s.withColumn("day", F.to_date("event_ts"))
    assert_same_rows(rows_of(read_partitioned_silver(spark, path)), rows_of(want))
    # A rerun without rows for a day leaves none there, and other days as they were.
    silver_partitioned_write(s.where("to_date(event_ts) <> '2025-12-03'"), path, "2025-12-02", "2025-12-04")
    assert_same_rows(rows_of(read_partitioned_silver(spark, path)), rows_of(want.where("day <> '2025-12-03'")))


def test_quality_report_values(spark):
    base = data_dir("odd")
    bronze = spark.read.parquet(f"{base}/bronze_events.parquet")
    s = silver_events(bronze)
    gold = {name: build(s) for name, build in BUILDERS.items()}
    got = {(r.table_name, r.check_name): (r.checked, r.failed) for r in QU.quality_report(bronze, gold).collect()}
    rows = bronze.collect()
    n = len(rows)
    assert got[("bronze", "null_event_id")] == (n, sum(r.event_id is None for r in rows))
    assert got[("bronze", "null_event_type")] == (n, sum(r.event_type is None for r in rows))
    assert got[("bronze", "bad_timestamp")][0] == n
    trips = gold["fact_trips"].collect()
    keys = [r.trip_sk for r in trips if r.trip_sk is not None]
    assert got[("fact_trips", "duplicate_key")] == (len(keys), len(keys) - len(set(keys)))
    assert got[("fact_trips", "null_driver_sk")] == (len(trips), sum(r.driver_sk is None for r in trips))
    # Dimensions come from the same silver rows, so no fact key is orphaned.
    assert all(v[1] == 0 for (t, c), v in got.items() if c.startswith("orphan_"))
    assert len(got) == 3 + 9 + 2 * (4 + 4 + 3 + 2 + 2)


def test_region_demand_conformed_python(spark):
    base = data_dir("odd")
    s = runs.silver(spark, base).collect()

    def key(t):
        return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", t)).strip().casefold()

    counts = collections.Counter(r.region for r in s if r.region is not None)
    best = {}
    for raw, c in counts.items():
        k = key(raw)
        if k not in best or (-c, raw) < (-best[k][1], best[k][0]):
            best[k] = (raw, c)
    per = collections.defaultdict(lambda: [0, set(), None])
    for r in s:
        if r.event_type != "trip_completed":
            continue
        region = None if r.region is None else best[key(r.region)][0]
        acc = per[region]
        acc[0] += 1
        if r.user_id is not None:
            acc[1].add(r.user_id)
        if r.fare_amount is not None:
            acc[2] = (acc[2] or 0.0) + r.fare_amount
    want = [(k, v[0], len(v[1]), v[2]) for k, v in per.items()]
    assert_same_rows(rows_of(runs.report_region_demand_conformed(spark, base)), want)


def test_topic_to_bronze_restarts_add_nothing(spark, scratch):
    src = f"{data_dir('odd')}/topic_messages.parquet"
    for _ in range(2):
        topic_to_bronze(TP.message_table_stream(spark, stream_glob(src)), f"{scratch}/b", f"{scratch}/ck")
    got = rows_of(BR.read_bronze(spark, f"{scratch}/b"))
    decoded = TP.events_decode(spark.read.parquet(src)).select(F.regexp_replace("message", r"^\s+|\s+$", "").alias("payload"))
    want = rows_of(BR.bronze_rows(LA.bronze_conform(decoded, keep=())))
    assert_same_rows(got, want)


def test_odd_values_survive_landing_and_loading(spark, scratch):
    # Made-up messages: line breaks between tokens, numbers as ids, NaN, and a time that ends in a line break.
    texts = ['{"event_id":\n "a",\n "user_id": 7.0, "region": 1.50, "status": 1e3, "lat": NaN}\n', '{"event_id": "b", "timestamp": "2025-12-01T00:00:00Z\\n", "user_id": "x \\"user_id\\": 5"}', ' {"event_id": "c", "user_id": 5, "debug": {"user_id": 7, "region": 1}, "region": NaN, "status": 7, "status": -1.50e2}']
    rows = [("t", 0, i, dt.datetime(2025, 12, 1, 5), text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, TP.MESSAGE_SCHEMA).write.parquet(f"{scratch}/topic")
    topic_to_landing(TP.message_table_stream(spark, f"{scratch}/topic"), f"{scratch}/zone/landing", f"{scratch}/ck")
    loaded = {r.event_id: r for r in LA.bronze_conform(LA.scan_landing(spark, f"{scratch}/zone", suffix=".txt")).collect()}
    assert (loaded["a"].user_id, loaded["a"].region, loaded["a"].status) == ("7.0", "1.50", "1e3") and math.isnan(loaded["a"].lat)
    assert (loaded["c"].user_id, loaded["c"].region, loaded["c"].status) == ("5", "NaN", "-1.50e2")
    assert loaded["b"].user_id == 'x "user_id": 5'
    bronze = spark.createDataFrame([r[2:] for r in loaded.values()], BRONZE_SCHEMA)
    assert silver_events(bronze.withColumn("event_type", F.lit("x"))).count() == 0
    TP.publish_text(TP.events_encode(bronze), f"{scratch}/published")
    again = LA.bronze_conform(spark.read.text(f"{scratch}/published").withColumnRenamed("value", "payload"), keep=())
    assert_same_rows(rows_of(again), rows_of(bronze))


def test_correlation_with_a_constant_surge_is_null(spark):
    times = [dt.datetime(2025, 12, 1, h, m) for h in range(5) for m in range(h + 3)]
    rows = [("e", "surge_pricing", t, "r", 1.1) for t in times] + [("e", "trip_completed", t, "r", None) for t in times]
    silver = spark.createDataFrame(rows, "event_id string, event_type string, event_ts timestamp, region string, surge_multiplier double")
    assert surge_demand_correlation(silver).first()["correlation"] is None
