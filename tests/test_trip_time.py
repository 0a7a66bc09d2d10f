"""Time on trips against a count of single seconds, and laws on whole tables."""

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from ridelake.operators.quality import conflicting_duplicates
from ridelake.operators.trip_time import driver_trip_time_daily
from ridelake.plans import runs
from ridelake.schemas import BRONZE_NAMES
from tests.support import assert_same_rows, data_dir, rows_of

MIDNIGHT = dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc)
SCHEMA = "driver_id string, started_at timestamp, completed_at timestamp"


def test_time_on_trips_equals_a_count_of_seconds(spark):
    rng = random.Random(1)
    trips = [(rng.choice("abc"), s := rng.randrange(60_000, 110_000), s + rng.choice([0, -5, 1, 60, 900, 4000, 9000])) for _ in range(60)]
    trips += [("d", 82_800, 90_000), ("d", 90_000, 90_010), ("e", 0, 86_400), ("e", 86_400, 86_401), ("f", 3600, 7200), ("f", 3600, 7200)]
    seconds, of_day = collections.defaultdict(collections.Counter), collections.Counter()
    for driver, start, end in trips:
        for second in range(start, end):
            seconds[driver, second // 86_400][second] += 1
        of_day.update({(driver, second // 86_400) for second in range(start, end)})
    expected = [(driver, MIDNIGHT.date() + dt.timedelta(day), of_day[driver, day], float(sum(at.values())), float(len(at)), max(at.values())) for (driver, day), at in seconds.items()]
    at = lambda s: MIDNIGHT + dt.timedelta(seconds=s)
    rows = [(driver, at(start), at(end)) for driver, start, end in trips]
    rows += [(None, at(1), at(2)), ("a", None, at(2)), ("a", at(1), None)]
    rng.shuffle(rows)
    assert_same_rows(rows_of(driver_trip_time_daily(spark.createDataFrame(rows, SCHEMA))), expected)
    assert driver_trip_time_daily(spark.createDataFrame([], SCHEMA)).count() == 0


def test_time_on_trips_keeps_its_laws(spark):
    for name in ("odd", "sf0.01"):
        rows = runs.driver_trip_time_daily(spark, data_dir(name)).collect()
        assert rows and len({(r.driver_id, r.day) for r in rows}) == len(rows)
        for r in rows:
            assert 0 < r.busy_seconds <= min(r.trip_seconds, 86_400) and (r.busy_seconds == r.trip_seconds) == (r.most_at_once == 1)


def test_copies_that_differ_only_in_where_a_value_stands_conflict(spark):
    types = {"event_id": "x", "user_id": None, "driver_id": "u"}
    bronze = spark.range(2).select(*[F.lit(types.get(c)).cast("string").alias(c) for c in BRONZE_NAMES if c not in ("user_id", "driver_id")],
                                   F.when(F.col("id") == 0, "u").alias("user_id"), F.when(F.col("id") == 1, "u").alias("driver_id"))
    assert set(rows_of(conflicting_duplicates(bronze))) == {("x", "user_id", 2), ("x", "driver_id", 2)}


def test_published_messages_are_those_encoded(spark):
    from ridelake.sources.topic import events_encode

    want = events_encode(runs.bronze(spark, data_dir("odd")))
    assert sorted(rows_of(runs.events_encode(spark, data_dir("odd")))) == sorted(rows_of(want))
