"""Event-time parsing rule."""

import datetime as dt

from pyspark.sql import functions as F

from ridelake.functions.timestamps import parse_event_ts

# Made-up event-time strings, valid and deliberately malformed, with the expected instant.
CASES = [
    ("2025-12-01T10:15:30.123456Z", dt.datetime(2025, 12, 1, 10, 15, 30, 123456)),
    ("2025-12-01T10:15:30Z", dt.datetime(2025, 12, 1, 10, 15, 30)),
    ("2025-12-01 10:15:30", dt.datetime(2025, 12, 1, 10, 15, 30)),
    ("2025-12-01T10:15:30.5", dt.datetime(2025, 12, 1, 10, 15, 30, 500000)),
    ("2025-12-01T23:30:00-05:00", dt.datetime(2025, 12, 2, 4, 30)),
    ("2025-12-10T07:47:17+05:30", dt.datetime(2025, 12, 10, 2, 17, 17)),
    ("2025", None), ("10:15:30", None), ("epoch", None), ("", None), ("junk", None),
    ("2025-02-30T00:00:00Z", None), ("1764584130", None), ("12/01/2025", None),
    ("11/20/2025 08:15", None), ("not-a-time", None), (" 2025-12-01T10:15:30Z", None),
    ("2025-12-01T10:15:30.1234567Z", None), (None, None),
]


def test_parse_event_ts(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r[0] for r in df.select(parse_event_ts(F.col("t"))).collect()]
    assert got == [want for _, want in CASES]


def test_parse_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        df = spark.createDataFrame([("2025-12-01 10:15:30",)], "t string")
        v = df.select(F.unix_micros(parse_event_ts(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert v == int(dt.datetime(2025, 12, 1, 10, 15, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
