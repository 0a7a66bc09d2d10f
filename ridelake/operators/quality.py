"""Data-quality checks: silver rules, gold keys, duplicates, formats and freshness."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.timestamps import parse_event_ts, utc_hour
from ridelake.schemas import BRONZE_NAMES, KNOWN_EVENT_TYPES, WIRE_FIELDS
from ridelake.functions import jsonwire as J

QUALITY_COLUMNS = ("table_name", "check_name", "checked", "failed")

# First column of each gold table: its primary key.
GOLD_PRIMARY_KEYS = (
    ("dim_user", "user_sk"), ("dim_driver", "driver_sk"), ("dim_region", "region_sk"),
    ("dim_date", "date_sk"), ("fact_trips", "trip_sk"), ("fact_trips_completed", "trip_sk"),
    ("fact_driver_daily_metrics", "driver_daily_sk"), ("fact_user_daily_metrics", "user_daily_sk"),
    ("fact_surge_events", "surge_sk"),
)
# Foreign keys of each fact and the dimension each one points to.
FACT_FOREIGN_KEYS = (
    ("fact_trips", ("user_sk", "driver_sk", "region_sk", "date_sk")),
    ("fact_trips_completed", ("user_sk", "driver_sk", "region_sk", "date_sk")),
    ("fact_driver_daily_metrics", ("driver_sk", "region_sk", "date_sk")),
    ("fact_user_daily_metrics", ("user_sk", "date_sk")),
    ("fact_surge_events", ("region_sk", "date_sk")),
)
DIMENSION_OF = {"user_sk": "dim_user", "driver_sk": "dim_driver",
                "region_sk": "dim_region", "date_sk": "dim_date"}


def _check_rows(df: DataFrame, table: str, pairs: list[tuple[str, F.Column, F.Column]]) -> DataFrame:
    """One aggregation pass computing several (check, checked, failed) triples, as rows."""
    aggs = []
    for i, (_, checked, failed) in enumerate(pairs):
        aggs += [checked.alias(f"c{i}"), failed.alias(f"f{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"),
                              F.col(f"c{i}").cast("bigint").alias("checked"),
                              F.col(f"f{i}").cast("bigint").alias("failed"))
                     for i, (name, _, _) in enumerate(pairs)])
    return (one.select(F.explode(rows).alias("r"))
            .select(F.lit(table).alias("table_name"), "r.check_name", "r.checked", "r.failed"))


def quality_report(bronze: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """Rows failing each silver rule, surplus rows per gold key, NULL and orphaned fact keys.

    Each table is read once.  The keys of all tables are counted per value
    together, so that one grouping shows repeated keys as well as those that
    their dimension lacks.
    """
    n = F.count(F.lit(1))
    rules = _check_rows(bronze, "bronze", [
        ("null_event_id", n, F.count_if(F.col("event_id").isNull())),
        ("null_event_type", n, F.count_if(F.col("event_type").isNull())),
        ("bad_timestamp", n, F.count_if(parse_event_ts(F.col("timestamp")).isNull())),
    ])
    own, foreign = dict(GOLD_PRIMARY_KEYS), dict(FACT_FOREIGN_KEYS)

    def keys(table: str) -> DataFrame:
        entries = [F.struct(F.lit(c).alias("key_name"), F.col(c).cast("string").alias("value")) for c in (own[table], *foreign.get(table, ()))]
        return gold[table].select(F.lit(table).alias("table_name"), F.inline(F.array(*entries)))

    values = reduce(DataFrame.unionByName, map(keys, own)).groupBy("key_name", "value").agg(*(F.count_if(F.col("table_name") == t).alias(t) for t in own))
    present = F.col("value").isNotNull()
    orphaned = present & reduce(lambda a, b: a | b, ((F.col("key_name") == k) & (F.col(t) == 0) for k, t in DIMENSION_OF.items()))
    per_table = [F.struct(F.lit(t).alias("table_name"), F.sum(t).alias("all_rows"), F.sum(F.when(present, F.col(t)).otherwise(0)).alias("with_value"),
                          F.count_if(present & (F.col(t) > 0)).alias("different"), F.sum(F.when(orphaned, F.col(t)).otherwise(0)).alias("orphans")) for t in own]
    measured = values.groupBy("key_name").agg(F.array(*per_table).alias("m")).select("key_name", F.inline("m"))

    checks = [(t, "duplicate_key", k) for t, k in GOLD_PRIMARY_KEYS]
    checks += [(t, f"{kind}_{c}", c) for t, columns in FACT_FOREIGN_KEYS for c in columns for kind in ("null", "orphan")]
    listed = bronze.sparkSession.createDataFrame(checks, "table_name string, check_name string, key_name string")
    nulls, name = F.col("check_name").startswith("null_"), F.col("check_name")
    checked = F.when(nulls, F.col("all_rows")).otherwise(F.col("with_value"))
    failed = (F.when(nulls, F.col("all_rows") - F.col("with_value")).when(name == "duplicate_key", F.col("with_value") - F.col("different")).otherwise(F.col("orphans")))
    rows = listed.join(measured, ["table_name", "key_name"], "left")
    return rules.unionByName(rows.select("table_name", "check_name", F.coalesce(checked, F.lit(0)).alias("checked"), F.coalesce(failed, F.lit(0)).alias("failed")))


def repeated_keys(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """One row like those of :func:`quality_report`: rows beyond the first for the same values of ``columns``, NULLs being equal."""
    n = F.count(F.lit(1))
    return _check_rows(df.groupBy(*columns).agg(n.alias("n")), table, [
        ("duplicate_" + "_".join(columns), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0)) - n)])


def duplicate_event_report(bronze: DataFrame) -> DataFrame:
    """Event ids present in two or more bronze rows, with copies and distinct versions.

    Rows are first counted per full 19-column value (NULL equals NULL in
    grouping), then per id, so a hot id is reduced map-side at both steps.
    """
    versions = (bronze.where(F.col("event_id").isNotNull())
                .groupBy(*BRONZE_NAMES).agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("event_id")
            .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") >= 2))


def conflicting_duplicates(bronze: DataFrame) -> DataFrame:
    """For ids whose copies disagree: each differing column and its number of distinct values.

    An id's copies disagree if the smallest and the largest hash of its rows
    differ, which map-side partial results decide for an id of any size.  Only
    the rows of such ids are unpivoted, and the distinct values (NULL counted)
    of each column counted.  Doubles are compared through their exact text form.
    """
    others = [c for c in BRONZE_NAMES if c != "event_id"]
    version = F.xxhash64(*others, *[F.col(c).isNull() for c in others])  # The hash alone skips NULLs.
    conflicting = (bronze.where(F.col("event_id").isNotNull()).groupBy("event_id")
                   .agg(F.min(version).alias("a"), F.max(version).alias("b")).where("a <> b").select("event_id"))
    long = (bronze.join(conflicting, "event_id", "left_semi")
            .select("event_id", F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                for c in others])).alias("e"))
            .select("event_id", "e.column_name", "e.v").distinct())
    return (long.groupBy("event_id", "column_name")
            .agg(F.count(F.lit(1)).alias("distinct_values"))
            .where(F.col("distinct_values") > 1))


def timestamp_format_profile(bronze: DataFrame) -> DataFrame:
    """How bronze event times are written: rows per format class.

    Classes: ``null``; ``invalid`` (rejected by the silver rule, impossible
    dates included); ``zulu_fraction`` and ``zulu_whole`` (valid, ending in Z,
    with or without a fraction); ``offset`` (valid, +HH:MM or -HH:MM);
    ``no_zone`` (valid without a zone).  Rows sum to the bronze row count.
    """
    t = F.col("timestamp")
    ok = parse_event_ts(t).isNotNull()
    cls = (F.when(t.isNull(), "null").when(~ok, "invalid")
           .when(t.endswith("Z") & t.contains("."), "zulu_fraction")
           .when(t.endswith("Z"), "zulu_whole")
           .when(t.rlike(r"[+-][0-9]{2}:[0-9]{2}$"), "offset")
           .otherwise("no_zone"))
    return bronze.groupBy(cls.alias("format_class")).agg(F.count(F.lit(1)).alias("rows"))


def unknown_event_types(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose event_type is not one of the six known types, per raw value.

    NULL is its own row.  near_type is the known type equal to the value after
    removing surrounding white space and lower-casing (so ' Surge_Pricing' resembles surge_pricing),
    else NULL.
    """
    known = F.array(*[F.lit(k) for k in KNOWN_EVENT_TYPES])
    norm = F.lower(J.strip_ws(F.col("event_type")))
    return (bronze.where(F.col("event_type").isNull()
                         | ~F.col("event_type").isin(*KNOWN_EVENT_TYPES))
            .groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
            .select("event_type", "rows",
                    F.when(F.array_contains(known, norm), norm).alias("near_type")))


def freshness_check(spark: SparkSession, silver: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per known event type: latest event at or before ``as_of``, events of the last hour, lag.

    Every known type gets a row even with no events.  The six types are a
    literal six-row table joined to the aggregated silver rows.
    """
    a = F.lit(as_of).cast("timestamp")
    ts = F.col("event_ts")
    agg = (silver.where(F.col("event_type").isin(*KNOWN_EVENT_TYPES) & (ts <= a))
           .groupBy("event_type")
           .agg(F.max(ts).alias("last_event_ts"),
                F.count_if(ts > a - F.expr("INTERVAL 1 HOUR")).alias("recent_events")))
    types = spark.createDataFrame([(t,) for t in KNOWN_EVENT_TYPES], "event_type string")
    return (types.join(agg, "event_type", "left")
            .select("event_type", "last_event_ts",
                    F.coalesce(F.col("recent_events"), F.lit(0)).cast("bigint").alias("recent_events"),
                    ((F.unix_micros(a) - F.unix_micros(F.col("last_event_ts"))) / F.lit(1_000_000.0))
                    .alias("lag_seconds")))


def late_arrival_report(decoded: DataFrame) -> DataFrame:
    """Per arrival hour: accepted messages with a valid event time, late counts and worst lag."""
    ev = parse_event_ts(F.col("timestamp"))
    lag = (F.unix_micros(F.col("broker_ts")) - F.unix_micros(ev)) / F.lit(1_000_000.0)
    return (decoded.where(ev.isNotNull()).select(utc_hour(F.col("broker_ts")).alias("arrival_hour"),
                                                 lag.alias("lag"))
            .groupBy("arrival_hour")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("lag") > 3600).alias("late_1h"),
                 F.count_if(F.col("lag") > 86400).alias("late_1d"),
                 F.max("lag").alias("max_lag_seconds")))


def schema_drift_keys(messages: DataFrame, text_col: str = "message") -> DataFrame:
    """Top-level keys and their JSON types across accepted messages.

    A repeated key counts once per message, by its last value.  ``known`` marks
    the 20 wire fields.
    """
    entries = J.parse_entries(J.strip_ws(F.col(text_col)))
    return (messages.select(F.explode(entries).alias("e"))
            .select(F.col("e.key").alias("key_name"), J.json_kind(F.col("e.value")).alias("json_type"))
            .groupBy("key_name", "json_type").agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("known", F.col("key_name").isin(*WIRE_FIELDS)))


# Reference SQL (DuckDB dialect) over a view named bronze_events (and silver where used).
DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions FROM (
  SELECT event_id, count(*) AS n FROM bronze_events WHERE event_id IS NOT NULL GROUP BY ALL_COLUMNS)
GROUP BY event_id HAVING sum(n) >= 2
""".replace("GROUP BY ALL_COLUMNS", "GROUP BY " + ", ".join(BRONZE_NAMES))
CONFLICTING_DUPLICATES_SQL = """
WITH u AS (
  SELECT event_id, column_name, v FROM (
    SELECT event_id, """ + ", ".join(
    f"CAST({c} AS VARCHAR) AS {c}" for c in BRONZE_NAMES if c != "event_id") + """
    FROM bronze_events WHERE event_id IS NOT NULL)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (""" + ", ".join(c for c in BRONZE_NAMES if c != "event_id") + """)))
SELECT event_id, column_name,
       CAST(count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values
FROM u GROUP BY 1, 2
HAVING count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) > 1
"""
FRESHNESS_CHECK_SQL = """
WITH a AS (SELECT max(event_ts) AS as_of FROM silver),
t AS (SELECT unnest(['trip_requested', 'driver_assigned', 'trip_started', 'trip_completed',
                     'surge_pricing', 'driver_location_update']) AS event_type)
SELECT t.event_type, max(s.event_ts) AS last_event_ts,
       count(s.event_ts) FILTER (WHERE s.event_ts > a.as_of - INTERVAL 1 HOUR) AS recent_events,
       (epoch_us(a.as_of) - epoch_us(max(s.event_ts))) / 1e6 AS lag_seconds
FROM t CROSS JOIN a
LEFT JOIN silver s ON s.event_type = t.event_type AND s.event_ts <= a.as_of
GROUP BY t.event_type, a.as_of
"""
TIMESTAMP_FORMAT_PROFILE_SQL = r"""
WITH c AS (
  SELECT timestamp AS t,
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN timestamp
                            ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM bronze_events)
SELECT CASE WHEN t IS NULL THEN 'null' WHEN ts IS NULL THEN 'invalid'
            WHEN t LIKE '%Z' AND t LIKE '%.%' THEN 'zulu_fraction' WHEN t LIKE '%Z' THEN 'zulu_whole'
            WHEN regexp_matches(t, '[+-][0-9]{2}:[0-9]{2}$') THEN 'offset' ELSE 'no_zone' END AS format_class,
       count(*) AS rows
FROM c GROUP BY 1
"""
UNKNOWN_EVENT_TYPES_SQL = r"""
SELECT event_type, count(*) AS rows,
       CASE WHEN lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN ('trip_requested', 'driver_assigned', 'trip_started', 'trip_completed',
                                             'surge_pricing', 'driver_location_update')
            THEN lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) END AS near_type
FROM bronze_events
WHERE event_type IS NULL OR event_type NOT IN ('trip_requested', 'driver_assigned', 'trip_started',
                                               'trip_completed', 'surge_pricing', 'driver_location_update')
GROUP BY event_type
"""


def event_lag_profile(decoded: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per event type: how far broker arrival lags event time, for accepted messages with a valid time.

    messages, late_1h (over an hour), the approximate median and 95th and 99th
    percentile lag in seconds (mergeable quantile sketch, rank error about
    1/accuracy), and the maximum lag.
    """
    ev = parse_event_ts(F.col("timestamp"))
    lag = (F.unix_micros(F.col("broker_ts")) - F.unix_micros(ev)) / F.lit(1_000_000.0)
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (decoded.where(ev.isNotNull()).select("event_type", lag.alias("lag"))
            .groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("lag") > 3600).alias("late_1h"),
                 q.alias("_q"), F.max("lag").alias("max_lag_seconds"))
            .select("event_type", "messages", "late_1h", F.col("_q")[0].alias("p50_lag_seconds"),
                    F.col("_q")[1].alias("p95_lag_seconds"), F.col("_q")[2].alias("p99_lag_seconds"),
                    "max_lag_seconds"))
