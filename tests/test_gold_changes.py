"""Changes between two versions of gold."""

import datetime as dt
import math

from ridelake.operators.silver import silver_dedup, silver_events
from ridelake.plans import runs
from ridelake.plans.changes import ROW_KEYS, table_changes
from ridelake.plans.gold import BUILDERS
from ridelake.sources import landing as LA
from ridelake.sources import topic as TP
from tests.support import data_dir, rows_of


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9))


def text(value):
    return value.strftime("%Y-%m-%d %H:%M:%S") if isinstance(value, dt.datetime) else None if value is None else str(value)


def test_changes_equal_those_found_row_by_row(spark):
    base, since = data_dir("odd"), dt.datetime(2025, 12, 20, tzinfo=dt.timezone.utc)
    got = {(r["table_name"], tuple(r["row_key"])): (r["change"], r["changed_columns"]) for r in runs.gold_version_changes(spark, base, since).collect()}
    bronze = LA.bronze_conform(TP.event_payloads(spark.read.parquet(f"{base}/topic_messages.parquet"), ("broker_ts",)), keep=("broker_ts",)).cache()
    want = {}
    for name, build in BUILDERS.items():
        versions = []
        for rows in (bronze.where(bronze["broker_ts"] < since), bronze):
            table = build(silver_dedup(silver_events(rows)))
            keys = ROW_KEYS.get(name, table.columns[:1])
            versions.append({tuple(text(r[k]) for k in keys): r.asDict() for r in table.collect()})
        old, new = versions
        for key in old.keys() | new.keys():
            if key in old and key in new:
                changed = [c for c in new[key] if not same(old[key][c], new[key][c])]
                if changed:
                    want[name, key] = ("update", changed)
            else:
                want[name, key] = ("insert" if key in new else "delete", [])
    assert got == want and len(got) > 100


def test_equal_versions_have_no_changes_and_removed_rows_are_deletes(spark):
    table = spark.createDataFrame([(1, "a", 0.1), (2, None, 0.2), (None, "c", None)], "k int, t string, x double")
    moved = spark.createDataFrame([(1, "a", 0.1 + 1e-12), (None, "c", 1.0)], "k int, t string, x double")
    assert table_changes(table, table, ("k",)).isEmpty() and table_changes(table.limit(0), table.limit(0), ("k",)).isEmpty()
    got = {r[0]["k"]: tuple(r)[1:] for r in rows_of(table_changes(table, moved, ("k",)))}
    assert {k: v[:2] for k, v in got.items()} == {2: ("delete", []), None: ("update", ["x"])}
