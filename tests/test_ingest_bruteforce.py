"""Landing and topic parsing checked against a plain-Python reading of the same rows."""

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from ridelake.schemas import BRONZE_DOUBLE_COLUMNS, BRONZE_NAMES
from ridelake.sources import landing as LA
from ridelake.sources import topic as TP
from tests.support import assert_same_rows, data_dir

DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")
WS = " \t\n\r\x0b\x0c"


def py_object(text):
    """The parsed object if the text is exactly one JSON object, else None."""
    if text is None:
        return None
    try:
        v = json.loads(text.strip(WS))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def py_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (int, float)):
        return repr(float(v)) if isinstance(v, float) and v == int(v) and abs(v) < 1e16 and "e" not in repr(v) \
            else str(v)
    return json.dumps(v, separators=(",", ":"))


def py_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.match(v):
        return float(v.strip(WS))
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accepted_lines_match_python_json(spark, folder):
    lines = spark.read.parquet(f"{data_dir(folder)}/landing_lines.parquet")
    got = [tuple(r) for r in LA.accept_lines(lines).collect()]
    want = [(r.object_key, r.line_no, r.line.strip(WS))
            for r in lines.collect() if py_object(r.line) is not None]
    assert_same_rows(got, want, label=folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conformed_values_match_python_json(spark, folder):
    lines = spark.read.parquet(f"{data_dir(folder)}/landing_lines.parquet")
    got = {(r.object_key, r.line_no): r for r in LA.bronze_conform(LA.accept_lines(lines)).collect()}
    n = 0
    for r in lines.collect():
        obj = py_object(r.line)
        if obj is None:
            continue
        row = got[(r.object_key, r.line_no)]
        for c in BRONZE_NAMES:
            if c in BRONZE_DOUBLE_COLUMNS:
                want, have = py_double(obj.get(c)), row[c]
                if want is None or have is None:
                    assert want is None and have is None, (c, obj.get(c), have)
                else:
                    assert have == want or (math.isnan(have) and math.isnan(want)), (c, obj.get(c), have)
            else:
                v = obj.get(c)
                if isinstance(v, (str, bool)) or v is None:
                    assert row[c] == py_text(v), (c, v, row[c])
                else:
                    assert row[c] == json.loads(r.line.strip(WS), parse_float=str, parse_int=str, parse_constant=str)[c], (c, v, row[c])
        n += 1
    assert n == len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoded_messages_match_python_json(spark, folder):
    msgs = spark.read.parquet(f"{data_dir(folder)}/topic_messages.parquet")
    got = [(r.part_no, r.msg_offset, r.event_id, r.event_type, r.timestamp)
           for r in TP.events_decode(msgs).collect()]
    want = []
    for r in msgs.collect():
        obj = py_object(r.message)
        if obj is None:
            continue
        s = [obj.get(k) if isinstance(obj.get(k), str) else None for k in ("event_id", "event_type", "timestamp")]
        want.append((r.part_no, r.msg_offset, *s))
    assert_same_rows(got, want, label=folder)


def test_quarantine_and_accepted_partition_json_lines(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/landing_lines.parquet")
    json_lines = lines.where(F.col("object_key").endswith(".json"))
    acc = LA.accept_lines(json_lines).count()
    bad = LA.landing_malformed_quarantine(lines)
    assert acc + bad.count() == json_lines.count()
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"blank", "not_object", "invalid_json"}
    for r in bad.collect():
        s = r.line.strip(WS)
        if r.reason == "blank":
            assert s == ""
        elif r.reason == "not_object":
            json.loads(s)
        else:
            with pytest.raises(ValueError):
                json.loads(s)


def test_made_up_lines(spark):
    # Made-up lines covering each acceptance case.
    cases = [
        ('{"event_id": "a", "fare_amount": "12.50"}', True),
        ('  {"event_id": "b"}\r', True),
        ('{}', True),
        ('{"lat": 1.0, "lat": NaN}', True),
        ('{"event_id": "c"} trailing', False),
        ('{"event_id": "d"}}', False),
        ('{"event_id": "e"}] x }', False),
        ("{'event_id': 'f'}", False),
        ('[{"event_id": "g"}]', False),
        ('null', False),
        ('42', False),
        ('', False),
        ('{"event_id": "h"', False),
    ]
    df = spark.createDataFrame([("k", i + 1, t) for i, (t, _) in enumerate(cases)], LA.LINES_SCHEMA)
    got = {r.line_no for r in LA.accept_lines(df).collect()}
    assert got == {i + 1 for i, (_, ok) in enumerate(cases) if ok}
    conf = {r.line_no: r for r in LA.bronze_conform(LA.accept_lines(df)).collect()}
    assert conf[1].fare_amount == 12.5
    assert math.isnan(conf[4].lat)
    assert all(conf[3][c] is None for c in BRONZE_NAMES)
