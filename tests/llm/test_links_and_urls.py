"""Tool-call links and URL verdicts."""

import json
import re

from ridelake.llm import tool_links, url_rules
from ridelake.llm.queries import URL_RULES

SCHEMAS = {"add": {"type": "object", "properties": {"a": {"type": "number"}, "b": {"type": "integer", "minimum": 0}}, "required": ["a"], "additionalProperties": False}}


def test_calls_meet_their_results_in_order(spark):
    # Made-up calls: a long chain, a repeated id, a cycle, a lost parent and calls without an id.
    calls = [(1, f"c{i}", f"c{i - 1}" if i else None, "add", json.dumps({"b": i, "a": 1.0})) for i in range(70)]
    calls += [(1, "c5", "c4", "add", json.dumps({"b": 5, "a": 1.0})), (2, "x", "y", "add", "{}"), (2, "y", "x", "add", '{"a": 1, "a": 2}'), (2, "z", "gone", "sub", "[NaN]"), (3, None, None, None, None), (3, None, None, None, None)]
    results = [(f"c{i}", f"r{i}") for i in range(0, 70, 2)] + [("c0", "r9"), ("other", "r"), (None, "r")]
    found = tool_links.link_tool_calls(
        spark.createDataFrame(calls, "conversation long, call_id string, parent_id string, name string, arguments string"),
        spark.createDataFrame(results, "call_id string, result string"), SCHEMAS,
    ).collect()
    assert len(found) == 75
    by_id = {r["call_id"]: r for r in found}
    for i in range(70):
        row = by_id[f"c{i}"]
        assert (row["level"], row["answered"], row["errors"]) == (i, i % 2 == 0, [])
        result = f'"r{i}"' if i % 2 == 0 else "null"
        assert row["record"] == f'{{"arguments":{{"a":1,"b":{i}}},"id":"c{i}","name":"add","result":{result}}}'
    assert by_id["x"]["level"] is None and by_id["x"]["errors"] == ["$.a: missing"]
    assert by_id["y"]["errors"] == ["$: a key occurs twice"] and by_id["z"]["errors"] == ["$: NaN is not JSON"] and by_id["z"]["level"] == 0


def test_schema_errors():
    check = lambda text: tool_links.check_call("add", text, SCHEMAS)[0]
    assert check('{"a": true}') == ["$.a: not of type number"]
    assert check('{"a": 1, "b": -1, "c": 0}') == ["$.c: unknown", "$.b: out of range"]
    assert tool_links.check_call("sub", "{}", SCHEMAS)[0] == ["$: unknown tool"]


def by_hand(url):
    scheme, mark, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest if mark else "", re.S).groups()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, says) for says, h, p in URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_urls_follow_the_longest_rule_and_then_what_was_learnt(spark, tables):
    odd = [None, "", "no scheme", "http://", "HTTP://A.ORG", "http://a.ORG/", "x://example.org/en/12?q", "http://notexample.org/es/1", "http://a.com/de/x://b.org/", "http://a.net/es/1\n2#f", "http://q.net/" + "a/" * 3000]
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url").unionByName(spark.createDataFrame([(9000 + i, u) for i, u in enumerate(odd)], "page_id long, url string"))
    found = {r["page_id"]: r for r in url_rules.judge_urls(pages, URL_RULES).collect()}
    assert len(found) == pages.count()
    for row in pages.collect():
        host, path, rule, verdict = by_hand(row["url"])
        got = found[row["page_id"]]
        assert (got["host"], got["path"], got["rule"]) == (host, path, rule)
        assert got["verdict"] == (verdict or ("block" if got["because"] else "allow"))
    assert url_rules.judge_urls(pages.where("false"), URL_RULES).count() == 0


def test_learnt_rules_have_support_and_confidence(spark):
    rows = [(["host:bad", f"path:{i % 3}"], "block") for i in range(20)] + [(["host:good", f"path:{i % 3}"], "allow") for i in range(20)] + [(["host:rare"], "block"), (None, "block"), (["host:bad"], None)]
    rules = {tuple(sorted(r["tokens"])): r for r in url_rules.learn_rules(spark.createDataFrame(rows, "tokens array<string>, label string")).collect()}
    assert ("host:bad",) in rules and rules[("host:bad",)]["confidence"] == 1 and not any("host:good" in k or "host:rare" in k for k in rules)


def test_a_rule_can_depend_on_the_sixth_folder(spark):
    # Made up for the test: pages that differ only in their sixth folder, and long paths that are always the same.
    url = lambda i, last: f"http://h{i // 2 % 4}.example.net/a/b/c/d/e/{last}/{i}/" + "/".join(f"same{k}" for k in range(30)) + f"/{i}"
    rows = [(i, url(i, "spam" if i % 2 else "ham")) for i in range(80)]
    rules = [("block", f"h{h}.example.net", "/a/b/c/d/e/spam/") for h in range(3)] + [("allow", f"h{h}.example.net", "/a/b/c/d/e/ham/") for h in range(3)]
    found = {r["page_id"]: r for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert all(found[i]["verdict"] == ("block" if i % 2 else "allow") for i in range(80))
    assert found[7]["rule"] is None and "path:spam" in found[7]["because"]
