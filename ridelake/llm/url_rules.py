"""Judging URLs by written rules, and by association rules learnt from labels.

A URL's tokens are the labels of its host and the folders of its path.
FP-growth finds the combinations of tokens that are frequent among labelled
URLs; those that nearly always come with the label ``block`` become rules.
Each rule is filed under its rarest token, so a URL meets only rules that
share one with it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import materialize

ALLOW, BLOCK = "allow", "block"
#: Share of labelled URLs, and number of them, that a combination must occur in.
MIN_SUPPORT, MIN_URLS = 0.001, 5
MIN_CONFIDENCE = 0.8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def written_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, or null.

    Rules are ``(verdict, host, path)``.  One fits its host and all subdomains
    if the path starts with the rule's.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        text, verdict = F.when(fits, rule_host + rule_path).otherwise(text), F.when(fits, says).otherwise(verdict)
    return text, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL; numbers are left out."""
    worded = lambda parts: F.filter(parts, lambda p: p.rlike("[^0-9]"))
    hosts = F.transform(worded(F.split(host, r"\.")), lambda p: F.concat(F.lit("host:"), p))
    folders = F.transform(worded(F.split(path, r"[/.]")), lambda p: F.concat(F.lit("path:"), p))
    return F.array_distinct(F.concat(hosts, folders))


def _least_share(labelled: int, min_support: float) -> float:
    return max(min_support, MIN_URLS / max(labelled, MIN_URLS))


def merge_tokens(urls: DataFrame, min_urls: float) -> DataFrame:
    """``tokens, merged``: each set of tokens in ``urls`` with one token for all that always come together.

    Labelled URLs decide which do: those that occur in as many of them, with
    the same sum of hashes.  The smallest one stands for the others, so a long
    path that is always the same counts as one token, and combinations don't
    multiply.  Tokens of fewer than ``min_urls`` labelled URLs can't be part of
    a rule and are left out.
    """
    sets = urls.groupBy("tokens").agg(F.count("label").alias("n"))
    placed = sets.select("tokens", "n", F.xxhash64("tokens").cast("decimal(38,0)").alias("h"), F.explode("tokens").alias("token"))
    seen = placed.groupBy("token").agg(F.sum("n").alias("freq"), F.sum(F.col("h") * F.col("n")).alias("sign")).where(F.col("freq") >= min_urls)
    named = seen.select("token", F.min("token").over(Window.partitionBy("freq", "sign")).alias("name"))
    return placed.select("tokens", "token").join(named, "token").groupBy("tokens").agg(F.sort_array(F.collect_set("name")).alias("merged"))


def learn_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``tokens, confidence, support, rarest`` of each combination that means ``block``.

    ``labelled`` has ``tokens`` and ``label``.  A combination must occur in
    ``min_support`` of the rows and in ``MIN_URLS`` of them.  Rows without
    tokens or label are left out, and few rows may give no rules.
    """
    known = labelled.where("label is not null and size(tokens) > 0").select(F.array_append("tokens", F.concat(F.lit("="), "label")).alias("items"))
    share = _least_share(known.count(), min_support)
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=min_confidence).fit(known)
    rules = model.associationRules.where(F.col("consequent")[0] == f"={BLOCK}").select(F.col("antecedent").alias("tokens"), "confidence", "support")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = rules.select("tokens", "confidence", "support", F.explode("tokens").alias("token")).join(single, "token")
    return rarest.groupBy("tokens", "confidence", "support").agg(F.min_by("token", F.struct("freq", "token")).alias("rarest"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``<id_col>, host, path, rule, verdict, because, confidence`` for each row.

    The longest written rule decides where one fits.  Its verdicts are also the
    labels that association rules are learnt from, and these judge all other
    URLs: the surest one that fits blocks, and without any a URL is allowed.
    ``because`` has that rule's tokens, one for all that always come together.

    A null URL, or one without ``://``, has empty parts and is allowed.
    Repeated rows get equal results; other columns are ignored.
    """
    parts = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rule, label = written_rule(F.col("host"), F.col("path"), rules)
    urls = parts.select("id", "host", "path", rule.alias("rule"), label.alias("label"), url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    labelled = urls.where("label is not null").count()
    merged = materialize(merge_tokens(urls, _least_share(labelled, MIN_SUPPORT) * labelled), "url-tokens")
    of_set = merged.select(F.col("tokens").alias("of"), "merged")
    known = urls.where("label is not null").join(of_set, F.col("tokens") == F.col("of"), "left")
    learnt = learn_rules(known.select(F.coalesce("merged", F.array().cast("array<string>")).alias("tokens"), "label")).select(F.col("tokens").alias("because"), "confidence", "support", "rarest")

    # One row for each set of tokens, so a host with many pages is judged once.
    met = merged.select("tokens", "merged", F.explode("merged").alias("token")).join(learnt, F.col("token") == F.col("rarest"))
    fitting = met.where(F.size(F.array_except("because", "merged")) == 0)
    best = fitting.groupBy("tokens").agg(F.max(F.struct("confidence", "support", "because")).alias("best")).select(F.col("tokens").alias("of"), "best")
    judged = urls.join(best, F.col("label").isNull() & (F.col("tokens") == F.col("of")), "left")
    verdict = F.coalesce("label", F.when(F.col("best").isNotNull(), BLOCK), F.lit(ALLOW))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), F.col("best.because").alias("because"), F.col("best.confidence").alias("confidence"))
