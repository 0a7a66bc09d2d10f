"""One canonical name per region, whatever its spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.text import region_key_udf
from ridelake.operators.facts import completed_rows


def region_name_conform(silver: DataFrame) -> DataFrame:
    """Map each raw region text to a normalised key and a canonical spelling.

    Rows are counted per raw text first; the Unicode normalisation (a small
    vectorised Python helper, since Spark has no NFKC or case folding) then
    runs once per distinct spelling, not per event.  The canonical spelling of
    a key is its most frequent raw text, ties to the smallest in code-point
    order.
    """
    counts = (silver.where(F.col("region").isNotNull())
              .groupBy(F.col("region").alias("raw_region")).agg(F.count(F.lit(1)).alias("rows")))
    keyed = counts.withColumn("region_key", region_key_udf()(F.col("raw_region")))
    w = Window.partitionBy("region_key").orderBy(F.col("rows").desc(), F.col("raw_region"))
    canon = F.first("raw_region").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return keyed.select("raw_region", "region_key", canon.alias("canonical_region"), "rows")


def report_region_demand_conformed(silver: DataFrame, mapping: DataFrame) -> DataFrame:
    """Completed trips, distinct riders and revenue per canonical region.

    Rows are reduced to (raw region, rider) before the mapping join, and the
    join input is one row per spelling, so the join is small on both sides.
    """
    per_user = (completed_rows(silver)
                .groupBy("region", "user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("rev")))
    m = mapping.select(F.col("raw_region").alias("region"), "canonical_region")
    canon = (per_user.join(m, "region", "left")
             .groupBy(F.col("canonical_region").alias("region"), "user_id")
             .agg(F.sum("n").alias("n"), F.sum("rev").alias("rev")))
    return (canon.groupBy("region")
            .agg(F.sum("n").cast("bigint").alias("trips"), F.count("user_id").alias("riders"),
                 F.sum("rev").alias("revenue")))


def repair_region_names(typed: DataFrame, known: DataFrame) -> DataFrame:
    """``typed_name, region_key, edits, rows``: the known names at most one edit away from each typed one.

    ``typed`` has ``typed_name, rows``, and ``known`` has ``region_key``.  An
    edit inserts, deletes or replaces one character.  Names one edit apart have
    a text in common among themselves and all they become without one of their
    characters; they are joined on those texts and then compared.  So all pairs
    are found, and names that have nothing in common never meet.  A typed name
    without a match has one row with nulls.
    """
    left_out = lambda c: F.transform(F.sequence(F.lit(1), F.char_length(c)), lambda i: F.concat(F.substr(c, F.lit(1), i - 1), F.substr(c, i + 1)))
    texts = lambda c: F.explode(F.array_distinct(F.array_append(F.when(F.char_length(c) > 0, left_out(c)).otherwise(F.array().cast("array<string>")), c)))
    a = typed.select("typed_name", texts(F.col("typed_name")).alias("text"))
    b = known.select("region_key", texts(F.col("region_key")).alias("text"))
    edits = F.levenshtein("typed_name", "region_key")
    near = a.join(b, "text").select("typed_name", "region_key").distinct().withColumn("edits", edits).where("edits <= 1")
    return typed.join(near, "typed_name", "left").select("typed_name", "region_key", "edits", "rows")
