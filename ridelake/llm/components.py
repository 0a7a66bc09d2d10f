"""Connected components of a graph whose links don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.plans.storage import remove_created
from ridelake.session import materialize


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Large star, then small star: every node hands its neighbours on to the smallest one it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    handed = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return handed.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each step is two aggregations and two joins over the links, and the number
    of steps grows with the logarithm of the longest path.  A node's
    neighbours are never gathered: only their minimum is.  Links from a node
    to itself and rows with a null are left out; no links give no rows.
    """
    spark, created = links.sparkSession, []
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = materialize(now, "links", created)
    state = None
    while True:
        sums = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if sums == state or not sums[0]:
            break
        state = sums
        now = materialize(_towards_smallest(now), "links", created)
        remove_created(spark, created[:-1])
        del created[:-1]
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
