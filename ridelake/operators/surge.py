"""How trip requests respond to surge announcements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.summaries import with_region_key
from ridelake.schemas import SURGE_EVENT

#: Microseconds before and after an announcement.
SPAN = 30 * 60 * 1_000_000


def surge_and_requests(silver: DataFrame) -> DataFrame:
    """``region_key, at, event_id, surge_multiplier``: announcements (without an event id) and requests, each once; ``at`` is in microseconds."""
    asked = F.col("event_type") == "trip_requested"
    rows = silver.where(F.col("region").isNotNull() & (asked | ((F.col("event_type") == SURGE_EVENT) & F.col("surge_multiplier").isNotNull())))
    keyed = with_region_key(rows.select("region", "event_ts", F.when(asked, F.col("event_id")).alias("event_id"), F.when(~asked, F.col("surge_multiplier")).alias("surge_multiplier")))
    return merge_surge_and_requests(keyed.select("region_key", F.unix_micros("event_ts").alias("at"), "event_id", "surge_multiplier"))


def merge_surge_and_requests(rows: DataFrame) -> DataFrame:
    return rows.groupBy("region_key", "at", "event_id").agg(F.max("surge_multiplier").alias("surge_multiplier"))


def surge_response(rows: DataFrame) -> DataFrame:
    """``region_key, surge_ts, surge_multiplier, requests_before, requests_after`` of each announcement.

    Requests (distinct event ids) are counted in the half hour before and from
    the announcement on.  Time is cut into half hours: an announcement is placed
    at its own offset in the one before, its own and the one after, and running
    counts in each give both numbers.  So announcements and requests are never
    paired, and a task holds one region's half hour.
    """
    rows = merge_surge_and_requests(rows).withColumn("offset", F.pmod("at", F.lit(SPAN))).withColumn("slot", ((F.col("at") - F.col("offset")) / SPAN).cast("long"))
    surges, requests = rows.where("event_id is null"), rows.where("event_id is not null")

    placed = surges.select("region_key", "at", "surge_multiplier", "offset", "slot", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("side"))
    marks = placed.select("region_key", (F.col("slot") + F.col("side")).alias("slot"), "offset", F.lit(0).alias("n"), "at", "surge_multiplier", "side")
    both = marks.unionByName(requests.select("region_key", "slot", "offset", F.lit(1).alias("n")), allowMissingColumns=True)
    slot = Window.partitionBy("region_key", "slot")
    upto = F.sum("n").over(slot.orderBy("offset", "n").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = both.select("*", upto.alias("upto"), (F.sum("n").over(slot) - upto).alias("rest")).where("side is not null")
    side = lambda i, c: F.sum(F.when(F.col("side") == i, F.col(c)))
    counts = counted.groupBy("region_key", "at").agg(
        F.max("surge_multiplier").alias("surge_multiplier"), (side(-1, "rest") + side(0, "upto")).alias("before"), (side(0, "rest") + side(1, "upto")).alias("after"))

    # An id that is there twice within half an hour counts once: take off each repeat that has its predecessor in the same span.
    carried = requests.select("region_key", "event_id", "at", F.explode(F.array(F.col("slot"), F.col("slot") + 1)).alias("near"), "slot")
    same_id = Window.partitionBy("region_key", "event_id", "near").orderBy("at")
    repeats = carried.select("*", F.lag("at").over(same_id).alias("earlier")).where((F.col("near") == F.col("slot")) & (F.col("at") - F.col("earlier") < SPAN))
    reach = F.explode(F.sequence(F.floor((F.col("at") - SPAN) / SPAN), F.floor((F.col("earlier") + SPAN) / SPAN))).alias("slot")
    repeats = repeats.select(F.col("region_key").alias("in_region"), F.col("at").alias("later"), "earlier", reach)
    met = surges.join(repeats, (F.col("region_key") == F.col("in_region")) & (surges["slot"] == repeats["slot"]))
    surplus = met.groupBy("in_region", F.col("at").alias("surge_at")).agg(
        F.count_if((F.col("later") < F.col("at")) & (F.col("earlier") >= F.col("at") - SPAN)).alias("twice_before"),
        F.count_if((F.col("earlier") >= F.col("at")) & (F.col("later") < F.col("at") + SPAN)).alias("twice_after"))
    joined = counts.join(surplus, (F.col("region_key") == F.col("in_region")) & (F.col("at") == F.col("surge_at")), "left")
    less = lambda a, b: F.col(a) - F.coalesce(b, F.lit(0))
    return joined.select("region_key", F.timestamp_micros("at").alias("surge_ts"), "surge_multiplier", less("before", "twice_before").alias("requests_before"), less("after", "twice_after").alias("requests_after"))
