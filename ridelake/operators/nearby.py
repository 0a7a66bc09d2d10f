"""Which free drivers are close to a rider who asks for a trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.geo import EARTH_RADIUS_KM, haversine_km
from ridelake.schemas import LOCATION_EVENT

#: Edge of the cubes that space is cut into, as a multiple of the search radius.
_CUBE = 4
#: Time is cut into this many spans per greatest age of a ping.
_SPANS = 6


def _xyz(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    """A point of the globe in km from its centre; straight distances there never exceed those along the surface."""
    p, q, r = F.radians(lat), F.radians(lng), F.lit(EARTH_RADIUS_KM)
    return r * F.cos(p) * F.cos(q), r * F.cos(p) * F.sin(q), r * F.sin(p)


def _last_positions(silver: DataFrame, max_age: int) -> DataFrame:
    """Each driver's pings with ``until``, the time of the driver's next ping if that comes within ``max_age`` microseconds or little more.

    Windows hold one driver's pings of one ``max_age`` span, so an account that many cars share is split over time.
    """
    pings = silver.where((F.col("event_type") == LOCATION_EVENT) & F.col("driver_id").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    at = pings.groupBy("driver_id", F.unix_micros("event_ts").alias("at")).agg(F.min(F.struct("lat", "lng", "status")).alias("p"))
    at = at.select("driver_id", "at", "p.*", F.floor(F.col("at") / max_age).alias("span"))
    following = at.groupBy("driver_id", (F.col("span") - 1).alias("span")).agg(F.min("at").alias("following"))
    later = F.lead("at").over(Window.partitionBy("driver_id", "span").orderBy("at"))
    return at.withColumn("later", later).join(following, ["driver_id", "span"], "left").withColumn("until", F.coalesce("later", "following"))


def nearest_driver_at_request(silver: DataFrame, radius_km: float = 5.0, max_age_minutes: int = 30) -> DataFrame:
    """``event_id, event_ts, free_drivers, driver_id, distance_km`` for every trip request with a pickup point.

    A driver is where their latest ping of the last ``max_age_minutes`` says,
    and counts if it says ``online``.  Requests meet pings in cubes of space
    and short spans of time; a ping is in each span in which it is current.  Requests without a
    driver in reach have 0 and NULLs; repeated requests stay.
    """
    max_age = max_age_minutes * 60_000_000
    asked = silver.where((F.col("event_type") == "trip_requested") & F.col("pickup_lat").isNotNull() & F.col("pickup_lng").isNotNull())
    asked = asked.select("event_id", "event_ts", "pickup_lat", "pickup_lng")
    places = asked.distinct().withColumns({"now": F.unix_micros("event_ts"), "span": F.floor(F.unix_micros("event_ts") / (max_age / _SPANS))})
    edge = radius_km * _CUBE
    for name, axis in zip("xyz", _xyz(F.col("pickup_lat"), F.col("pickup_lng"))):
        places = places.withColumn(name, F.explode(F.sequence(F.floor((axis - radius_km * 1.001) / edge), F.floor((axis + radius_km * 1.001) / edge))))

    free = _last_positions(silver, max_age).where(F.lower(F.trim("status")) == "online")
    free = free.withColumns({name: F.floor(axis / edge) for name, axis in zip("xyz", _xyz(F.col("lat"), F.col("lng")))})
    free = free.select("driver_id", "at", "until", "lat", "lng", "x", "y", "z", F.explode(F.sequence(*(F.floor(t / (max_age / _SPANS)) for t in (F.col("at"), F.least("until", F.col("at") + max_age))))).alias("span"))

    current = F.col("now").between(F.col("at"), F.col("at") + max_age) & (F.col("until").isNull() | (F.col("now") < F.col("until")))
    km = haversine_km(F.col("pickup_lat"), F.col("pickup_lng"), F.col("lat"), F.col("lng"))
    near = places.join(free, ["span", "x", "y", "z"]).where(current).withColumn("km", km).where(F.col("km") <= radius_km)
    keys = ["event_id", "event_ts", "pickup_lat", "pickup_lng"]
    found = near.groupBy(*keys).agg(F.count("*").alias("free_drivers"), F.min(F.struct("km", "driver_id")).alias("best"))
    return asked.join(found, keys, "left").select(
        "event_id", "event_ts", F.coalesce("free_drivers", F.lit(0)).cast("long").alias("free_drivers"), F.col("best.driver_id").alias("driver_id"), F.col("best.km").alias("distance_km"))
