"""Table schemas and fixed vocabularies of the ride-event model."""

from __future__ import annotations

from pyspark.sql import types as T

# The six event types the ride app emits.
TRIP_EVENT_TYPES = ("trip_requested", "driver_assigned", "trip_started", "trip_completed")
SURGE_EVENT = "surge_pricing"
LOCATION_EVENT = "driver_location_update"
KNOWN_EVENT_TYPES = TRIP_EVENT_TYPES + (SURGE_EVENT, LOCATION_EVENT)

# The 20 top-level keys of the wire format (trip, surge and location shapes together).
WIRE_FIELDS = (
    "event_id", "event_type", "timestamp", "user_id", "driver_id", "vehicle_type",
    "driver_rating", "region", "pickup_lat", "pickup_lng", "dropoff_lat", "dropoff_lng",
    "trip_distance", "trip_minutes", "fare_amount", "payment_type", "surge_multiplier",
    "lat", "lng", "status",
)

_S, _D = T.StringType(), T.DoubleType()

# The raw (bronze) table: 19 nullable columns in load order, no constraints.
BRONZE_COLUMNS = (
    ("event_id", _S), ("event_type", _S), ("timestamp", _S), ("user_id", _S),
    ("driver_id", _S), ("vehicle_type", _S), ("pickup_lat", _D), ("pickup_lng", _D),
    ("dropoff_lat", _D), ("dropoff_lng", _D), ("trip_distance", _D), ("trip_minutes", _D),
    ("fare_amount", _D), ("payment_type", _S), ("region", _S), ("surge_multiplier", _D),
    ("lat", _D), ("lng", _D), ("status", _S),
)
BRONZE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BRONZE_COLUMNS])
BRONZE_NAMES = tuple(n for n, _ in BRONZE_COLUMNS)
BRONZE_STRING_COLUMNS = tuple(n for n, t in BRONZE_COLUMNS if t == _S)
BRONZE_DOUBLE_COLUMNS = tuple(n for n, t in BRONZE_COLUMNS if t == _D)

# Silver: bronze with `timestamp` replaced by a parsed `event_ts` and `region` last.
SILVER_NAMES = (
    ("event_id", "event_type", "event_ts")
    + tuple(n for n in BRONZE_NAMES[3:] if n != "region")
    + ("region",)
)

# Gold table names in the order the batch refresh writes them.
GOLD_TABLES = (
    "dim_user", "dim_driver", "dim_region", "dim_date",
    "fact_trips", "fact_trips_completed", "fact_driver_daily_metrics",
    "fact_user_daily_metrics", "fact_surge_events",
)
