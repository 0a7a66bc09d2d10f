"""Grid cells and distances on the city map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088  # mean Earth radius


def grid_cell(coord: Column, micro_degrees_per_cell: int = 10000) -> Column:
    """Index of a 0.01-degree cell: floor(round(coord * 1e6) / 10000), toward minus infinity.

    Rounding to whole micro-degrees first makes the cell boundaries exact for
    coordinates written with six decimals.
    """
    micro = F.round(coord * F.lit(1_000_000)).cast("long")
    return F.floor(micro / F.lit(micro_degrees_per_cell)).cast("long")


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
