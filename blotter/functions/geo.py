"""Great-circle distance as a native expression (stays in whole-stage codegen)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.numeric import clamp
from blotter.functions.text import _c

#: Sphere radius in metres used for every distance (the WGS84 equatorial radius).
EARTH_RADIUS_M = 6_378_137.0


def haversine_m(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = clamp(a, 0.0, 1.0)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def metres_to_lat_degrees(metres: float, radius: float = EARTH_RADIUS_M) -> float:
    """Degrees of latitude spanned by ``metres`` along a meridian."""
    return math.degrees(metres / radius)
