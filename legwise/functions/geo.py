"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = 6371.0) -> Column:
    """Haversine distance in km between two points given in degrees.

    NULL when any coordinate is NULL. The argument of asin is clamped to 1 so
    rounding noise on antipodal points cannot produce NaN (the clamp is
    guarded: ``least`` ignores NULL and would turn a missing point into half
    the circumference).
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    return F.when(known, F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a))))
