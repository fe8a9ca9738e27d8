"""Great-circle distance between GPS fixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def cosine_law_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, digits: int = 4) -> Column:
    """Spherical law of cosines in kilometres, rounded to ``digits``.

    Identical points give 0.0. The cosine term is clamped to [-1, 1] so that
    near-identical points never produce NaN; NULL coordinates give NULL
    (they are tested before clamping, because least/greatest skip NULLs).
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    term = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon1) - F.radians(lon2))
    clamped = F.least(F.greatest(term, F.lit(-1.0)), F.lit(1.0))
    any_null = lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull()
    same = (lat1 == lat2) & (lon1 == lon2)
    return (
        F.when(any_null, F.lit(None).cast("double"))
        .when(same, F.lit(0.0))
        .otherwise(F.round(F.lit(EARTH_RADIUS_KM) * F.acos(clamped), digits))
    )
