"""Point validation and great-circle distance as plain Column expressions.

Everything here stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the distance formula.
EARTH_RADIUS_KM = 6371.0

# Inclusive bounds of a point on Earth, in degrees.
LAT_MIN, LAT_MAX = -90.0, 90.0
LON_MIN, LON_MAX = -180.0, 180.0

# The box the UK stations are expected to lie in, inclusive, in degrees.
UK_LAT_MIN, UK_LAT_MAX = 49.0, 61.0
UK_LON_MIN, UK_LON_MAX = -11.0, 2.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_point(lat="lat", lon="lon") -> Column:
    """True for a non-null, non-NaN point inside the inclusive world bounds; never null."""
    lat, lon = _col(lat), _col(lon)
    return F.coalesce(
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(LAT_MIN, LAT_MAX)
        & lon.between(LON_MIN, LON_MAX),
        F.lit(False),
    )


def coordinate_error(lat="lat", lon="lon") -> Column:
    """Why a point is rejected: the first of null, NaN and out of range; null when valid."""
    lat, lon = _col(lat), _col(lon)
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("null_coordinate"))
        .when(F.isnan(lat) | F.isnan(lon), F.lit("nan_coordinate"))
        .when(~(lat.between(LAT_MIN, LAT_MAX) & lon.between(LON_MIN, LON_MAX)), F.lit("out_of_range"))
    )


def inside_uk(lat="lat", lon="lon") -> Column:
    lat, lon = _col(lat), _col(lon)
    return lat.between(UK_LAT_MIN, UK_LAT_MAX) & lon.between(UK_LON_MIN, UK_LON_MAX)


def haversine_a(lat1, lon1, lat2, lon2) -> Column:
    """The haversine term a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2), angles from degrees."""
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    lam1, lam2 = F.radians(_col(lon1)), F.radians(_col(lon2))
    return F.pow(F.sin((phi2 - phi1) / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin((lam2 - lam1) / 2), 2)


def centi_km_from_a(a: Column) -> Column:
    """Distance in hundredths of a kilometre, half-way values rounded up.

    ``a`` is clamped to 1 with ``when`` rather than ``least``: ``least`` skips
    nulls and would turn a missing coordinate into half the Earth's girth.
    """
    clamped = F.when(a > 1, F.lit(1.0)).otherwise(a)
    km = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clamped))
    return F.floor(km * 100 + 0.5)


def any_missing(*cols) -> Column:
    cond = F.lit(False)
    for c in cols:
        c = _col(c)
        cond = cond | c.isNull() | F.isnan(c)
    return cond


def centi_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in hundredths of a km (bigint); null for a null or NaN coordinate."""
    return F.when(
        ~any_missing(lat1, lon1, lat2, lon2),
        centi_km_from_a(haversine_a(lat1, lon1, lat2, lon2)),
    )


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km, rounded to 10 m; the distance every query uses."""
    return centi_km(lat1, lon1, lat2, lon2) / F.lit(100.0)


def norm_zero(c) -> Column:
    """Map -0.0 to 0.0 so that numerically equal coordinates group and join together."""
    c = _col(c)
    return F.when(c == 0, F.lit(0.0)).otherwise(c)
