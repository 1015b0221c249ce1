"""Coordinate expressions: Web Mercator projection and ellipsoidal distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0  # WGS84 semi-major axis, also the Web Mercator sphere
WGS84_F = 1.0 / 298.257223563  # WGS84 flattening


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def mercator_x(lon: Column | str) -> Column:
    """EPSG:3857 easting in metres."""
    return F.lit(EARTH_RADIUS_M) * F.radians(_c(lon))


def mercator_y(lat: Column | str) -> Column:
    """EPSG:3857 northing in metres."""
    return F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(_c(lat)) / 2))


def inverse_mercator_lon(x: Column | str) -> Column:
    return F.degrees(_c(x) / F.lit(EARTH_RADIUS_M))


def inverse_mercator_lat(y: Column | str) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(_c(y) / F.lit(EARTH_RADIUS_M))) - F.lit(math.pi / 2))


def geodesic_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Distance on the WGS84 ellipsoid in km by Lambert's formula.

    Lambert's closed form corrects the great-circle angle on reduced latitudes
    for flattening; over the distances used here (up to a few hundred km) it is
    within a few metres of the exact geodesic. Coincident points give 0.
    """
    f = WGS84_F
    a = EARTH_RADIUS_M
    b1 = F.atan(F.lit(1 - f) * F.tan(F.radians(_c(lat1))))
    b2 = F.atan(F.lit(1 - f) * F.tan(F.radians(_c(lat2))))
    dl = F.radians(_c(lon2) - _c(lon1))
    # central angle by the haversine form (stable for short distances)
    hav = F.pow(F.sin((b2 - b1) / 2), 2) + F.cos(b1) * F.cos(b2) * F.pow(F.sin(dl / 2), 2)
    sigma = F.lit(2.0) * F.asin(F.sqrt(F.least(F.lit(1.0), hav)))
    p = (b1 + b2) / 2
    q = (b2 - b1) / 2
    x = (sigma - F.sin(sigma)) * F.pow(F.sin(p) * F.cos(q), 2) / F.pow(F.cos(sigma / 2), 2)
    y = (sigma + F.sin(sigma)) * F.pow(F.cos(p) * F.sin(q), 2) / F.pow(F.sin(sigma / 2), 2)
    metres = F.lit(a) * (sigma - F.lit(f / 2) * (x + y))
    return F.when(sigma == 0, F.lit(0.0)).otherwise(metres / 1000.0)
