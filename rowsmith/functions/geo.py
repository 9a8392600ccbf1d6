"""Geographic expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat, lon, centre_lat: float, centre_lon: float) -> Column:
    """Great-circle distance in km from (lat, lon) columns to a fixed point, by the haversine formula."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    phi1 = F.radians(lat)
    phi2 = F.radians(F.lit(centre_lat))
    dphi = phi2 - phi1
    dlmb = F.radians(F.lit(centre_lon)) - F.radians(lon)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def on_sphere(lat, lon) -> list[Column]:
    """Place of a point on the globe as x, y and z in km from its centre."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return [F.lit(EARTH_RADIUS_KM) * c for c in (F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi))]


def straight_km(km: float) -> float:
    """Straight-line distance through the globe of two points that are ``km`` apart on it."""
    return 2 * EARTH_RADIUS_KM * math.sin(km / (2 * EARTH_RADIUS_KM))
