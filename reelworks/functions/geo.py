"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelworks.functions.values import round_half_up
from reelworks.policy import EARTH_RADIUS_KM


def point() -> Column:
    """Combine the ``lon`` and ``lat`` columns into a struct."""
    return F.struct("lon", "lat")


def distance_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two non-null points using the haversine formula."""
    lat_term = F.sin(F.radians(b["lat"] - a["lat"]) / 2)
    lon_term = F.sin(F.radians(b["lon"] - a["lon"]) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * lon_term * lon_term
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), haversine))))
    )


def rounded_distance_km(a: Column, b: Column) -> Column:
    """Return the distance rounded to the nearest kilometre."""
    return round_half_up(distance_km(a, b))
