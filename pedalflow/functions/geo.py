"""Geospatial column expressions for bounds checks and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.city import LATITUDE_RANGE, LONGITUDE_RANGE

EARTH_RADIUS_KM = 6371


def in_service_area(lat: str, lng: str) -> Column:
    """Return false if either coordinate is outside the service area, else null if either is null, else true."""
    (south, north), (west, east) = LATITUDE_RANGE, LONGITUDE_RANGE
    return F.expr(
        f"{lat} >= {south}D AND {lat} <= {north}D AND {lng} >= {west}D AND {lng} <= {east}D"
    )


def distance_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> Column:
    """Compute the great-circle distance with the haversine formula, which stays accurate down to a few metres."""
    return F.expr(f"""
        2 * {EARTH_RADIUS_KM} * asin(sqrt(
            pow(sin(radians({to_lat} - {from_lat}) / 2), 2)
            + cos(radians({from_lat})) * cos(radians({to_lat}))
              * pow(sin(radians({to_lng} - {from_lng}) / 2), 2)))
    """)
