"""Geospatial expressions for distances, bearings and bounding boxes."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbtime.city import BoundingBox, Landmark, FeatureProfile
from curbtime.functions.logic import all_of, not_nan
from curbtime.schema import TRIP_ENDS

EARTH_RADIUS_KM = 6371.0
SHORT_TRIP_KM = 2
LONG_TRIP_KM = 10


class Point(NamedTuple):
    """A position in degrees. A missing coordinate is null, never NaN."""

    lat: Column
    lon: Column


def trip_end(endpoint: str) -> Point:
    """Return the ``pickup`` or ``dropoff`` point of a trip."""
    return Point(
        not_nan(F.col(f"{endpoint}_latitude")), not_nan(F.col(f"{endpoint}_longitude"))
    )


def trip_endpoints() -> tuple[Point, Point]:
    """Return the pickup and dropoff points of a trip."""
    return trip_end("pickup"), trip_end("dropoff")


def trip_within_bbox(bbox: BoundingBox) -> Column:
    """Return whether both endpoints are in ``bbox``. Plain range filters allow predicate pushdown."""
    return all_of(
        F.col(f"{endpoint}_latitude").between(bbox.south, bbox.north)
        & F.col(f"{endpoint}_longitude").between(bbox.west, bbox.east)
        for endpoint in TRIP_ENDS
    )


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(degrees * (math.pi / 360)), 2)


def great_circle_km(start: Point, end: Point) -> Column:
    """Return the great-circle distance between two points using the haversine formula."""
    cos_lat_product = F.cos(F.radians(start.lat)) * F.cos(F.radians(end.lat))
    half_chord = F.sqrt(
        _haversine(end.lat - start.lat)
        + cos_lat_product * _haversine(end.lon - start.lon)
    )
    # For antipodal points, rounding can push half_chord above 1, where the arcsine is undefined.
    return F.nanvl(F.asin(half_chord), F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def trip_distance_km() -> Column:
    """Return the great-circle distance from pickup to dropoff."""
    return great_circle_km(*trip_endpoints())


def distance_to_landmark_km(point: Point, landmark: Landmark) -> Column:
    """Return the great-circle distance from a point to a landmark."""
    return great_circle_km(
        point, Point(F.lit(landmark.latitude), F.lit(landmark.longitude))
    )


def manhattan_distance(start: Point, end: Point, profile: FeatureProfile) -> Column:
    """Return the Manhattan distance, scaling each axis by the profile's per-degree factor."""
    return (
        F.abs(end.lat - start.lat) * profile.latitude_factor
        + F.abs(end.lon - start.lon) * profile.longitude_factor
    )


def bearing_radians(start: Point, end: Point) -> Column:
    """Return the initial great-circle bearing in [-pi, pi], clockwise from north; 0 for equal points."""
    start_lat = F.radians(start.lat)
    end_lat = F.radians(end.lat)
    delta_lon = F.radians(end.lon - start.lon)
    east = F.sin(delta_lon) * F.cos(end_lat)
    north = F.cos(start_lat) * F.sin(end_lat) - F.sin(start_lat) * F.cos(
        end_lat
    ) * F.cos(delta_lon)
    return F.atan2(east, north)


def direction(start: Point, end: Point, profile: FeatureProfile) -> Column:
    """Return the direction of travel using the profile's convention.

    ``planar`` is the angle in radians on a flat latitude/longitude grid, ``signed`` the bearing in
    [-180, 180] degrees, and ``compass`` the bearing in [0, 360) degrees.
    """
    if profile.direction == "planar":
        return F.atan2(end.lon - start.lon, end.lat - start.lat)
    degrees = F.degrees(bearing_radians(start, end))
    return degrees if profile.direction == "signed" else (degrees + 360) % 360


def midpoint(start: Point, end: Point) -> Point:
    """Return the mean of two points' coordinates."""
    return Point((start.lat + end.lat) / 2, (start.lon + end.lon) / 2)


def speed_kmh(distance_km: Column, seconds: Column) -> Column:
    """Return the average speed, or null when the duration is 0."""
    return F.try_divide(distance_km * 3600, seconds)


def distance_band(distance_km: Column) -> Column:
    """Bucket a distance as ``short``, ``medium`` or ``long``; both thresholds count as medium."""
    return (
        F.when(distance_km < SHORT_TRIP_KM, "short")
        .when(distance_km <= LONG_TRIP_KM, "medium")
        .when(distance_km > LONG_TRIP_KM, "long")
    )
