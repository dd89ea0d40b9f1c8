"""Coordinates and distances on a spherical Earth. A point is a struct of ``latitude`` and ``longitude`` in degrees."""

import math

EARTH_RADIUS_KM = 6371


def has_valid_coordinates(point: str) -> str:
    """Check whether a point's coordinates are valid. Null, NaN and out-of-range values yield false."""
    return f"coalesce(abs({point}.latitude) <= 90 AND abs({point}.longitude) <= 180, false)"


def cartesian_km(point: str) -> str:
    """Convert a point to an Earth-centered (x, y, z) array, avoiding discontinuities at the poles and antimeridian."""
    return f"""array(
        {EARTH_RADIUS_KM} * cos(radians({point}.latitude)) * cos(radians({point}.longitude)),
        {EARTH_RADIUS_KM} * cos(radians({point}.latitude)) * sin(radians({point}.longitude)),
        {EARTH_RADIUS_KM} * sin(radians({point}.latitude)))"""


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def great_circle_km(start: str, end: str) -> str:
    """Compute the great-circle distance with the haversine formula, which stays accurate for nearby points."""
    hav_lat, hav_lon = (
        f"pow(sin(radians({end}.{name} - {start}.{name}) / 2), 2)"
        for name in ("latitude", "longitude")
    )
    haversine = f"{hav_lat} + cos(radians({start}.latitude)) * cos(radians({end}.latitude)) * {hav_lon}"
    return f"{2 * EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1D)))"
