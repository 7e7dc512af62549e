"""Latitude bands, area weights and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonalis.settings import DEFAULT_BAND_EDGE

# High and low northern, low and high southern latitudes, in published order.
BANDS = ("HN", "LN", "LS", "HS")

EARTH_RADIUS_KM = 6371.0


def latitude_band(lat: str, edge: float | str = DEFAULT_BAND_EDGE) -> Column:
    """Return the band for a latitude. Edges map to the high bands and the equator to ``LN``.

    ``edge`` is a number or a column name. A null latitude is labelled ``LS``; its weight is also
    null, so it does not contribute to any mean.
    """
    return F.expr(
        f"CASE WHEN {lat} >= {edge} THEN 'HN' WHEN {lat} >= 0 THEN 'LN' "
        f"WHEN {lat} <= -{edge} THEN 'HS' ELSE 'LS' END"
    )


def explode_bands() -> Column:
    """Return a generator expression that emits one row per band."""
    return F.explode(F.lit(list(BANDS)))


def area_weight(lat: str) -> Column:
    """Return the cosine of the latitude, which is proportional to surface area."""
    return F.cos(F.radians(lat))


def unit_vector(lat: str, lon: str) -> Column:
    """Convert coordinates to ``struct(x, y, z)``, avoiding date line and pole edge cases.

    Components are rounded to a few nanometres so that equivalent coordinates, such as any two
    longitudes at a pole, compare equal.
    """
    lat_rad = f"radians({lat})"
    lon_rad = f"radians({lon})"
    return F.expr(
        f"struct(round(cos({lat_rad}) * cos({lon_rad}), 15) AS x, "
        f"round(cos({lat_rad}) * sin({lon_rad}), 15) AS y, round(sin({lat_rad}), 15) AS z)"
    )


def chord(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between unit vectors, monotonic in great-circle distance."""
    dx, dy, dz = (a[axis] - b[axis] for axis in "xyz")
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def chord_to_km(length: Column) -> Column:
    """Convert a :func:`chord` length to a great-circle distance in kilometres."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(length / 2, F.lit(1.0)))
