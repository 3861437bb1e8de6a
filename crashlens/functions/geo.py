"""Positions: squared distance, grid cells and map-search links."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base of the map-search link for a position.
SEARCH_URL = "https://www.google.com/maps/search/?api=1&query="


def squared_distance(lat0: Column, lon0: Column, lat1: Column, lon1: Column) -> Column:
    """Squared distance in square degrees, with no root and no projection."""
    dlat = lat0 - lat1
    dlon = lon0 - lon1
    return dlat * dlat + dlon * dlon


def great_circle_km(lat0: Column, lon0: Column, lat1: Column, lon1: Column) -> Column:
    """Length of the shortest way between two positions, on a sphere of the earth's mean radius."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    chord = half(lat0, lat1) + F.cos(F.radians(lat0)) * F.cos(F.radians(lat1)) * half(lon0, lon1)
    return F.lit(2 * 6371.0) * F.asin(F.sqrt(chord))


def usable_position(lat: Column, lon: Column) -> Column:
    """True for two finite coordinates; null and NaN positions match nothing."""
    return _finite(lat) & _finite(lon)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(1.0e9))


def cell_width(max_sq_distance: float) -> float:
    """Grid cell side for a radius: slightly wider than the radius itself, so a
    point's partners always lie in its own cell or one of the eight around it."""
    return math.sqrt(max_sq_distance) * 1.0625


def grid_cell(coordinate: Column, width: float) -> Column:
    """Index of the grid cell of ``width`` degrees a coordinate falls in (floor, so negatives work)."""
    return F.floor(coordinate / F.lit(width)).cast("long")


def round_half_up_7(value: Column) -> Column:
    """Round at the 7th decimal, halves toward positive infinity."""
    return F.floor(value * F.lit(1.0e7) + F.lit(0.5)) / F.lit(1.0e7)


def coordinate_text(value: Column) -> Column:
    """A coordinate written with exactly 7 decimals after rounding half up."""
    return F.format_string("%.7f", round_half_up_7(value))


def position_link(lat: Column, lon: Column) -> Column:
    """Map-search URL for a position; null if either coordinate is null or NaN."""
    ok = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    return F.when(ok, F.concat(F.lit(SEARCH_URL), coordinate_text(lat), F.lit(","), coordinate_text(lon)))
