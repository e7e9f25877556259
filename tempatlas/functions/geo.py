"""Great-circle distance and a 3-D grid for distance-bounded joins.

Positions are mapped to points on the unit sphere and bucketed into cubes
whose side is the chord of the search radius. Two positions within the radius
lie in the same or adjacent cubes, so a join on cube keys (each point sent to
its 27 neighbouring cubes) finds every close pair without comparing all pairs,
and without special cases at the poles or the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

EARTH_RADIUS_KM = 6371.0
# Widening of the cube side against floating-point error in the chord.
_CELL_SLACK = 1.0 + 1e-9


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km (haversine formula),
    between positions given to at most 2 decimal places."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    # Positions carry at most 2 decimals: differences are taken exactly in
    # hundredths of a degree, so positions equally far apart in decimal terms
    # get exactly equal distances, and ties break by position as intended.
    dphi = F.radians((F.round(lat2 * 100) - F.round(lat1 * 100)) / 100)
    dlmb = F.radians((F.round(lon2 * 100) - F.round(lon1 * 100)) / 100)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def chord_for_km(km: float) -> float:
    """Straight-line distance on the unit sphere for a great-circle distance in km."""
    return 2.0 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2.0)


def cube_side(km: float) -> float:
    """Cube side on the unit sphere for a search radius in km, widened against rounding."""
    return chord_for_km(km) * _CELL_SLACK


def unit_xyz(lat: Column, lon: Column) -> list[Column]:
    """A position as a point on the unit sphere (x, y, z)."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)]


def home_cube(lat: Column, lon: Column, side: float | Column) -> Column:
    """The cube holding a position, as a struct of three integer indices."""
    x, y, z = unit_xyz(lat, lon)
    s = F.lit(side)
    return F.struct(F.floor(x / s).alias("cx"), F.floor(y / s).alias("cy"), F.floor(z / s).alias("cz"))


def neighbour_cubes(lat: Column, lon: Column, side: float | Column) -> Column:
    """The 27 cubes around a position's cube (its own included), as an array of structs."""
    home = home_cube(lat, lon, side)
    offsets = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
    return F.array(*[
        F.struct((home.cx + dx).alias("cx"), (home.cy + dy).alias("cy"), (home.cz + dz).alias("cz"))
        for dx, dy, dz in offsets
    ])


def cubes_in_reach(lat: Column, lon: Column, side: float, reach: float) -> Column:
    """The cubes that may hold a point at most ``reach`` (no more than half a ``side``) from a position."""
    x, y, z = unit_xyz(lat, lon)
    ends = (-reach, reach)
    return F.array_distinct(F.array(*[
        F.struct(F.floor((x + dx) / side).alias("cx"), F.floor((y + dy) / side).alias("cy"), F.floor((z + dz) / side).alias("cz"))
        for dx in ends for dy in ends for dz in ends]))
