"""Great-circle distance and spatial cell keys as Spark column expressions.

Distances are haversine metres on a sphere of radius ``EARTH_RADIUS_M``.
Results are compared and ranked as whole millimetres
(``floor(metres * 1000 + 0.5)``) so that every engine agrees on ties.

Spatial joins use an Earth-centred grid: a point becomes a unit vector
``(x, y, z)`` scaled to metres, and a cell is the floor of each coordinate
divided by the cell size.  A chord is never longer than its arc, so all points
within arc distance ``r`` of a point lie in the 27 cells around it whenever the
cell size is at least ``r``.  This needs no special case at the poles or at
the date line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6371008.8

#: Largest possible chord between two points on the sphere, in metres.
MAX_CHORD_M = 2.0 * EARTH_RADIUS_M


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres; null when any input is null."""
    lat1, lon1, lat2, lon2 = map(_c, (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.sin(dphi / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlmb / 2) ** 2
    # least() ignores nulls, so a null input must be kept null explicitly.
    clamped = F.when(a.isNull(), F.lit(None)).otherwise(F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0)))
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(clamped))


def metres_to_mm(metres: Column) -> Column:
    """Whole millimetres, rounding half up: ``floor(m * 1000 + 0.5)``."""
    return F.floor(metres * F.lit(1000.0) + F.lit(0.5)).cast("bigint")


def distance_mm(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in whole millimetres (BIGINT)."""
    return metres_to_mm(haversine_m(lat1, lon1, lat2, lon2))


def ecef(lat, lon) -> tuple[Column, Column, Column]:
    """Earth-centred coordinates in metres of a point on the sphere."""
    lat, lon = _c(lat), _c(lon)
    p, l = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)


def cell_key(x: Column, y: Column, z: Column, size_m: float, step: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """Grid cell of an Earth-centred point as one BIGINT.

    Each axis index fits in 21 bits for any cell size of at least 7 m, so
    the three indices pack into one long without collisions.  ``step`` names
    a neighbour of that cell instead, counted in whole cells.
    """
    s = F.lit(float(size_m))
    ix, iy, iz = (F.floor(axis / s).cast("bigint") + F.lit((1 << 20) + move) for axis, move in zip((x, y, z), step))
    return F.shiftleft(ix, 42) + F.shiftleft(iy, 21) + iz


def neighbour_keys(x: Column, y: Column, z: Column, size_m: float) -> Column:
    """Array of the 27 cell keys around an Earth-centred point."""
    keys = []
    for dx in (-1, 0, 1):
        for dy in (-1, 0, 1):
            for dz in (-1, 0, 1):
                keys.append(cell_key(x, y, z, size_m, (dx, dy, dz)))
    return F.array_distinct(F.array(*keys))


def point(lat, lon) -> Column:
    """A ``STRUCT<lat DOUBLE, lon DOUBLE>`` geo point."""
    return F.struct(_c(lat).cast("double").alias("lat"), _c(lon).cast("double").alias("lon"))
