"""Great-circle distance between coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in kilometres on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dlat = p2 - p1
    dlon = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _cell(lat: Column, lon: Column, km: float) -> list[Column]:
    """The cube of side ``km`` in which a point of the sphere lies, as three whole numbers."""
    phi, lam = F.radians(lat.cast("double")), F.radians(lon.cast("double"))
    # A little wider than asked, so that rounding can't part two points at exactly that distance.
    side = F.lit(EARTH_RADIUS_KM / (km * 1.001))
    return [F.floor(side * x) for x in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def grid_cell(lat: Column, lon: Column, km: float) -> Column:
    """A point's cell, to be joined with ``cells_around`` of the points to find near it."""
    return F.struct(*(x.alias(n) for n, x in zip("xyz", _cell(lat, lon, km))))


def cells_around(lat: Column, lon: Column, km: float) -> Column:
    """The cells that hold every point up to ``km`` away, at the poles and the date line too.

    Joining on cells keeps a search for neighbours an equi-join.
    """
    x, y, z = _cell(lat, lon, km)
    near = (-1, 0, 1)
    return F.array(*(F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z")) for i in near for j in near for k in near))
