"""Great-circle distance, point text and the cube grid used by radius joins.

All of it is native Spark expressions: a distance is computed inside whole-stage code
generation, never by a Python function called once per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius of the batch reports' distances, in kilometres.
REPORT_RADIUS_KM = 6371.0

# Text form of a point: POINT(latitude longitude), two decimal numbers with optional spaces.
_NUMBER = r"([+-]?(?:\d+\.?\d*|\.\d+))"
POINT_PATTERN = r"^POINT\(\s*" + _NUMBER + r"\s+" + _NUMBER + r"\s*\)\z"


@dataclass(frozen=True)
class Metric:
    """How a search measures distance: sphere radius in metres and axis order.

    ``geographic`` reads points as (latitude, longitude).  ``swapped`` reproduces the map
    search of the listing platform, whose spatial function reads the stored (latitude,
    longitude) pair longitude first on a slightly smaller sphere.
    """

    name: str
    sphere_m: float
    swap_axes: bool

    def axes(self, lat: Column, lon: Column) -> tuple[Column, Column]:
        """The (latitude, longitude) this metric sees for a stored point."""
        return (lon, lat) if self.swap_axes else (lat, lon)


GEOGRAPHIC = Metric("geographic", 6_371_000.0, False)
SWAPPED = Metric("swapped", 6_370_986.0, True)
METRICS = {m.name: m for m in (GEOGRAPHIC, SWAPPED)}


def metric_named(metric: str | Metric) -> Metric:
    return metric if isinstance(metric, Metric) else METRICS[metric]


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float) -> Column:
    """Great-circle distance between two points in degrees, in the unit of ``radius``.

    The haversine term is clamped to 1 so rounding cannot push it past the antipode; the clamp
    keeps nulls null, so a missing point never turns into a distance.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def report_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km on the reports' sphere, rounded half away from zero to 0.01 km."""
    return F.round(haversine(lat1, lon1, lat2, lon2, REPORT_RADIUS_KM), 2)


def search_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, metric: Metric) -> Column:
    """Unrounded distance in metres as a search measures it."""
    la1, lo1 = metric.axes(lat1, lon1)
    la2, lo2 = metric.axes(lat2, lon2)
    return haversine(la1, lo1, la2, lo2, metric.sphere_m)


def parse_point(text: Column) -> tuple[Column, Column]:
    """``POINT(a b)`` text to (lat, lon) doubles; anything else gives two nulls."""
    ok = text.rlike(POINT_PATTERN)
    lat = F.when(ok, F.regexp_extract(text, POINT_PATTERN, 1).try_cast("double"))
    lon = F.when(ok, F.regexp_extract(text, POINT_PATTERN, 2).try_cast("double"))
    return lat, lon


def format_point(lat: Column, lon: Column) -> Column:
    """(lat, lon) to ``POINT(lat lon)``, each number as a 32-bit float in shortest form."""
    return F.concat(F.lit("POINT("), lat.cast("float").cast("string"), F.lit(" "),
                    lon.cast("float").cast("string"), F.lit(")"))


def cube_cell(lat: Column, lon: Column, metric: Metric, side_m: float) -> Column:
    """The cube of side ``side_m`` metres that holds a point on the metric's sphere.

    Points become 3-D positions in metres, so two points whose great-circle distance is at
    most ``side_m`` differ by at most one cube along each axis: a centre's 27 neighbouring cubes
    hold every candidate.  Poles and the antimeridian need no special case.
    """
    la, lo = metric.axes(lat, lon)
    phi, lam = F.radians(la), F.radians(lo)
    r = F.lit(metric.sphere_m)
    x = r * F.cos(phi) * F.cos(lam)
    y = r * F.cos(phi) * F.sin(lam)
    z = r * F.sin(phi)
    s = F.lit(side_m)
    return F.struct(F.floor(x / s).alias("cx"), F.floor(y / s).alias("cy"), F.floor(z / s).alias("cz"))


def neighbour_cells(cell: Column) -> Column:
    """The 27 cubes around and including ``cell``, as an array to explode."""
    offsets = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
    return F.array(*[
        F.struct((cell["cx"] + dx).alias("cx"), (cell["cy"] + dy).alias("cy"), (cell["cz"] + dz).alias("cz"))
        for dx, dy, dz in offsets
    ])
