"""The campus catalogue: parsed points, display names and the set of usable sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomatlas.functions.geo import parse_point
from roomatlas.functions.text import ci_key


def site_points(campuses: DataFrame) -> DataFrame:
    """One row per distinct (nombre, coord): parsed point, display name, usability flag."""
    lat, lon = parse_point(F.col("coord"))
    return (campuses.select("nombre", "coord").distinct()
            .select("nombre", "coord",
                    F.translate("nombre", "_", " ").alias("display_name"),
                    lat.alias("lat"), lon.alias("lon"))
            .withColumn("is_site", F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def sites(campuses: DataFrame) -> DataFrame:
    """Usable sites: distinct campus rows whose point text parses, as (nombre, lat, lon)."""
    lat, lon = parse_point(F.col("coord"))
    return (campuses.select("nombre", lat.alias("lat"), lon.alias("lon"))
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .distinct())


def site_coordinates(sites: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request (``seq``, ``nombre``) with the point of the site it names.

    Names match ignoring letter case and trailing spaces.  Of several matching sites the
    smallest (nombre, lat, lon) is taken; without one, the point is null.
    """
    catalogue = (sites.groupBy(ci_key(F.col("nombre")).alias("_k"))
                 .agg(F.min(F.struct("nombre", "lat", "lon")).alias("_site")))
    return (requests.withColumn("_k", ci_key(F.col("nombre"))).join(catalogue, "_k", "left")
            .select("seq", "nombre", F.col("_site.lat").alias("lat"), F.col("_site.lon").alias("lon")))
