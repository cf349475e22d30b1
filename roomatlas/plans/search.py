"""Search jobs: pairs within a radius, 2 km counts and the map search for one or all campuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomatlas.functions.geo import GEOGRAPHIC, SWAPPED
from roomatlas.operators import radius
from roomatlas.plans.market import Market

# Default centre of the single-point map search: the point of campus
# Universidad_Central_del_Pacifico (latitude, longitude).
DEFAULT_CENTRE = (3.37512846203917, -76.53188214307652)


def within_radius(spark: SparkSession, root: str, metres: float = radius.SEARCH_RADIUS_M) -> DataFrame:
    """Every (campus, vacant listing) pair within ``metres``, for all campuses at once."""
    m = Market(spark, root)
    return radius.within_radius(m.located, m.sites, metres, GEOGRAPHIC)


def radius_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per campus, vacant listings within 2 km (distance rounded to whole metres)."""
    m = Market(spark, root)
    return radius.radius_counts(m.located, m.sites, radius.SEARCH_RADIUS_M, GEOGRAPHIC)


def radius_counts_swapped(spark: SparkSession, root: str) -> DataFrame:
    """The 2 km counts as the platform's map search measures them (longitude-first points)."""
    m = Market(spark, root)
    return radius.radius_counts(m.located, m.sites, radius.SEARCH_RADIUS_M, SWAPPED)


def nearby_listings(spark: SparkSession, root: str, lat: float = DEFAULT_CENTRE[0],
                    lon: float = DEFAULT_CENTRE[1], k: int = radius.SEARCH_LIMIT) -> DataFrame:
    """The map search: up to k vacant listings nearest one point, within 2 km."""
    return radius.nearby_listings(Market(spark, root).listings, lat, lon, radius.SEARCH_RADIUS_M, k,
                                  GEOGRAPHIC)


def nearby_listings_by_site(spark: SparkSession, root: str, k: int = radius.SEARCH_LIMIT) -> DataFrame:
    """The map search for every campus in one job."""
    m = Market(spark, root)
    return radius.nearby_listings_by_site(m.located, m.sites, radius.SEARCH_RADIUS_M, k, GEOGRAPHIC)


def nearby_listings_swapped(spark: SparkSession, root: str, k: int = radius.SEARCH_LIMIT) -> DataFrame:
    """The map search for every campus, measured as the platform's map search measures it."""
    m = Market(spark, root)
    return radius.nearby_listings_by_site(m.located, m.sites, radius.SEARCH_RADIUS_M, k, SWAPPED)


def shared_catchment_listings(spark: SparkSession, root: str) -> DataFrame:
    """Vacant listings within 2 km of two or more campuses."""
    m = Market(spark, root)
    return radius.shared_catchment(radius.within_radius(m.located, m.sites))


def rent_by_distance_ring(spark: SparkSession, root: str) -> DataFrame:
    """Per campus and 500 m ring out to 3 km: listings, mean rent and mean rent per room."""
    m = Market(spark, root)
    return radius.rent_by_distance_ring(m.located, m.sites)
