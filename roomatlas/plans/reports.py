"""Report jobs over a snapshot folder of listings, applications and campuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomatlas.operators import bands, estimates, nearest, vacancy
from roomatlas.operators.changes import room_change_reasons
from roomatlas.operators.forecast import forecast_year
from roomatlas.operators import reports as rep
from roomatlas.operators import sites as site_ops
from roomatlas.plans.market import Market
from roomatlas.sources.sinks import stored


#: Campuses that a table can have a column for each of.
MOST_COLUMNS = 1000


def located_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every listing with a map point, flattened to lat and lon."""
    return Market(spark, root).located


def site_points(spark: SparkSession, root: str) -> DataFrame:
    """The campus catalogue with parsed points, display names and a usability flag."""
    return site_ops.site_points(Market(spark, root).snapshot.campuses())


def site_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """The point of each requested campus name, as the map page asks for it before a search."""
    market = Market(spark, root)
    return site_ops.site_coordinates(market.sites, market.snapshot.campus_requests())


def distance_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per located listing, with its distance in km to each campus in a column of its own.

    More than ``MOST_COLUMNS`` campuses are an error: ``distance_matrix`` has the same distances as rows.
    """
    market = Market(spark, root)
    names = [r["nombre"] for r in market.sites.select("nombre").distinct().limit(MOST_COLUMNS + 1).collect()]
    if len(names) > MOST_COLUMNS:
        raise ValueError(f"more than {MOST_COLUMNS} campuses; use distance_matrix")
    names.sort()
    return nearest.distance_matrix_wide(nearest.distance_matrix(market.located, market.sites), names)


def nearest_site(spark: SparkSession, root: str) -> DataFrame:
    """Each located listing's nearest campus and its distance in km."""
    return Market(spark, root).enriched.select("id_apto", "nearest_university", "dist_nearest_uni")


def distance_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Distance from every located listing to every campus."""
    m = Market(spark, root)
    return nearest.distance_matrix(m.located, m.sites)


def price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact rent quartiles, mean and count over located listings."""
    return bands.price_quartiles(Market(spark, root).located)


def approx_price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based rent quartiles with a bounded rank error."""
    return bands.approx_price_quartiles(Market(spark, root).located)


def price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each located listing's price band with strict edges (a price equal to Q1 is costoso)."""
    return Market(spark, root).banded("strict").select("id_apto", "precio", "rango_precio")


def price_bands_monotone(spark: SparkSession, root: str) -> DataFrame:
    """Price bands whose edges never rank a higher price cheaper; null prices stay unbanded."""
    return Market(spark, root).banded("monotone").select("id_apto", "precio", "rango_precio")


def site_report(spark: SparkSession, root: str) -> DataFrame:
    """Per campus: mean rent, listings, applications and mean rooms of its nearest listings."""
    m = Market(spark, root)
    return rep.site_report(m.enriched, rep.counts_per_listing(m.applications), m.sites)


def site_report_with_empty_sites(spark: SparkSession, root: str) -> DataFrame:
    """The site report keeping every campus, zeros where nothing falls."""
    m = Market(spark, root)
    return rep.site_report(m.enriched, rep.counts_per_listing(m.applications), m.sites, keep_empty=True)


def site_supply(spark: SparkSession, root: str) -> DataFrame:
    """Per campus: number of nearest listings and their mean rent."""
    return rep.site_supply(Market(spark, root).enriched)


def price_band_report(spark: SparkSession, root: str) -> DataFrame:
    """Per price band: applications received and mean rooms."""
    m = Market(spark, root)
    return rep.price_band_report(m.banded(), rep.counts_per_listing(m.applications))


def occupation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Applications per stated occupation, exactly as written."""
    return rep.occupation_counts(Market(spark, root).applications)


def site_demand_by_occupation(spark: SparkSession, root: str) -> DataFrame:
    """Applications per campus and stated occupation."""
    m = Market(spark, root)
    return rep.site_breakdown(m.enriched, m.applications, "ocupacion").select("nombre", "ocupacion", "count")


def band_interest_mix(spark: SparkSession, root: str) -> DataFrame:
    """Applications per price band and kind of interest."""
    m = Market(spark, root)
    return rep.band_breakdown(m.banded(), m.applications, "interes").select("rango_precio", "interes", "count")


def daily_applications_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Daily applications per campus over the whole history."""
    m = Market(spark, root)
    return (rep.site_breakdown(m.enriched, rep.dated_applications(m.application_columns("id_apto", "fecha")), "day")
            .select("nombre", "day", "count"))


def forecast_site_demand(spark: SparkSession, root: str) -> DataFrame:
    """Expected applications per campus in each of the 12 months after the last known one."""
    daily = daily_applications_by_site(spark, root)
    return forecast_year(stored(daily.groupBy("nombre", F.trunc("day", "month").alias("month"))
                                .agg(F.sum("count").alias("count")), "monthly-applications"))


def monthly_applications_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Monthly applications per price band (month = its first day)."""
    m = Market(spark, root)
    dated = (rep.dated_applications(m.application_columns("id_apto", "fecha"))
             .withColumn("month", F.trunc("day", "month")))
    return rep.band_breakdown(m.banded(), dated, "month").select("rango_precio", "month", "count")


def site_occupancy_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per campus: rooms, free rooms and vacancy rate of its nearest listings."""
    return rep.site_occupancy_rates(Market(spark, root).enriched)


def site_vacancy_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per campus and month: rooms, mean free rooms and vacancy rate, from the landlords' room changes."""
    m = Market(spark, root)
    changes = room_change_reasons(m.listings, m.snapshot.room_updates())
    return vacancy.site_vacancy_by_month(m.enriched, changes.where(F.col("reason").isNull()))


def estimate_rents(spark: SparkSession, root: str) -> DataFrame:
    """What each located listing should cost, judged by the others."""
    return estimates.estimate_rents(Market(spark, root).enriched)


def top_listings_by_site(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most-applied-to listings of each campus."""
    m = Market(spark, root)
    return rep.top_listings_by_site(m.enriched, m.applications, 10)


def listings_without_applications(spark: SparkSession, root: str) -> DataFrame:
    """Vacant located listings nobody applied to, with their campus."""
    m = Market(spark, root)
    return rep.listings_without_applications(m.enriched, m.applications)


def price_per_room_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Mean rent per room of the listings nearest each campus."""
    return rep.price_per_room_by_site(Market(spark, root).enriched)


def landlord_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per landlord: listings, rooms, free rooms, applications and mean rent."""
    m = Market(spark, root)
    return rep.landlord_performance(m.listings, m.applications)


def approx_distinct_applicants_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct applicants per campus."""
    m = Market(spark, root)
    return rep.approx_distinct_applicants_by_site(m.enriched, m.applications)


def site_band_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per campus and price band: nearest listings, their applications and mean rent."""
    m = Market(spark, root)
    return rep.site_band_mix(bands.with_price_band(m.enriched), rep.counts_per_listing(m.applications))
