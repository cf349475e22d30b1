"""Listing projections: located listings, flattened points and simple availability filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomatlas.schemas import FLAT_LISTING_COLUMNS


def flatten_point(listings: DataFrame) -> DataFrame:
    """Listing columns with ``coord`` split into ``lat`` (coord.x) and ``lon`` (coord.y).

    Reading the two struct fields lets Parquet prune the struct and push filters on it.
    """
    return listings.select(
        "id_apto", "link", "precio", "cant_h",
        F.col("coord.x").alias("lat"), F.col("coord.y").alias("lon"),
        "hab_disponibles", "id_arrendador",
    )


def is_located() -> Column:
    """True for a listing whose point has both coordinates."""
    return F.col("coord.x").isNotNull() & F.col("coord.y").isNotNull()


def located_listings(listings: DataFrame) -> DataFrame:
    """Listings with both coordinates, flattened: the set every site and band report uses."""
    return flatten_point(listings.where(is_located())).select(*FLAT_LISTING_COLUMNS)


def vacant_listings(listings: DataFrame) -> DataFrame:
    """Listings whose free-room count is non-null and not zero (negative counts are kept)."""
    return flatten_point(listings.where(F.col("hab_disponibles") != 0))


def vacant_located(located: DataFrame) -> DataFrame:
    """Located listings with at least one free room (null counts excluded)."""
    return located.where(F.col("hab_disponibles") > 0)


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep, order and rename columns in one projection: ``{source: target}``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def listings_by_landlord(listings: DataFrame, owners: DataFrame) -> DataFrame:
    """All listings, located or not, whose ``id_arrendador`` is in ``owners`` (same column)."""
    return listings.join(owners.select("id_arrendador").distinct(), "id_arrendador", "left_semi")


def listing_applications(listings: DataFrame, applications: DataFrame) -> DataFrame:
    """Inner equi-join of applications to listings on ``id_apto``, one key column kept.

    Applications to unknown listings drop out; a listing appears once per application.
    """
    return listings.join(applications, "id_apto", "inner")
