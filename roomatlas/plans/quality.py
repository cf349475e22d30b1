"""Data-quality jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomatlas.operators import quality
from roomatlas.operators.partitioning import spread
from roomatlas.session import work_dir
from roomatlas.sources.tables import open_snapshot


def orphan_applications(spark: SparkSession, root: str) -> DataFrame:
    """Applications pointing at no listing or no known user."""
    s = open_snapshot(spark, root)
    return quality.orphan_applications(s.applications(), s.listings(), s.users())


def repeated_applications(spark: SparkSession, root: str) -> DataFrame:
    """Application rows submitted more than once, with their copy count."""
    return quality.repeated_applications(open_snapshot(spark, root).applications())


def applicant_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: applications, distinct listings, first and last day."""
    apps = open_snapshot(spark, root).applications().select("cc_postulado", "id_apto", "fecha")
    return quality.applicant_activity(spread(apps))


def repeated_link_listings(spark: SparkSession, root: str) -> DataFrame:
    """Ads posted under more than one listing id."""
    return quality.repeated_link_listings(open_snapshot(spark, root).listings())


def user_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Users grouped transitively through shared email or phone."""
    work_dir(spark)
    return quality.identity_groups(open_snapshot(spark, root).users())
