"""Lookup and directory jobs over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomatlas.operators import history, lookups
from roomatlas.operators import listings as listing_ops
from roomatlas.operators.changes import room_change_reasons
from roomatlas.sources.tables import open_snapshot


def vacant_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings with a non-zero free-room count, located or not."""
    return listing_ops.vacant_listings(open_snapshot(spark, root).listings())


def listings_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Full details of the listings named in the batch of form submissions."""
    s = open_snapshot(spark, root)
    return lookups.listings_by_id(s.listings(), s.form_submissions())


def landlord_listings(spark: SparkSession, root: str) -> DataFrame:
    """All listings of every landlord, located or not."""
    s = open_snapshot(spark, root)
    return lookups.landlord_listings(s.listings(), s.users())


def landlord_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Each landlord's located listings as the landlord page shows them."""
    s = open_snapshot(spark, root)
    return lookups.landlord_portfolio(s.listings(), s.users())


def applications_by_listing(spark: SparkSession, root: str) -> DataFrame:
    """Raw applications to the listings named in the batch of room updates."""
    s = open_snapshot(spark, root)
    return lookups.applications_by_listing(s.applications(), s.room_updates())


def applicants_for_listing(spark: SparkSession, root: str) -> DataFrame:
    """Applications with the applicant's name and contact details."""
    s = open_snapshot(spark, root)
    return lookups.applicants_for_listing(s.applications(), s.users())


def landlord_directory(spark: SparkSession, root: str) -> DataFrame:
    """The numbered landlord directory, without passwords."""
    return lookups.landlord_directory(open_snapshot(spark, root).users())


def users_by_id(spark: SparkSession, root: str) -> DataFrame:
    """User records for the identity numbers of the batch of form submissions."""
    s = open_snapshot(spark, root)
    return lookups.users_by_id(s.users(), s.form_submissions(), "cedula")


def fill_contact_details(spark: SparkSession, root: str) -> DataFrame:
    """Each form submission's name, email and phone as stored for its sender."""
    s = open_snapshot(spark, root)
    return lookups.fill_contact_details(s.form_submissions(), s.users())


def free_rooms_at_submission(spark: SparkSession, root: str) -> DataFrame:
    """How many rooms the listing of each web form had free when the form was sent."""
    s = open_snapshot(spark, root)
    checked = room_change_reasons(s.listings(), s.room_updates())
    forms = s.form_submissions().select("seq", "id_apto", "submitted_at")
    found = history.free_rooms_at(forms, "submitted_at", checked.where(F.col("reason").isNull()), s.listings())
    return found.withColumn("had_room", F.col("free_rooms") > 0)


def match_users(spark: SparkSession, root: str) -> DataFrame:
    """Existing users whose email and phone both equal an incoming signup's."""
    s = open_snapshot(spark, root)
    return lookups.match_users(s.users(), s.signups())


def classify_roles(spark: SparkSession, root: str) -> DataFrame:
    """Each user classified as landlord, admin or other."""
    return lookups.classify_roles(open_snapshot(spark, root).users())


def number_listings(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free 0-based ordinals of listings in id order."""
    return lookups.number_listings(open_snapshot(spark, root).listings())
