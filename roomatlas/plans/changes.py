"""Change jobs: each applies a batch to a snapshot and writes the result to a new folder.

A job returns the new snapshot as read back from what it wrote, so the caller sees exactly
the published table.  Rejected rows are written beside it with their reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roomatlas.operators import changes, places
from roomatlas.schemas import APPLICATIONS, LISTINGS
from roomatlas.session import new_output_dir
from roomatlas.sources.sinks import publish_version, write_new
from roomatlas.sources.tables import open_snapshot


def update_availability(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the batch of free-room changes; write the new listings and the rejected changes."""
    s = open_snapshot(spark, root)
    out = out or new_output_dir(spark, "update_availability")
    snapshot, rejected = changes.update_availability(s.listings(), s.room_updates())
    write_new(rejected, f"{out}/rejected")
    return spark.read.schema(LISTINGS).parquet(write_new(snapshot, f"{out}/listings", sort_by=["id_apto"]))


def _register(spark: SparkSession, root: str, role: str, out: str | None) -> DataFrame:
    s = open_snapshot(spark, root)
    out = out or new_output_dir(spark, f"register_{role}")
    snapshot, refused = changes.register_users(s.users(), changes.signups_for_role(s.signups(), role), role)
    write_new(refused, f"{out}/refused")
    return spark.read.parquet(write_new(snapshot, f"{out}/users", sort_by=["cc"]))


def register_landlords(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Insert the batch of administrator-created landlord accounts."""
    return _register(spark, root, changes.LANDLORD, out)


def register_applicants(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Insert the batch of self-registered applicants."""
    return _register(spark, root, changes.APPLICANT, out)


def append_applications(spark: SparkSession, root: str, as_of: dt.date = changes.DEFAULT_AS_OF,
                        out: str | None = None) -> DataFrame:
    """Append the submitted applications as pending, dated ``as_of``."""
    s = open_snapshot(spark, root)
    out = out or new_output_dir(spark, "append_applications")
    new = changes.append_applications(s.applications(), s.form_submissions(), as_of)
    return spark.read.schema(APPLICATIONS).parquet(write_new(new, f"{out}/applications", sort_by=["id_apto"]))


def intake_submissions(spark: SparkSession, root: str, as_of: dt.date = changes.DEFAULT_AS_OF,
                       out: str | None = None) -> DataFrame:
    """Register web-form senders and file their applications, published as one version."""
    s = open_snapshot(spark, root)
    out = out or new_output_dir(spark, "intake_submissions")
    users, refused, apps = changes.intake_submissions(s.users(), s.applications(), s.form_submissions(), as_of)
    paths = publish_version(spark, out, {"users": users, "applications": apps, "refused": refused},
                            {"users": ["cc"], "applications": ["id_apto"]})
    return spark.read.parquet(paths["users"])


def delete_users_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete requested users and their listings, published as one version."""
    s = open_snapshot(spark, root)
    out = out or new_output_dir(spark, "delete_users_cascade")
    users, listings = changes.delete_users_cascade(s.users(), s.listings(), s.removals())
    paths = publish_version(spark, out, {"users": users, "listings": listings},
                            {"users": ["cc"], "listings": ["id_apto"]})
    return spark.read.parquet(paths["users"])


def delete_listings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete the listings named by removal requests."""
    s = open_snapshot(spark, root)
    out = out or new_output_dir(spark, "delete_listings")
    return spark.read.schema(LISTINGS).parquet(
        write_new(changes.delete_listings(s.listings(), s.removals()), f"{out}/listings", sort_by=["id_apto"]))


def assign_free_rooms(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide all web-form applications, first come, first served; publish the decisions and the new listings."""
    s = open_snapshot(spark, root)
    out = out or new_output_dir(spark, "assign_free_rooms")
    decisions, listings = places.assign_free_rooms(s.form_submissions(), s.listings())
    paths = publish_version(spark, out, {"decisions": decisions, "listings": listings},
                            {"decisions": ["seq"], "listings": ["id_apto"]})
    return spark.read.parquet(paths["decisions"])
