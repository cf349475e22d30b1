"""Batches of changes applied to snapshots: availability updates, sign-ups, appends, deletes.

Plain Parquet has no UPDATE or DELETE, and a batch must be validated before it lands, so each
change is a join: the batch is checked against the snapshot, rejected rows keep a reason, and
the new snapshot is the old one joined with the accepted changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomatlas.functions.text import ci_key, integer_ref
from roomatlas.schemas import APPLICATION_COLUMNS, LISTING_COLUMNS, USER_COLUMNS
from roomatlas.sources.sinks import stored

# Status of a newly filed application.
PENDING = "pendiente"
# Stored role names of landlords and applicants.
LANDLORD, APPLICANT = "arrendador", "postulado"
# Longest identity number the user table accepts, in characters.
CC_MAX = 10
# Date stamped on appended applications unless a run date is given.
DEFAULT_AS_OF = dt.date(2026, 1, 1)


def room_change_reasons(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Each change with ``reason``: unknown_listing, null_value, out_of_range, or null if valid."""
    capacity = listings.select("id_apto", "cant_h", F.lit(True).alias("_known"))
    value = F.col("hab_disponibles")
    reason = (F.when(F.col("_known").isNull(), "unknown_listing")
              .when(value.isNull(), "null_value")
              .when(F.col("cant_h").isNull() | (value < 0) | (value > F.col("cant_h")), "out_of_range"))
    return changes.join(capacity, "id_apto", "left").withColumn("reason", reason).drop("_known", "cant_h")


def apply_room_changes(listings: DataFrame, valid: DataFrame) -> DataFrame:
    """Listings with free rooms set by their valid change of greatest ``seq``."""
    latest = valid.groupBy("id_apto").agg(F.max_by("hab_disponibles", "seq").alias("_new"))
    return (listings.join(latest, "id_apto", "left")
            .withColumn("hab_disponibles", F.coalesce(F.col("_new"), F.col("hab_disponibles")))
            .select(*LISTING_COLUMNS))


def update_availability(listings: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new listing snapshot, rejected changes with reason).

    Arrival time plays no part: per listing the valid change with the greatest seq wins.  The
    checked changes are stored, so they are validated once.
    """
    checked = stored(room_change_reasons(listings, changes.select("seq", "id_apto", "hab_disponibles")),
                     "room-changes")
    snapshot = apply_room_changes(listings, checked.where(F.col("reason").isNull()))
    return snapshot, checked.where(F.col("reason").isNotNull())


def check_registrations(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Account requests with ``reason``: invalid_cc, duplicate_in_batch, existing_user, or null.

    ``requests`` has seq, cc, nombre, email, celular.  Per cc (ignoring case and trailing
    spaces) the request of smallest seq is the candidate; it is refused when its cc is null,
    empty, too long, or already taken.

    Invalid numbers never enter the join, so missing ones do not gather in one task.  What is
    known of each cc is stored first, which lets the join split a cc that sends many requests.
    """
    cc = F.col("cc")
    batch = requests.select("seq", "cc", "nombre", "email", "celular").withColumn("_k", ci_key(cc))
    taken = users.select(ci_key(cc).alias("_k")).distinct().withColumn("_taken", F.lit(True))
    known = stored(batch.groupBy("_k").agg(F.min("seq").alias("_first")).join(taken, "_k", "left"),
                   "registration-keys")
    usable = F.coalesce((cc != "") & (F.char_length(cc) <= CC_MAX), F.lit(False))
    reason = (F.when(F.col("seq") != F.col("_first"), "duplicate_in_batch")
              .when(F.col("_taken"), "existing_user"))
    checked = batch.where(usable).join(known, "_k", "left").withColumn("reason", reason)
    invalid = batch.where(~usable).withColumn("reason", F.lit("invalid_cc"))
    return checked.drop("_k", "_first", "_taken").unionByName(invalid.drop("_k"))


def with_accepted(users: DataFrame, checked: DataFrame, role: str) -> DataFrame:
    """The user snapshot: every user plus the accepted requests, given ``role``."""
    accepted = checked.where(F.col("reason").isNull()).select(
        "cc", "nombre", "email", "celular", F.lit(role).alias("rol"))
    return users.select(*USER_COLUMNS).unionByName(accepted)


def register_users(users: DataFrame, requests: DataFrame, role: str) -> tuple[DataFrame, DataFrame]:
    """(new user snapshot, refused requests with reason) for a batch of new accounts.

    Accepted accounts get ``role`` whatever was asked (see ``check_registrations``).
    """
    checked = stored(check_registrations(users, requests), "registrations")
    return with_accepted(users, checked, role), checked.where(F.col("reason").isNotNull())


def signups_for_role(signups: DataFrame, role: str) -> DataFrame:
    return signups.where(F.col("rol") == role).select("seq", "cc", "nombre", "email", "celular")


def submissions_as_signups(forms: DataFrame) -> DataFrame:
    """Web-form submissions as account requests: the sender's identity number is the cc."""
    return forms.select("seq", F.col("cedula").alias("cc"), "nombre", "email", "celular")


def append_applications(applications: DataFrame, forms: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Applications plus one pending row per submission dated ``as_of``; no checks."""
    new = forms.select("id_apto", F.col("cedula").alias("cc_postulado"),
                       F.lit(as_of.strftime("%Y-%m-%d")).alias("fecha"), "ocupacion", "interes",
                       F.lit(PENDING).alias("estado"))
    return applications.select(*APPLICATION_COLUMNS).unionByName(new)


def intake_submissions(users: DataFrame, applications: DataFrame, forms: DataFrame,
                       as_of: dt.date = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(user snapshot, refused senders, application snapshot) for a batch of web forms.

    Each sender is registered as an applicant, and each application is filed whatever the
    registration outcome, so a known user keeps their stored details.
    """
    people, refused = register_users(users, submissions_as_signups(forms), APPLICANT)
    return people, refused, append_applications(applications, forms, as_of)


def removal_refs(removals: DataFrame, entity: str) -> DataFrame:
    return removals.where(F.col("entity") == entity).select("ref").distinct()


def delete_users_cascade(users: DataFrame, listings: DataFrame,
                         removals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(user snapshot, listing snapshot) without the requested users and the listings they own.

    Owners are matched by the request's ``ref`` read as an integer, whether or not the user existed;
    applications are left alone.
    """
    refs = removal_refs(removals, "usuario")
    gone_users = refs.select(ci_key(F.col("ref")).alias("_k")).distinct()
    gone_owners = (refs.select(integer_ref(F.col("ref")).alias("id_arrendador"))
                   .where(F.col("id_arrendador").isNotNull()).distinct())
    kept_users = (users.withColumn("_k", ci_key(F.col("cc")))
                  .join(gone_users, "_k", "left_anti").select(*USER_COLUMNS))
    kept_listings = listings.join(gone_owners, "id_arrendador", "left_anti").select(*LISTING_COLUMNS)
    return kept_users, kept_listings


def delete_listings(listings: DataFrame, removals: DataFrame) -> DataFrame:
    """Listings without those whose id a removal request names."""
    ids = (removal_refs(removals, "apto").select(integer_ref(F.col("ref")).alias("id_apto"))
           .where(F.col("id_apto").isNotNull()).distinct())
    return listings.join(ids, "id_apto", "left_anti").select(*LISTING_COLUMNS)
