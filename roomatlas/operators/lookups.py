"""Lookups by batches of keys and the directories of the admin pages.

A single-key lookup is a batch of one: every lookup is a semi or outer join against a table
of probes, so one job answers a whole batch of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomatlas.functions.dates import parse_fecha
from roomatlas.functions.text import ROLE_WHITESPACE, ci_key, digits_as_long, role_is
from roomatlas.operators.listings import flatten_point
from roomatlas.operators.ordinals import number_rows
from roomatlas.schemas import FLAT_LISTING_COLUMNS, USER_COLUMNS

# Stored role name of landlords.
LANDLORD = "arrendador"


def listings_by_id(listings: DataFrame, ids: DataFrame) -> DataFrame:
    """Listings whose id is in ``ids`` (column ``id_apto``), each once."""
    return flatten_point(listings.join(ids.select("id_apto").distinct(), "id_apto", "left_semi"))


def landlords(users: DataFrame) -> DataFrame:
    """Users whose role is the landlord role, ignoring case and trailing spaces."""
    return users.where(role_is(F.col("rol"), LANDLORD))


def landlord_listings(listings: DataFrame, users: DataFrame) -> DataFrame:
    """Every listing of every landlord: the landlord's cc then the flattened listing."""
    owners = landlords(users).select("cc", digits_as_long(F.col("cc")).alias("id_arrendador"))
    owners = owners.where(F.col("id_arrendador").isNotNull())
    return flatten_point(listings).join(owners, "id_arrendador").select("cc", *FLAT_LISTING_COLUMNS)


def landlord_portfolio(listings: DataFrame, users: DataFrame) -> DataFrame:
    """Each landlord's located listings as the landlord page lists them."""
    return (landlord_listings(listings, users)
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("cc", "id_apto", "precio", "cant_h", "hab_disponibles", "link"))


def applications_by_listing(applications: DataFrame, ids: DataFrame) -> DataFrame:
    """Raw application rows to the listings in ``ids``."""
    return applications.join(ids.select("id_apto").distinct(), "id_apto", "left_semi")


def applicants_for_listing(applications: DataFrame, users: DataFrame) -> DataFrame:
    """Applications with the applicant's name and contact details (known applicants only)."""
    people = users.select(ci_key(F.col("cc")).alias("_k"), "nombre", "email", "celular")
    return (applications.withColumn("_k", ci_key(F.col("cc_postulado")))
            .join(people, "_k")
            .select("id_apto", "nombre", "email", "celular", "cc_postulado",
                    parse_fecha(F.col("fecha")).alias("fecha"), "ocupacion", "interes", "estado"))


def landlord_directory(users: DataFrame) -> DataFrame:
    """Landlords numbered 0..n-1 in binary order of cc, without passwords."""
    return number_rows(landlords(users).select(*USER_COLUMNS), ["cc"]).select("ordinal", *USER_COLUMNS)


def users_by_id(users: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Users whose cc equals, ignoring case and trailing spaces, a value of ``ids[column]``."""
    probes = ids.where(F.col(column).isNotNull()).select(ci_key(F.col(column)).alias("_k")).distinct()
    return (users.withColumn("_k", ci_key(F.col("cc")))
            .join(probes, "_k", "left_semi")
            .select(*USER_COLUMNS))


def fill_contact_details(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Name, email and phone for each request's ``cedula``; empty strings when unknown.

    Users equal under the comparison rule resolve to the smallest cc, found with one
    aggregation per key rather than a window over the user table.
    """
    contact = (users.groupBy(ci_key(F.col("cc")).alias("_k"))
               .agg(F.min_by(F.struct("nombre", "email", "celular"), F.col("cc")).alias("_u")))
    empty = F.lit("")
    return (requests.withColumn("_k", ci_key(F.col("cedula")))
            .join(contact, "_k", "left")
            .select("seq", "cedula",
                    F.coalesce(F.col("_u.nombre"), empty).alias("nombre"),
                    F.coalesce(F.col("_u.email"), empty).alias("email"),
                    F.coalesce(F.col("_u.celular"), empty).alias("celular")))


def match_users(users: DataFrame, probes: DataFrame) -> DataFrame:
    """(probe seq, user cc) for users whose email and phone both equal the probe's.

    Equality ignores case and trailing spaces; a null on either side never matches.
    """
    u = users.select("cc", ci_key(F.col("email")).alias("_e"), ci_key(F.col("celular")).alias("_p"))
    p = probes.select("seq", ci_key(F.col("email")).alias("_e"), ci_key(F.col("celular")).alias("_p"))
    return p.join(u, ["_e", "_p"]).select("seq", "cc")


def classify_roles(users: DataFrame) -> DataFrame:
    """landlord, admin or other from the role text with surrounding white space removed."""
    rol = F.btrim(F.col("rol"), F.lit(ROLE_WHITESPACE))
    return users.select("cc", "rol",
                        F.when(rol == LANDLORD, "landlord").when(rol == "admin", "admin")
                        .otherwise("other").alias("role_class"))


def number_listings(listings: DataFrame) -> DataFrame:
    """Every listing's 0-based position in id order, without gaps."""
    return number_rows(listings.select("id_apto"), ["id_apto"]).select("id_apto", "ordinal")
