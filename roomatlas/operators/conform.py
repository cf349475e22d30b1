"""Validation against the source schema: keys, id ranges, text lengths and dates.

Each check yields a reason; a row carries the first failing one, or null when it passes.
Duplicate keys are found with one partial aggregation per key, and only the (usually few)
repeated keys are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomatlas.functions.dates import parse_fecha
from roomatlas.schemas import USER_COLUMNS

# Range of the source schema's 32-bit integer ids.
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def _first_failure(*checks: tuple[Column, str]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, reason) if expr is None else expr.when(failed, reason)
    return expr


def _flag_duplicates(df: DataFrame, key: str) -> DataFrame:
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(key, F.lit(True).alias("_dup")))
    return df.join(repeated, key, "left")


def _outside_int32(c: Column) -> Column:
    return (c < INT32_MIN) | (c > INT32_MAX)


def _longer(c: Column, n: int) -> Column:
    return F.coalesce(F.char_length(c) > n, F.lit(False))


def conform_listings(listings: DataFrame) -> DataFrame:
    """Flattened listings with ``reason``: null_key, duplicate_key, id_out_of_range, link_too_long."""
    flat = listings.select("id_apto", "link", "precio", "cant_h", F.col("coord.x").alias("lat"),
                           F.col("coord.y").alias("lon"), "hab_disponibles", "id_arrendador")
    checked = _flag_duplicates(flat, "id_apto")
    reason = _first_failure(
        (F.col("id_apto").isNull(), "null_key"),
        (F.col("_dup").isNotNull(), "duplicate_key"),
        (_outside_int32(F.col("id_apto")) | F.coalesce(_outside_int32(F.col("id_arrendador")), F.lit(False)),
         "id_out_of_range"),
        (_longer(F.col("link"), 150), "link_too_long"))
    return checked.withColumn("reason", reason).drop("_dup")


def conform_users(users: DataFrame) -> DataFrame:
    """Users (no password) with ``reason``: null_key, duplicate_key, cc_too_long, text_too_long."""
    checked = _flag_duplicates(users.select(*USER_COLUMNS), "cc")
    too_long = (_longer(F.col("nombre"), 50) | _longer(F.col("email"), 50)
                | _longer(F.col("celular"), 10) | _longer(F.col("rol"), 10))
    reason = _first_failure(
        (F.col("cc").isNull(), "null_key"),
        (F.col("_dup").isNotNull(), "duplicate_key"),
        (_longer(F.col("cc"), 10), "cc_too_long"),
        (too_long, "text_too_long"))
    return checked.withColumn("reason", reason).drop("_dup")


def conform_applications(applications: DataFrame) -> DataFrame:
    """Applications with parsed ``fecha`` and ``reason``: id_out_of_range, bad_date,
    cc_too_long, text_too_long.  A null date is valid; unknown listings and users are valid."""
    day = parse_fecha(F.col("fecha"))
    too_long = _longer(F.col("ocupacion"), 50) | _longer(F.col("interes"), 20) | _longer(F.col("estado"), 20)
    reason = _first_failure(
        (F.col("id_apto").isNull() | _outside_int32(F.col("id_apto")), "id_out_of_range"),
        (F.col("fecha").isNotNull() & day.isNull(), "bad_date"),
        (_longer(F.col("cc_postulado"), 10), "cc_too_long"),
        (too_long, "text_too_long"))
    return applications.select("id_apto", "cc_postulado", day.alias("fecha"), "ocupacion", "interes", "estado",
                               reason.alias("reason"))
