"""How listings changed over time: versions from repeated observations, and free rooms at a moment.

Both work through time in two steps, first within each day of a listing and then from day to day,
so a listing with very many observations or changes is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STATE = ["precio", "hab_disponibles"]


def _merged(versions: DataFrame, *keys: str) -> DataFrame:
    """Consecutive rows of each key with the same state as one row, numbered from 1 in ``version``."""
    ordered = Window.partitionBy(*keys).orderBy("start")
    same = F.lag(F.lit(True), 1, False).over(ordered)
    for column in _STATE:
        same = same & F.col(column).eqNullSafe(F.lag(column).over(ordered))
    numbered = versions.withColumn("_new", F.when(same, 0).otherwise(1))
    numbered = numbered.withColumn("version", F.sum("_new").over(ordered).cast("int"))
    return numbered.groupBy(*keys, "version").agg(F.min("start").alias("start"), *(F.first(c).alias(c) for c in _STATE),
                                                  F.sum("observations").alias("observations"))


def listing_versions(records: DataFrame) -> DataFrame:
    """One row per listing and stretch of time without a change of rent or free rooms.

    ``records`` holds listing records of saved responses (``body_id``, ``fetched_at``, ``pos`` and the
    listing's fields).  A response that repeats a listing counts as one observation, its last record.
    """
    observed = (records.where(F.col("id_apto").isNotNull()).groupBy("id_apto", "fetched_at", "body_id")
                .agg(F.max_by(F.struct(*_STATE), "pos").alias("state")))
    observed = observed.select("id_apto", F.to_date("fetched_at").alias("day"), F.struct("fetched_at", "body_id").alias("start"),
                               "state.*", F.lit(1).cast("bigint").alias("observations"))
    versions = _merged(_merged(observed, "id_apto", "day").drop("version"), "id_apto")
    following = Window.partitionBy("id_apto").orderBy("version")
    return versions.select("id_apto", "version", *_STATE, F.col("start.fetched_at").alias("valid_from"),
                           F.lead("start.fetched_at").over(following).alias("valid_to"), "observations")


def _later(one: Column, other: Column) -> Column:
    return F.array_max(F.array(one, other))


def free_rooms_at(moments: DataFrame, at: str, valid_changes: DataFrame, listings: DataFrame) -> DataFrame:
    """``moments`` (with ``id_apto`` and the time ``at``) plus ``free_rooms`` of the listing at that time.

    Of the valid changes sent by then, the one with the greatest ``seq`` counts; before the first, the
    stored number does.  An unknown listing has none.
    """
    asked = moments.select("id_apto", F.col(at).alias("_at"), F.lit(None).cast("struct<seq: bigint, rooms: int>").alias("_change"),
                           F.struct(*moments.columns).alias("_row"))
    sent = valid_changes.select("id_apto", F.col("sent_at").alias("_at"),
                                F.struct("seq", F.col("hab_disponibles").alias("rooms")).alias("_change"),
                                F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"))
    events = asked.unionByName(sent).withColumn("_day", F.to_date("_at"))
    before = Window.partitionBy("id_apto").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = (events.groupBy("id_apto", "_day").agg(F.max("_change").alias("_top"))
             .select("id_apto", "_day", F.max("_top").over(before).alias("_carried")))
    until = Window.partitionBy("id_apto", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.withColumn("_latest", F.max("_change").over(until)).where(F.col("_row").isNotNull())
    stored_rooms = listings.select("id_apto", F.col("hab_disponibles").alias("_stored"))
    latest = _later(F.col("_latest"), F.col("_carried"))
    return (known.join(daily, ["id_apto", "_day"]).join(stored_rooms, "id_apto", "left").withColumn("_latest", latest)
            .select("_row.*", F.when(F.col("_latest").isNull(), F.col("_stored")).otherwise(F.col("_latest.rooms")).alias("free_rooms")))
