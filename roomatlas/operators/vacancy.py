"""How full the listings around each site were, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400_000_000


def _utc_day(at: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / _DAY).cast("int"))


def _steps(changes: DataFrame) -> DataFrame:
    """Changes that took effect: ``id_apto``, ``sent_at``, ``rooms`` and ``former`` rooms (null: as stored).

    A change has no effect if one with a greater ``seq`` had been sent before.  That is judged within each day
    of a listing first and then from day to day, so a listing with very many changes is spread over tasks.
    """
    sent = (changes.groupBy("id_apto", "sent_at").agg(F.max(F.struct("seq", "hab_disponibles")).alias("_top"))
            .withColumn("_day", _utc_day(F.col("sent_at"))))
    days = Window.partitionBy("id_apto").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (sent.groupBy("id_apto", "_day").agg(F.max("_top").alias("_last"))
               .select("id_apto", "_day", F.max("_last").over(days).alias("_carried")))
    earlier = Window.partitionBy("id_apto", "_day").orderBy("sent_at").rowsBetween(Window.unboundedPreceding, -1)
    known = sent.withColumn("_before", F.max("_top").over(earlier)).join(carried, ["id_apto", "_day"])
    before = F.array_max(F.array("_before", "_carried"))
    return (known.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_top") > F.col("_before")))
            .select("id_apto", "sent_at", F.col("_top.hab_disponibles").alias("rooms"), F.col("_before.hab_disponibles").alias("former")))


def site_vacancy_by_month(enriched: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Per site and month (UTC): all rooms, the mean number of free rooms over the month, and their ratio.

    ``enriched`` holds located listings with their nearest site.  Months run from the first to the last valid
    change.  A change adds its difference to all later months, and to its own month for the time that was left.
    """
    placed = enriched.where(F.col("nearest_university").isNotNull()).select(
        "id_apto", F.col("nearest_university").alias("nombre"), "cant_h", F.coalesce("hab_disponibles", F.lit(0)).alias("_stored"))
    changes = valid_changes.join(placed.select("id_apto"), "id_apto", "left_semi")
    span = changes.agg(F.min("sent_at").alias("first"), F.max("sent_at").alias("last"))
    months = span.select(F.sequence(F.trunc(_utc_day(F.col("first")), "month"), F.trunc(_utc_day(F.col("last")), "month"),
                                    F.expr("interval 1 month"))).scalar()
    sites = (placed.groupBy("nombre").agg(F.sum("cant_h").cast("bigint").alias("rooms"), F.sum("_stored").alias("_stored"))
             .select("*", F.explode(months).alias("month")))
    month = F.trunc(_utc_day(F.col("sent_at")), "month")
    begin, end = F.unix_date(month), F.unix_date(F.add_months(month, 1))
    left = (end - F.unix_micros("sent_at") / _DAY) / (end - begin)
    change = F.col("rooms") - F.coalesce("former", "_stored")
    moved = (_steps(changes).join(placed.drop("cant_h"), "id_apto").groupBy("nombre", month.alias("month"))
             .agg(F.sum(change).alias("_change"), F.sum(change * left).alias("_within")))
    earlier = Window.partitionBy("nombre").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    free = F.col("_stored") + F.coalesce(F.sum("_change").over(earlier), F.lit(0)) + F.coalesce("_within", F.lit(0.0))
    return (sites.join(moved, ["nombre", "month"], "left").withColumn("free_rooms", free.cast("double"))
            .select("nombre", "month", "rooms", "free_rooms",
                    F.when(F.col("rooms") != 0, F.col("free_rooms") / F.col("rooms")).alias("vacancy_rate")))
