"""Forecast of monthly demand from the seasons of the last two years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_year(monthly: DataFrame) -> DataFrame:
    """``nombre``, ``month`` and ``expected`` for the 12 months after the last one in ``monthly``.

    ``monthly`` holds ``nombre``, ``month`` (its first day) and ``count``.  A site's last 12 months say
    how much to expect in all, and its last 24 months how that is spread over the year.  Sites
    without applications in the last 12 months are expected to get none.
    """
    last = monthly.agg(F.max("month")).scalar()
    ago = F.months_between(last, F.col("month")).cast("int")
    aged = monthly.withColumn("_ago", ago)
    recent = F.when(F.col("_ago") < 24, F.col("count")).otherwise(0)
    sites = aged.groupBy("nombre").agg(F.sum(recent).alias("_both"), F.sum(F.when(F.col("_ago") < 12, F.col("count")).otherwise(0)).alias("_year"))
    ahead = sites.withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(12))))
    seasons = (aged.where("_ago < 24").groupBy("nombre", (12 - F.col("_ago") % 12).alias("_ahead"))
               .agg(F.sum("count").alias("_season")))
    share = F.when(F.col("_both") > 0, F.coalesce("_season", F.lit(0)) / F.col("_both")).otherwise(0.0)
    return ahead.join(seasons, ["nombre", "_ahead"], "left").select(
        "nombre", F.add_months(last, F.col("_ahead")).alias("month"), (share * F.col("_year")).alias("expected"))
