"""The market's basic price trend: rent as a straight line in the number of rooms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_per_room_model(located: DataFrame) -> DataFrame:
    """Ordinary least squares of precio on cant_h: intercept, slope, n and r2.

    Spark's covariance, variance and correlation aggregates merge partial moments stably, so
    one distributed pass fits the line without the cancellation of raw sums of squares.  With
    constant rooms the slope and r2 are null and the intercept is the mean price.
    """
    rows = located.where(F.col("precio").isNotNull() & F.col("cant_h").isNotNull())
    x, y = F.col("cant_h").cast("double"), F.col("precio").cast("double")
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
                     F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"))
    varies = F.col("_vx") > 0
    slope = F.when(varies, F.col("_cxy") / F.col("_vx"))
    r2 = F.when(varies & (F.col("_vy") > 0), F.pow(F.col("_cxy"), 2) / (F.col("_vx") * F.col("_vy")))
    return stats.select(
        F.when(varies, F.col("_my") - slope * F.col("_mx")).otherwise(F.col("_my")).alias("intercept"),
        slope.alias("slope"), "n", r2.alias("r2"))
