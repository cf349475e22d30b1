"""What a listing should cost, judged by the rents of other listings like it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Other rents that a group of similar listings needs for its median to count.
ENOUGH = 20
#: Rents are compared in steps of 0.5 percent.
_STEPS = 200


def _ring(width: float) -> Column:
    """Distance to the nearest site in rings that widen with it, ``width`` in the logarithm of 1 + km."""
    return F.coalesce(F.floor(F.log1p("dist_nearest_uni") / width), F.lit(-1))


def _groups() -> Column:
    """Keys of the groups that a listing belongs to, from the most similar listings to all of them."""
    rooms, site = F.coalesce("cant_h", F.lit(-1)), F.coalesce("nearest_university", F.lit(""))
    levels = [(_ring(0.15), rooms, site), (_ring(0.15), rooms), (_ring(0.3), rooms), (rooms, site), (rooms,), ()]
    return F.array(*(F.concat_ws("|", F.lit(str(i)), *(part.cast("string") for part in level)) for i, level in enumerate(levels)))


def estimate_rents(enriched: DataFrame) -> DataFrame:
    """``id_apto``, ``precio`` and ``expected``: the median rent of the most similar other listings.

    Similar listings have as many rooms and lie about as far from the same site; where fewer than ``ENOUGH``
    of them have a rent, wider groups count.  A listing's own rent is taken out of its groups, so it
    never moves its own estimate.  Each group is reduced to counts per rent step before any join.
    """
    step = F.round(F.log(F.greatest("precio", F.lit(1))) * _STEPS).cast("int")
    rows = enriched.select("id_apto", "precio", _groups().alias("_groups"), step.alias("_step"))
    counts = (rows.where(F.col("precio").isNotNull()).groupBy("_groups", "_step").agg(F.count(F.lit(1)).alias("n"))
              .select(F.explode("_groups").alias("group"), "_step", "n").groupBy("group", "_step").agg(F.sum("n").alias("n")))
    upwards = Window.partitionBy("group").orderBy("_step")
    ranked = counts.withColumn("_upto", F.sum("n").over(upwards)).withColumn("_all", F.sum("n").over(Window.partitionBy("group")))
    half = F.floor(F.col("_all") / 2)

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") >= rank, F.col("_step")))

    medians = ranked.groupBy("group").agg(F.max("_all").alias("n"), at(half).alias("low"), at(half + 1).alias("high"),
                                          at(F.floor((F.col("_all") + 1) / 2)).alias("middle"))
    # One row per kind of listing with the medians of all its groups, so that listings are joined once.
    kinds = (rows.select("_groups").distinct().select("_groups", F.posexplode("_groups").alias("level", "group"))
             .join(medians, "group").groupBy("_groups")
             .agg(F.array_sort(F.collect_list(F.struct("level", "n", "low", "high", "middle"))).alias("_medians")))
    own = F.col("precio").isNotNull()
    others = F.filter("_medians", lambda m: m["n"] - own.cast("int") >= F.when(m["level"] == 5, 1).otherwise(ENOUGH))
    best = F.get(others, F.lit(0))
    found = F.when(~own, best["middle"]).when(F.col("_step") <= best["low"], best["high"]).otherwise(best["low"])
    return rows.join(kinds, "_groups", "left").select("id_apto", "precio", F.exp(found / _STEPS).alias("expected"))
