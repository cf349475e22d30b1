"""Exact rent quartiles and the price bands they define.

Quantiles are discrete: Qp is the smallest price v with at least p*n of the n prices <= v,
always an actual price.  They come from a histogram of distinct prices (built with partial
aggregation) and a running total over it, so no task ever holds all prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomatlas.operators.ordinals import SINGLE_TASK_LIMIT, running_total
from roomatlas.sources.sinks import stored

# The quartiles the bands are cut at, by output column name.
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Band labels, cheapest first, as the published reports name them.
ECONOMICO, MEDIO, COSTOSO = "economico", "medio", "costoso"

# Rank error allowed to the approximate quartiles, as a fraction of n.
APPROX_RANK_ERROR = 0.001


def discrete_quantiles(df: DataFrame, column: str, probs: dict[str, float] = QUARTILES,
                       single_task_limit: int = SINGLE_TASK_LIMIT) -> DataFrame:
    """One row: each named quantile of the non-null ``column`` values and their count ``n``.

    The running total over distinct values runs in one task only while their number is
    within ``single_task_limit``.  The histogram is stored, so ``df`` is read once.
    """
    values = df.where(F.col(column).isNotNull())
    hist = stored(values.groupBy(column).agg(F.count(F.lit(1)).alias("_w")), "histogram")
    total = hist.agg(F.coalesce(F.sum("_w"), F.lit(0)).cast("bigint").alias("n"))
    n = total.select("n").scalar()
    cum = running_total(hist, [column], "_w", single_task_limit=single_task_limit)
    picks = [F.min(F.when(F.col("_cum") >= F.lit(p) * n, F.col(column))).alias(name) for name, p in probs.items()]
    return cum.agg(*picks).select(*probs, n.alias("n"))


def price_quartiles(located: DataFrame) -> DataFrame:
    """q1, median, q3 (int), mean_precio and n over the non-null prices of located listings."""
    q = discrete_quantiles(located, "precio")
    mean = located.agg(F.avg("precio")).scalar()
    return q.select(F.col("q1").cast("int"), F.col("median").cast("int"), F.col("q3").cast("int"),
                    mean.alias("mean_precio"), "n")


def approx_price_quartiles(located: DataFrame, rank_error: float = APPROX_RANK_ERROR) -> DataFrame:
    """Quartiles from Spark's mergeable quantile sketch, within ``rank_error`` * n in rank.

    The sketch is combined map-side, so its cost does not grow with the number of distinct
    prices.  Its accuracy parameter is the inverse of the relative rank error; asking for ten
    times the needed accuracy keeps a safe margin.
    """
    accuracy = int(10 / rank_error)
    prices = located.where(F.col("precio").isNotNull())
    approx = F.percentile_approx("precio", [0.25, 0.5, 0.75], accuracy)
    return (prices.agg(approx.alias("_q"), F.count(F.lit(1)).alias("n"))
            .select(F.col("_q")[0].cast("int").alias("q1"), F.col("_q")[1].cast("int").alias("median"),
                    F.col("_q")[2].cast("int").alias("q3"), "n"))


def band_expr(precio: Column, q1: Column, q3: Column, edges: str = "strict") -> Column:
    """The band of a price.

    ``strict``: economico below Q1, medio strictly between Q1 and Q3, costoso otherwise, so a
    price equal to Q1 and a null price are costoso.  This is how the market's published
    reports have always banded prices.  ``monotone``: Q1 belongs to medio and a
    null price gets no band.
    """
    if edges == "strict":
        return (F.when(precio < q1, ECONOMICO)
                .when((precio > q1) & (precio < q3), MEDIO)
                .otherwise(COSTOSO))
    if edges == "monotone":
        return (F.when(precio.isNull(), F.lit(None).cast("string"))
                .when(precio < q1, ECONOMICO)
                .when(precio < q3, MEDIO)
                .otherwise(COSTOSO))
    raise ValueError(f"unknown band edges: {edges}")


def with_price_band(located: DataFrame, edges: str = "strict") -> DataFrame:
    """``located`` plus ``rango_precio``.

    Q1 and Q3 enter as one scalar subquery: Spark computes the quartiles once and the band
    test runs inside the scan's generated code.
    """
    q = discrete_quantiles(located, "precio").select(F.struct("q1", "q3")).scalar()
    return located.withColumn("rango_precio", band_expr(F.col("precio"), q["q1"], q["q3"], edges))
