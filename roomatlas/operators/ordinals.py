"""Global order without a single-task window: ordinals and running totals.

``Window.orderBy`` with no partition moves every row to one task.  Here the rows are range
partitioned instead, each partition is numbered (or summed) locally, and a table with one
row per partition supplies the offsets, so no task holds more than its range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomatlas.session import work_dir

# Tables of at most this many rows are ordered in a single task.
SINGLE_TASK_LIMIT = 1_000_000

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _partition_offsets(ranged: DataFrame, weight: "F.Column") -> DataFrame:
    """Per range partition: the total weight of all earlier partitions (one row each)."""
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_ptotal"))
    # One row per partition: bounded by the partition count, so a single task is fine.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_part", F.coalesce(F.sum("_ptotal").over(before), F.lit(0)).alias("_offset"))


def number_rows(df: DataFrame, order_by: list[str], name: str = "ordinal") -> DataFrame:
    """``df`` plus a gap-free 0-based ordinal in ascending order of ``order_by``.

    Rows are range partitioned and sorted within partitions; the ordinal is the partition's
    offset plus the row's position inside it.  The ranged rows are checkpointed so the
    counts and the positions come from the same materialised partitions.
    """
    work_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
              .checkpoint())
    offsets = _partition_offsets(ranged, F.lit(1))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local).cast("bigint"))
            .drop("_mid", "_part", "_offset"))


def running_total(df: DataFrame, order_by: list[str], weight: str, name: str = "_cum",
                  single_task_limit: int = SINGLE_TASK_LIMIT) -> DataFrame:
    """``df`` plus the inclusive running sum of ``weight`` in ascending ``order_by`` order.

    Small tables (checked by count) are summed in one task; larger ones by range partitions
    with per-partition offsets.
    """
    w_col = F.col(weight)
    if df.count() <= single_task_limit:
        w = Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(name, F.sum(w_col).over(w))
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order_by).withColumn("_part", F.spark_partition_id()).checkpoint()
    offsets = _partition_offsets(ranged, w_col)
    inside = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    return (ranged.withColumn("_local", F.sum(w_col).over(inside))
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_offset", "_local"))
