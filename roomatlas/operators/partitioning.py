"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Inputs above this size are never reshuffled: their splits already keep a cluster busy.
SPREAD_BYTES = 1 << 30


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Split an input that arrives in fewer partitions than there are cores.

    A small snapshot can arrive as one Parquet row group, which Spark reads as one task; a
    round-robin repartition lets per-row work such as distance or date parsing use every
    core.  Inputs of more than ``SPREAD_BYTES``, or already split that finely, are returned
    unchanged, however many cores there are.

    Call it on a frame read straight from files: it asks for the partition count, which for a
    frame that already shuffles would run that shuffle early.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size > SPREAD_BYTES or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
