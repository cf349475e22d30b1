"""Reading the market's tables from a database instead of Parquet folders.

``CatalogSnapshot`` (in ``sources.tables``) reads metastore tables; every job accepts a root of
the form ``catalog:<database>``.  ``scan_jdbc`` reads a table from a JDBC source in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomatlas.sources.tables import CatalogSnapshot

__all__ = ["CatalogSnapshot", "scan_jdbc"]


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """A database table read in ``partitions`` parallel range queries on ``partition_column``.

    Each task reads one slice of [lower, upper); rows outside the bounds still land in the
    first or last slice, so the bounds only shape the split.
    """
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
