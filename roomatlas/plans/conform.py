"""Validation jobs: every row checked, accepted and rejected rows written apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomatlas.operators import conform
from roomatlas.operators.model import price_per_room_model as fit_price_per_room
from roomatlas.plans.market import Market
from roomatlas.session import new_output_dir
from roomatlas.sources.tables import open_snapshot


def _split_and_write(spark: SparkSession, checked: DataFrame, out: str) -> DataFrame:
    """One write, partitioned into status=accepted and status=rejected; returns the rows of both."""
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    checked.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select(*checked.columns)


def conform_listings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Listings checked against the source schema, split into accepted and rejected."""
    checked = conform.conform_listings(open_snapshot(spark, root).listings())
    return _split_and_write(spark, checked, out or new_output_dir(spark, "conform_listings"))


def conform_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Users checked against the source schema, split into accepted and rejected."""
    checked = conform.conform_users(open_snapshot(spark, root).users())
    return _split_and_write(spark, checked, out or new_output_dir(spark, "conform_users"))


def conform_applications(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Applications with parsed dates, split into accepted and rejected."""
    checked = conform.conform_applications(open_snapshot(spark, root).applications())
    return _split_and_write(spark, checked, out or new_output_dir(spark, "conform_applications"))


def price_per_room_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of rent against rooms over located listings."""
    return fit_price_per_room(Market(spark, root).located)
