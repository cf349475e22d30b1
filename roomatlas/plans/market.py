"""The market as the reports see it: located listings, sites, nearest site and price band.

A ``Market`` reads one snapshot (a folder, ``catalog:<database>`` or an open ``Snapshot``) and builds each derived
table once, so a job that publishes several reports plans them over the same enriched
listings.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roomatlas.operators import bands, listings, nearest
from roomatlas.operators.partitioning import spread
from roomatlas.operators import sites as site_ops
from roomatlas.sources.tables import Snapshot, open_snapshot


class Market:
    def __init__(self, spark: SparkSession, root: str | Snapshot):
        self.spark = spark
        self.snapshot = root if isinstance(root, Snapshot) else open_snapshot(spark, root)

    @cached_property
    def listings(self) -> DataFrame:
        return self.snapshot.listings()

    @cached_property
    def applications(self) -> DataFrame:
        return self.snapshot.applications()

    @cached_property
    def users(self) -> DataFrame:
        return self.snapshot.users()

    @cached_property
    def located(self) -> DataFrame:
        """Located listings, spread over all cores when the scan arrives in few partitions,
        since the distance work on them is the costly part."""
        return spread(listings.located_listings(self.listings))

    def application_columns(self, *columns: str) -> DataFrame:
        """Only the named application columns, spread over all cores when the scan arrives in
        few partitions; for jobs whose per-row work (date parsing) is the costly part."""
        return spread(self.applications.select(*columns))

    @cached_property
    def sites(self) -> DataFrame:
        return site_ops.sites(self.snapshot.campuses())

    @cached_property
    def enriched(self) -> DataFrame:
        """Located listings with their nearest site and its distance."""
        return nearest.nearest_site(self.located, self.sites)

    def banded(self, edges: str = "strict") -> DataFrame:
        """Located listings with their price band."""
        return bands.with_price_band(self.located, edges)
