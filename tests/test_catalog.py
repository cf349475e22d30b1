"""Every job reads a catalog database as well as a snapshot folder."""

from __future__ import annotations

import os
import tempfile

from roomatlas.plans import lookups, reports, search
from roomatlas.schemas import TABLES
from roomatlas.sources.tables import read_table
from tests.support import data_dir


def test_jobs_read_catalog_tables_like_folders(spark):
    folder = data_dir("sf0.001")
    location = tempfile.mkdtemp()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS market_test LOCATION '{location}'")
    for name in TABLES:
        (read_table(spark, folder, name).write.mode("errorifexists")
         .option("path", os.path.join(location, name)).saveAsTable(f"market_test.{name}"))
    for job in (reports.site_report, search.radius_counts, lookups.landlord_directory):
        got = sorted(map(tuple, job(spark, "catalog:market_test").collect()), key=str)
        want = sorted(map(tuple, job(spark, folder).collect()), key=str)
        assert got == want, job.__name__
