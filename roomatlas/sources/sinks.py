"""Writing snapshots: every write goes to a new folder, never over its own input.

Tables that must change together (users and their listings, say) are written under one
version folder, and the version becomes visible only when its commit marker is written last.
A reader that takes the newest committed version therefore never sees half an update.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomatlas.session import new_output_dir

COMMITS = "_commits"


def write_new(df: DataFrame, path: str, fmt: str = "parquet", sort_by: list[str] | None = None) -> str:
    """Write ``df`` to a folder that must not exist yet.

    ``sort_by`` sorts rows within each file (no shuffle), so Parquet's per-row-group min/max
    statistics let later lookups by that key skip most of each file.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new Parquet folder under the shared working folder and read back.

    The work behind it runs once, and a lost executor costs later steps a reread.  A join that
    ends in a stored table can be split at a hot key, whatever the rows are grouped by next.
    """
    path = write_new(df, new_output_dir(df.sparkSession, job))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_version(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                    sort_keys: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write several tables as one version under ``root`` and commit it.

    ``sort_keys`` names, per table, the key its files are sorted by (see ``write_new``).

    Returns the folder of each table.  The commit marker holds one row per table with its
    folder and row count.
    """
    version = f"v-{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    paths = {name: write_new(df, f"{root}/{version}/{name}", sort_by=(sort_keys or {}).get(name))
             for name, df in tables.items()}
    counts = [(version, name, path, spark.read.parquet(path).count()) for name, path in paths.items()]
    marker = spark.createDataFrame(counts, "version string, table string, path string, row_count bigint")
    write_new(marker.coalesce(1), f"{root}/{COMMITS}/{version}", "json")
    return paths


def latest_version(spark: SparkSession, root: str) -> dict[str, str]:
    """Folders of the tables of the newest committed version under ``root``."""
    commits = spark.read.schema("version string, table string, path string, row_count bigint") \
        .json(f"{root}/{COMMITS}/*")
    newest = commits.agg(F.max("version").alias("version"))
    rows = commits.join(newest, "version").select("table", "path").collect()
    return {r["table"]: r["path"] for r in rows}
