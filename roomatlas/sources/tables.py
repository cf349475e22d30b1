"""Read a snapshot folder of Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomatlas.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path in any file system that Spark reads is a folder; a missing path is an error."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(where):
        raise FileNotFoundError(path)
    return files.getFileStatus(where).isDirectory()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what lies in a folder, in any file system that Spark reads; none if it is missing."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in files.listStatus(where)) if files.exists(where) else []


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the snapshot folder ``root``, read with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Snapshot:
    """The tables of one snapshot folder, read lazily with declared schemas.

    Subclasses change where a table comes from by overriding ``table``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def listings(self) -> DataFrame:
        return self.table("listings")

    def campuses(self) -> DataFrame:
        return self.table("campuses")

    def users(self) -> DataFrame:
        """Users without the clear-text password column."""
        return self.table("app_users").drop("password")

    def applications(self) -> DataFrame:
        return self.table("applications")

    def form_submissions(self) -> DataFrame:
        return self.table("form_submissions")

    def room_updates(self) -> DataFrame:
        return self.table("room_updates")

    def signups(self) -> DataFrame:
        return self.table("signups")

    def removals(self) -> DataFrame:
        return self.table("removals")

    def response_bodies(self) -> DataFrame:
        return self.table("response_bodies")

    def campus_requests(self) -> DataFrame:
        return self.table("campus_requests")


class ChangedSnapshot(Snapshot):
    """Another snapshot, of which some tables are read from the folders given for them."""

    def __init__(self, base: Snapshot, paths: dict[str, str]):
        super().__init__(base.spark, base.root)
        self.base, self.paths = base, paths

    def table(self, name: str) -> DataFrame:
        if name in self.paths:
            return self.spark.read.schema(TABLES[name]).parquet(self.paths[name])
        return self.base.table(name)


CATALOG_PREFIX = "catalog:"


class CatalogSnapshot(Snapshot):
    """The same tables, read from ``database`` in the session's catalog.

    Catalog tables carry their own schema; the columns are checked against the declared one
    so a drifted table fails at once.
    """

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, f"{CATALOG_PREFIX}{database}")
        self.database = database

    def table(self, name: str) -> DataFrame:
        df = self.spark.table(f"{self.database}.{name}")
        missing = set(TABLES[name].fieldNames()) - set(df.columns)
        if missing:
            raise ValueError(f"{self.database}.{name} lacks columns {sorted(missing)}")
        return df.select(*TABLES[name].fieldNames())


def open_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """The snapshot named by ``root``: ``catalog:<database>`` for catalog tables, otherwise a
    folder holding one ``<table>.parquet`` per table."""
    if root.startswith(CATALOG_PREFIX):
        return CatalogSnapshot(spark, root[len(CATALOG_PREFIX):])
    return Snapshot(spark, root)
