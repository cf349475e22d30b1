"""Stream plumbing: file sources, runs to completion, and tables keyed by batch id.

Every micro-batch writes its output once, to a new attempt folder under its batch id, then a
commit marker.  A batch replayed after a failure writes another attempt with the same rows;
readers take one committed attempt per batch, so nothing is added twice, nothing half written
is read, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomatlas.sources.tables import child_names

# The one reading error that means that no batch has been written yet.
NOTHING_WRITTEN = "PATH_NOT_FOUND"
# Most state stores of a stateful stream.  Their number is fixed when its checkpoint is made, and
# every trigger opens them all.
STATE_PARTITIONS = 200


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (those matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop.

    Progress is kept in ``checkpoint``: a later run resumes after the last committed batch.
    """
    conf, key = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(key)
    conf.set(key, str(min(int(usual), STATE_PARTITIONS)))
    try:
        query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).foreachBatch(handler).start())
    finally:
        conf.set(key, usual)
    query.awaitTermination()


def _attempt() -> str:
    return uuid.uuid4().hex


class BatchTable:
    """Rows written per batch id; the table is the union of one committed attempt per batch.

    Each write goes to a fresh attempt folder and is committed by a marker written after it,
    so nothing is ever overwritten or deleted.  A batch replayed after a failure writes a new
    attempt with the same rows; readers take one committed attempt per batch, so its rows
    count once, and attempts that never committed are never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def write(self, df: DataFrame, batch_id: int) -> None:
        attempt = _attempt()
        df.write.mode("errorifexists").parquet(f"{self.root}/data/batch={batch_id}/attempt={attempt}")
        marker = self.spark.createDataFrame([(batch_id, attempt)], "batch bigint, attempt string")
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{batch_id:012d}-{attempt}")

    def _committed(self) -> DataFrame:
        commits = self.spark.read.schema("batch bigint, attempt string").json(f"{self.root}/_commits/*")
        return commits.groupBy("batch").agg(F.max("attempt").alias("attempt"))

    def read(self, schema: T.StructType) -> DataFrame:
        """All committed batches; ``batch`` is the batch id.  Empty when nothing was written."""
        with_batch = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
        try:
            data = self.spark.read.schema(
                T.StructType(list(with_batch.fields) + [T.StructField("attempt", T.StringType())])
            ).parquet(f"{self.root}/data")
            committed = self._committed()
        except AnalysisException as error:
            if error.getCondition() != NOTHING_WRITTEN:
                raise
            return self.spark.createDataFrame([], with_batch)
        return data.join(F.broadcast(committed), ["batch", "attempt"], "left_semi").drop("attempt")

    def latest_per_key(self, schema: T.StructType, keys: list[str]) -> DataFrame:
        """For each key, the row written by the greatest batch id."""
        rows = self.read(schema)
        values = [c for c in schema.fieldNames() if c not in keys and c != "batch"]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
        return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


class VersionedTables:
    """Whole tables written per batch id and made visible together by a commit marker.

    Like ``BatchTable``, every version is written once to its own attempt folder; a replayed
    batch writes a new attempt, and the marker names the attempt that readers use.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _path(self, name: str, version: tuple[int, str]) -> str:
        batch_id, attempt = version
        return f"{self.root}/{name}/v={batch_id:012d}/attempt={attempt}"

    def commit(self, tables: dict[str, DataFrame], batch_id: int) -> tuple[int, str]:
        version = (batch_id, _attempt())
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(self._path(name, version))
        marker = self.spark.createDataFrame([version], "batch_id bigint, attempt string")
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{batch_id:012d}-{version[1]}")
        return version

    def latest(self, before: int | None = None) -> tuple[int, str] | None:
        """The committed version of greatest batch id (below ``before`` when given), or None.

        Markers are named by batch id, so only the newest is read, and an older one only if the
        newest was left unfinished.
        """
        for name in reversed(child_names(self.spark, f"{self.root}/_commits")):
            if before is None or int(name.split("-")[0]) < before:
                row = self.spark.read.schema("batch_id bigint, attempt string").json(f"{self.root}/_commits/{name}").first()
                if row:
                    return row["batch_id"], row["attempt"]
        return None

    def read(self, name: str, version: tuple[int, str]) -> DataFrame:
        return self.spark.read.parquet(self._path(name, version))
