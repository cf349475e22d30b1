"""Exact duplicates among documents that arrive as a stream of files.

Two streams run one after the other.  The first reads each document once and notes its digest, its
id, its length and where its text lies (file and row).  The second keeps, for every digest ever
seen, how many documents have it and which of them stays.  That state lies on disk and never
expires, so a copy is found however much later it arrives.  Digests only say where to look: the
texts of all documents that share one are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomatlas.llm.stored import stored
from roomatlas.session import new_output_dir
from roomatlas.sources.tables import is_folder
from roomatlas.streaming.state import BatchTable, read_stream, run_available

#: State lies on disk, in one store for each partition.  Stores reserve no space ahead: most are small.
_STATE = {"spark.sql.streaming.stateStore.providerClass":
          "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
          "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}
_PLACE = ["file", "row"]


def _squeezed(text: Column) -> Column:
    """The text without white space (space and code points 9 to 13); a null one is empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id and text of every document, and the file and row where it lies."""
    place = docs.metadataColumn("_metadata")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       place["file_path"].alias("file"), place["row_index"].alias("row"))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    usual = {key: spark.conf.get(key, None) for key in _STATE}
    for key, value in _STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in usual.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _first() -> Column:
    """The document of a group that stays: the longest, then that with the smallest id, then by place."""
    return F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("id").isNull().alias("no_id"), "id", *_PLACE))


def _note_arrivals(spark: SparkSession, source: str, work: str, id_col: str, text_col: str,
                   max_files: int | None) -> DataFrame:
    """Read the documents that arrived since the last run; returns the notes on all documents so far."""
    schema = spark.read.parquet(source).schema
    folder, _, name = source.rstrip("/").rpartition("/")
    arriving = (read_stream(spark, source, schema, "*.parquet", max_files) if is_folder(spark, source)
                else read_stream(spark, folder, schema, name, max_files))
    notes = _texts(arriving, id_col, text_col).select(
        _digest(_squeezed(F.col("text"))).alias("digest"), "id", *_PLACE,
        F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"))
    (notes.writeStream.format("parquet").option("path", f"{work}/notes").option("checkpointLocation", f"{work}/_notes")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(notes.schema).parquet(f"{work}/notes")


def _group_arrivals(spark: SparkSession, notes: T.StructType, work: str) -> DataFrame:
    """Bring the state of every digest up to date: ``digest``, ``first`` (the document that stays) and ``n``."""
    groups = (read_stream(spark, f"{work}/notes", notes).groupBy("digest")
              .agg(_first().alias("first"), F.count(F.lit(1)).alias("n")))
    changes = BatchTable(spark, f"{work}/groups")
    with _state_on_disk(spark):
        run_available(groups, f"{work}/_groups", lambda changed, batch: changes.write(changed, batch), "update")
    return changes.latest_per_key(groups.schema, ["digest"])


def _told_apart(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``members`` with the groups of shared digests checked on the full texts.

    Copies within a task are compared there and leave it as one text.  A digest with several texts
    is grouped once more, by text.
    """
    shared = members.where("n > 1").select("digest", *_PLACE)
    full = texts.join(shared, _PLACE).select("digest", *_PLACE, _squeezed(F.col("text")).alias("text"))
    mixed = stored(full.select("digest", "text").distinct().groupBy("digest").agg(F.count(F.lit(1)).alias("texts"))
                   .where("texts > 1").select("digest"), "mixed-digests")
    if mixed.isEmpty():
        return members
    again = stored(full.join(mixed, "digest", "left_semi").join(members.drop("first", "n", "digest"), _PLACE), "mixed-texts")
    groups = again.groupBy("digest", "text").agg(_first().alias("first"), F.count(F.lit(1)).alias("n"))
    return (members.join(mixed, "digest", "left_anti")
            .unionByName(again.join(groups, ["digest", "text"]).select(*members.columns)))


def find_exact_duplicates(spark: SparkSession, source: str, work: str | None = None, id_col: str = "doc_id",
                          text_col: str = "text", max_files: int | None = None) -> DataFrame:
    """One row per document in ``source``: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they differ in white space only.  Of equal texts the longest one stays, then
    the one with the smallest id; ``keep_id`` names it.  Exactly one row of a group is ``kept``, also
    if rows repeat or lack an id.  Null texts count as empty, and all empty texts are equal.

    ``source`` is a Parquet file or a folder of them, which may grow.  ``work`` keeps the state; run
    again with the same folder, only new files are read, ``max_files`` at a time.
    """
    work = work or new_output_dir(spark, "exact-duplicates")
    notes = _note_arrivals(spark, source, work, id_col, text_col, max_files)
    # Stored, so that the join can be split where one text has very many copies.
    groups = stored(_group_arrivals(spark, notes.schema, work), "duplicate-groups")
    members = stored(notes.join(groups, "digest"), "duplicate-members")
    found = _told_apart(members, _texts(spark.read.parquet(source), id_col, text_col))
    return found.select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), F.col("n").alias("group_size"),
        ((F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))).alias("kept"),
        F.col("digest").alias("text_sha256"))
