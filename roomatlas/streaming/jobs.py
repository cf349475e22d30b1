"""Streaming jobs over arriving application, room-update and web-form files.

Each job processes what has arrived, batch by batch, keeping progress in a checkpoint under
its output folder, and returns its current result.  Run it again on the same output folder
and it resumes where it stopped; rows are neither lost nor counted twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomatlas.functions.dates import parse_fecha
from roomatlas.functions.text import ci_key
from roomatlas.operators import changes
from roomatlas.operators.reports import SITE
from roomatlas.plans.market import Market
from roomatlas.schemas import (APPLICATION_COLUMNS, APPLICATIONS, FORM_SUBMISSIONS, LISTING_COLUMNS, LISTINGS,
                               ROOM_UPDATES)
from roomatlas.session import new_output_dir
from roomatlas.sources.sinks import stored, write_new
from roomatlas.sources.tables import CATALOG_PREFIX, is_folder, open_snapshot, table_path
from roomatlas.streaming.state import BatchTable, VersionedTables, read_stream, run_available

_COUNTS = T.StructType([T.StructField("nombre", T.StringType()), T.StructField("num_postulaciones", T.LongType())])
_DAILY = T.StructType([T.StructField("day", T.DateType()), T.StructField("ocupacion", T.StringType()),
                       T.StructField("count", T.LongType())])


def _source(spark: SparkSession, root: str, table: str, schema, stream_folder: str | None,
            max_files: int | None) -> DataFrame:
    """The arriving files of ``table``: those in ``stream_folder``, or the table's files in the
    snapshot folder.  A table is one Parquet file or a folder of them; a missing one is an error."""
    if stream_folder:
        return read_stream(spark, stream_folder, schema, "*.parquet", max_files)
    if root.startswith(CATALOG_PREFIX):
        raise ValueError(f"streams read arriving files; pass stream_folder for {table}")
    path = table_path(root, table)
    if is_folder(spark, path):
        return read_stream(spark, path, schema, "*.parquet", max_files)
    return read_stream(spark, root, schema, f"{table}.parquet", max_files)


def stream_site_application_counts(spark: SparkSession, root: str, out: str | None = None,
                                   stream_folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Live application counts per campus as applications arrive.

    The listing-to-site assignment is computed once per run and written beside the output.  Each
    micro-batch is first reduced to rows per listing with partial aggregation, so a listing
    that draws a third of all applications costs one row per task before any join; the
    per-site sums are then added to the previous totals, which are versioned by batch id.
    Every trigger writes the sites it updated.
    """
    out = out or new_output_dir(spark, "stream_site_application_counts")
    enriched = Market(spark, root).enriched
    assignment = spark.read.parquet(write_new(
        enriched.where(F.col(SITE).isNotNull()).select("id_apto", F.col(SITE).alias("nombre")),
        f"{out}/listing_sites/run={uuid.uuid4().hex}"))
    totals = VersionedTables(spark, f"{out}/state")
    updates = BatchTable(spark, f"{out}/updates")

    def apply(batch: DataFrame, batch_id: int) -> None:
        per_site = (batch.groupBy("id_apto").agg(F.count(F.lit(1)).alias("n"))
                    .join(assignment, "id_apto")
                    .groupBy("nombre").agg(F.sum("n").cast("bigint").alias("num_postulaciones")))
        prev = totals.latest(before=batch_id)
        current = per_site if prev is None else (
            totals.read("counts", prev).unionByName(per_site)
            .groupBy("nombre").agg(F.sum("num_postulaciones").cast("bigint").alias("num_postulaciones")))
        version = totals.commit({"counts": current}, batch_id)
        updated = totals.read("counts", version).join(per_site.select("nombre"), "nombre", "left_semi")
        updates.write(updated, batch_id)

    apps = _source(spark, root, "applications", APPLICATIONS, stream_folder, max_files).select("id_apto")
    run_available(apps, f"{out}/_checkpoint", apply)
    latest = totals.latest()
    return spark.createDataFrame([], _COUNTS) if latest is None else totals.read("counts", latest)


def stream_daily_applications(spark: SparkSession, root: str, out: str | None = None,
                              stream_folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily applications per occupation, counted as they stream in.

    No watermark: backfilled rows dated years back still land on their own day, and the
    state holds one counter per (day, occupation), which grows with the calendar, not the rows.
    """
    out = out or new_output_dir(spark, "stream_daily_applications")
    apps = _source(spark, root, "applications", APPLICATIONS, stream_folder, max_files)
    daily = (apps.withColumn("day", parse_fecha(F.col("fecha"))).where(F.col("day").isNotNull())
             .groupBy("day", "ocupacion").agg(F.count(F.lit(1)).alias("count")))
    updates = BatchTable(spark, f"{out}/updates")
    run_available(daily, f"{out}/_checkpoint", lambda df, i: updates.write(df, i), "update")
    return updates.latest_per_key(_DAILY, ["day", "ocupacion"])


_UPSERT = T.StructType(list(LISTINGS.fields) + [T.StructField("applied_seq", T.LongType())])

# Upserted batches folded into a new base once this many have gathered since the last one.
COMPACT_AFTER_BATCHES = 100


def availability_snapshot(base: DataFrame, upserts: DataFrame) -> DataFrame:
    """The listing snapshot with ``applied_seq``: ``base`` overlaid, per listing, with its
    upserted row of greatest ``applied_seq`` when that seq is greater than the base's own, so
    the change of greatest seq wins whatever the arrival order."""
    values = [c for c in LISTING_COLUMNS if c != "id_apto"] + ["applied_seq"]
    latest = (upserts.groupBy("id_apto").agg(F.max_by(F.struct(*values), "applied_seq").alias("_r"))
              .select("id_apto", "_r"))
    wins = F.col("_r").isNotNull() & (F.col("applied_seq").isNull() | (F.col("_r.applied_seq") > F.col("applied_seq")))
    return (base.join(latest, "id_apto", "left")
            .select("id_apto", *[F.when(wins, F.col(f"_r.{c}")).otherwise(F.col(c)).alias(c) for c in values]))


def stream_availability_updates(spark: SparkSession, root: str, out: str | None = None,
                                stream_folder: str | None = None, max_files: int | None = None,
                                compact_after: int = COMPACT_AFTER_BATCHES) -> DataFrame:
    """Free-room changes applied continuously, upserting the listing snapshot.

    Each batch validates its changes against the listings and writes the rejected ones.  It
    then upserts the changed listings: one full row per listing it changed, carrying the seq
    of the change applied.  The snapshot is the base overlaid with the upserted row of
    greatest seq per listing.  A trigger therefore writes rows in proportion to its batch,
    not to the listing table, and a change that arrives late with a smaller seq never wins.

    After a run, once ``compact_after`` batches have gathered since the last compaction, the
    snapshot is written as a new committed base (with each listing's applied seq) and later
    reads start from it, so the upsert log read stays bounded.
    """
    out = out or new_output_dir(spark, "stream_availability_updates")
    listings = open_snapshot(spark, root).listings()
    upserts = BatchTable(spark, f"{out}/upserts")
    rejected = BatchTable(spark, f"{out}/rejected")
    bases = VersionedTables(spark, f"{out}/compacted")

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = stored(changes.room_change_reasons(listings, batch.select("seq", "id_apto", "hab_disponibles")),
                         "room-changes")
        rejected.write(checked.where(F.col("reason").isNotNull()), batch_id)
        best = (checked.where(F.col("reason").isNull()).groupBy("id_apto")
                .agg(F.max(F.struct("seq", "hab_disponibles")).alias("_c")))
        changed = (listings.join(best, "id_apto")
                   .withColumn("hab_disponibles", F.col("_c.hab_disponibles"))
                   .withColumn("applied_seq", F.col("_c.seq"))
                   .select(*LISTING_COLUMNS, "applied_seq"))
        upserts.write(changed, batch_id)

    updates = _source(spark, root, "room_updates", ROOM_UPDATES, stream_folder, max_files)
    run_available(updates, f"{out}/_checkpoint", apply)

    compacted = bases.latest()
    folded = -1 if compacted is None else compacted[0]
    base = (listings.withColumn("applied_seq", F.lit(None).cast("bigint")) if compacted is None
            else bases.read("listings", compacted))
    pending = upserts.read(_UPSERT).where(F.col("batch") > folded)
    snapshot = availability_snapshot(base, pending.drop("batch"))
    newest = pending.agg(F.max("batch")).first()[0]
    if newest is not None and pending.select("batch").distinct().count() >= compact_after:
        version = bases.commit({"listings": snapshot}, newest)
        snapshot = bases.read("listings", version)
    return snapshot.select(*LISTING_COLUMNS)


_DECISION = T.StructType([T.StructField("_k", T.StringType()), T.StructField("seq", T.LongType()),
                          T.StructField("cc", T.StringType()), T.StructField("nombre", T.StringType()),
                          T.StructField("email", T.StringType()), T.StructField("celular", T.StringType()),
                          T.StructField("reason", T.StringType())])


def stream_form_intake(spark: SparkSession, root: str, out: str | None = None,
                       as_of: dt.date = changes.DEFAULT_AS_OF, stream_folder: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Web-form submissions processed continuously: applications appended, senders registered.

    Two queries read the submissions, each with its own checkpoint:
    - one appends a pending application per submission;
    - one keeps, in the streaming state store, the submission of smallest seq per identity
      number (ignoring case and trailing spaces), whatever the arrival order.  Each trigger
      checks only the identity numbers whose first submission changed and logs the decision.
    The user snapshot is the user table plus the accepted first submissions.
    """
    out = out or new_output_dir(spark, "stream_form_intake")
    base_users = open_snapshot(spark, root).users()
    new_apps = BatchTable(spark, f"{out}/new_applications")
    decisions = BatchTable(spark, f"{out}/decisions")
    empty_apps = spark.createDataFrame([], APPLICATIONS)

    forms = _source(spark, root, "form_submissions", FORM_SUBMISSIONS, stream_folder, max_files)
    run_available(forms, f"{out}/_checkpoint_applications",
                  lambda batch, i: new_apps.write(changes.append_applications(empty_apps, batch, as_of), i))

    senders = changes.submissions_as_signups(
        _source(spark, root, "form_submissions", FORM_SUBMISSIONS, stream_folder, max_files))
    firsts = (senders.withColumn("_k", ci_key(F.col("cc"))).groupBy("_k")
              .agg(F.min(F.struct("seq", "cc", "nombre", "email", "celular")).alias("_c")))

    def decide(batch: DataFrame, batch_id: int) -> None:
        candidates = stored(batch.select("_k", "_c.*"), "first-submissions")
        checked = changes.check_registrations(base_users, candidates.drop("_k"))
        decisions.write(candidates.select("_k", "seq").join(checked, "seq").select(*_DECISION.fieldNames()),
                        batch_id)

    run_available(firsts, f"{out}/_checkpoint_registrations", decide, "update")
    current = decisions.latest_per_key(_DECISION, ["_k"])
    return changes.with_accepted(base_users, current, changes.APPLICANT)


def stream_form_intake_applications(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The application table after ``stream_form_intake`` ran on ``out``: old rows plus new."""
    added = BatchTable(spark, f"{out}/new_applications").read(APPLICATIONS)
    return open_snapshot(spark, root).applications().unionByName(added.select(*APPLICATION_COLUMNS))
