"""Streaming jobs: results equal the batch jobs, and a resumed run counts nothing twice."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from roomatlas.operators import changes
from roomatlas.plans import reports
from roomatlas.sources.tables import Snapshot
from roomatlas.streaming import jobs
from roomatlas.streaming.state import VersionedTables
from tests.support import data_dir


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files that arrive one by one: part-0, part-1, ..."""
    rows = df.withColumn("_part", F.abs(F.hash(*df.columns)) % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p}")
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, inbox):
    """Move written files into the watched folder (links keep them where they were written)."""
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(inbox, f"{os.path.basename(path)}-{name}"))


def test_site_counts_resume_without_double_counting(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp()
    staged = _split(Snapshot(spark, root).applications(), os.path.join(work, "staged"), 4)
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    out = os.path.join(work, "out")
    _arrive(staged[:2], inbox)
    jobs.stream_site_application_counts(spark, root, out, stream_folder=inbox, max_files=1)
    _arrive(staged[2:], inbox)
    got = jobs.stream_site_application_counts(spark, root, out, stream_folder=inbox, max_files=1)
    want = reports.site_report(spark, root).select("nombre", F.col("num_postulaciones_X_universidad"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_daily_counts_equal_batch_counts(spark):
    root = data_dir("odd")
    work = tempfile.mkdtemp()
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    _arrive(_split(Snapshot(spark, root).applications(), os.path.join(work, "staged"), 3), inbox)
    got = jobs.stream_daily_applications(spark, root, os.path.join(work, "out"), stream_folder=inbox, max_files=1)
    from roomatlas.operators.reports import dated_applications
    want = dated_applications(Snapshot(spark, root).applications(), "ocupacion").groupBy("day", "ocupacion").count()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


@pytest.mark.parametrize("compact_after", [100, 1])
def test_availability_stream_lets_the_greatest_seq_win_whatever_the_arrival(spark, compact_after):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp()
    updates = Snapshot(spark, root).room_updates()
    # Later seq values arrive first: the batches go in descending seq order.
    staged = []
    for i, (lo, hi) in enumerate([(80, 10 ** 9), (40, 80), (0, 40)]):
        path = os.path.join(work, "staged", f"part-{i}")
        updates.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.parquet(path)
        staged.append(path)
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    out = os.path.join(work, "out")
    _arrive(staged[:1], inbox)
    jobs.stream_availability_updates(spark, root, out, stream_folder=inbox, max_files=1, compact_after=compact_after)
    _arrive(staged[1:], inbox)
    got = jobs.stream_availability_updates(spark, root, out, stream_folder=inbox, max_files=1,
                                           compact_after=compact_after)
    if compact_after == 1:
        assert os.path.isdir(os.path.join(out, "compacted", "_commits"))
    want, _ = changes.update_availability(Snapshot(spark, root).listings(), updates)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_form_intake_stream_equals_the_batch(spark):
    root = data_dir("odd")
    work = tempfile.mkdtemp()
    forms = Snapshot(spark, root).form_submissions()
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    out = os.path.join(work, "out")
    _arrive(_split(forms, os.path.join(work, "staged"), 3), inbox)
    users = jobs.stream_form_intake(spark, root, out, stream_folder=inbox, max_files=1)
    s = Snapshot(spark, root)
    want_users, _, want_apps = changes.intake_submissions(s.users(), s.applications(), forms)
    assert sorted(map(str, users.collect())) == sorted(map(str, want_users.collect()))
    apps = jobs.stream_form_intake_applications(spark, root, out)
    assert sorted(map(str, apps.collect())) == sorted(map(str, want_apps.collect()))


def test_a_replayed_batch_counts_once_and_uncommitted_attempts_are_ignored(spark):
    from roomatlas.streaming.state import BatchTable, VersionedTables
    work = tempfile.mkdtemp()
    table = BatchTable(spark, os.path.join(work, "rows"))
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    table.write(rows, 0)
    table.write(rows, 0)          # the same batch replayed after a failure
    table.write(rows.limit(1), 1)
    # An attempt whose commit marker was never written, as after a crash mid-batch.
    rows.write.parquet(os.path.join(work, "rows", "data", "batch=2", "attempt=crashed"))
    got = sorted((r["k"], r["v"], r["batch"]) for r in table.read(rows.schema).collect())
    assert got == [("a", 1, 0), ("a", 1, 1), ("b", 2, 0)]
    versions = VersionedTables(spark, os.path.join(work, "state"))
    assert versions.latest() is None
    first = versions.commit({"t": rows}, 0)
    second = versions.commit({"t": rows}, 0)       # replay: same batch, same content
    assert versions.latest() in (first, second)
    assert versions.latest(before=0) is None
    assert sorted(map(tuple, versions.read("t", versions.latest()).collect())) == [("a", 1), ("b", 2)]
    third = versions.commit({"t": rows.limit(1)}, 1)
    assert versions.latest() == third and versions.latest(before=1) in (first, second)


def test_a_table_stored_as_a_folder_streams_all_its_rows(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp()
    Snapshot(spark, root).applications().repartition(3).write.parquet(f"{work}/applications.parquet")
    got = {tuple(r) for r in jobs.stream_daily_applications(spark, work).collect()}
    assert got and got == {tuple(r) for r in jobs.stream_daily_applications(spark, root).collect()}


def test_a_missing_table_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        jobs.stream_daily_applications(spark, tempfile.mkdtemp())


def test_the_newest_finished_version_counts(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    assert tables.latest() is None
    rows = spark.range(2)
    versions = [tables.commit({"t": rows}, batch) for batch in (3, 12)]
    (tmp_path / "_commits" / "000000000013-left-unfinished" / "_temporary").mkdir(parents=True)
    assert tables.latest() == versions[1] and tables.latest(before=12) == versions[0]
    assert tables.latest(before=3) is None
