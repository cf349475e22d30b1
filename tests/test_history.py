"""Jobs over time: listing versions, the demand forecast and the nightly refresh."""

from __future__ import annotations

import os
from datetime import date, datetime
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from roomatlas.operators.forecast import forecast_year
from roomatlas.operators.history import free_rooms_at, listing_versions
from roomatlas.plans import changes, ingest, lookups, publish, reports
from roomatlas.schemas import TABLES
from roomatlas.sources.sinks import latest_version
from roomatlas.sources.tables import Snapshot
from tests import frames
from tests.support import data_dir, spark_rows

CHANGES = ["signups", "form_submissions", "room_updates", "removals"]


def versions_of(records: list) -> list[tuple]:
    """Plain-Python versions of rows (id_apto, fetched_at, body_id, pos, precio, hab_disponibles)."""
    last = {}
    for r in sorted((r for r in records if r[0] is not None), key=lambda r: r[:4]):
        last[r[:3]] = r
    out = []
    for listing, seen in groupby(sorted(last.values(), key=lambda r: r[:3]), key=lambda r: r[0]):
        runs = [(state, list(rows)) for state, rows in groupby(seen, key=lambda r: r[4:])]
        for i, (state, rows) in enumerate(runs):
            until = runs[i + 1][1][0][1] if i + 1 < len(runs) else None
            out.append((listing, i + 1, *state, rows[0][1], until, len(rows)))
    return out


def test_a_value_that_returns_starts_a_new_version(spark):
    day = lambda d, h=0: datetime(2025, 3, d, h)
    records = [(1, day(1), 1, 0, 100, 2), (1, day(1, 5), 2, 0, 100, 2), (1, day(2), 3, 0, 100, 2), (1, day(2, 6), 4, 0, 100, None),
               (1, day(3), 5, 0, 100, None), (1, day(3), 6, 1, 100, 2), (1, day(3), 6, 0, 7, 7), (2, day(1), 1, 1, None, None),
               (None, day(1), 1, 2, 5, 5)]
    df = spark.createDataFrame(records, "id_apto bigint, fetched_at timestamp, body_id bigint, pos int, precio int, hab_disponibles int")
    got = sorted(map(tuple, listing_versions(df).collect()))
    assert got == versions_of(records)
    assert [r[1:4] for r in got if r[0] == 1] == [(1, 100, 2), (2, 100, None), (3, 100, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_listing_history_equals_plain_python(spark, folder):
    root = data_dir(folder)
    records = ingest.ingest_listing_responses(spark, root).join(
        spark.read.parquet(f"{root}/response_bodies.parquet").select("body_id", "fetched_at").distinct(), "body_id")
    rows = records.select("id_apto", "fetched_at", "body_id", "pos", "precio", "hab_disponibles").collect()
    got = sorted(map(tuple, ingest.listing_history(spark, root).collect()), key=lambda r: r[:2])
    assert got == versions_of([tuple(r) for r in rows])


def test_free_rooms_follow_the_greatest_change_sent_by_then(spark):
    at = lambda d, h=0: datetime(2025, 3, d, h)
    sent = [(5, 1, 3, at(1)), (2, 1, 1, at(2)), (9, 1, 0, at(3, 8)), (7, 2, 4, at(1))]
    moments = [(1, at(1)), (1, at(2, 9)), (1, at(3, 7)), (1, at(3, 8)), (1, datetime(2025, 2, 1)), (2, at(9)), (3, at(9)), (4, at(1))]
    listings = frames.listings(spark, [(1, 5, 9, None, None, 7), (2, 5, 9, None, None, 8), (3, 5, 9, None, None, -1)])
    got = free_rooms_at(spark.createDataFrame(moments, "id_apto bigint, sent timestamp"), "sent", spark.createDataFrame(
        sent, "seq bigint, id_apto bigint, hab_disponibles int, sent_at timestamp"), listings)
    assert {(r.id_apto, r.sent): r.free_rooms for r in got.collect()} == dict(zip(moments, [3, 3, 3, 0, 7, 4, -1, None]))


def test_forms_sent_after_all_changes_see_the_updated_listing(spark, tmp_path):
    root = data_dir("sf0.001")
    for table in ("listings", "room_updates"):
        os.symlink(f"{root}/{table}.parquet", tmp_path / f"{table}.parquet")
    forms = Snapshot(spark, root).form_submissions().withColumn("submitted_at", F.lit(datetime(2030, 1, 1)))
    forms.write.parquet(f"{tmp_path}/form_submissions.parquet")
    after = {r.id_apto: r.hab_disponibles for r in changes.update_availability(spark, root).collect()}
    got = lookups.free_rooms_at_submission(spark, str(tmp_path)).collect()
    assert got and all(r.free_rooms == after.get(r.id_apto) for r in got)


def test_repeating_years_are_forecast_exactly(spark):
    """Two made-up sites with different seasons, and one without applications for years."""
    months = [(y, m) for y in (2021, 2022, 2023) for m in range(1, 13)]
    rows = [("A", date(y, m, 1), 100 * m) for y, m in months] + [("B", date(y, m, 1), 7) for y, m in months if m % 2]
    rows.append(("C", date(2019, 1, 1), 5))
    got = {(r.nombre, r.month): r.expected for r in forecast_year(spark.createDataFrame(rows, "nombre string, month date, count bigint")).collect()}
    want = {(s, date(2024, m, 1)): e for m in range(1, 13) for s, e in (("A", 100.0 * m), ("B", 7.0 * (m % 2)), ("C", 0.0))}
    assert got == pytest.approx(want)


def test_forecast_beats_the_mean_of_the_last_year(spark):
    """The last known year, forecast from the years before it."""
    daily = reports.daily_applications_by_site(spark, data_dir("sf0.1"))
    monthly = daily.groupBy("nombre", F.trunc("day", "month").alias("month")).agg(F.sum("count").alias("count")).toPandas()
    last = max(monthly["month"])
    known = monthly[monthly["month"] <= last.replace(year=last.year - 1)]
    truth = {(r.nombre, r.month): r["count"] for _, r in monthly[monthly["month"] > last.replace(year=last.year - 1)].iterrows()}
    year = known[known["month"] > last.replace(year=last.year - 2)].groupby("nombre")["count"].sum() / 12
    found = forecast_year(spark.createDataFrame(known)).collect()
    error = sum(abs(r.expected - truth.get((r.nombre, r.month), 0)) for r in found)
    assert error <= 0.6 * sum(abs(year.get(r.nombre, 0) - truth.get((r.nombre, r.month), 0)) for r in found)


def _snapshot(spark, folder, base: str, changed: dict) -> str:
    """A folder with the tables of ``base``, some of them replaced."""
    os.mkdir(folder)
    for name in TABLES:
        if name not in changed:
            os.symlink(f"{base}/{name}.parquet", f"{folder}/{name}.parquet")
    for name, df in changed.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_nightly_refresh_equals_the_jobs_one_by_one(spark, tmp_path):
    root = data_dir("sf0.001")
    steps = [(changes.register_landlords, "app_users"), (changes.register_applicants, "app_users"),
             (changes.intake_submissions, "app_users"), (changes.append_applications, "applications"),
             (changes.update_availability, "listings")]
    now = root
    for i, (job, table) in enumerate(steps):
        now = _snapshot(spark, tmp_path / f"step{i}", now, {table: job(spark, now)})
    kept = changes.delete_users_cascade(spark, now, out=f"{tmp_path}/cascade")
    listings = spark.read.parquet(latest_version(spark, f"{tmp_path}/cascade")["listings"])
    now = _snapshot(spark, tmp_path / "cascaded", now, {"app_users": kept, "listings": listings})
    now = _snapshot(spark, tmp_path / "last", now, {"listings": changes.delete_listings(spark, now)})
    out = f"{tmp_path}/out"
    assert spark_rows(publish.nightly_refresh(spark, root, out=out)) == spark_rows(publish.dashboard_metrics(spark, now))
    written = latest_version(spark, out)
    assert set(written) == {"app_users", "listings", "applications", "refused_users", "rejected_changes"}
    assert "password" not in spark.read.parquet(written["app_users"]).columns
    assert spark.read.parquet(written["refused_users"]).where("reason is null").isEmpty()


def test_a_night_without_changes_leaves_the_dashboard(spark, tmp_path):
    root = data_dir("sf0.001")
    s = Snapshot(spark, root)
    quiet = _snapshot(spark, tmp_path / "quiet", root, {name: s.table(name).limit(0) for name in CHANGES})
    assert spark_rows(publish.nightly_refresh(spark, quiet)) == spark_rows(publish.dashboard_metrics(spark, root))


def test_nightly_refresh_sorts_the_tables_that_have_a_key(spark, tmp_path):
    root, out = data_dir("sf0.001"), f"{tmp_path}/out"
    publish.nightly_refresh(spark, root, out=out)
    written = latest_version(spark, out)

    def files(table, key):
        rows = spark.read.parquet(written[table]).select(F.input_file_name().alias("file"), key).collect()
        return [[r[key] for r in rows if r.file == file] for file in {r.file for r in rows}]

    for table, key in (("app_users", "cc"), ("listings", "id_apto")):
        assert all(keys == sorted(keys) for keys in files(table, key))
    stored = [r.id_apto for r in Snapshot(spark, root).applications().select("id_apto").collect()]
    assert stored != sorted(stored) and stored in files("applications", "id_apto")
