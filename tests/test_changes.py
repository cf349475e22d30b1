"""Batches of changes: availability, sign-ups, appends and deletions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roomatlas.operators import changes
from roomatlas.schemas import FORM_SUBMISSIONS, REMOVALS
from tests import frames


def test_last_valid_room_change_wins_and_invalid_ones_are_rejected(spark):
    listings = frames.listings(spark, [(1, 100, 3, 3.4, -76.5, 1), (2, 100, None, 3.4, -76.5, 1)])
    updates = frames.room_updates(spark, [(1, 1, 2), (2, 1, 0), (3, 1, -1), (4, 1, 4), (5, 1, None),
                                          (6, 99, 1), (7, 2, 1)])
    snapshot, rejected = changes.update_availability(listings, updates)
    assert {r["id_apto"]: r["hab_disponibles"] for r in snapshot.collect()} == {1: 0, 2: 1}
    assert {r["seq"]: r["reason"] for r in rejected.collect()} == {
        3: "out_of_range", 4: "out_of_range", 5: "null_value", 6: "unknown_listing", 7: "out_of_range"}


def test_arrival_order_does_not_matter_only_seq(spark):
    listings = frames.listings(spark, [(1, 100, 3, 3.4, -76.5, 1)])
    updates = frames.room_updates(spark, [(9, 1, 1), (2, 1, 3)]).repartition(2)
    snapshot, _ = changes.update_availability(listings, updates)
    assert snapshot.first()["hab_disponibles"] == 1


def test_registration_refuses_taken_duplicate_and_invalid_ids(spark):
    # Made-up people for the test.
    users = frames.users(spark, [("ab1000001", "Ana", "ana@test.invalid", "3000000001", "postulado")])
    batch = frames.signups(spark, [
        (1, "AB1000001 ", "Ana again", "a@test.invalid", "1", "arrendador"),
        (2, "2000000002", "Luis", "l@test.invalid", "2", "arrendador"),
        (3, "2000000002", "Luis twice", "l2@test.invalid", "3", "arrendador"),
        (4, "123456789012", "Too long", "t@test.invalid", "4", "arrendador"),
        (5, None, "No id", "n@test.invalid", "5", "arrendador"),
        (6, "", "Empty id", "e@test.invalid", "6", "arrendador"),
        (7, "3000000003", "Applicant", "p@test.invalid", "7", "postulado"),
    ])
    snapshot, refused = changes.register_users(users, changes.signups_for_role(batch, "arrendador"), "arrendador")
    got = {r["cc"]: (r["nombre"], r["rol"]) for r in snapshot.collect()}
    assert got == {"ab1000001": ("Ana", "postulado"), "2000000002": ("Luis", "arrendador")}
    assert {r["seq"]: r["reason"] for r in refused.collect()} == {
        1: "existing_user", 3: "duplicate_in_batch", 4: "invalid_cc", 5: "invalid_cc", 6: "invalid_cc"}
    assert "password" not in snapshot.columns


def test_first_submission_per_id_wins_even_when_it_arrives_later(spark):
    users = frames.users(spark, [])
    forms = spark.createDataFrame([
        (5, 1, "Later name", "ABC1", "x@test.invalid", "1", "", "Habitacion", None),
        (2, 1, "First name", "abc1 ", "y@test.invalid", "2", "otro", "", None),
    ], FORM_SUBMISSIONS)
    people, refused, apps = changes.intake_submissions(users, frames.applications(spark, []), forms,
                                                       dt.date(2026, 1, 1))
    assert [(r["cc"], r["nombre"], r["rol"]) for r in people.collect()] == [("abc1 ", "First name", "postulado")]
    assert [r["seq"] for r in refused.collect()] == [5]
    rows = sorted((r["cc_postulado"], r["fecha"], r["ocupacion"], r["estado"]) for r in apps.collect())
    assert rows == [("ABC1", "2026-01-01", "", "pendiente"), ("abc1 ", "2026-01-01", "otro", "pendiente")]


def test_cascade_deletes_owned_listings_and_tolerates_unknown_refs(spark):
    users = frames.users(spark, [("1000000001", "Ana", None, None, "arrendador"),
                                 ("PA12345", "Pat", None, None, "arrendador")])
    listings = frames.listings(spark, [(1, 100, 2, 3.4, -76.5, 1, 1000000001),
                                       (2, 100, 2, None, None, 1, 9999999999),
                                       (3, 100, 2, 3.4, -76.5, 1, 42)])
    removals = spark.createDataFrame([(1, "usuario", "1000000001", None), (2, "usuario", "9999999999", None),
                                      (3, "usuario", "9999999999", None), (4, "usuario", "pa12345 ", None),
                                      (5, "apto", "3", None)], REMOVALS)
    kept_users, kept_listings = changes.delete_users_cascade(users, listings, removals)
    assert kept_users.count() == 0
    assert sorted(r["id_apto"] for r in kept_listings.collect()) == [3]


def test_listing_deletion_reads_ids_with_spaces(spark):
    listings = frames.listings(spark, [(1, 100, 2, 3.4, -76.5, 1), (2, 100, 2, 3.4, -76.5, 1),
                                       (3, 100, 2, 3.4, -76.5, 1)])
    removals = spark.createDataFrame([(1, "apto", " 2", None), (2, "apto", "x", None), (3, "apto", "2", None),
                                      (4, "usuario", "1", None)], REMOVALS)
    assert sorted(r["id_apto"] for r in changes.delete_listings(listings, removals).collect()) == [1, 3]


def test_append_keeps_everything_without_checks(spark):
    apps = frames.applications(spark, [(1, "7", "2024-1-1", "Docente", "Habitacion", "pendiente")] * 2)
    forms = spark.createDataFrame([(1, 999, "X", None, None, None, "", "", None)] * 1, FORM_SUBMISSIONS)
    out = changes.append_applications(apps, forms, dt.date(2025, 2, 3))
    assert out.count() == 3
    new = out.where(F.col("id_apto") == 999).first()
    assert (new["cc_postulado"], new["fecha"], new["estado"]) == (None, "2025-02-03", "pendiente")
