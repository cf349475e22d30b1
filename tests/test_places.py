"""Free rooms given to web forms, against a plain loop over the forms."""

from __future__ import annotations

import random

import pytest

from roomatlas.operators.places import assign_free_rooms
from roomatlas.plans import changes
from roomatlas.schemas import FORM_SUBMISSIONS
from roomatlas.sources.sinks import latest_version
from roomatlas.sources.tables import Snapshot
from tests import frames
from tests.support import data_dir

ALL = "Apartamento completo"


def in_order(forms, listings):
    """``forms`` as (seq, id_apto, cedula, interes); ``listings`` as id: (hab_disponibles, cant_h)."""
    left = {i: max(h or 0, 0) for i, (h, _) in listings.items()}
    housed, out, changed = set(), {}, {}
    for seq, listing, cedula, interes in sorted(forms, key=lambda f: f[0]):
        sender, rooms = (cedula or "").rstrip(" ").lower(), 0
        if sender.strip() and sender not in housed and left.get(listing, 0) > 0:
            size = listings[listing][1]
            if interes != ALL:
                rooms = 1
            elif size is not None and left[listing] >= size:
                rooms = left[listing]
        if rooms:
            housed.add(sender)
            left[listing] -= rooms
            changed[listing] = left[listing]
        out[seq] = (listing, "aceptado" if rooms else "rechazado", rooms)
    return out, {i: changed.get(i, h) for i, (h, _) in listings.items()}


def check(spark, forms, listings, last_forms):
    """Made-up forms and listings."""
    table = spark.createDataFrame([(s, i, None, c, None, None, None, w, None) for s, i, c, w in forms], FORM_SUBMISSIONS)
    homes = frames.listings(spark, [(i, 5, size, None, None, free) for i, (free, size) in listings.items()])
    decided, snapshot = assign_free_rooms(table, homes, last_forms)
    want, left = in_order(forms, listings)
    assert {r.seq: (r.id_apto, r.estado, r.rooms) for r in decided.collect()} == want
    assert {r.id_apto: r.hab_disponibles for r in snapshot.collect()} == left


@pytest.mark.parametrize("last_forms", [0, 100_000])
def test_random_forms_are_decided_in_order(spark, last_forms):
    dice = random.Random(5)
    listings = {i: (dice.choice([None, -1, 0, 1, 2, 3, 9]), dice.choice([None, 0, 1, 2, 3])) for i in range(40)} | {40: (30, 40)}
    people = [None, "", "  "] + [f"{p}{end}" for p in "abcdefghijklmnopqrstuvwxyzñ" for end in ("1", "2 ", "3", "3 ")] + ["A1", "B2"]
    seqs = dice.sample(range(-5, 1_000_000), 600)
    forms = [(s, 40 if dice.random() < 0.3 else dice.randrange(45), dice.choice(people), dice.choice([ALL, "Habitación", None])) for s in seqs]
    check(spark, forms, listings, last_forms)


def test_a_long_chain_of_waiting_forms_ends(spark):
    """Each person is refused, or not, by the outcome of the one before."""
    forms = [(0, 0, "p0", None)]
    for i in range(1, 2000):
        forms += [(2 * i, i - 1, f"p{i}", None), (2 * i + 1, i, f"p{i}", None)]
    check(spark, forms, {i: (1, 1) for i in range(2000)}, 100_000)


def test_no_forms_leave_the_listings(spark):
    check(spark, [], {1: (2, 2), 2: (None, None)}, 0)


def test_stored_forms_are_decided_in_order(spark, tmp_path):
    s = Snapshot(spark, data_dir("sf0.01"))
    forms = [tuple(r) for r in s.form_submissions().select("seq", "id_apto", "cedula", "interes").collect()]
    want, left = in_order(forms, {r.id_apto: (r.hab_disponibles, r.cant_h) for r in s.listings().collect()})
    got = changes.assign_free_rooms(spark, s.root, out=f"{tmp_path}/out")
    assert {r.seq: (r.id_apto, r.estado, r.rooms) for r in got.collect()} == want
    written = spark.read.parquet(latest_version(spark, f"{tmp_path}/out")["listings"])
    assert {r.id_apto: r.hab_disponibles for r in written.collect()} == left
