"""Lookups, directories and data-quality operators."""

from __future__ import annotations

import pytest

import random

from roomatlas.operators import lookups, quality
from tests import frames


def test_roles_are_trimmed_then_compared_exactly(spark):
    users = frames.users(spark, [("1", None, None, None, "arrendador\r"), ("2", None, None, None, " admin "),
                                 ("3", None, None, None, "Arrendador"), ("4", None, None, None, None)])
    got = {r["cc"]: r["role_class"] for r in lookups.classify_roles(users).collect()}
    assert got == {"1": "landlord", "2": "admin", "3": "other", "4": "other"}


def test_landlords_match_case_and_trailing_spaces_only(spark):
    users = frames.users(spark, [("10", None, None, None, "ARRENDADOR  "), ("11", None, None, None, " arrendador"),
                                 ("12", None, None, None, "arrendador\r"), ("PA1", None, None, None, "arrendador")])
    listings = frames.listings(spark, [(1, 1, 1, 3.4, -76.5, 1, 10), (2, 1, 1, None, None, 1, 10),
                                       (3, 1, 1, 3.4, -76.5, 1, 11), (4, 1, 1, 3.4, -76.5, 1, 12)])
    assert sorted((r["cc"], r["id_apto"]) for r in lookups.landlord_listings(listings, users).collect()) == \
        [("10", 1), ("10", 2)]
    assert [r["id_apto"] for r in lookups.landlord_portfolio(listings, users).collect()] == [1]


def test_contact_details_are_empty_when_unknown(spark):
    # Made-up people for the test.
    users = frames.users(spark, [("AB1", "Upper", "u@test.invalid", None, "postulado"),
                                 ("ab1", "Lower", "l@test.invalid", "300", "postulado")])
    forms = spark.createDataFrame([(1, "ab1 ",), (2, None,), (3, "zz",)], "seq bigint, cedula string")
    got = {r["seq"]: (r["nombre"], r["email"], r["celular"]) for r in lookups.fill_contact_details(forms, users).collect()}
    assert got == {1: ("Upper", "u@test.invalid", ""), 2: ("", "", ""), 3: ("", "", "")}


def test_matching_needs_both_email_and_phone_and_null_never_matches(spark):
    # Made-up people for the test.
    users = frames.users(spark, [("1", None, "A@Test.invalid ", "300", None), ("2", None, None, None, None),
                                 ("3", None, "a@test.invalid", "301", None)])
    probes = spark.createDataFrame([(1, "a@test.invalid", "300"), (2, None, None), (3, "a@test.invalid", None)],
                                   "seq bigint, email string, celular string")
    assert [(r["seq"], r["cc"]) for r in lookups.match_users(users, probes).collect()] == [(1, "1")]


def test_landlord_directory_numbers_by_binary_cc(spark):
    users = frames.users(spark, [("b", None, None, None, "arrendador"), ("B", None, None, None, "arrendador"),
                                 ("a", None, None, None, "arrendador"), ("c", None, None, None, "postulado")])
    assert [(r["ordinal"], r["cc"]) for r in lookups.landlord_directory(users).orderBy("ordinal").collect()] == \
        [(0, "B"), (1, "a"), (2, "b")]


def test_orphans_and_repeats(spark):
    listings = frames.listings(spark, [(1, 1, 1, 3.4, -76.5, 1)])
    users = frames.users(spark, [("7", None, None, None, None)])
    row = (1, "7", "2024-1-1", "Docente", "Habitacion", "pendiente")
    apps = frames.applications(spark, [row, row, (1, "8", None, None, None, None), (2, "7 ", None, None, None, None),
                                       (3, None, None, None, None, None)])
    got = sorted((r["id_apto"], r["reason"]) for r in quality.orphan_applications(apps, listings, users).collect())
    assert got == [(1, "unknown_applicant"), (2, "unknown_listing"), (3, "both")]
    reps = quality.repeated_applications(apps).collect()
    assert [(r["id_apto"], r["copies"]) for r in reps] == [(1, 2)]


def test_applicant_activity_ignores_undated_rows(spark):
    apps = frames.applications(spark, [(1, "7", "2024-1-5", None, None, None), (2, "7", "N/A", None, None, None),
                                       (1, "7", "2023-12-31T05:00:00.000Z", None, None, None),
                                       (3, None, "2024-01-01", None, None, None)])
    r = quality.applicant_activity(apps).collect()
    assert len(r) == 1 and (r[0]["applications"], r[0]["listings"]) == (3, 2)
    assert (str(r[0]["first_day"]), str(r[0]["last_day"])) == ("2023-12-31", "2024-01-05")


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_identity_groups_equal_union_find(spark):
    rnd = random.Random(1)
    rows, emails, phones = [], [f" Mail{i}@Test.invalid" for i in range(40)], [f"30{i}" for i in range(40)]
    for i in range(300):
        email = rnd.choice(emails + [None] * 40)
        if email is not None and rnd.random() < 0.5:
            email = email.lower().strip()
        rows.append((f"c{i:04d}", None, email, rnd.choice(phones + [None] * 60), None))
    users = frames.users(spark, rows)
    edges = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and (
        (a[2] is not None and b[2] is not None and a[2].strip().lower() == b[2].strip().lower())
        or (a[3] is not None and a[3] == b[3]))]
    want = _components([r[0] for r in rows], edges)
    got = {r["cc"]: (r["group_id"], r["group_size"]) for r in quality.identity_groups(users).collect()}
    assert got == want


def test_repeated_links_list_sorted_ids(spark):
    listings = frames.listings(spark, [(3, 1, 1, None, None, 1, None, "L"), (1, 1, 1, None, None, 1, None, "L"),
                                       (2, 1, 1, None, None, 1, None, "M")])
    assert [(r["link"], r["ids"], r["n"]) for r in quality.repeated_link_listings(listings).collect()] == \
        [("L", [1, 3], 2)]


@pytest.mark.parametrize("order", ["sorted", "random", "alternating"])
def test_long_chains_of_users_are_one_group(spark, order):
    # User k of the chain shares a phone with the next one and an e-mail with the one before.
    n = 1000
    names = list(range(n))
    if order == "random":
        random.Random(4).shuffle(names)
    elif order == "alternating":
        names = [i // 2 if i % 2 == 0 else n - 1 - i // 2 for i in range(n)]
    rows = [(f"u{name:04d}", None, f"m{(k + 1) // 2}@test.invalid", f"p{k // 2}", None) for k, name in enumerate(names)]
    got = quality.identity_groups(frames.users(spark, rows)).groupBy("group_id", "group_size").count().collect()
    assert [tuple(r) for r in got] == [("u0000", n, n)]


def test_identity_numbers_with_a_line_break_are_not_all_digits(spark):
    from pyspark.sql import functions as F

    from roomatlas.functions.text import digits_as_long, integer_ref
    df = spark.createDataFrame([("123",), ("123\n",), (" 45 ",), ("0123",), ("12a",)], "t string")
    got = [(r[0], r[1]) for r in df.select(digits_as_long(F.col("t")), integer_ref(F.col("t"))).collect()]
    assert got == [(123, 123), (None, 123), (None, 45), (123, 123), (None, None)]
