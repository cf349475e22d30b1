"""Small operators: projections, owner lookups, site lookups, joins and the wide matrix."""

from __future__ import annotations

from roomatlas.operators import listings as listing_ops
from roomatlas.operators import nearest
from roomatlas.operators.sites import site_coordinates, sites
from tests import frames


def test_projection_keeps_orders_and_renames(spark):
    df = frames.listings(spark, [(1, 100, 2, 3.4, -76.5, 1)])
    out = listing_ops.project_columns(df, {"precio": "price", "id_apto": "id"})
    assert out.columns == ["price", "id"] and out.first() == (100, 1)


def test_listings_by_owner_include_unlocated(spark):
    df = frames.listings(spark, [(1, 1, 1, 3.4, -76.5, 1, 10), (2, 1, 1, None, None, 1, 10),
                                 (3, 1, 1, 3.4, -76.5, 1, 11)])
    owners = spark.createDataFrame([(10,), (10,), (99,)], "id_arrendador bigint")
    assert sorted(r["id_apto"] for r in listing_ops.listings_by_landlord(df, owners).collect()) == [1, 2]


def test_listing_applications_inner_join(spark):
    df = frames.listings(spark, [(1, 1, 1, 3.4, -76.5, 1)])
    apps = frames.applications(spark, [(1, "7", None, None, None, None)] * 2 + [(2, "8", None, None, None, None)])
    joined = listing_ops.listing_applications(df, apps)
    assert joined.count() == 2 and joined.columns.count("id_apto") == 1


def test_site_coordinates_match_names_like_the_site_service(spark):
    camp = frames.campuses(spark, [("Sede_Ñorte", "POINT(3.4 -76.5)"), ("SEDE_ÑORTE", "POINT(3.5 -76.5)"),
                                   ("Sede_Rota", "POINT(3.3)")])
    names = ["sede_ñorte  ", "Sede_Rota", "Nada", " Sede_Ñorte", None, "sede_ñorte  "]
    asked = spark.createDataFrame(list(enumerate(names)), "seq bigint, nombre string")
    got = sorted(tuple(r) for r in site_coordinates(sites(camp), asked).collect())
    assert got == [(i, n, *((3.5, -76.5) if i in (0, 5) else (None, None))) for i, n in enumerate(names)]


def test_wide_matrix_has_a_column_per_site(spark):
    located = listing_ops.located_listings(frames.listings(spark, [(1, 1, 1, 3.4, -76.5, 1), (2, 1, 1, 3.5, -76.5, 1)]))
    site_df = sites(frames.campuses(spark, [("A", "POINT(3.4 -76.5)"), ("B", "POINT(3.5 -76.5)")]))
    wide = nearest.distance_matrix_wide(nearest.distance_matrix(located, site_df), ["A", "B"])
    got = {r["id_apto"]: (r["A"], r["B"]) for r in wide.collect()}
    assert got == {1: (0.0, 11.12), 2: (11.12, 0.0)}


def test_search_results_are_formatted_for_display(spark):
    from roomatlas.operators.dashboard import format_search_results
    df = spark.createDataFrame([(1, 1250000, 3, 2, 0.5), (2, None, None, 1, None)],
                               "id_apto bigint, precio int, cant_h int, hab_disponibles int, distance_km double")
    got = {r["id_apto"]: (r["precio"], r["distance_km"], r["habitaciones"])
           for r in format_search_results(df).collect()}
    assert got == {1: ("1,250,000", "0.50 Km", "2 / 3"), 2: (None, None, None)}


def test_spread_only_splits_inputs_with_fewer_partitions_than_cores(spark):
    from roomatlas.operators.partitioning import spread
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(1000).coalesce(1)
    many = spark.range(1000).repartition(cores * 2)
    assert spread(one).rdd.getNumPartitions() == cores
    assert spread(many) is many
    assert sorted(r[0] for r in spread(one).collect()) == list(range(1000))


def test_spread_leaves_large_inputs_alone(spark, monkeypatch):
    from roomatlas.operators import partitioning
    one = spark.range(1000).coalesce(1)
    monkeypatch.setattr(partitioning, "SPREAD_BYTES", 7999)
    assert partitioning.spread(one, partitions=10_000) is one
