"""Distances, point text, nearest site and radius joins on hand-built tables."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from roomatlas.functions.geo import GEOGRAPHIC, SWAPPED, format_point, haversine, parse_point, search_m
from roomatlas.operators import nearest, radius
from roomatlas.operators.listings import located_listings
from roomatlas.operators.sites import site_points, sites
from tests import frames

R_M = 6_371_000.0


def north_of(lat: float, metres: float) -> float:
    """Latitude ``metres`` north of ``lat`` along a meridian."""
    return lat + math.degrees(metres / R_M)


def test_haversine_is_symmetric_zero_on_equal_points_and_null_safe(spark):
    df = spark.createDataFrame([(3.4, -76.5, 3.45, -76.53), (3.4, -76.5, 3.4, -76.5), (None, -76.5, 3.4, -76.5)],
                               "a double, b double, c double, d double")
    out = df.select(haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d"), 6371.0).alias("ab"),
                    haversine(F.col("c"), F.col("d"), F.col("a"), F.col("b"), 6371.0).alias("ba")).collect()
    assert math.isclose(out[0]["ab"], out[0]["ba"], rel_tol=1e-12)
    assert out[1]["ab"] == 0.0
    assert out[2]["ab"] is None


def test_antipodes_do_not_overflow(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0)], "a double, b double, c double, d double")
    km = df.select(haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d"), 6371.0)).first()[0]
    assert math.isclose(km, math.pi * 6371.0, rel_tol=1e-9)


def test_point_text_parses_only_two_numbers(spark):
    rows = [("POINT(3.4 -76.5)",), ("POINT( 3.4   -76.5 )",), ("POINT(3.45)",), (None,), ("POINT(a b)",),
            ("POINT(3 -76)",)]
    df = spark.createDataFrame(rows, "coord string")
    lat, lon = parse_point(F.col("coord"))
    got = [(r[0], r[1]) for r in df.select(lat, lon).collect()]
    assert got == [(3.4, -76.5), (3.4, -76.5), (None, None), (None, None), (None, None), (3.0, -76.0)]


def test_point_is_printed_as_32_bit_floats(spark):
    df = spark.createDataFrame([(3.123456789, -76.5)], "lat double, lon double")
    assert df.select(format_point(F.col("lat"), F.col("lon"))).first()[0] == "POINT(3.1234567 -76.5)"


def test_rounding_is_half_away_from_zero(spark):
    assert spark.range(1).select(F.round(F.lit(0.125), 2)).first()[0] == 0.13


def test_swapped_axes_stretch_the_search_north_south(spark):
    df = spark.createDataFrame([(3.40, -76.53, 3.45, -76.53)], "a double, b double, c double, d double")
    geo = df.select(search_m(F.col("c"), F.col("d"), F.col("a"), F.col("b"), GEOGRAPHIC)).first()[0]
    swapped = df.select(search_m(F.col("c"), F.col("d"), F.col("a"), F.col("b"), SWAPPED)).first()[0]
    assert round(geo / 1000, 2) == 5.56
    assert round(swapped / 1000, 2) == 1.30


def test_nearest_site_breaks_rounded_ties_by_name(spark):
    # Site B is truly closer (1.001 km) but both round to 1.00 km, so A wins on its name.
    lat0, lon0 = 3.4, -76.5
    listing = frames.listings(spark, [(1, 100, 1, lat0, lon0, 1)])
    site_rows = [("A", f"POINT({north_of(lat0, 1004.0)} {lon0})"), ("B", f"POINT({north_of(lat0, -1001.0)} {lon0})")]
    out = nearest.nearest_site(located_listings(listing), sites(frames.campuses(spark, site_rows))).first()
    assert (out["nearest_university"], out["dist_nearest_uni"]) == ("A", 1.0)


def test_nearest_site_without_sites_is_null(spark):
    listing = frames.listings(spark, [(1, 100, 1, 3.4, -76.5, 1)])
    none = sites(frames.campuses(spark, [("X", "POINT(3.4)"), ("Y", None)]))
    out = nearest.nearest_site(located_listings(listing), none).first()
    assert out["nearest_university"] is None and out["dist_nearest_uni"] is None


def _random_world(spark, n_listings, n_sites, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n_listings):
        if i % 10 == 0:  # far away or on the other side of the globe
            lat, lon = rnd.uniform(-89, 89), rnd.uniform(-180, 180)
        else:
            lat, lon = 3.4 + rnd.uniform(-0.2, 0.2), -76.5 + rnd.uniform(-0.2, 0.2)
        rows.append((i, 1000 * (i % 7), 1 + i % 3, lat, lon, i % 4))
    site_rows = [(f"S{j:03d}", f"POINT({3.4 + rnd.uniform(-0.3, 0.3)} {-76.5 + rnd.uniform(-0.3, 0.3)})")
                 for j in range(n_sites)]
    site_rows.append(("Far", "POINT(-45.0 170.0)"))
    return located_listings(frames.listings(spark, rows)), sites(frames.campuses(spark, site_rows))


def test_grid_nearest_site_equals_broadcast_array(spark):
    located, site_df = _random_world(spark, 400, 25, 7)
    by_array = {r["id_apto"]: (r["nearest_university"], r["dist_nearest_uni"])
                for r in nearest.nearest_site(located, site_df).collect()}
    by_grid = {r["id_apto"]: (r["nearest_university"], r["dist_nearest_uni"])
               for r in nearest.nearest_site(located, site_df, array_limit=0).collect()}
    by_shuffled_grid = {r["id_apto"]: (r["nearest_university"], r["dist_nearest_uni"])
                        for r in nearest.nearest_site(located, site_df, array_limit=0, broadcast_limit=0).collect()}
    assert by_grid == by_array and by_shuffled_grid == by_array


def test_cube_join_finds_exactly_the_brute_force_pairs(spark):
    located, site_df = _random_world(spark, 500, 30, 11)
    for metric in (GEOGRAPHIC, SWAPPED):
        for limit in (radius.BROADCAST_CENTRES_LIMIT, 0):
            pairs = radius.candidate_pairs(radius.vacant_located(located), site_df, 5000.0, metric, limit)
            got = {(r["nombre"], r["id_apto"]) for r in pairs.where(F.col("distance_m") <= 5000.0).collect()}
            brute = (radius.vacant_located(located).crossJoin(site_df.select(
                "nombre", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon")))
                .where(search_m(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon"), metric) <= 5000.0))
            want = {(r["nombre"], r["id_apto"]) for r in brute.collect()}
            assert got == want and want


def test_search_tests_raw_metres_and_counts_test_rounded_metres(spark):
    # Vacant listings at 1999.9 m, 2000.3 m and 2000.7 m north of the site.
    lat0, lon0 = 3.4, -76.5
    rows = [(i, 100, 2, north_of(lat0, d), lon0, 1) for i, d in enumerate([1999.9, 2000.3, 2000.7])]
    located = located_listings(frames.listings(spark, rows))
    site_df = sites(frames.campuses(spark, [("C", f"POINT({lat0} {lon0})")]))
    assert radius.within_radius(located, site_df).count() == 1
    assert radius.radius_counts(located, site_df).first()["aptos_cerca"] == 2


def test_radius_counts_report_zero_and_skip_unvacant(spark):
    rows = [(1, 100, 2, 3.4, -76.5, 0), (2, 100, 2, 3.4, -76.5, None), (3, 100, 2, 3.4, -76.5, -1)]
    located = located_listings(frames.listings(spark, rows))
    site_df = sites(frames.campuses(spark, [("C", "POINT(3.4 -76.5)"), ("Far", "POINT(4.6 -74.0)")]))
    assert {r["nombre"]: r["aptos_cerca"] for r in radius.radius_counts(located, site_df).collect()} == \
        {"C": 0, "Far": 0}


def test_search_keeps_k_nearest_with_ties_by_id(spark):
    # 101 listings at the same point: the 100 lowest ids are kept, ranked by id.
    rows = [(i, 100, 2, 3.4005, -76.5, 1) for i in range(101, 0, -1)]
    listings = frames.listings(spark, rows)
    top = radius.nearby_listings(listings, 3.4, -76.5).collect()
    assert [r["id_apto"] for r in top] == list(range(1, 101))
    assert [r["rank"] for r in top] == list(range(1, 101))
    per_site = radius.nearby_listings_by_site(located_listings(listings),
                                              sites(frames.campuses(spark, [("C", "POINT(3.4 -76.5)")])), k=5)
    assert [r["id_apto"] for r in per_site.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_site_points_flags_unusable_rows(spark):
    rows = [("A_b", "POINT(3.4 -76.5)"), ("A_b", "POINT(3.4 -76.5)"), ("Bad", "POINT(3.45)"), ("None", None)]
    got = {r["nombre"]: (r["display_name"], r["is_site"]) for r in site_points(frames.campuses(spark, rows)).collect()}
    assert got == {"A_b": ("A b", True), "Bad": ("Bad", False), "None": ("None", False)}


def test_both_nearest_site_methods_agree_on_repeated_and_null_ids(spark):
    located = spark.createDataFrame([(1, 3.4, -76.5), (1, 3.5, -76.5), (None, 3.5, -76.5), (None, 3.4, -76.5)],
                                    "id_apto bigint, lat double, lon double")
    site_df = spark.createDataFrame([("A", 3.4, -76.5), ("B", 3.5, -76.5)], "nombre string, lat double, lon double")
    rows = [sorted(map(str, nearest.nearest_site(located, site_df, array_limit=n).collect())) for n in (0, 256)]
    assert rows[0] == rows[1]
    assert sum("'A'" in r for r in rows[0]) == 2
