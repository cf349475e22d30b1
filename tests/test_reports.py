"""The reports over one small market, with every expected figure worked out by hand.

The market (made up for the test) has three sites a degree apart.  Listings 1, 2 and 6 lie at
site A, 3 and 4 at site B, none at C, and listing 5 has no point.  The located rents are 50,
100, 150, 300 and 400, so the first quartile is 100 and the third 300.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from roomatlas.plans import ingest, publish, reports
from roomatlas.schemas import RESPONSE_BODIES
from tests import frames


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("market"))
    applications = [(1, "Estudiante")] * 2 + [(2, None)] + [(4, "Docente")] * 3 + [(5, None), (6, None),
                                                                                  (77, "Estudiante")]
    tables = {
        "listings": frames.listings(spark, [
            (1, 100, 2, 3.0, -76.0, 1, 10), (2, 150, 4, 3.0, -76.001, 3, 10), (3, 300, 3, 4.0, -76.0, 0, 11),
            (4, 400, None, 4.0, -76.001, 5, None), (5, 999, 1, None, None, 4, 11), (6, 50, 1, 3.0, -76.0, 2, 10)]),
        "campuses": frames.campuses(spark, [("A", "POINT(3 -76)"), ("B", "POINT(4 -76)"), ("C", "POINT(5 -76)")]),
        "applications": frames.applications(spark, [(i, "7", "2024-1-1", o, None, None) for i, o in applications]),
        "app_users": frames.users(spark, [("1", "Ana", None, None, "arrendador"), ("2", "Luis", None, None, "postulado"),
                                          ("3", "Eva", None, None, "arrendador")]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_site_reports(spark, market):
    used = [("A", "POINT(3.0 -76.0)", 100.0, 3, 4, 2.3), ("B", "POINT(4.0 -76.0)", 350.0, 2, 3, 3.0)]
    assert rows(reports.site_report(spark, market)) == used
    assert rows(reports.site_report_with_empty_sites(spark, market)) == [
        *used, ("C", "POINT(5.0 -76.0)", None, 0, 0, None)]
    assert rows(reports.site_supply(spark, market)) == [("A", 100.0, 3), ("B", 350.0, 2)]


def test_price_band_report_counts_a_rent_equal_to_the_first_quartile_as_costly(spark, market):
    assert rows(reports.price_band_report(spark, market)) == [
        ("costoso", 5, 2.5), ("economico", 1, 1.0), ("medio", 1, 4.0)]


def test_occupancy_and_top_listings(spark, market):
    assert rows(reports.site_occupancy_rates(spark, market)) == [("A", 7, 6, 6 / 7), ("B", 3, 5, 5 / 3)]
    assert rows(reports.top_listings_by_site(spark, market)) == [
        ("A", 1, 1, 2), ("A", 2, 2, 1), ("A", 3, 6, 1), ("B", 1, 4, 3)]


def test_landlord_performance_includes_listings_without_a_point(spark, market):
    assert rows(reports.landlord_performance(spark, market)) == [
        (10, 3, 3, 7, 6, 4, 100.0), (11, 2, 1, 4, 4, 1, 649.5)]


def test_dashboard(spark, market):
    got = publish.dashboard_metrics(spark, market).first().asDict(recursive=True)
    assert got == {
        "num_aptos": 6, "num_postu": 9, "aptos_over_2_hab_dispo": 3, "arrendadores": 2,
        "aptos_cerca": {"A": 3, "B": 1, "C": 0}, "promedio_apto": 225.0,
        "universidad_barata": {"nombre": "A", "Minimo_Precio_Apto": 100.0},
        "universidad_cara": {"nombre": "B", "Minimo_Precio_Apto": 350.0},
        "post_student": 3, "post_profe": 3, "postu_barato": 1, "postu_medio": 1, "postu_caro": 5,
        "habitacion_barato": 1.0, "habitacion_medio": 4.0, "habitacion_caro": 2.5}


def test_a_listing_that_stands_twice_in_a_response_counts_twice(spark, tmp_path):
    """Listing 1 is repeated in its body: 3 listings at site A, and its 2 applications count twice."""
    fetched = datetime(2025, 1, 1)
    one = {"id_apto": 1, "precio": 100, "cant_h": 2, "coord": {"x": 3.0, "y": -76.0}}
    two = {"id_apto": 2, "precio": 400, "cant_h": 5, "coord": {"x": 3.0, "y": -76.001}}
    bodies = [(1, "/apartamentos", fetched, json.dumps([one, one, two])),
              (2, "/postu", fetched, json.dumps([[{"id_apto": 1}, {"id_apto": 1}, {"id_apto": 2}], []])),
              (3, "/universidades", fetched, json.dumps([{"nombre": "A", "coord": {"x": 3.0, "y": -76.0}}]))]
    spark.createDataFrame(bodies, RESPONSE_BODIES).write.parquet(f"{tmp_path}/response_bodies.parquet")
    out = f"{tmp_path}/out"
    assert rows(ingest.site_report_from_responses(spark, str(tmp_path), out=out)) == [
        ("A", "POINT(3.0 -76.0)", 200.0, 3, 5, 3.0)]
    assert rows(spark.read.parquet(f"{out}/aptos_precio")) == [("costoso", 5, 3.0)]


def test_wide_distances_need_a_bounded_number_of_sites(spark, market, monkeypatch):
    assert reports.distance_matrix_wide(spark, market).columns == ["id_apto", "A", "B", "C"]
    monkeypatch.setattr(reports, "MOST_COLUMNS", 2)
    with pytest.raises(ValueError, match="distance_matrix"):
        reports.distance_matrix_wide(spark, market)
