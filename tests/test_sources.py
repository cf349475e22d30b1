"""Saved JSON responses and CSV files."""

from __future__ import annotations

import pytest

import datetime as dt
import os
import tempfile

from roomatlas.schemas import APP_USERS, APPLICATIONS, RESPONSE_BODIES
from roomatlas.sources import csv_files, responses
from tests import frames

T0 = dt.datetime(2025, 1, 1)


def _bodies(spark, rows):
    return spark.createDataFrame([(i, e, T0 + dt.timedelta(days=i), b) for i, e, b in rows], RESPONSE_BODIES)


def test_listing_responses_keep_good_fields_and_quarantine_bad_bodies(spark):
    # Made-up service responses; body 2 is cut off on purpose.
    bodies = _bodies(spark, [
        (1, "/apartamentos", '[{"id_apto":7,"link":"l7","precio":"1350000","cant_h":2,"coord":{"x":3.4,"y":-76.5},'
                             '"hab_disponibles":1,"id_arrendador":10},'
                             '{"id_apto":8,"precio":"abc","coord":null},{"id_apto":"9","cant_h":2.5}]'),
        (2, "/apartamentos", '[{"id_apto":7,"link":"l7"'),
        (3, "/apartamentos", "[]"),
        (4, "/apartamentos", '{"id_apto":1}'),
        (5, "/postu", "[[],[]]"),
    ])
    rows, quarantine = responses.listing_responses(bodies)
    got = {(r["body_id"], r["pos"]): (r["id_apto"], r["precio"], r["cant_h"], r["lat"], r["lon"], r["link"])
           for r in rows.collect()}
    assert got == {(1, 0): (7, 1350000, 2, 3.4, -76.5, "l7"), (1, 1): (8, None, None, None, None, None),
                   (1, 2): (9, None, None, None, None, None)}
    assert sorted(r["body_id"] for r in quarantine.collect()) == [2, 4]


def test_application_envelopes_drop_column_descriptors(spark):
    # Made-up envelope: rows first, then column descriptors.
    envelope = ('[[{"id_apto":1,"cc_postulado":"7","fecha":"2024-03-05T05:00:00.000Z","ocupacion":"Docente",'
                '"interes":"Habitacion","estado":"pendiente"},{"id_apto":"2","fecha":"2024-02-30"}],'
                '[{"name":"id_apto"},{"name":"cc_postulado"},{"name":"fecha"},{"name":"ocupacion"},'
                '{"name":"interes"},{"name":"estado"}]]')
    bodies = _bodies(spark, [(1, "/postu", envelope), (2, "/postu", "[]"), (3, "/postu", "[1,2]"),
                             (4, "/postu", "not json")])
    rows, quarantine = responses.application_responses(bodies)
    got = sorted((r["pos"], r["id_apto"], str(r["fecha"]), r["ocupacion"]) for r in rows.collect())
    assert got == [(0, 1, "2024-03-05", "Docente"), (1, 2, "None", None)]
    assert sorted(r["body_id"] for r in quarantine.collect()) == [3, 4]


def test_latest_valid_body_wins(spark):
    # Made-up responses: the newest one is cut off, so the one before it is used.
    bodies = _bodies(spark, [(1, "/universidades", '[{"nombre":"A","coord":{"x":1,"y":2}}]'),
                             (2, "/universidades", '[{"nombre":"B","coord":{"x":1,"y":2}}]'),
                             (3, "/universidades", '[{"nombre":"C"')])
    chosen = responses.latest_valid_body(bodies, "/universidades")
    latest = responses.records(responses.parse_bodies(chosen, "/universidades"), "/universidades")
    assert [r["nombre"] for r in latest.collect()] == ["B"]


def test_records_and_quarantine_in_one_frame(spark):
    # Made-up responses; body 2 is cut off on purpose.
    bodies = _bodies(spark, [(1, "/universidades", '[{"nombre":"A"},{"nombre":"B"}]'),
                             (2, "/universidades", '[{"nombre":"C"'), (3, "/universidades", "[]")])
    got = sorted((r["body_id"], r["pos"], r["reason"], r["nombre"])
                 for r in responses.records_and_quarantine(bodies, "/universidades").collect())
    assert got == [(1, 0, None, "A"), (1, 1, None, "B"), (2, 0, "not_a_json_array", None)]


def test_user_file_round_trip_keeps_text_exactly(spark):
    # Made-up users and passwords for the test.
    rows = [("1", " Ana ", "a,b@test.invalid", "secret1", "300", "arrendador\r"),
            ("2", 'Say "hi"', "", None, None, "postulado"),
            ("3", "Line\nbreak", None, "", "", " admin")]
    users = spark.createDataFrame(rows, APP_USERS)
    path = csv_files.write_csv(users, os.path.join(tempfile.mkdtemp(), "users"))
    back = csv_files.load_users_csv(spark, path)
    assert "password" not in back.columns
    assert sorted(back.collect()) == sorted(users.drop("password").collect())


def test_listing_file_parses_points(spark):
    listings = frames.listings(spark, [(1, 100, 2, 3.4, -76.5, 1, 10, 'https://x.test/a;b"c"'),
                                       (2, None, None, None, None, None, None)])
    path = os.path.join(tempfile.mkdtemp(), "listings")
    from pyspark.sql import functions as F
    text = listings.select("link", "id_apto", "precio", "cant_h",
                           F.when(F.col("coord").isNotNull(), F.concat(F.lit("POINT("), F.col("coord.x").cast("string"),
                                                                       F.lit(" "), F.col("coord.y").cast("string"),
                                                                       F.lit(")"))).alias("coord"),
                           "hab_disponibles", "id_arrendador")
    csv_files.write_csv(text, path, sep=";")
    got = {r["id_apto"]: (r["link"], r["lat"], r["lon"], r["precio"]) for r in csv_files.load_listings_csv(spark, path).collect()}
    assert got == {1: ('https://x.test/a;b"c"', 3.4, -76.5, 100), 2: ("https://listing.test/2", None, None, None)}


def test_application_file_parses_dates(spark):
    apps = spark.createDataFrame([(1, "7", "2024-3-5", "", "Habitacion", "pendiente"),
                                  (2, "8", "31/12/2024", None, None, None),
                                  (3, "9", "2024-03-05T05:00:00.000Z", "Otra", "", "")], APPLICATIONS)
    path = csv_files.write_csv(apps, os.path.join(tempfile.mkdtemp(), "apps"))
    got = {r["id_apto"]: (str(r["fecha"]), r["ocupacion"], r["estado"])
           for r in csv_files.load_applications_csv(spark, path).collect()}
    assert got == {1: ("2024-03-05", "", "pendiente"), 2: ("None", None, None), 3: ("2024-03-05", "Otra", "")}


def test_exported_lines_parse_back(spark):
    df = spark.createDataFrame([("Estudiante", 3), ("", 1), (None, 2)], "ocupacion string, count bigint")
    path = csv_files.write_csv(df, os.path.join(tempfile.mkdtemp(), "occ"), single_file=True)
    lines = sorted(r["line"] for r in csv_files.read_lines(spark, path, csv_files.header_line(df)).collect())
    assert lines == ['"",1', ",2", "Estudiante,3"]


@pytest.mark.parametrize("body", ['[{"nombre": "A"}] xyz', '[{"nombre": "A"}]]', '[{"nombre": "A"}]}',
                                  '[{"nombre": "A"}],"w":2', "[{'nombre': 'A'}]", '[{"nombre": "A"}', '{"nombre": "A"}', ""])
def test_bodies_that_are_not_one_json_array_are_quarantined(spark, body):
    # The bodies are made up for the test.
    from roomatlas.sources import responses
    df = spark.createDataFrame([(1, responses.SITES_ENDPOINT, None, body)], RESPONSE_BODIES)
    records, bad = responses.site_responses(df)
    assert records.count() == 0 and bad.count() == 1


def test_text_fields_take_json_strings_only(spark):
    from roomatlas.sources import responses
    body = '[{"link": 5, "id_apto": 1}, {"link": "5"}, {"link": true}, {"link": {"a": 1}}, {"link": null}, {}]'
    df = spark.createDataFrame([(1, responses.LISTINGS_ENDPOINT, None, body)], RESPONSE_BODIES)
    records, _ = responses.listing_responses(df)
    assert [r["link"] for r in records.orderBy("pos").collect()] == [None, "5", None, None, None, None]


def test_only_empty_bodies_and_empty_tables_give_no_rows(spark, tmp_path):
    from roomatlas.plans import conform, ingest
    from roomatlas.schemas import APP_USERS, APPLICATIONS, LISTINGS
    bodies = [(i, e, None, "[]") for i, e in enumerate(["/apartamentos", "/postu", "/universidades"])]
    spark.createDataFrame(bodies, RESPONSE_BODIES).write.parquet(f"{tmp_path}/response_bodies.parquet")
    for name, schema in (("listings", LISTINGS), ("app_users", APP_USERS), ("applications", APPLICATIONS)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (ingest.ingest_listing_responses, ingest.ingest_application_envelopes, ingest.ingest_site_responses,
                conform.conform_listings, conform.conform_users, conform.conform_applications):
        assert job(spark, str(tmp_path)).count() == 0
