"""Queries without a SQL statement, checked against brute-force versions on the real tables."""

from __future__ import annotations

import csv
import io
import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roomatlas.operators import nearest
from roomatlas.operators import reports as rep
from roomatlas.plans import ingest, publish, quality, reports
from roomatlas.sources.tables import Snapshot
from tests.support import data_dir

FOLDERS = ["sf0.001", "odd"]
DIGITS = re.compile(r"^-?[0-9]+$")
YMD = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$")


def _bodies(spark, folder, endpoint):
    rows = Snapshot(spark, data_dir(folder)).response_bodies().where(F.col("endpoint") == endpoint).collect()
    return sorted(rows, key=lambda r: r["body_id"])


def _int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and DIGITS.match(v):
        return int(v)
    return None


def _float(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v) if isinstance(v, str) else None
    except ValueError:
        return None


def _text(v):
    return v if isinstance(v, str) else None


def _array(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def _point(rec):
    coord = rec.get("coord") if isinstance(rec, dict) else None
    if not isinstance(coord, dict):
        return None, None
    return _float(coord.get("x")), _float(coord.get("y"))


def _date(text):
    import datetime as dt
    m = YMD.match(text) if isinstance(text, str) else None
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def _listing_rows(rows):
    out = []
    for r in rows:
        arr = _array(r["body"])
        for pos, rec in enumerate(arr or []):
            rec = rec if isinstance(rec, dict) else {}
            lat, lon = _point(rec)
            out.append((r["body_id"], pos, _int(rec.get("id_apto")), _text(rec.get("link")), _int(rec.get("precio")),
                        _int(rec.get("cant_h")), lat, lon, _int(rec.get("hab_disponibles")),
                        _int(rec.get("id_arrendador"))))
    return out


def _application_rows(rows):
    out = []
    for r in rows:
        arr = _array(r["body"])
        first = arr[0] if arr else []
        for pos, rec in enumerate(first if isinstance(first, list) else []):
            rec = rec if isinstance(rec, dict) else {}
            out.append((r["body_id"], pos, _int(rec.get("id_apto")), _text(rec.get("cc_postulado")),
                        _date(rec.get("fecha")), _text(rec.get("ocupacion")), _text(rec.get("interes")),
                        _text(rec.get("estado"))))
    return out


def _site_rows(rows):
    out = []
    for r in rows:
        for pos, rec in enumerate(_array(r["body"]) or []):
            rec = rec if isinstance(rec, dict) else {}
            lat, lon = _point(rec)
            out.append((r["body_id"], pos, _text(rec.get("nombre")), lat, lon))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_equals_a_python_json_parse(spark, folder):
    root = data_dir(folder)
    for job, endpoint, brute in ((ingest.ingest_listing_responses, "/apartamentos", _listing_rows),
                                 (ingest.ingest_application_envelopes, "/postu", _application_rows),
                                 (ingest.ingest_site_responses, "/universidades", _site_rows)):
        got = sorted(map(tuple, job(spark, root).collect()), key=str)
        want = sorted(brute(_bodies(spark, folder, endpoint)), key=str)
        assert got == want, endpoint


def _latest_valid(rows, valid):
    good = [r for r in rows if valid(r["body"])]
    return max(good, key=lambda r: (r["fetched_at"], r["body_id"])) if good else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_response_report_equals_the_report_on_python_parsed_records(spark, folder):
    root = data_dir(folder)
    chosen = {}
    for endpoint, valid in (("/apartamentos", lambda b: _array(b) is not None),
                            ("/universidades", lambda b: _array(b) is not None),
                            ("/postu", lambda b: (_array(b) == []) or (bool(_array(b)) and isinstance(_array(b)[0], list)))):
        best = _latest_valid(_bodies(spark, folder, endpoint), valid)
        chosen[endpoint] = [best] if best else []
    listing_cols = "body_id bigint, pos int, id_apto bigint, link string, precio int, cant_h int, lat double, " \
                   "lon double, hab_disponibles int, id_arrendador bigint"
    listings = spark.createDataFrame(_listing_rows(chosen["/apartamentos"]), listing_cols)
    apps = spark.createDataFrame(_application_rows(chosen["/postu"]),
                                 "body_id bigint, pos int, id_apto bigint, cc_postulado string, fecha date, "
                                 "ocupacion string, interes string, estado string")
    sites = (spark.createDataFrame(_site_rows(chosen["/universidades"]), "body_id bigint, pos int, nombre string, "
                                   "lat double, lon double")
             .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("nombre", "lat", "lon").distinct())
    located = listings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    want = rep.site_report(nearest.nearest_site(located, sites), rep.counts_per_listing(apps), sites)
    got = ingest.site_report_from_responses(spark, root)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_exported_files_parse_back_to_the_reports(spark, folder):
    root = data_dir(folder)
    lines = publish.export_reports_csv(spark, root).collect()
    for file_name, job in (("ocupacionCount", reports.occupation_counts), ("universidades", reports.site_report),
                           ("aptosPrecio", reports.price_band_report)):
        df = job(spark, root)
        text = ",".join(df.columns) + "\n" + "\n".join(r["line"] for r in lines if r["report"] == file_name) + "\n"
        parsed = list(csv.reader(io.StringIO(text)))
        body = parsed[1:]
        raw_lines = [r["line"] for r in lines if r["report"] == file_name]
        expected = []
        for row in df.collect():
            cells = []
            for v in row:
                cells.append(None if v is None else str(v))
            expected.append(cells)
        decoded = []
        for cells, raw in zip(body, raw_lines):
            fields = next(csv.reader([raw]))
            quoted_empty = [f == "" and part.startswith('"') for f, part in zip(fields, _split_raw(raw))]
            decoded.append([None if (c == "" and not q) else c for c, q in zip(cells, quoted_empty)])
        norm = lambda rows: sorted([[None if c is None else (str(float(c)) if _is_number(c) else c) for c in r]
                                    for r in rows], key=str)
        assert norm(decoded) == norm(expected), file_name


def _split_raw(line):
    """Raw fields of one CSV line, quotes kept."""
    out, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out


def _is_number(text):
    try:
        float(text)
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.01"])
def test_approximations_meet_their_bounds(spark, folder):
    root = data_dir(folder)
    q = reports.approx_price_quartiles(spark, root).first()
    prices = [r["precio"] for r in reports.located_listings(spark, root).collect() if r["precio"] is not None]
    n = len(prices)
    assert q["n"] == n
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        v = q[name]
        assert v in prices
        assert sum(x < v for x in prices) <= p * n + 0.001 * n and sum(x <= v for x in prices) >= p * n - 0.001 * n
    exact = (reports.nearest_site(spark, root).join(Snapshot(spark, root).applications(), "id_apto")
             .where(F.col("nearest_university").isNotNull())
             .groupBy(F.col("nearest_university").alias("nombre"))
             .agg(F.count_distinct("cc_postulado").alias("exact")))
    approx = reports.approx_distinct_applicants_by_site(spark, root)
    rows = exact.join(approx, "nombre", "full").collect()
    assert rows
    for r in rows:
        assert abs(r["applicants"] - r["exact"]) <= 0.05 * max(r["exact"], 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_groups_on_real_users_equal_union_find(spark, folder):
    users = pd.DataFrame([r.asDict() for r in Snapshot(spark, data_dir(folder)).users().collect()])
    parent = {cc: cc for cc in users["cc"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for key in (users["email"].map(lambda e: None if e is None else e.strip(" ").lower()), users["celular"]):
        first = {}
        for cc, k in zip(users["cc"], key):
            if k is None:
                continue
            if k in first:
                union(first[k], cc)
            else:
                first[k] = cc
    groups = {}
    for cc in users["cc"]:
        groups.setdefault(find(cc), []).append(cc)
    want = {cc: (min(g), len(g)) for g in groups.values() for cc in g}
    got = {r["cc"]: (r["group_id"], r["group_size"])
           for r in quality.user_identity_groups(spark, data_dir(folder)).collect()}
    assert got == want
