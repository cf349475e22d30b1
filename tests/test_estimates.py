"""Expected rents on a market with a known rule and on the stored tables."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql import functions as F

from roomatlas.operators.estimates import estimate_rents
from roomatlas.plans import reports
from roomatlas.plans.market import Market
from tests.support import data_dir

COLUMNS = "id_apto bigint, precio int, cant_h int, nearest_university string, dist_nearest_uni double"


def test_misprinted_rents_do_not_hide_the_rule(spark):
    """Made-up rents by rooms and distance, of which one in a hundred is misprinted."""
    enriched = Market(spark, data_dir("sf0.01")).enriched.where("cant_h is not null")
    true = F.col("cant_h") * 1_000_000 / (1 + F.col("dist_nearest_uni"))
    wrong = F.crc32(F.col("id_apto").cast("string")) % 100 == 0
    rows = enriched.withColumn("precio", F.when(wrong, 95_000_000).otherwise(true).cast("int"))
    found = [r for r in estimate_rents(rows).collect() if r.precio != 95_000_000]
    assert len(found) >= 2500
    assert median(abs(r.expected - r.precio) / r.precio for r in found) <= 0.12


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_estimates_beat_the_median_rent(spark, folder):
    rows = reports.estimate_rents(spark, data_dir(folder)).collect()
    middle = median(r.precio for r in rows if r.precio is not None)
    usual = [r for r in rows if r.precio is not None and 100_000 <= r.precio <= 20_000_000]
    assert sum(abs(r.expected - r.precio) for r in usual) <= 0.98 * sum(abs(middle - r.precio) for r in usual)


def test_a_rent_never_moves_its_own_estimate(spark):
    market = [(i, 1_000 * (i % 7 + 1), 1 + i % 2, "A", 0.5) for i in range(60)] + [(60, 5, None, None, None)]
    before = {r.id_apto: r.expected for r in estimate_rents(spark.createDataFrame(market, COLUMNS)).collect()}
    for own in (0, 13, 60):
        for precio in (None, -5, 0, 2_147_483_647):
            changed = [(r[0], precio, *r[2:]) if r[0] == own else r for r in market]
            after = {r.id_apto: r.expected for r in estimate_rents(spark.createDataFrame(changed, COLUMNS)).collect()}
            assert after[own] == pytest.approx(before[own], rel=0.01), (own, precio)


def test_only_other_rents_count(spark):
    rows = [(1, 700_000, 2, "A", 1.0), (2, None, 5, "B", 3.0), (3, None, None, None, None)]
    got = {r.id_apto: r.expected for r in estimate_rents(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == {1: None, 2: pytest.approx(700_000, rel=0.01), 3: pytest.approx(700_000, rel=0.01)}
    assert estimate_rents(spark.createDataFrame([], COLUMNS)).isEmpty()
