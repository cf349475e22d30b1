"""Quartiles, price bands, running totals and ordinals."""

from __future__ import annotations

import random

from roomatlas.operators import bands
from roomatlas.operators.listings import located_listings
from roomatlas.operators.model import price_per_room_model
from roomatlas.operators.ordinals import number_rows, running_total
from tests import frames


def _prices(spark, prices):
    return located_listings(frames.listings(spark, [(i, p, 1 + i % 3, 3.4, -76.5, 1) for i, p in enumerate(prices)]))


def test_strict_bands_put_q1_and_null_in_costoso(spark):
    located = _prices(spark, [10, 20, 30, 40, 50, 60, 70, 80, None])
    q = bands.price_quartiles(located).first()
    assert (q["q1"], q["median"], q["q3"], q["n"]) == (20, 40, 60, 8)
    got = {r["precio"]: r["rango_precio"] for r in bands.with_price_band(located).collect()}
    assert got == {10: "economico", 20: "costoso", 30: "medio", 40: "medio", 50: "medio", 60: "costoso",
                   70: "costoso", 80: "costoso", None: "costoso"}


def test_monotone_bands(spark):
    located = _prices(spark, [10, 20, 30, 40, 50, 60, 70, 80, None])
    got = {r["precio"]: r["rango_precio"] for r in bands.with_price_band(located, "monotone").collect()}
    assert got == {10: "economico", 20: "medio", 30: "medio", 40: "medio", 50: "medio", 60: "costoso",
                   70: "costoso", 80: "costoso", None: None}


def test_quartiles_of_nothing_are_null(spark):
    q = bands.price_quartiles(_prices(spark, [None])).first()
    assert (q["q1"], q["median"], q["q3"], q["mean_precio"], q["n"]) == (None, None, None, None, 0)


def _brute_quantile(values, p):
    values = sorted(values)
    n = len(values)
    return next(v for v in values if sum(1 for x in values if x <= v) >= p * n)


def test_distributed_running_total_gives_the_same_quartiles(spark):
    rnd = random.Random(3)
    prices = [rnd.randrange(1, 400) * 1000 for _ in range(3000)]
    df = _prices(spark, prices).repartition(5)
    small = bands.discrete_quantiles(df, "precio").first()
    large = bands.discrete_quantiles(df, "precio", single_task_limit=0).first()
    assert small == large
    assert [small["q1"], small["median"], small["q3"]] == [_brute_quantile(prices, p) for p in (0.25, 0.5, 0.75)]


def test_approximate_quartiles_stay_within_the_rank_error(spark):
    rnd = random.Random(5)
    prices = [rnd.randrange(1, 100000) for _ in range(20000)]
    q = bands.approx_price_quartiles(_prices(spark, prices)).first()
    n = len(prices)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        v = q[name]
        lo = sum(1 for x in prices if x < v)
        hi = sum(1 for x in prices if x <= v)
        assert v in prices and lo <= p * n + 0.001 * n and hi >= p * n - 0.001 * n


def test_ordinals_are_gap_free_across_partitions(spark):
    ids = random.Random(9).sample(range(10 ** 9), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "id_apto bigint").repartition(7)
    got = sorted((r["ordinal"], r["id_apto"]) for r in number_rows(df, ["id_apto"]).collect())
    assert got == list(enumerate(sorted(ids)))


def test_running_total_paths_agree(spark):
    rows = [(i, (i * 37) % 11) for i in range(2000)]
    df = spark.createDataFrame(rows, "k bigint, w bigint").repartition(4)
    one = {r["k"]: r["_cum"] for r in running_total(df, ["k"], "w").collect()}
    many = {r["k"]: r["_cum"] for r in running_total(df, ["k"], "w", single_task_limit=0).collect()}
    total, want = 0, {}
    for k, w in rows:
        total += w
        want[k] = total
    assert one == want and many == want


def test_price_model_fits_a_line(spark):
    # precio = 100 + 50 * cant_h exactly, so r2 is 1.
    rows = [(i, 100 + 50 * (1 + i % 4), 1 + i % 4, 3.4, -76.5, 1) for i in range(40)]
    fit = price_per_room_model(located_listings(frames.listings(spark, rows))).first()
    assert abs(fit["intercept"] - 100) < 1e-6 and abs(fit["slope"] - 50) < 1e-6
    assert fit["n"] == 40 and abs(fit["r2"] - 1) < 1e-9


def test_price_model_with_constant_rooms(spark):
    rows = [(i, 100 * (i + 1), 2, 3.4, -76.5, 1) for i in range(4)]
    fit = price_per_room_model(located_listings(frames.listings(spark, rows))).first()
    assert fit["slope"] is None and fit["r2"] is None and fit["intercept"] == 250.0
