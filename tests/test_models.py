"""Planted-signal tests for the forecast, propensity and factor models (made-up data)."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators import collaborative as CF
from ledgerlens.operators import forecast as FC


def _monthly(spark, series):
    rows = []
    for (client, product), values in series.items():
        for month, y in values:
            rows.append((client, product, month, float(y), float(y)))
    return spark.createDataFrame(rows, "client_name string, product string, year_month date, quantity double, amount double")


def _months(n, start=dt.date(2020, 1, 1)):
    out = []
    y, m = start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def test_additive_forecast_recovers_planted_signals(spark):
    months = _months(48)
    series = {
        ("c", "constant"): [(d, 7.0) for d in months],
        ("c", "linear"): [(d, 10.0 + 2.0 * i) for i, d in enumerate(months)],
        ("c", "yearly"): [(d, 50.0 + 10.0 * math.sin(2 * math.pi * (d.month - 1) / 12)) for d in months],
        ("c", "two points"): [(months[0], 3.0), (months[5], 5.0)],
        ("c", "one point"): [(months[0], 3.0)],
        ("c", "gapped"): [(d, 20.0) for i, d in enumerate(months) if i % 3 == 0],
    }
    fc = FC.forecast_demand(_monthly(spark, series)).collect()
    by = {}
    for r in fc:
        by.setdefault(r.product, []).append(r)
    assert "one point" not in by
    for rows in by.values():
        assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows)
        assert sum(r.kind == "future" for r in rows) == 3
    const = [r.yhat for r in by["constant"]]
    assert max(abs(v - 7.0) for v in const) < 0.05
    lin = sorted((r.ds, r.yhat) for r in by["linear"] if r.kind == "history")
    assert max(abs(v - (10.0 + 2.0 * i)) for i, (_, v) in enumerate(lin)) < 1.0
    future = sorted((r.ds, r.yhat) for r in by["linear"] if r.kind == "future")
    assert abs(future[-1][1] - (10.0 + 2.0 * 49.9)) < 4.0
    season = [r for r in by["yearly"] if r.kind == "history"]
    err = [abs(r.yhat - (50.0 + 10.0 * math.sin(2 * math.pi * (r.ds.month - 1) / 12))) for r in season]
    assert np.mean(err) < 1.5
    assert max(abs(r.yhat - 20.0) for r in by["gapped"]) < 0.5


def test_forecast_is_reproducible(spark):
    months = _months(30)
    series = {("c", "noisy"): [(d, 5.0 + (i * 7919 % 13)) for i, d in enumerate(months)]}
    a = sorted(tuple(r) for r in FC.forecast_demand(_monthly(spark, series)).collect())
    b = sorted(tuple(r) for r in FC.forecast_demand(_monthly(spark, series)).collect())
    assert a == b


def test_factor_model_beats_the_mean_and_scores_every_product(spark):
    rng = np.random.default_rng(5)
    clients, products = 120, 30
    u = rng.normal(0, 1, (clients, 2))
    v = rng.normal(0, 1, (products, 2))
    cb = rng.normal(0, 2, clients)
    pb = rng.normal(0, 3, products)
    rows = []
    for c in range(clients):
        for p in rng.choice(products, 12, replace=False):
            r = 10 + cb[c] + pb[p] + 2 * u[c] @ v[p] + rng.normal(0, 0.5)
            rows.append((f"client {c:03d}", f"product {p:02d}", float(max(0.0, r)), 30.0))
    rated = spark.createDataFrame(rows, "client_name string, product string, rating double, scale_max double")
    split = CF.rating_split(rated)
    model = CF.fit_factors(split.where(~F.col("is_test")), rank=10, reg_param=0.1)
    report = CF.rmse_report(split, CF.heldout_predictions(split, model)).first()
    assert report.rmse < report.baseline_rmse
    preds = CF.heldout_predictions(split, model).collect()
    assert all(0.0 <= r.estimate <= 30.0 and not math.isnan(r.estimate) for r in preds)
    recs = CF.recommend_products(model).collect()
    per_client = {}
    for r in recs:
        per_client.setdefault(r.client_name, []).append((r["rank"], r.estimate, r.product))
    assert all(len(v) == 5 for v in per_client.values())
    for v in per_client.values():
        est = [e for _, e, _ in sorted(v)]
        assert est == sorted(est, reverse=True)
    assert len({tuple(p for _, _, p in sorted(v)) for v in per_client.values()}) > 1
    # An unseen client falls back to the mean and product bias.
    unseen = CF.predict(model, spark.createDataFrame([("nobody", "product 00")], "client_name string, product string")).first()
    assert 0.0 <= unseen.estimate <= 30.0


def test_rating_ids_are_compact_and_distinct(spark):
    rated = spark.createDataFrame(
        [("b", "x", 1.0, 2.0), ("a", "y", 2.0, 2.0), ("b", "y", 1.0, 2.0)], "client_name string, product string, rating double, scale_max double"
    )
    ids = {(r.kind, r.name): r.id for r in CF.rating_ids(rated).collect()}
    assert ids == {("client", "a"): 0, ("client", "b"): 1, ("product", "x"): 0, ("product", "y"): 1}


def test_rating_split_spreads_equal_rows(spark):
    rated = spark.createDataFrame([("a", "x", 1.0, 1.0)] * 400, "client_name string, product string, rating double, scale_max double")
    split = CF.rating_split(rated)
    t = split.where("is_test").count()
    assert split.count() == 400 and 0 < t < 400


def test_recommendations_equal_brute_force_with_a_large_client_and_full_blocks(spark):
    rng = random.Random(4)
    rows = [("hot", f"p{rng.randrange(12):02}", float(rng.randint(1, 9)), 9.0) for _ in range(600)]
    rows += [(f"c{i:02}", f"p{p:02}", float(rng.randint(1, 9)), 9.0) for i in range(40) for p in rng.sample(range(12), 4)]
    train = spark.createDataFrame(rows, "client_name string, product string, rating double, scale_max double")
    model = CF.fit_factors(train, rank=4)
    got = sorted(map(tuple, CF.recommend_products(model).collect()))
    pairs = train.select("client_name").distinct().crossJoin(train.select("product").distinct())
    scores = {}
    for r in CF.predict(model, pairs).collect():
        scores.setdefault(r.client_name, []).append((-r.estimate, r["product"]))
    expected = [(c, i + 1, p, -e) for c, found in scores.items() for i, (e, p) in enumerate(sorted(found)[:5])]
    assert got == sorted(expected)
    again = sorted(map(tuple, CF.recommend_products(CF.fit_factors(train.repartition(5), rank=4)).collect()))
    assert [r[:2] for r in again] == [r[:2] for r in got]
    assert np.allclose([r[3] for r in again], [r[3] for r in got], atol=2e-4)


def test_top_products_equal_brute_force_over_many_groups(spark, monkeypatch):
    # Small groups, many ties at both ends of the scale, and clients without a bias.
    monkeypatch.setattr(CF, "GROUP_CLIENTS", 30)
    rng = np.random.default_rng(2)
    clients, products = rng.normal(size=(200, 6)).astype("f4"), (rng.normal(size=(300, 6)) * rng.gamma(1, 1, (300, 1))).astype("f4")
    bias = rng.normal(size=300)
    frames = [
        spark.createDataFrame([(f"c{i}", float(i % 3)) for i in range(0, 200, 2)], "client_name string, b_client double"),
        spark.createDataFrame([(f"p{i}é", float(b)) for i, b in enumerate(bias)], "product string, b_product double"),
        spark.createDataFrame([(f"c{i}", v.tolist()) for i, v in enumerate(clients)], "client_name string, cf array<float>"),
        spark.createDataFrame([(f"p{i}é", v.tolist()) for i, v in enumerate(products)], "product string, pf array<float>"),
    ]
    for mean, top in ((1.0, 4.0), (-2.0, 50.0)):
        got = CF.recommend_products(CF.FactorModel(mean, top, *frames), 7).collect()
        raw = mean + np.where(np.arange(200) % 2, 0, np.arange(200) % 3)[:, None] + bias + clients.astype(float) @ products.T.astype(float)
        estimate = np.round(np.clip(raw, 0, top), 4)
        want = []
        for i, row in enumerate(estimate):
            best = sorted((-e, f"p{j}é") for j, e in enumerate(row))[:7]
            want += [(f"c{i}", r, name, -e) for r, (e, name) in enumerate(best, 1)]
        assert sorted(map(tuple, got)) == sorted(want)
