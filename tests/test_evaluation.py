"""Retention, segments, rules over the years and forecast accuracy, on small made-up sales."""

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.operators import baskets as B
from ledgerlens.operators import cohorts as C
from ledgerlens.operators import forecast as FC
from tests.fixtures import _line, sales_frame


def test_segments_are_tight_stable_and_numbered_by_spend(spark):
    rng = random.Random(3)
    rows = [
        (f"c{i}", size * rng.uniform(0.8, 1.2), 10 * size * rng.uniform(0.8, 1.2), int(size**0.5) + 1)
        for i, size in enumerate([10, 100, 1000, 10000] * 30)
    ] + [("minus", -5.0, -3.0, 1), ("twin a", 50.0, 50.0, 3), ("twin b", 50.0, 50.0, 3)]
    features = spark.createDataFrame(rows, "client_name string, total_quantity double, total_amount double, purchase_frequency long")
    found = {r.client_name: r.segment for r in C.customer_segments(features).collect()}
    assert found == {r.client_name: r.segment for r in C.customer_segments(features.repartition(3)).collect()}
    assert set(found.values()) == {1, 2, 3, 4} and found["twin a"] == found["twin b"]
    spend = {k: np.mean([r[2] for r in rows if found[r[0]] == k]) for k in (1, 2, 3, 4)}
    assert spend[1] > spend[2] > spend[3] > spend[4]


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_customers_are_segments_of_their_own(spark, n):
    rows = [(f"c{i}", 10.0**i, 10.0**i, i + 1) for i in range(n)] + [("c0 again", 1.0, 1.0, 1)] * (n > 0)
    features = spark.createDataFrame(rows, "client_name string, total_quantity double, total_amount double, purchase_frequency long")
    found = {r.client_name: r.segment for r in C.customer_segments(features).collect()}
    assert len(found) == len(rows) and len(set(found.values())) == n


def test_rule_stability_equals_brute_force(spark):
    rng = random.Random(5)
    lines, baskets = [], {}
    for i in range(120):
        year = 2021 + i % 3
        items = set(rng.sample("abcdef", rng.randint(1, 3))) | ({"a", "b"} if year == 2021 and i % 2 else set())
        baskets.setdefault(year, []).append(items)
        lines += [_line(f"I{i}", "c", f"{year}-05-01", item, 1, 1) for item in sorted(items)]

    def count(year, items):
        return sum(set(items) <= basket for basket in baskets[year])

    rows = B.rule_stability(sales_frame(spark, lines), min_support=0.2).collect()
    assert len({(*r.antecedent, "|", *r.consequent, r.year) for r in rows}) == len(rows) > 0
    found = {}
    for r in rows:
        n, both = len(baskets[r.year]), count(r.year, r.antecedent + r.consequent)
        first, second = count(r.year, r.antecedent), count(r.year, r.consequent)
        assert r.support == pytest.approx(both / n)
        assert r.confidence == (pytest.approx(both / first) if first else None)
        assert r.is_rule == (5 * both >= n and both * n >= first * second)
        found.setdefault((*r.antecedent, "|", *r.consequent), []).append((r.is_rule, r.years_found))
    assert all(len(v) == 3 and sum(is_rule for is_rule, _ in v) == v[0][1] > 0 for v in found.values())
    expected = {
        (x, "|", y) for x in "abcdef" for y in "abcdef" if x != y
        for year, held in baskets.items()
        if 5 * count(year, [x, y]) >= len(held) and count(year, [x, y]) * len(held) >= count(year, [x]) * count(year, [y])
    }
    assert {rule for rule in found if len(rule) == 3} == expected
    assert B.rule_stability(sales_frame(spark, [])).count() == 0


@pytest.mark.parametrize("sent", [100, 0])
def test_baskets_are_not_broadcast_to_count_sets(spark, scratch, monkeypatch, sent):
    # Equal baskets make a tiny file, which Spark takes for a tiny table.
    monkeypatch.setattr(B, "SENT_SETS", sent, raising=False)
    spark.range(50_000).selectExpr("2024 AS year", "array('a', 'b') AS items").coalesce(1).write.parquet(scratch + "/baskets")
    sets = spark.createDataFrame([(["a", "b"],), (["a"],), (["b", "c"],)] + [([f"{i}" * 200],) for i in range(300)], "items array<string>")
    counts = B._set_counts(spark.read.parquet(scratch + "/baskets"), sets)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "BuildLeft" not in plan
    assert {tuple(r["items"]): r["count"] for r in counts.collect()} == {("a", "b"): 50_000, ("a",): 50_000}


def test_forecast_accuracy_uses_only_earlier_months(spark):
    def monthly(later):
        series = {"steady": [10.0] * 9 + later, "short": [1.0] * 4}
        rows = [("c", p, dt.date(2023, m + 1, 1), q, q) for p, values in series.items() for m, q in enumerate(values)]
        return spark.createDataFrame(rows, "client_name string, product string, year_month date, quantity double, amount double")

    (same,) = FC.forecast_accuracy(monthly([10.0] * 3)).collect()
    assert (same["product"], same.fit_months, same.covered) == ("steady", 9, 3)
    assert same.mae == pytest.approx(0, abs=1e-6) and same.baseline_mae == 0
    (other,) = FC.forecast_accuracy(monthly([10.0, 13.0, 16.0])).collect()
    assert other.covered == 1
    assert (other.mae, other.baseline_mae) == (pytest.approx(3), pytest.approx(3))
    assert other.rmse == pytest.approx(15**0.5)


def test_short_series_do_not_run_off_along_a_chance_slope():
    rng = np.random.default_rng(1)
    days = np.arange(np.datetime64("2021-01"), np.datetime64("2021-09")).astype("datetime64[D]")
    errors = []
    for _ in range(300):
        y = rng.lognormal(2, 0.6, 8)
        yhat = FC.fit_additive(days[:5], y[:5], days[5:])[2][5:]
        errors.append((np.abs(yhat - y[5:]).mean(), np.abs(y[:5].mean() - y[5:]).mean()))
    model, baseline = np.mean(errors, axis=0)
    assert model <= 1.3 * baseline


def test_series_of_equal_length_are_fitted_together(monkeypatch):
    rng = np.random.default_rng(4)
    months = np.arange("2021-01", "2025-01", dtype="datetime64[M]").astype("datetime64[D]")
    days = [np.sort(rng.choice(months, 2 + i % 4, replace=False)) for i in range(400)]
    ys = [rng.lognormal(2, 1, len(d)) for d in days]
    future = [d[-1] + np.array([30, 61, 91]) for d in days]
    expected = [FC.fit_additive(*series) for series in zip(days, ys, future)]
    columns = {
        "client_name": [f"c{i}" for i in range(400)],
        "product": ["p"] * 400,
        "days": [d.astype(int).tolist() for d in days],
        "ys": [y.tolist() for y in ys],
        "future_days": [d.astype(int).tolist() for d in future],
    }
    calls, fit = [], FC.fit_alike
    monkeypatch.setattr(FC, "fit_alike", lambda *series: calls.append(len(series[0])) or fit(*series))
    found = {}
    for batch in FC._fit_batches([pa.RecordBatch.from_pydict(columns)]):
        for r in batch.to_pylist():
            found.setdefault(r["client_name"], []).append(r)
    # Four lengths, each with and without two years of history.
    assert sum(calls) == len(found) == 400 and len(calls) == 8
    for i, (dates, trend, yhat, lower, upper) in enumerate(expected):
        rows = found[f"c{i}"]
        assert [r["day"] for r in rows] == dates.astype(int).tolist()
        assert [r["y"] for r in rows] == [*ys[i], None, None, None]
        assert [r["is_history"] for r in rows] == [True] * len(ys[i]) + [False] * 3
        for name, values in (("trend", trend), ("yhat", yhat), ("yhat_lower", lower), ("yhat_upper", upper)):
            assert [r[name] for r in rows] == pytest.approx(values.tolist())
