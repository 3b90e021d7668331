"""Results that must not depend on the size or spelling of what the data holds."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators import baskets as B
from ledgerlens.operators import customers as C
from ledgerlens.operators import upsell as U
from ledgerlens.operators.forecast import fit_additive
from ledgerlens.sources.csv_io import write_csv
from ledgerlens.sources.tables import EXPORT_HEADERS, read_export_csv


def _sales(spark, rows):
    """Sales lines of (invoice, client, product, quantity, amount)."""
    names = [S.INVOICE, S.CLIENT, S.PRODUCT, S.QUANTITY, S.AMOUNT]
    return spark.createDataFrame(rows, f"{names[0]} string, {names[1]} string, {names[2]} string, {names[3]} double, {names[4]} double")


def test_basket_matrix_takes_every_product_name(spark):
    names = ["Tofu", "TOFU", "a`b", "a.b", S.INVOICE, "tofu (2)"]
    sales = _sales(spark, [(str(i), "c", name, 1.0, 1.0) for i, name in enumerate(names)] + [("0", "c", "a.b", 2.0, 1.0)])
    matrix = B.basket_matrix(sales)
    columns = B.matrix_columns(names)
    assert len({c.lower() for c in matrix.columns}) == len(names) + 1
    got = {row[0]: dict(zip(matrix.columns, row)) for row in matrix.collect()}
    for i, name in enumerate(names):
        assert {p for p in names if got[str(i)][columns[p]]} == ({name, "a.b"} if i == 0 else {name})


@pytest.mark.parametrize("products, block", [(0, 10), (7, 3), (2500, 1000)])
def test_basket_matrix_in_blocks(spark, scratch, products, block):
    rng = random.Random(1)
    names = [f"Product {i}" if i % 3 else f"PRODUCT {i - 1}, (a.b)" for i in range(products)]
    wanted = {f"I{i}": set(names[i::30]) | set(rng.sample(names, 2)) for i in range(30)} if names else {}
    rows = [(invoice, "c", name, 1.0, 1.0) for invoice, items in wanted.items() for name in items]
    rows += [("returned", "c", names[0], -1.0, 1.0)] if names else []
    wanted |= {"returned": set()} if names else {}
    count = B.write_basket_matrix(_sales(spark, rows), f"{scratch}/matrix", block)
    assert count == -(-products // block)
    found, seen = {invoice: set() for invoice in wanted}, 0
    for i in range(count):
        members = [r.product for r in spark.read.parquet(f"{scratch}/matrix/products").where(f"block = {i}").collect()]
        table = spark.read.parquet(f"{scratch}/matrix/block_{i:05d}").toPandas().set_index(S.INVOICE)
        assert set(table.index) == set(wanted) and len(table) == len(wanted) and len(members) <= block
        seen += len(members)
        for name, column in B.matrix_columns(members).items():
            for invoice in table.index[table[column] == 1]:
                found[invoice].add(name)
    assert (found, seen) == (wanted, products)


def test_rules_of_a_set_with_21_items(spark):
    items = [f"p{i:02}" for i in range(21)]
    sets = [(items, 21, 5, 0.5), (items[:1], 1, 5, 0.5), (items[1:], 20, 5, 0.5)]
    table = spark.createDataFrame(sets, "items array<string>, size long, count long, support double")
    rules = B.association_rules(table, 10).select("antecedent", "consequent", "confidence").collect()
    assert sorted(map(tuple, rules)) == [(items[:1], items[1:], 1.0), (items[1:], items[:1], 1.0)]


def test_upsell_for_unknown_clients_has_no_rows(spark):
    totals = spark.createDataFrame([("a", "x", 1.0, 5.0), ("b", "y", 1.0, 9.0)], f"{S.CLIENT} string, {S.PRODUCT} string, {S.QUANTITY} double, {S.AMOUNT} double")
    nobody = spark.createDataFrame([("z",)], f"{S.CLIENT} string")
    assert U.recommend_upsell(totals, clients=nobody).count() == 0


@pytest.mark.parametrize("months", [3, 4, 6, 12, 24])
def test_forecast_interval_holds_the_next_month_about_eight_times_in_ten(months):
    rng = np.random.default_rng(months)
    days = np.arange(np.datetime64("2021-01"), np.datetime64("2021-01") + months + 1).astype("datetime64[D]")
    inside = 0
    for _ in range(400):
        y = rng.poisson(20, months + 1).astype(float)
        lower, upper = (bound[-1] for bound in fit_additive(days[:-1], y[:-1], days[-1:])[3:])
        inside += lower <= y[-1] <= upper
    assert 0.7 <= inside / 400 <= 0.9


def test_export_is_loaded_typed_without_losing_rows(spark, scratch):
    rows = [
        ("INV-1 ", "2023-02-03", ' a "b", c\nd', "", None, 2.5, "$1,234.50"),
        ("INV-2", "2023-02-30", "x", "y", "kg", float("nan"), "n/a"),
        (None, None, None, None, None, None, "-" + "9" * 20),
    ]
    names = list(EXPORT_HEADERS)
    table = spark.createDataFrame(rows, ", ".join(f"{n} {'double' if n == S.QUANTITY else 'string'}" for n in names))
    write_csv(table.select(*[F.col(n).alias(EXPORT_HEADERS[n]) for n in reversed(names)]), f"{scratch}/export")
    got = {tuple(r) for r in read_export_csv(spark, f"{scratch}/export").collect()}
    assert got == {
        ("INV-1 ", dt.datetime(2023, 2, 3), ' a "b", c\nd', "", None, 2.5, 1234.5, dt.date(2023, 2, 1)),
        ("INV-2", None, "x", "y", "kg", None, None, None),
        (None, None, None, None, None, None, -1e20, None),
    }


@pytest.mark.parametrize("small", [3, 10_000])
def test_exact_quantile_without_sorting(spark, monkeypatch, small):
    monkeypatch.setattr(C, "SMALL", small)
    monkeypatch.setattr(C, "HISTOGRAM_BUCKETS", 7)
    rng = np.random.default_rng(small)
    for values in ([5.0], [1.0, 2.0], [3.0] * 40, rng.lognormal(3, 4, 500), np.repeat(rng.normal(size=9), 50), [-1e300, 0.0, 1e300] * 3):
        table = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(3)
        for q in (0.31, 1.0):
            n, threshold = C.exact_quantile(table, "v", q).first()
            assert n == len(values) and threshold == pytest.approx(np.quantile(values, q), rel=1e-12)
    assert tuple(C.exact_quantile(table.limit(0), "v", 0.8).first()) == (0, None)


def test_candidates_are_counted_over_many_intervals(spark, monkeypatch):
    monkeypatch.setattr(U, "LEVELS", 5)
    rng = random.Random(1)
    tops = [(f"p{i}", float(rng.choice([-3, 0, 7, rng.randint(0, 90)])), 1) for i in range(150)]
    maxima = [(f"c{i}", float(rng.choice([-9, 0, 7, 200, rng.randint(0, 90)]))) for i in range(80)]
    stats = spark.createDataFrame(tops, "product string, top_amount double, popularity long")
    clients = spark.createDataFrame(maxima, "client_name string, max_amount double")
    got = {r.client_name: r.candidates for r in U.products_above(clients, stats).collect()}
    assert got == {c: sum(t > m for _, t, _ in tops) for c, m in maxima}
    assert {r.candidates for r in U.products_above(clients, stats.limit(0)).collect()} == {0}


def test_products_of_an_invoice_are_not_searched_for_every_matrix_column(spark):
    sales = _sales(spark, [("1", "c", f"p{i:03}", float(i % 5 - 1), 1.0) for i in range(130)] + [("2", "c", "p000", -1.0, 1.0)])
    matrix = B.basket_matrix(sales)
    assert "array_contains" not in matrix._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in matrix.collect()} == {("1", *[int(i % 5 > 1) for i in range(130)]), ("2", *[0] * 130)}


def test_only_clients_with_many_invoices_get_a_sketch(spark):
    sizes = {"none": 0, "one": 1, "some": 700, "below": 11_000, "above": 13_000, "many": 60_000}
    numbers = spark.createDataFrame(list(sizes.items()), "client string, n long").select("client", F.explode(F.expr("sequence(0, n)")).alias("i"))
    sales = numbers.select(F.col("client").alias(S.CLIENT), F.when(F.col("i") > 0, F.concat("client", F.col("i").cast("string"))).alias(S.INVOICE))
    sketches = sales.groupBy(S.CLIENT).agg(F.approx_count_distinct(S.INVOICE, C.APPROX_RELATIVE_SD))
    found = C.approx_purchase_frequency(sales)
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in sketches.collect()}
    assert "Union" in found._jdf.queryExecution().optimizedPlan().toString()
