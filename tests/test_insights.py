"""From workbooks to insights, all or nothing, and recommendations replayed on past sales."""

import datetime as dt
import os
import random

import pytest

from ledgerlens.operators import backtest as BT
from ledgerlens.operators.cleaning import BadAmountError
from ledgerlens.plans import analytics, insights
from ledgerlens.sources.publishing import published_together
from tests.fixtures import _line, sales_frame
from tests.xlsx_maker import make_workbook

HEADER = ["Invoice No.", "Date", "Client Name", "Product", "Unit", "Quantity", "Amount"]


def _files(spark, *books):
    rows = [(f"file:/w/{i}.xlsx", dt.datetime(2024, 1, i + 1), len(b), b) for i, b in enumerate(books)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")


def _row(invoice, day, client, product, quantity, amount):
    return [invoice, day, client, product, "kg", ("num", quantity), amount]


ROWS = [
    _row("P1", "2024-01-05", " ann cafe ", "rice", 2, "$20"),
    _row("P1", "2024-01-05", " ann cafe ", "tofu", 1, "5"),
    _row("P2", "2024-02-05", "Ann Cafe", "RICE", 3, "30"),
    _row("P2", "2024-02-05", "Ann Cafe", "Tofu", 3, "15"),
    _row("P3", "2024-02-06", "Bay Thai", "Prawn", 5, "150"),
    _row("P4", "no date", "Bay Thai", "Prawn", 5, "150"),
]


def test_insights_of_uploaded_workbooks(spark, scratch):
    out = f"{scratch}/insights"
    insights.publish_insights(_files(spark, make_workbook([HEADER, *ROWS]), make_workbook([HEADER, *ROWS[:2]])), out)
    assert sorted(os.listdir(out)) == ["clean", "cross_sell", "customers", "forecast", "monthly", "rejected", "report"]
    ann, bay = spark.read.parquet(f"{out}/customers").orderBy("client_name").collect()
    assert tuple(ann)[:6] == ("Ann Cafe", 9.0, 70.0, 2, pytest.approx(42.0), 0)
    assert [tuple(r) for r in ann.upsell] == [(1, "Prawn", 150.0, 1)]
    assert (bay.high_value, bay.upsell) == (1, [])
    assert spark.read.parquet(f"{out}/rejected").count() == 3
    assert spark.read.parquet(f"{out}/forecast").select("product").distinct().count() == 2


def test_a_bad_amount_leaves_no_output(spark, scratch):
    bad = [*ROWS, _row("P9", "2024-01-05", "Cove Bar", "Basil", 1, "n/a")]
    with pytest.raises(BadAmountError):
        insights.publish_insights(_files(spark, make_workbook([HEADER, *bad])), f"{scratch}/insights")
    assert os.listdir(scratch) == []


def test_tables_appear_together_or_not_at_all(spark, scratch):
    with pytest.raises(RuntimeError), published_together(spark, f"{scratch}/out") as staging:
        spark.range(3).write.parquet(f"{staging}/a")
        raise RuntimeError("the second table fails")
    assert os.listdir(scratch) == []
    with published_together(spark, f"{scratch}/out") as staging:
        spark.range(3).write.parquet(f"{staging}/a")
        assert not os.path.exists(f"{scratch}/out")
    assert os.listdir(scratch) == ["out"]
    with pytest.raises(FileExistsError), published_together(spark, f"{scratch}/out"):
        pass
    assert spark.read.parquet(f"{scratch}/out/a").count() == 3


def _sales(later_products, seed=1):
    rng = random.Random(seed)
    products = ["Rice", "Tofu", "Basil", "Prawn", "Noodles", "Miso", "Lime"]
    past = [
        _line(f"I{i}", f"c{i % 12}", f"2024-0{1 + i % 6}-03", p, rng.randint(1, 9), rng.randint(5, 99))
        for i in range(80)
        for p in rng.sample(products[: 3 + i % 5], 2)
    ]
    later = [_line(f"L{i}", f"c{i}", f"2024-0{7 + i % 3}-01", p, 1, 5000 * i) for i in range(1, 14) for p in later_products(i)]
    return past + later


def test_hits_equal_plain_counting_and_later_lines_change_no_list(spark):
    found = []
    for pick in (lambda i: ["Rice", "Miso"][: 1 + i % 2], lambda i: ["Prawn", "Lime", "New"]):
        rows = _sales(pick)
        past, later = BT.split_by_time(sales_frame(spark, rows))
        assert past.count() == 160
        lists = BT.past_recommendations(past)
        by_kind = {}
        for r in lists.collect():
            by_kind.setdefault((r.client_name, r.kind), set()).add(r["product"])
        found.append(by_kind)
        bought = {f"c{i}": set(pick(i)) for i in range(1, 12)}  # c12 and c13 have no past
        popular = {r["product"] for r in analytics.A.product_popularity(past).orderBy("popularity", ascending=False).collect()}
        scored = {r.client_name: r for r in BT.score_lists(past, later, lists).collect()}
        assert sorted(scored) == sorted(bought)
        for client, r in scored.items():
            assert r.later_products == len(bought[client])
            for kind in BT.KINDS[1:]:
                listed = by_kind.get((client, kind), set())
                assert (r[f"{kind}_size"], r[f"{kind}_hits"]) == (len(listed), len(listed & bought[client]))
            assert r.popular_hits <= len(popular & bought[client])
    assert found[0] == found[1] and {kind for _, kind in found[0]} == {"upsell", "cross_sell", "collaborative"}


def test_lists_and_scores_from_stored_totals_equal_those_from_lines(spark):
    rows = _sales(lambda i: ["Rice", "Gift"])
    rows += [_line(f"N{i}", None, "2024-02-03", p, 50, 9) for i, p in enumerate(["Gift", "Rice"])]
    past, later = BT.split_by_time(sales_frame(spark, rows))
    totals = BT.purchase_totals(past)
    assert {(r.client_name, r["product"]) for r in totals.collect()} == {(r.client_name, r["product"]) for r in past.collect()}
    lists = BT.past_recommendations(past, totals)
    assert sorted(map(tuple, lists.collect())) == sorted(map(tuple, BT.past_recommendations(past).collect()))
    scored = [sorted(map(tuple, BT.score_lists(table, later, lists).collect())) for table in (past, totals)]
    assert scored[0] == scored[1] and scored[0]


def test_backtest_without_past_lines(spark):
    past, later = BT.split_by_time(sales_frame(spark))
    assert past.count() == 0
    lists = BT.past_recommendations(past)
    assert BT.score_lists(past, later, lists).count() == 0
    assert BT.hit_rates(BT.score_lists(past, later, lists)).count() == 0
