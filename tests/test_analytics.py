import datetime as dt

import pytest

from ledgerlens import schema as S
from ledgerlens.operators import aggregates as A
from ledgerlens.operators import baskets as B
from ledgerlens.operators import customers as C
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import upsell as U
from tests.fixtures import sales_frame


@pytest.fixture(scope="module")
def sales(spark):
    return sales_frame(spark)


def test_profiles_lifetime_value_and_labels(spark, sales):
    card = {r.client_name: r for r in C.customer_scorecard(sales).collect()}
    assert {k: (v.total_quantity, v.total_amount, v.purchase_frequency) for k, v in card.items()} == {
        "Ann Cafe": (10.0, 78.0, 2),
        "Bay Thai": (20.0, 271.0, 2),
        "Cove Bar": (2.0, 33.0, 1),
    }
    assert {k: round(v.clv, 6) for k, v in card.items()} == {"Ann Cafe": 46.8, "Bay Thai": 162.6, "Cove Bar": 19.8}
    assert {k: v.weight for k, v in card.items()} == {"Ann Cafe": 100.0, "Bay Thai": 200.0, "Cove Bar": 20.0}
    assert {k: v.high_value for k, v in card.items()} == {"Ann Cafe": 0, "Bay Thai": 1, "Cove Bar": 0}
    threshold = C.spend_threshold(A.customer_features(sales)).first()
    assert threshold.customers == 3 and threshold.threshold == pytest.approx(193.8)


def test_top_customers_ranks_ties_by_name(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 9.0)], "client_name string, clv double")
    got = [(r["rank"], r.client_name) for r in C.top_customers(df, 2).collect()]
    assert got == [(1, "c"), (2, "a")]


def test_segmentation_with_equal_quantities(spark):
    df = spark.createDataFrame(
        [("a", 3.0, 1.0, 1), ("b", 3.0, 2.0, 1)],
        "client_name string, total_quantity double, total_amount double, purchase_frequency long",
    )
    assert {r.weight for r in C.segmentation(df).collect()} == {20.0}


def test_upsell_matches_hand_worked_lists(spark, sales):
    totals = A.customer_product_totals(sales)
    recs = U.recommend_upsell(totals).collect()
    got = {}
    for r in sorted(recs, key=lambda r: (r.client_name, r["rank"])):
        got.setdefault(r.client_name, []).append((r.product, r.amount, r.popularity))
    assert got == {
        "Ann Cafe": [("Prawn", 150.0, 2), ("Rice", 100.0, 2)],
        "Cove Bar": [("Prawn", 150.0, 2), ("Rice", 100.0, 2)],
    }
    status = {
        r.client_name: (r.status, r.candidates)
        for r in U.upsell_status(
            totals, spark.createDataFrame([("Ann Cafe",), ("Bay Thai",), ("Nobody",), ("Ann Cafe",)], "client_name string")
        ).collect()
    }
    assert status == {"Ann Cafe": ("ok", 2), "Bay Thai": ("no_opportunity", 0), "Nobody": ("no_history", 0)}


def test_upsell_equals_brute_force(spark):
    # Many clients and products with spread-out spend (made-up numbers).
    import random

    rng = random.Random(7)
    rows = []
    for c in range(60):
        for p in rng.sample(range(40), rng.randint(1, 12)):
            rows.append((f"client {c:02d}", f"product {p:02d}", float(rng.randint(1, 5)), float(rng.randint(1, 500))))
    totals = spark.createDataFrame(rows, "client_name string, product string, quantity double, amount double")
    direct = sorted(tuple(r) for r in U.recommend_upsell(totals).collect())
    asked = totals.select("client_name").distinct().union(spark.createDataFrame([("nobody",)], "client_name string"))
    status = {r.client_name: (r.status, r.candidates) for r in U.upsell_status(totals, asked).collect()}
    # Brute force over the definition.
    stats = {}
    for c, p, _, a in rows:
        top, pop = stats.get(p, (float("-inf"), 0))
        stats[p] = (max(top, a), pop + 1)
    best = {}
    for c, p, _, a in rows:
        best[c] = max(best.get(c, float("-inf")), a)
    expected = []
    for c, m in best.items():
        cands = sorted((-pop, -top, p) for p, (top, pop) in stats.items() if top > m)[:5]
        expected += [(c, i + 1, p, -nt, -npop) for i, (npop, nt, p) in enumerate(cands)]
    assert direct == sorted(expected)
    counts = {c: sum(top > m for top, _ in stats.values()) for c, m in best.items()}
    assert status == {c: ("ok" if k else "no_opportunity", k) for c, k in counts.items()} | {"nobody": ("no_history", 0)}


def test_baskets_itemsets_rules_and_cross_sell(spark, sales):
    basket_df = B.baskets(sales)
    n = basket_df.count()
    assert n == 5
    sets = {tuple(r["items"]): r["count"] for r in B.frequent_itemsets(basket_df, 0.4, n).collect()}
    assert sets == {
        ("Basil",): 3,
        ("Rice",): 3,
        ("Tofu",): 3,
        ("Rice", "Tofu"): 3,
        ("Prawn",): 2,
        ("Basil", "Rice"): 2,
        ("Basil", "Tofu"): 2,
        ("Basil", "Rice", "Tofu"): 2,
    }
    rules = B.association_rules(B.frequent_itemsets(basket_df, 0.4, n), n).collect()
    assert len(rules) == 12
    assert all(r.lift > 1 for r in rules)
    assert sum(1 for r in rules if len(r.consequent) == 2) == 3
    rice_tofu = [r for r in rules if r.antecedent == ["Rice"] and r.consequent == ["Tofu"]][0]
    assert rice_tofu.confidence == 1.0 and rice_tofu.lift == pytest.approx(5 / 3)
    assert rice_tofu.conviction == float("inf")
    rules_df = B.association_rules(B.frequent_itemsets(basket_df, 0.4, n), n)
    rice = [
        (r.consequent, r.recommended, round(r.confidence, 6))
        for r in B.cross_sell(rules_df).where("product = 'Rice'").orderBy("rank").collect()
    ]
    assert rice == [
        (["Tofu"], "Tofu", 1.0),
        (["Basil"], "Basil", round(2 / 3, 6)),
        (["Basil", "Tofu"], "Basil", round(2 / 3, 6)),
    ]
    assert B.cross_sell(rules_df).where("product = 'Prawn'").count() == 0
    labels = [r.label for r in B.cross_sell_labels(B.cross_sell(rules_df)).where("product = 'Rice'").orderBy("rank").collect()]
    assert labels == ["Tofu: Confidence = 1.00", "Basil: Confidence = 0.67", "Basil: Confidence = 0.67"]


def test_rules_equal_brute_force_on_random_baskets(spark):
    import itertools
    import random

    rng = random.Random(3)
    items = list("ABCDEFG")
    baskets = [sorted(rng.sample(items, rng.randint(0, 5))) for _ in range(80)]
    df = spark.createDataFrame([(f"I{i}", b, len(b)) for i, b in enumerate(baskets)], "invoice_no string, items array<string>, n_items long")
    n = len(baskets)
    got = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence for r in B.association_rules(B.frequent_itemsets(df, 0.1, n), n).collect()}

    def count(s):
        return sum(1 for b in baskets if set(s) <= set(b))

    frequent = [s for k in range(1, 8) for s in itertools.combinations(items, k) if 10 * count(s) >= n]
    expected = {}
    for s in frequent:
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                c = tuple(x for x in s if x not in a)
                if count(s) * n >= count(a) * count(c):
                    expected[(a, c)] = count(s) / count(a)
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v) for k, v in expected.items())


def test_linear_forecast_and_calendar(spark, sales):
    monthly = A.monthly_totals(sales)
    fc = FC.forecast_demand(monthly, model="linear").where("client_name = 'Ann Cafe' AND product = 'Rice'")
    got = {r.ds: (r.kind, round(r.yhat, 4)) for r in fc.collect()}
    assert got == {
        dt.date(2024, 1, 1): ("history", 2.0),
        dt.date(2024, 3, 1): ("history", 4.0),
        dt.date(2024, 3, 31): ("future", 5.0),
        dt.date(2024, 4, 30): ("future", 6.0),
        dt.date(2024, 5, 31): ("future", 7.0333),
    }
    assert FC.forecast_calendar(monthly).where("client_name = 'Bay Thai'").count() == 0
    status = {(r.client_name, r.product): r.status for r in FC.series_status(monthly).collect()}
    assert status[("Ann Cafe", "Rice")] == "forecast" and status[("Bay Thai", "Rice")] == "too_short"
    start = FC.forecast_calendar(monthly, anchor="month_start").where("kind = 'future' AND client_name = 'Ann Cafe' AND product = 'Rice'")
    assert sorted(r.ds for r in start.collect()) == [dt.date(2024, 4, 1), dt.date(2024, 5, 1), dt.date(2024, 6, 1)]


def test_null_names_take_no_part(spark):
    rows = [
        ("I1", dt.datetime(2024, 1, 1), None, "Rice", "Kg", 1.0, None),
        ("I1", dt.datetime(2024, 1, 1), "Ann", None, "Kg", 2.0, 3.0),
        ("I2", dt.datetime(2024, 1, 1), "Ann", "Rice", "Kg", 3.0, None),
    ]
    sales = spark.createDataFrame(rows, S.SALES_SCHEMA)
    assert [tuple(r) for r in A.customer_product_totals(sales).collect()] == [("Ann", "Rice", 3.0, 0.0)]
    feats = A.customer_features(sales).collect()
    assert [(r.client_name, r.total_quantity, r.total_amount, r.purchase_frequency) for r in feats] == [("Ann", 5.0, 3.0, 2)]
