"""Laws the jobs must satisfy on the sample tables: error bounds, balance, rankings."""

import math
import os

import pytest

from ledgerlens.plans import analytics


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approximate_reach_and_frequency_within_bounds(spark, folder):
    exact = {r["product"]: r["popularity"] for r in analytics.product_popularity(spark, folder).collect()}
    approx = {r["product"]: r["approx_clients"] for r in analytics.approx_product_reach(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v + 2 for k, v in exact.items())
    exact_f = {r.client_name: r.purchase_frequency for r in analytics.customer_features(spark, folder).collect()}
    approx_f = {r.client_name: r.approx_invoices for r in analytics.approx_purchase_frequency(spark, folder).collect()}
    assert approx_f.keys() == exact_f.keys()
    assert all(abs(approx_f[k] - v) <= 0.05 * v + 2 for k, v in exact_f.items())


def test_approximate_threshold_rank_error(spark, folder):
    totals = sorted(r.total_amount for r in analytics.customer_features(spark, folder).collect())
    row = analytics.approx_spend_threshold(spark, folder).first()
    n = len(totals)
    assert row.customers == n
    ranks = [i for i, v in enumerate(totals) if v == row.threshold]
    assert ranks and min(abs(i - 0.8 * (n - 1)) for i in ranks) <= 0.01 * n


def test_high_value_share_and_top_clv_order(spark, folder):
    labels = analytics.high_value_labels(spark, folder).collect()
    assert sum(r.high_value for r in labels) <= len(labels) / 5 + 1
    top = analytics.top_clv(spark, folder).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(a.clv >= b.clv for a, b in zip(top, top[1:]))
