"""Physical-plan properties the jobs rely on at scale."""

import os

import pytest

from ledgerlens.plans import analytics, cleaning, reports
from ledgerlens.sources.tables import read_report_requests


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_scans_prune_columns_and_push_filters(spark, folder):
    plan = _plan(analytics.customer_features(spark, folder))
    assert "ReadSchema: struct<invoice_no:string,client_name:string,quantity:double,amount:double>" in plan
    assert "PushedFilters: [IsNotNull(client_name)]" in plan


def test_aggregations_combine_before_the_shuffle(spark, folder):
    plan = _plan(analytics.monthly_totals(spark, folder))
    assert "partial_sum" in plan


def test_top_customers_is_a_top_k_not_a_sort(spark, folder):
    plan = _plan(analytics.top_clv(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_no_python_in_core_aggregates(spark, folder):
    for fn in (analytics.customer_features, analytics.customer_scorecard, cleaning.cleaning_report):
        plan = _plan(fn(spark, folder))
        assert "Python" not in plan and "MapIn" not in plan


def test_upsell_never_compares_customers_with_all_products(spark, folder):
    plan = _plan(analytics.upsell_recommendations(spark, folder))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    # Python sees the catalogue only, never a row per customer.
    assert "EvalPython" not in plan
    assert all("client_name" not in line for line in plan.splitlines() if "MapIn" in line)


def test_requested_lines_are_narrowed_by_a_semi_join(spark, folder):
    plan = _plan(reports.requested_customer_lines(spark, folder))
    assert "LeftSemi" in plan


@pytest.mark.parametrize("sent", [0, 100_000])
def test_lines_of_a_large_client_are_grouped_before_they_meet_many_requests(spark, folder, monkeypatch, sent):
    expected = {tuple(r) for r in reports.request_profiles(spark, folder).collect()}
    monkeypatch.setattr(reports, "SENT_NAMES", sent)
    monkeypatch.setattr(reports, "read_report_requests", lambda *a: read_report_requests(*a).repartition(2))
    found = reports.request_profiles(spark, folder)
    # The only semi joins are those that send the names to the tasks reading the lines.
    semi = [line for line in _plan(found).splitlines() if "LeftSemi" in line]
    assert all("BroadcastHashJoin" in line for line in semi) and bool(semi) == bool(sent)
    assert {tuple(r) for r in found.collect()} == expected
