"""Jobs that measure how customers, forecasts and rules hold up over time.

Each takes a session and the folder holding ``cleaned_lines.parquet``.  Jobs with
a summary write it, next to their result, to a new folder in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import aggregates as A
from ledgerlens.operators import backtest as BT
from ledgerlens.operators import baskets as B
from ledgerlens.operators import cohorts as CO
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import outlook as O
from ledgerlens.session import new_work_folder, reliable_checkpoint
from ledgerlens.sources.tables import read_sales


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Error and interval coverage of every series' forecast on its last three months.

    Writes ``series`` and, per number of fitted months, ``by_length``.
    """
    out = new_work_folder(spark, "forecast-accuracy")
    FC.forecast_accuracy(A.monthly_totals(read_sales(spark, folder))).write.parquet(f"{out}/series")
    accuracy = spark.read.parquet(f"{out}/series")
    FC.accuracy_by_length(accuracy).write.parquet(f"{out}/by_length")
    return accuracy


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Measured retention and spend by month of first purchase."""
    return CO.cohort_retention(read_sales(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Four segments of customers who buy alike.

    Writes ``customers`` and, with size and mean features, ``segments``.
    """
    out = new_work_folder(spark, "customer-segments")
    CO.customer_segments(A.customer_features(read_sales(spark, folder))).write.parquet(f"{out}/customers")
    customers = spark.read.parquet(f"{out}/customers")
    CO.segment_profiles(customers).write.parquet(f"{out}/segments")
    return customers


def rule_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Which association rules persist from year to year."""
    return B.rule_stability(read_sales(spark, folder))


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Whether customers bought in the last three months what earlier lines would have recommended.

    Writes ``lists`` (the recommendations), ``customers`` and ``hit_rates``.
    """
    out = new_work_folder(spark, "recommendation-backtest")
    past, later = BT.split_by_time(read_sales(spark, folder))
    totals = BT.purchase_totals(past)
    BT.past_recommendations(past, totals).write.parquet(f"{out}/lists")
    BT.score_lists(totals, later, spark.read.parquet(f"{out}/lists")).write.parquet(f"{out}/customers")
    scored = spark.read.parquet(f"{out}/customers")
    BT.hit_rates(scored).write.parquet(f"{out}/hit_rates")
    return scored.select(
        "client_name",
        "later_products",
        "popular_hits",
        "upsell_size",
        "upsell_hits",
        "cross_sell_size",
        "cross_sell_hits",
        "collaborative_hits",
    )


def customer_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Who buys again within three months and for how much, predicted for the latest three months from earlier ones.

    Writes this test as ``tested`` and, learned from all lines, the predictions for
    the three months after the latest line as ``outlook``.
    """
    out = new_work_folder(spark, "customer-outlook")
    sales = read_sales(spark, folder)
    activity = reliable_checkpoint(O.monthly_activity(sales))
    month = O.next_month(sales)
    O.predict(activity, month).select("client_name", "probability", "expected_amount").write.parquet(f"{out}/outlook")
    O.predict(activity, month - O.HORIZON).write.parquet(f"{out}/tested")
    return spark.read.parquet(f"{out}/tested")


# Retention stated in SQL (DuckDB dialect) over the cleaned_lines view.
COHORT_RETENTION_SQL = """
WITH l AS (SELECT client_name, CAST(date_trunc('month', sold_at) AS DATE) AS m, CAST(amount AS DECIMAL(18,4)) AS amount
           FROM cleaned_lines WHERE client_name IS NOT NULL),
  c AS (SELECT client_name, min(m) AS cohort_month FROM l GROUP BY 1),
  sizes AS (SELECT cohort_month, count(*) AS clients FROM c GROUP BY 1),
  grid AS (SELECT cohort_month, clients,
                  unnest(range(0, date_diff('month', cohort_month, (SELECT max(m) FROM l)) + 1)) AS months_since
           FROM sizes),
  seen AS (SELECT cohort_month, date_diff('month', cohort_month, m) AS months_since,
                  count(DISTINCT client_name) AS active, sum(amount) AS amount
           FROM l JOIN c USING (client_name) GROUP BY 1, 2)
SELECT cohort_month, months_since, clients, coalesce(active, 0) AS active_clients,
       coalesce(active, 0) / clients AS retention, CAST(coalesce(amount, 0) AS DOUBLE) AS amount
FROM grid LEFT JOIN seen USING (cohort_month, months_since)
"""
