"""Per-request reports: the interactive customer report as batch jobs.

A report request names a client and a product.  Names match the clean lines
exactly (case and spaces count); an unknown name simply finds no history.
The clean lines are first narrowed to the requested clients (or pairs) where
these are few enough to be sent to every task.  Otherwise the lines are grouped
before they meet the requests, so that a client with a large share of all lines
is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators import aggregates as A
from ledgerlens.operators import baskets as B
from ledgerlens.operators import customers as C
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import upsell as U
from ledgerlens.plans.analytics import (
    CROSS_SELL_SQL,
    CUSTOMER_FEATURES_SQL,
    CUSTOMER_PRODUCT_TOTALS_SQL,
    UPSELL_RECOMMENDATIONS_SQL,
    mine_rules,
)
from ledgerlens.sources.tables import read_report_requests, read_sales


# Up to so many requested names are sent to every task that reads the lines.
SENT_NAMES = 100_000


def _requested_clients(requests: DataFrame) -> DataFrame:
    return requests.select(S.CLIENT).where(F.col(S.CLIENT).isNotNull()).distinct()


def _requested_pairs(requests: DataFrame) -> DataFrame:
    return requests.select(S.CLIENT, S.PRODUCT).where(F.col(S.CLIENT).isNotNull() & F.col(S.PRODUCT).isNotNull()).distinct()


def _narrowed(sales: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines of the ``wanted`` names, or all lines if the names are too many to be sent to every task.

    Whoever groups the lines joins the groups with the requests, which drops the rest.
    """
    few = wanted.limit(SENT_NAMES + 1).count() <= SENT_NAMES
    return sales.join(F.broadcast(wanted), wanted.columns, "left_semi") if few else sales


def request_profiles_of(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Profile, lifetime value and pair totals for every request."""
    profiles = C.lifetime_value(A.customer_features(_narrowed(sales, _requested_clients(requests))))
    pair_lines = A.with_month(_narrowed(sales, _requested_pairs(requests)))
    pairs = pair_lines.groupBy(S.CLIENT, S.PRODUCT).agg(
        A.quantity_sum().alias("pair_quantity"),
        A.money_sum().alias("pair_amount"),
        F.count_distinct(S.YEAR_MONTH).alias("pair_months"),
    )
    joined = requests.join(profiles, S.CLIENT, "left").join(pairs, [S.CLIENT, S.PRODUCT], "left")
    return joined.select(
        "request_id",
        S.CLIENT,
        S.PRODUCT,
        F.when(F.col("total_amount").isNull(), F.lit(U.NO_HISTORY)).otherwise(F.lit("ok")).alias("status"),
        "total_quantity",
        "total_amount",
        "purchase_frequency",
        "clv",
        "pair_quantity",
        "pair_amount",
        "pair_months",
    )


def request_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, lifetime value and pair totals for every report request."""
    return request_profiles_of(read_sales(spark, folder), read_report_requests(spark, folder))


def requested_customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean line of a requested client, each once."""
    sales = read_sales(spark, folder)
    wanted = _requested_clients(read_report_requests(spark, folder))
    return sales.join(wanted, S.CLIENT, "left_semi").select(*sales.columns)


def requested_series_of(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Monthly quantity history of each request's customer-product pair."""
    monthly = A.monthly_totals(_narrowed(sales, _requested_pairs(requests)))
    return requests.join(monthly, [S.CLIENT, S.PRODUCT]).select(
        "request_id", F.col(S.YEAR_MONTH).alias("ds"), F.col(S.QUANTITY).alias("y")
    )


def requested_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly quantity history behind each request."""
    return requested_series_of(read_sales(spark, folder), read_report_requests(spark, folder))


def upsell_status(spark: SparkSession, folder: str) -> DataFrame:
    """For each requested customer: no history, no opportunity or ok, and the candidate count."""
    totals = A.customer_product_totals(read_sales(spark, folder))
    return U.upsell_status(totals, read_report_requests(spark, folder))


def _upsell_for(sales: DataFrame, requests: DataFrame) -> DataFrame:
    totals = A.customer_product_totals(sales)
    recs = U.recommend_upsell(totals, clients=_requested_clients(requests))
    return requests.select("request_id", S.CLIENT).join(recs, S.CLIENT)


def upsell_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The upsell recommendations of each request's customer."""
    recs = _upsell_for(read_sales(spark, folder), read_report_requests(spark, folder))
    return recs.select("request_id", "rank", S.PRODUCT, S.AMOUNT, "popularity")


def _cross_sell_for(sales: DataFrame, requests: DataFrame) -> DataFrame:
    _, rules, _ = mine_rules(sales)
    recs = B.cross_sell(rules)
    return requests.select("request_id", S.PRODUCT).join(recs, S.PRODUCT)


def cross_sell_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The cross-sell recommendations of each request's product."""
    recs = _cross_sell_for(read_sales(spark, folder), read_report_requests(spark, folder))
    return recs.select("request_id", "rank", "recommended", "consequent", "confidence")


def insight_report_of(sales: DataFrame, requests: DataFrame, model: str = "additive") -> DataFrame:
    """One nested row per request: profile, forecast, upsell and cross-sell.

    Each section is computed for the requested clients, pairs or products
    only and attached with a left join, so a request with no data in a
    section gets an empty list there.
    """
    profiles = request_profiles_of(sales, requests)

    pairs = _requested_pairs(requests)
    monthly = A.monthly_totals(_narrowed(sales, pairs)).join(pairs, [S.CLIENT, S.PRODUCT], "left_semi")
    forecast = FC.forecast_demand(monthly, model=model)
    forecast_lists = forecast.groupBy(S.CLIENT, S.PRODUCT).agg(
        F.sort_array(
            F.collect_list(F.struct("ds", "kind", "y", "yhat", "yhat_lower", "yhat_upper"))
        ).alias("forecast")
    )
    forecast_by_request = requests.select("request_id", S.CLIENT, S.PRODUCT).join(
        forecast_lists, [S.CLIENT, S.PRODUCT]
    ).select("request_id", "forecast")

    upsell = _upsell_for(sales, requests).groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", S.PRODUCT, S.AMOUNT, "popularity"))).alias("upsell")
    )
    cross = _cross_sell_for(sales, requests).groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "recommended", "consequent", "confidence"))).alias("cross_sell")
    )
    empty = F.array()
    return (
        profiles.join(forecast_by_request, "request_id", "left")
        .join(upsell, "request_id", "left")
        .join(cross, "request_id", "left")
        .select(
            "request_id",
            S.CLIENT,
            S.PRODUCT,
            "status",
            F.struct("total_quantity", "total_amount", "purchase_frequency", "clv").alias("profile"),
            F.struct("pair_quantity", "pair_amount", "pair_months").alias("pair"),
            F.coalesce("forecast", empty.cast("array<struct<ds:date,kind:string,y:double,yhat:double,yhat_lower:double,yhat_upper:double>>")).alias("forecast"),
            F.coalesce("upsell", empty.cast("array<struct<rank:bigint,product:string,amount:double,popularity:bigint>>")).alias("upsell"),
            F.coalesce("cross_sell", empty.cast("array<struct<rank:bigint,recommended:string,consequent:array<string>,confidence:double>>")).alias("cross_sell"),
        )
    )


def insight_report(spark: SparkSession, folder: str) -> DataFrame:
    """The customer report for every request in one nested row."""
    return insight_report_of(read_sales(spark, folder), read_report_requests(spark, folder))


# What the request queries return, stated in SQL (DuckDB dialect) over the
# cleaned_lines and report_requests views.

REQUEST_PROFILES_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
  pairs AS (
    SELECT client_name, product, CAST(sum(quantity) AS DOUBLE) AS pair_quantity,
           CAST(coalesce(sum(CAST(amount AS DECIMAL(18,4))), 0) AS DOUBLE) AS pair_amount,
           count(DISTINCT date_trunc('month', sold_at)) AS pair_months
    FROM cleaned_lines WHERE client_name IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2
  )
SELECT r.request_id, r.client_name, r.product,
       CASE WHEN f.client_name IS NULL THEN 'no_history' ELSE 'ok' END AS status,
       f.total_quantity, f.total_amount, f.purchase_frequency, f.total_amount * 0.6 AS clv,
       p.pair_quantity, p.pair_amount, p.pair_months
FROM report_requests r
LEFT JOIN f ON f.client_name = r.client_name
LEFT JOIN pairs p ON p.client_name = r.client_name AND p.product = r.product
"""

REQUESTED_CUSTOMER_LINES_SQL = """
SELECT * FROM cleaned_lines c
WHERE c.client_name IN (SELECT client_name FROM report_requests WHERE client_name IS NOT NULL)
"""

REQUESTED_SERIES_SQL = """
SELECT r.request_id, CAST(date_trunc('month', c.sold_at) AS DATE) AS ds, CAST(sum(c.quantity) AS DOUBLE) AS y
FROM report_requests r JOIN cleaned_lines c ON c.client_name = r.client_name AND c.product = r.product
GROUP BY 1, 2
"""

UPSELL_STATUS_SQL = f"""
WITH t AS ({CUSTOMER_PRODUCT_TOTALS_SQL}),
  p AS (SELECT product, max(amount) AS top_amount FROM t GROUP BY product),
  m AS (SELECT client_name, max(amount) AS max_amount FROM t GROUP BY client_name),
  wanted AS (SELECT DISTINCT client_name FROM report_requests WHERE client_name IS NOT NULL)
SELECT w.client_name,
       CASE WHEN m.max_amount IS NULL THEN 'no_history'
            WHEN (SELECT count(*) FROM p WHERE p.top_amount > m.max_amount) = 0 THEN 'no_opportunity'
            ELSE 'ok' END AS status,
       CAST(CASE WHEN m.max_amount IS NULL THEN 0
                 ELSE (SELECT count(*) FROM p WHERE p.top_amount > m.max_amount) END AS BIGINT) AS candidates
FROM wanted w LEFT JOIN m USING (client_name)
"""

UPSELL_FOR_REQUESTS_SQL = f"""
SELECT r.request_id, u.rank, u.product, u.amount, u.popularity
FROM report_requests r JOIN ({UPSELL_RECOMMENDATIONS_SQL}) u ON u.client_name = r.client_name
"""

CROSS_SELL_FOR_REQUESTS_SQL = f"""
SELECT r.request_id, x.rank, x.recommended, x.consequent, x.confidence
FROM report_requests r JOIN ({CROSS_SELL_SQL}) x ON x.product = r.product
"""

UPSELL_LISTS_SQL = f"""
SELECT client_name,
       list({{'rank': rank, 'product': product, 'amount': amount, 'popularity': popularity}} ORDER BY rank) AS recommendations
FROM ({UPSELL_RECOMMENDATIONS_SQL})
GROUP BY client_name
"""
