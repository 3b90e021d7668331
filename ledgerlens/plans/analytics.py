"""Analytics jobs over the clean invoice lines of a table folder.

Each function takes a session and the folder holding ``cleaned_lines.parquet``
and returns a DataFrame answering for every customer, product or series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators import aggregates as A
from ledgerlens.operators import baskets as B
from ledgerlens.operators import customers as C
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import outliers as O
from ledgerlens.operators import upsell as U
from ledgerlens.session import reliable_checkpoint
from ledgerlens.sources.tables import read_sales


def sales_with_month(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines typed for the analyses, each with the first day of its sale month."""
    return A.with_month(read_sales(spark, folder))


def customer_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and spend of every customer on every product bought."""
    return A.customer_product_totals(read_sales(spark, folder))


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and spend per customer, product and month: the history behind forecasts."""
    return A.monthly_totals(read_sales(spark, folder))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: total quantity, total spend and distinct invoices."""
    return A.customer_features(read_sales(spark, folder))


def client_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer name with its number of lines: the choices for per-customer reports."""
    return A.client_catalog(read_sales(spark, folder))


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every product name with its number of lines: the choices for per-product reports."""
    return A.product_catalog(read_sales(spark, folder))


def customer_products(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct products each customer has bought."""
    return A.customer_products(read_sales(spark, folder))


def customer_max_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's largest spend on one product: the bar upsell candidates must pass."""
    return A.customer_max_spend(A.customer_product_totals(read_sales(spark, folder)))


def max_line_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """The largest quantity on any line: the top of the rating scale."""
    return A.max_line_quantity(read_sales(spark, folder))


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct customers buying each product."""
    return A.product_popularity(read_sales(spark, folder))


def product_spend_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct per-customer spend levels seen on each product."""
    return A.product_spend_levels(A.customer_product_totals(read_sales(spark, folder)))


def product_top_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The largest total any one customer spent on each product."""
    return A.product_top_spend(A.customer_product_totals(read_sales(spark, folder)))


def product_monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand per product: quantity, spend, customers, invoices and lines."""
    return A.product_monthly_demand(read_sales(spark, folder))


def invoice_product_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Summed quantity of each product on each invoice: the input of the baskets."""
    return A.invoice_product_quantity(read_sales(spark, folder))


# Customer value


def clv(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value of every customer: spend x margin / (1 - retention)."""
    return C.clv(read_sales(spark, folder))


def top_clv(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest lifetime value."""
    return C.top_customers(C.clv(read_sales(spark, folder)), 10, "clv")


def segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Spend against purchase frequency with a marker weight 20..200 scaled from quantity."""
    return C.segmentation(A.customer_features(read_sales(spark, folder)))


def spend_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated 80th percentile of customer spend: the high-value bar."""
    return C.spend_threshold(A.customer_features(read_sales(spark, folder)))


def high_value_labels(spark: SparkSession, folder: str) -> DataFrame:
    """1 for customers whose spend is strictly above the 80th percentile, else 0."""
    return C.label_high_value(A.customer_features(read_sales(spark, folder))).select(
        S.CLIENT, "total_amount", "high_value"
    )


def customer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per customer: features, lifetime value, weight, high-value label."""
    return C.customer_scorecard(read_sales(spark, folder))


def approx_spend_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """80th percentile of customer spend in one pass, rank error at most 0.01% of customers."""
    return C.approx_spend_threshold(A.customer_features(read_sales(spark, folder)))


def approx_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers per product."""
    return C.approx_product_reach(read_sales(spark, folder))


def approx_purchase_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct invoices per customer."""
    return C.approx_purchase_frequency(read_sales(spark, folder))


# Upsell


def upsell_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """For every customer, the five most popular products someone spent more on than it ever did."""
    return U.recommend_upsell(A.customer_product_totals(read_sales(spark, folder)))


def upsell_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's upsell recommendations as one ordered list of records."""
    return U.upsell_lists(U.recommend_upsell(A.customer_product_totals(read_sales(spark, folder))))


# Baskets and rules


def baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One basket per invoice: its sorted distinct products."""
    return B.baskets(read_sales(spark, folder))


def basket_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The wide invoice x product 0/1 purchase matrix."""
    return B.basket_matrix(read_sales(spark, folder))


def mine_rules(sales: DataFrame, min_support: float = B.MIN_SUPPORT) -> tuple[DataFrame, DataFrame, int]:
    """Baskets, frequent itemsets and rules of some clean lines: (itemsets, rules, n)."""
    basket_df = reliable_checkpoint(B.baskets(sales))
    n = basket_df.count()
    itemsets = reliable_checkpoint(B.frequent_itemsets(basket_df, min_support, n_baskets=n))
    rules = B.association_rules(itemsets, n)
    return itemsets, rules, n


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Product sets bought together on at least 5% of invoices."""
    itemsets, _, _ = mine_rules(read_sales(spark, folder))
    return itemsets


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules between frequent product sets with lift of at least 1, with their measures."""
    _, rules, _ = mine_rules(read_sales(spark, folder))
    return rules


def cross_sell(spark: SparkSession, folder: str) -> DataFrame:
    """For every product, the best-confidence consequent sets of rules that start from it."""
    _, rules, _ = mine_rules(read_sales(spark, folder))
    return B.cross_sell(rules)


def basket_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For every invoice, the five products most worth offering with what is on it."""
    sales = read_sales(spark, folder)
    _, rules, _ = mine_rules(sales)
    return B.basket_suggestions(B.baskets(sales), rules)


def outlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose unit price is below half or above twice what the product usually costs."""
    return O.price_outliers(read_sales(spark, folder))


def cross_sell_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels of the cross-sell recommendations, confidence to two decimals."""
    _, rules, _ = mine_rules(read_sales(spark, folder))
    return B.cross_sell_labels(B.cross_sell(rules))


def product_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Reach, basket support, spend and rule count per product."""
    sales = read_sales(spark, folder)
    _, rules, n = mine_rules(sales)
    named = sales.where(F.col(S.PRODUCT).isNotNull())
    totals = named.groupBy(S.PRODUCT).agg(
        F.count_distinct(S.CLIENT).alias("popularity"),
        A.quantity_sum().alias("total_quantity"),
        A.money_sum().alias("total_amount"),
    )
    in_baskets = (
        B.baskets(sales)
        .select(F.explode("items").alias(S.PRODUCT))
        .groupBy(S.PRODUCT)
        .agg(F.count(F.lit(1)).cast("long").alias("invoices"))
    )
    top = A.product_top_spend(A.customer_product_totals(sales))
    rule_counts = B.product_rule_counts(rules)
    return (
        totals.join(in_baskets, S.PRODUCT, "left")
        .join(top, S.PRODUCT, "left")
        .join(rule_counts, S.PRODUCT, "left")
        .select(
            S.PRODUCT,
            "popularity",
            F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
            (F.coalesce("invoices", F.lit(0)) / F.lit(float(max(n, 1)))).alias("support"),
            "total_quantity",
            "total_amount",
            "top_amount",
            F.coalesce("rules_from", F.lit(0)).cast("long").alias("rules_from"),
        )
    )


# Forecasting


def series_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer-product series: months with purchases and whether it can be forecast."""
    return FC.series_status(A.monthly_totals(read_sales(spark, folder)))


def forecast_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """History months plus three month-end future dates for every forecastable series."""
    return FC.forecast_calendar(A.monthly_totals(read_sales(spark, folder)))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Three-month forecast with trend, yearly seasonality and an 80% interval for every series."""
    return FC.forecast_demand(A.monthly_totals(read_sales(spark, folder)))


def product_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Three-month demand forecast per product across all customers, the planning view.

    Each product's monthly demand (all customers together) is one series,
    fitted by the same model as the per-customer forecast.
    """
    demand = A.product_monthly_demand(read_sales(spark, folder))
    # One series per product: the customer key of the series is the same for all.
    series = demand.select(F.lit("").alias(S.CLIENT), S.PRODUCT, S.YEAR_MONTH, S.QUANTITY)
    return FC.forecast_demand(series).drop(S.CLIENT)


def linear_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The same calendar fitted with a straight line per series (all in Spark SQL)."""
    return FC.forecast_demand(A.monthly_totals(read_sales(spark, folder)), model="linear")


# What the queries above return, stated in SQL (DuckDB dialect) over the
# tables registered as views under their names.  Money is summed exactly as
# DECIMAL(18,4) and turned into DOUBLE once.

SALES_WITH_MONTH_SQL = """
SELECT invoice_no, sold_at, client_name, product, unit, quantity, amount,
       CAST(date_trunc('month', sold_at) AS DATE) AS year_month
FROM cleaned_lines
"""

CUSTOMER_PRODUCT_TOTALS_SQL = """
SELECT client_name, product, CAST(sum(quantity) AS DOUBLE) AS quantity,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18,4))), 0) AS DOUBLE) AS amount
FROM cleaned_lines
WHERE client_name IS NOT NULL AND product IS NOT NULL
GROUP BY client_name, product
"""

MONTHLY_TOTALS_SQL = """
SELECT client_name, product, CAST(date_trunc('month', sold_at) AS DATE) AS year_month,
       CAST(sum(quantity) AS DOUBLE) AS quantity,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18,4))), 0) AS DOUBLE) AS amount
FROM cleaned_lines
WHERE client_name IS NOT NULL AND product IS NOT NULL
GROUP BY 1, 2, 3
"""

CUSTOMER_FEATURES_SQL = """
SELECT client_name, CAST(sum(quantity) AS DOUBLE) AS total_quantity,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18,4))), 0) AS DOUBLE) AS total_amount,
       count(DISTINCT invoice_no) AS purchase_frequency
FROM cleaned_lines
WHERE client_name IS NOT NULL
GROUP BY client_name
"""

CLIENT_CATALOG_SQL = """
SELECT client_name, count(*) AS lines FROM cleaned_lines WHERE client_name IS NOT NULL GROUP BY client_name
"""

PRODUCT_CATALOG_SQL = """
SELECT product, count(*) AS lines FROM cleaned_lines WHERE product IS NOT NULL GROUP BY product
"""

CUSTOMER_PRODUCTS_SQL = """
SELECT DISTINCT client_name, product FROM cleaned_lines WHERE client_name IS NOT NULL AND product IS NOT NULL
"""

CUSTOMER_MAX_SPEND_SQL = f"""
SELECT client_name, max(amount) AS max_amount FROM ({CUSTOMER_PRODUCT_TOTALS_SQL}) GROUP BY client_name
"""

MAX_LINE_QUANTITY_SQL = """
SELECT CAST(max(quantity) AS DOUBLE) AS max_quantity FROM cleaned_lines
"""

PRODUCT_POPULARITY_SQL = """
SELECT product, count(DISTINCT client_name) AS popularity FROM cleaned_lines WHERE product IS NOT NULL GROUP BY product
"""

PRODUCT_SPEND_LEVELS_SQL = f"""
SELECT DISTINCT product, amount FROM ({CUSTOMER_PRODUCT_TOTALS_SQL})
"""

PRODUCT_TOP_SPEND_SQL = f"""
SELECT product, max(amount) AS top_amount FROM ({CUSTOMER_PRODUCT_TOTALS_SQL}) GROUP BY product
"""

PRODUCT_MONTHLY_DEMAND_SQL = """
SELECT product, CAST(date_trunc('month', sold_at) AS DATE) AS year_month,
       CAST(sum(quantity) AS DOUBLE) AS quantity,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18,4))), 0) AS DOUBLE) AS amount,
       count(DISTINCT client_name) AS clients, count(DISTINCT invoice_no) AS invoices, count(*) AS lines
FROM cleaned_lines
WHERE product IS NOT NULL
GROUP BY 1, 2
"""

INVOICE_PRODUCT_QUANTITY_SQL = """
SELECT invoice_no, product, CAST(sum(quantity) AS DOUBLE) AS quantity
FROM cleaned_lines
WHERE invoice_no IS NOT NULL AND product IS NOT NULL
GROUP BY invoice_no, product
"""

CLV_SQL = f"""
SELECT client_name, total_amount, total_amount * 0.6 AS clv FROM ({CUSTOMER_FEATURES_SQL})
"""

TOP_CLV_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY clv DESC, client_name) AS BIGINT) AS rank, client_name, clv
FROM ({CLV_SQL})
ORDER BY clv DESC, client_name
LIMIT 10
"""

SEGMENTATION_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
     b AS (SELECT min(total_quantity) AS qmin, max(total_quantity) AS qmax FROM f)
SELECT client_name, total_amount, purchase_frequency, total_quantity,
       CASE WHEN qmax = qmin THEN 20.0
            ELSE 20.0 + 180.0 * (total_quantity - qmin) / (qmax - qmin) END AS weight
FROM f, b
"""

SPEND_THRESHOLD_SQL = f"""
SELECT count(*) AS customers, CAST(quantile_cont(total_amount, 0.8) AS DOUBLE) AS threshold
FROM ({CUSTOMER_FEATURES_SQL})
"""

HIGH_VALUE_LABELS_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}), t AS ({SPEND_THRESHOLD_SQL})
SELECT client_name, total_amount, CAST(CASE WHEN total_amount > threshold THEN 1 ELSE 0 END AS INTEGER) AS high_value
FROM f, t
"""

CUSTOMER_SCORECARD_SQL = f"""
WITH s AS ({SEGMENTATION_SQL}), h AS ({HIGH_VALUE_LABELS_SQL})
SELECT s.client_name, s.total_quantity, s.total_amount, s.purchase_frequency,
       s.total_amount * 0.6 AS clv, s.weight, h.high_value
FROM s JOIN h USING (client_name)
"""

_UPSELL_CANDIDATES_SQL = f"""
WITH t AS ({CUSTOMER_PRODUCT_TOTALS_SQL}),
     p AS (SELECT product, max(amount) AS top_amount, count(*) AS popularity FROM t GROUP BY product),
     m AS (SELECT client_name, max(amount) AS max_amount FROM t GROUP BY client_name)
SELECT m.client_name, p.product, p.top_amount, p.popularity,
       row_number() OVER (PARTITION BY m.client_name
                          ORDER BY p.popularity DESC, p.top_amount DESC, p.product) AS rank
FROM m JOIN p ON p.top_amount > m.max_amount
"""

UPSELL_RECOMMENDATIONS_SQL = f"""
SELECT client_name, CAST(rank AS BIGINT) AS rank, product, top_amount AS amount, CAST(popularity AS BIGINT) AS popularity
FROM ({_UPSELL_CANDIDATES_SQL})
WHERE rank <= 5
"""

BASKETS_SQL = """
SELECT invoice_no,
       list_sort(list(product) FILTER (WHERE quantity > 0)) AS items,
       CAST(count(*) FILTER (WHERE quantity > 0) AS BIGINT) AS n_items
FROM (SELECT invoice_no, product, sum(quantity) AS quantity
      FROM cleaned_lines WHERE invoice_no IS NOT NULL AND product IS NOT NULL
      GROUP BY invoice_no, product)
GROUP BY invoice_no
"""

# Frequent sets grown one item at a time (every subset of a frequent set is
# frequent), each candidate counted against all baskets.
FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE
  b AS ({BASKETS_SQL}),
  n AS (SELECT count(*) AS n FROM b),
  singles AS (
    SELECT item, count(*) AS c FROM b, unnest(b.items) AS u(item) GROUP BY item
  ),
  frequent_singles AS (SELECT item FROM singles, n WHERE 100 * c >= 5 * n.n),
  sets(items) AS (
    SELECT [item] FROM frequent_singles
    UNION ALL
    SELECT list_append(s.items, f.item)
    FROM sets s JOIN frequent_singles f ON f.item > s.items[-1]
    WHERE 100 * (SELECT count(*) FROM b WHERE list_has_all(b.items, list_append(s.items, f.item)))
          >= 5 * (SELECT n FROM n)
  ),
  counted AS (
    SELECT s.items, (SELECT count(*) FROM b WHERE list_has_all(b.items, s.items)) AS count FROM sets s
  )
SELECT items, CAST(len(items) AS BIGINT) AS size, CAST(count AS BIGINT) AS count,
       count / (SELECT n FROM n) AS support
FROM counted
"""

ASSOCIATION_RULES_SQL = f"""
WITH i AS ({FREQUENT_ITEMSETS_SQL}),
  n AS (SELECT count(*) AS n FROM ({BASKETS_SQL})),
  splits AS (
    SELECT list_filter(i.items, lambda x, k: (mask // CAST(pow(2, k - 1) AS BIGINT)) % 2 = 1) AS antecedent,
           list_filter(i.items, lambda x, k: (mask // CAST(pow(2, k - 1) AS BIGINT)) % 2 = 0) AS consequent,
           i.count AS ac
    FROM i, range(1, CAST(pow(2, i.size) AS BIGINT) - 1) AS r(mask)
    WHERE i.size >= 2
  ),
  joined AS (
    SELECT s.antecedent, s.consequent, s.ac, a.count AS a, c.count AS c, n.n
    FROM splits s JOIN i a ON a.items = s.antecedent JOIN i c ON c.items = s.consequent, n
  )
SELECT antecedent, consequent,
       a / n AS antecedent_support, c / n AS consequent_support, ac / n AS support,
       ac / a AS confidence, ac * n / (a * c) AS lift,
       ac / n - (a / n) * (c / n) AS leverage,
       CASE WHEN ac = a THEN CAST('inf' AS DOUBLE) ELSE (1 - c / n) / (1 - ac / a) END AS conviction
FROM joined
WHERE CAST(ac AS HUGEINT) * n >= CAST(a AS HUGEINT) * c
"""

CROSS_SELL_SQL = f"""
WITH r AS ({ASSOCIATION_RULES_SQL}),
  best AS (
    SELECT u.product, r.consequent, max(r.confidence) AS confidence
    FROM r, unnest(r.antecedent) AS u(product)
    GROUP BY u.product, r.consequent
  ),
  ranked AS (
    SELECT product, consequent, confidence,
           row_number() OVER (PARTITION BY product ORDER BY confidence DESC, len(consequent), consequent) AS rank
    FROM best
  )
SELECT product, CAST(rank AS BIGINT) AS rank, consequent, list_min(consequent) AS recommended, confidence
FROM ranked WHERE rank <= 5
"""

CROSS_SELL_LABELS_SQL = f"""
SELECT product, rank, recommended || ': Confidence = ' || printf('%.2f', confidence) AS label
FROM ({CROSS_SELL_SQL})
"""

PRODUCT_SCORECARD_SQL = f"""
WITH b AS ({BASKETS_SQL}),
  n AS (SELECT count(*) AS n FROM b),
  totals AS (
    SELECT product, count(DISTINCT client_name) AS popularity, CAST(sum(quantity) AS DOUBLE) AS total_quantity,
           CAST(coalesce(sum(CAST(amount AS DECIMAL(18,4))), 0) AS DOUBLE) AS total_amount
    FROM cleaned_lines WHERE product IS NOT NULL GROUP BY product
  ),
  in_baskets AS (SELECT item AS product, count(*) AS invoices FROM b, unnest(b.items) AS u(item) GROUP BY item),
  top AS ({PRODUCT_TOP_SPEND_SQL}),
  rules AS (
    SELECT u.product, count(*) AS rules_from
    FROM ({ASSOCIATION_RULES_SQL}) r, unnest(r.antecedent) AS u(product) GROUP BY u.product
  )
SELECT t.product, t.popularity, CAST(coalesce(ib.invoices, 0) AS BIGINT) AS invoices,
       coalesce(ib.invoices, 0) / (SELECT greatest(n, 1) FROM n) AS support,
       t.total_quantity, t.total_amount, top.top_amount, CAST(coalesce(r.rules_from, 0) AS BIGINT) AS rules_from
FROM totals t LEFT JOIN in_baskets ib USING (product) LEFT JOIN top USING (product) LEFT JOIN rules r USING (product)
"""

SERIES_STATUS_SQL = f"""
SELECT client_name, product, count(*) AS months, min(year_month) AS first_month, max(year_month) AS last_month,
       CASE WHEN count(*) >= 2 THEN 'forecast' ELSE 'too_short' END AS status
FROM ({MONTHLY_TOTALS_SQL})
GROUP BY client_name, product
"""

FORECAST_CALENDAR_SQL = f"""
WITH m AS ({MONTHLY_TOTALS_SQL}),
  s AS (SELECT client_name, product, max(year_month) AS last_month FROM m GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT m.client_name, m.product, m.year_month AS ds, 'history' AS kind, m.quantity AS y
FROM m JOIN s USING (client_name, product)
UNION ALL
SELECT s.client_name, s.product, CAST(last_day(s.last_month + to_months(CAST(i AS INTEGER))) AS DATE) AS ds,
       'future' AS kind, CAST(NULL AS DOUBLE) AS y
FROM s, range(0, 3) AS r(i)
"""

BASKET_SUGGESTIONS_SQL = f"""
WITH best AS (
  SELECT b.invoice_no, r.consequent[1] AS product, max(r.confidence) AS confidence
  FROM ({BASKETS_SQL}) b
  JOIN ({ASSOCIATION_RULES_SQL}) r
    ON len(r.consequent) = 1 AND list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent[1])
  GROUP BY 1, 2)
SELECT invoice_no, row_number() OVER (PARTITION BY invoice_no ORDER BY confidence DESC, product) AS rank, product, confidence
FROM best
QUALIFY rank <= 5
"""

OUTLIER_LINES_SQL = """
WITH l AS (SELECT *, amount / quantity AS unit_price FROM cleaned_lines
           WHERE product IS NOT NULL AND unit IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)),
  t AS (SELECT product, unit, median(unit_price) AS typical_price FROM l WHERE amount > 0 GROUP BY 1, 2)
SELECT invoice_no, sold_at, client_name, product, unit, quantity, amount, unit_price, typical_price
FROM l JOIN t USING (product, unit)
WHERE unit_price < 0.5 * typical_price OR unit_price > 2 * typical_price
"""
