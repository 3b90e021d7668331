"""Grouped totals over clean invoice lines.

All sums of money are exact: amounts are summed as decimals and turned into
doubles once at the end, so totals do not depend on partitioning or row order.
A null amount counts as 0.  Rows whose grouping names are null take no part in
that grouping.  Every aggregation here is partial + final, so a hot key (the
distributor holding a large share of all lines) is pre-aggregated map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions.parsing import month_start

# Exact summation type for money held as double on the clean table.
EXACT = "decimal(18,4)"


def money_sum(c: str = S.AMOUNT) -> Column:
    """Exact sum of an amount column, null amounts as 0, as a double."""
    return F.coalesce(F.sum(F.col(c).cast(EXACT)), F.lit(0)).cast("double")


def quantity_sum(c: str = S.QUANTITY) -> Column:
    return F.sum(F.col(c)).cast("double")


def with_month(sales: DataFrame) -> DataFrame:
    """Clean lines plus ``year_month``, the first day of the sale's month."""
    return sales.withColumn(S.YEAR_MONTH, month_start(S.SOLD_AT))


def customer_product_totals(sales: DataFrame) -> DataFrame:
    """Quantity and spend per (client, product)."""
    return (
        sales.where(F.col(S.CLIENT).isNotNull() & F.col(S.PRODUCT).isNotNull())
        .groupBy(S.CLIENT, S.PRODUCT)
        .agg(quantity_sum().alias(S.QUANTITY), money_sum().alias(S.AMOUNT))
    )


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Quantity and spend per (client, product, calendar month); no zero rows."""
    return (
        with_month(sales)
        .where(F.col(S.CLIENT).isNotNull() & F.col(S.PRODUCT).isNotNull() & F.col(S.YEAR_MONTH).isNotNull())
        .groupBy(S.CLIENT, S.PRODUCT, S.YEAR_MONTH)
        .agg(quantity_sum().alias(S.QUANTITY), money_sum().alias(S.AMOUNT))
    )


def customer_features(sales: DataFrame) -> DataFrame:
    """Per client: total quantity, total spend and distinct invoices."""
    return (
        sales.where(F.col(S.CLIENT).isNotNull())
        .groupBy(S.CLIENT)
        .agg(
            quantity_sum().alias("total_quantity"),
            money_sum().alias("total_amount"),
            F.count_distinct(S.INVOICE).alias("purchase_frequency"),
        )
    )


def client_catalog(sales: DataFrame) -> DataFrame:
    """Distinct client names with their number of lines."""
    return sales.where(F.col(S.CLIENT).isNotNull()).groupBy(S.CLIENT).agg(F.count(F.lit(1)).alias("lines"))


def product_catalog(sales: DataFrame) -> DataFrame:
    """Distinct product names with their number of lines."""
    return sales.where(F.col(S.PRODUCT).isNotNull()).groupBy(S.PRODUCT).agg(F.count(F.lit(1)).alias("lines"))


def customer_products(sales: DataFrame) -> DataFrame:
    """Distinct (client, product) pairs."""
    return sales.where(F.col(S.CLIENT).isNotNull() & F.col(S.PRODUCT).isNotNull()).select(S.CLIENT, S.PRODUCT).distinct()


def customer_max_spend(totals: DataFrame) -> DataFrame:
    """Each client's largest total spend on one product."""
    return totals.groupBy(S.CLIENT).agg(F.max(S.AMOUNT).alias("max_amount"))


def max_line_quantity(sales: DataFrame) -> DataFrame:
    """The largest quantity on any line."""
    return sales.agg(F.max(S.QUANTITY).cast("double").alias("max_quantity"))


def product_stats(totals: DataFrame) -> DataFrame:
    """Per product, from customer-product totals: top_amount and popularity.

    popularity is the number of customers buying the product and top_amount
    the largest total any one of them spent on it.
    """
    return totals.groupBy(S.PRODUCT).agg(
        F.max(S.AMOUNT).alias("top_amount"), F.count(F.lit(1)).cast("long").alias("popularity")
    )


def product_popularity(sales: DataFrame) -> DataFrame:
    """Number of distinct customers buying each product."""
    return (
        sales.where(F.col(S.PRODUCT).isNotNull())
        .groupBy(S.PRODUCT)
        .agg(F.count_distinct(S.CLIENT).alias("popularity"))
    )


def product_spend_levels(totals: DataFrame) -> DataFrame:
    """Distinct (product, per-customer total) levels."""
    return totals.select(S.PRODUCT, S.AMOUNT).distinct()


def product_top_spend(totals: DataFrame) -> DataFrame:
    """Largest per-customer total on each product."""
    return totals.groupBy(S.PRODUCT).agg(F.max(S.AMOUNT).alias("top_amount"))


def product_monthly_demand(sales: DataFrame) -> DataFrame:
    """Per product and month: quantity, spend, distinct clients and invoices, lines."""
    return (
        with_month(sales)
        .where(F.col(S.PRODUCT).isNotNull() & F.col(S.YEAR_MONTH).isNotNull())
        .groupBy(S.PRODUCT, S.YEAR_MONTH)
        .agg(
            quantity_sum().alias(S.QUANTITY),
            money_sum().alias(S.AMOUNT),
            F.count_distinct(S.CLIENT).alias("clients"),
            F.count_distinct(S.INVOICE).alias("invoices"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def invoice_product_quantity(sales: DataFrame) -> DataFrame:
    """Summed quantity of each product on each invoice."""
    return (
        sales.where(F.col(S.INVOICE).isNotNull() & F.col(S.PRODUCT).isNotNull())
        .groupBy(S.INVOICE, S.PRODUCT)
        .agg(quantity_sum().alias(S.QUANTITY))
    )
