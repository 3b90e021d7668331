"""Lines whose unit price is far from what the product usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import schema as S

LOW, HIGH = 0.5, 2.0
GROUP = [S.PRODUCT, S.UNIT]


def typical_prices(priced: DataFrame) -> DataFrame:
    """Exact median ``unit_price`` per product and unit, as ``typical_price``.

    Approximate percentiles close to the middle come first.  Only the prices
    between them are then put in order, so a product that fills a large share of
    the table is not sorted as a whole.
    """
    near = priced.groupBy(*GROUP).agg(F.percentile_approx("unit_price", [0.49, 0.51], 10_000).alias("near"), F.count(F.lit(1)).alias("n"))
    price = F.when(F.col("unit_price") >= F.col("near")[0], F.col("unit_price"))
    counted = (
        priced.join(near, GROUP)
        .where(F.col("unit_price") <= F.col("near")[1])
        .groupBy(*GROUP, "n", price.alias("price"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    # Everything below the middle is one row with a null price, which sorts first.
    so_far = Window.partitionBy(*GROUP).orderBy(F.asc_nulls_first("price")).rowsBetween(Window.unboundedPreceding, 0)
    reached = counted.withColumn("reached", F.sum("lines").over(so_far))
    lower = F.min(F.when(2 * F.col("reached") >= F.col("n"), F.col("price")))
    upper = F.min(F.when(2 * F.col("reached") > F.col("n"), F.col("price")))
    return reached.groupBy(*GROUP).agg(((lower + upper) / 2).alias("typical_price"))


def price_outliers(sales: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
    """Lines priced below ``low`` or above ``high`` times the product's typical price.

    The typical price is the median over the lines of the same product and unit
    with a positive amount; without one, no line of the product is listed.  Lines
    without product, unit or amount are left out.
    """
    amount = F.col(S.AMOUNT)
    known = F.col(S.PRODUCT).isNotNull() & F.col(S.UNIT).isNotNull() & amount.isNotNull() & ~F.isnan(amount)
    priced = sales.where(known).withColumn("unit_price", amount / F.col(S.QUANTITY))
    typical = typical_prices(priced.where(amount > 0).select(*GROUP, "unit_price"))
    far = (F.col("unit_price") < low * F.col("typical_price")) | (F.col("unit_price") > high * F.col("typical_price"))
    return priced.join(typical, GROUP).where(far).select(*sales.columns, "unit_price", "typical_price")
