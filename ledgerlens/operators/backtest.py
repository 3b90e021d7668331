"""Replaying recommendations on past sales and scoring them on later ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators import aggregates as A
from ledgerlens.operators import baskets as B
from ledgerlens.operators import collaborative as CF
from ledgerlens.operators import upsell as U
from ledgerlens.operators.customers import attach_scalars
from ledgerlens.session import reliable_checkpoint

LATER_MONTHS = 3
TOP_N = 5
POPULAR, UPSELL, CROSS_SELL, COLLABORATIVE = KINDS = ("popular", "upsell", "cross_sell", "collaborative")


def split_by_time(sales: DataFrame, months: int = LATER_MONTHS) -> tuple[DataFrame, DataFrame]:
    """Past and later lines: later ones lie in the last ``months`` calendar months of the table."""
    last = sales.agg(F.max(S.SOLD_AT).cast("date")).first()[0]
    if last is None:
        return sales, sales
    cutoff = F.add_months(F.trunc(F.lit(last), "month"), 1 - months).cast("timestamp_ntz")
    return sales.where(F.col(S.SOLD_AT) < cutoff), sales.where(F.col(S.SOLD_AT) >= cutoff)


def purchase_totals(past: DataFrame) -> DataFrame:
    """All that the lists need to know of past lines, summed and stored once: a row per client and product.

    Lines without a client count as one more client, so that no product is missing.
    """
    scale = past.agg(F.max(S.QUANTITY).cast("double").alias("scale_max"))
    bought = past.where(F.col(S.PRODUCT).isNotNull()).groupBy(S.CLIENT, S.PRODUCT)
    return reliable_checkpoint(attach_scalars(bought.agg(A.money_sum().alias(S.AMOUNT), *CF.rating_sums(S.QUANTITY)), scale))


def recommendation_lists(totals: DataFrame, rules: DataFrame) -> DataFrame:
    """``client_name``, ``kind`` and ``product`` of every personal recommendation made from past lines.

    ``totals`` are their :func:`purchase_totals`, ``rules`` the association rules of the
    same lines.  Products bought before may be recommended again.
    """
    totals = totals.where(F.col(S.CLIENT).isNotNull())
    upsell = U.recommend_upsell(totals, TOP_N)
    cross_sell = totals.join(B.cross_sell(rules, TOP_N), S.PRODUCT).select(S.CLIENT, F.col("recommended").alias(S.PRODUCT))
    collaborative = CF.recommend_products(CF.fit_totals(totals), TOP_N)
    lists = ((UPSELL, upsell), (CROSS_SELL, cross_sell.distinct()), (COLLABORATIVE, collaborative))
    return reduce(DataFrame.unionByName, [df.select(S.CLIENT, F.lit(kind).alias("kind"), S.PRODUCT) for kind, df in lists])


def score_lists(past: DataFrame, later: DataFrame, lists: DataFrame) -> DataFrame:
    """Per customer seen on both sides: products bought later, and size and hits of every kind of list.

    The best-sellers of the past are the same list for everyone.  ``past`` may be the
    past lines or their :func:`purchase_totals`.
    """
    bought = A.customer_products(later).join(A.customer_products(past).select(S.CLIENT).distinct(), S.CLIENT, "left_semi")
    popular = A.product_popularity(past).orderBy(F.desc("popularity"), S.PRODUCT).limit(TOP_N)
    popular = F.broadcast(popular.select(S.PRODUCT, F.lit(1).alias("best_seller")))
    later_products = (
        bought.join(popular, S.PRODUCT, "left")
        .groupBy(S.CLIENT)
        .agg(F.count(F.lit(1)).alias("later_products"), F.count("best_seller").alias(f"{POPULAR}_hits"))
    )
    hits = lists.join(bought.withColumn("hit", F.lit(1)), [S.CLIENT, S.PRODUCT], "left")
    counts = [
        F.count(F.when(F.col("kind") == kind, F.col(column))).alias(f"{kind}_{name}")
        for kind in KINDS[1:]
        for name, column in (("size", S.PRODUCT), ("hits", "hit"))
    ]
    scored = later_products.join(hits.groupBy(S.CLIENT).agg(*counts), S.CLIENT, "left")
    return scored.withColumn(f"{POPULAR}_size", F.lit(popular.count())).na.fill(0)


def hit_rates(scored: DataFrame) -> DataFrame:
    """Per kind of list: customers with one, products listed, how many were bought later, and their share."""
    kinds = F.array(
        *[F.struct(F.lit(k).alias("kind"), F.col(f"{k}_size").cast("long").alias("size"), F.col(f"{k}_hits").alias("hits")) for k in KINDS]
    )
    rows = scored.select(F.explode(kinds).alias("k")).select("k.*")
    return rows.groupBy("kind").agg(
        F.count_if(F.col("size") > 0).alias("customers"),
        F.sum("size").alias("recommended"),
        F.sum("hits").alias("hits"),
        F.try_divide(F.sum("hits"), F.sum("size")).alias("hit_rate"),
        F.try_divide(F.count_if(F.col("hits") > 0), F.count_if(F.col("size") > 0)).alias("customers_with_a_hit"),
    )


def past_recommendations(past: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """The personal lists of past lines, written once; ``totals`` are their :func:`purchase_totals`, if at hand."""
    baskets = reliable_checkpoint(B.baskets(past))
    n = baskets.count()
    rules = B.association_rules(reliable_checkpoint(B.frequent_itemsets(baskets, n_baskets=n)), n)
    return reliable_checkpoint(recommendation_lists(purchase_totals(past) if totals is None else totals, rules))
