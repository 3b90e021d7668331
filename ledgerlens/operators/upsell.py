"""Upsell: popular products on which some customer spent more than this customer ever did.

With T the customer-product totals, each product has ``top_amount`` (its
largest total in T) and ``popularity`` (its number of customers).  Each
customer c has m, its largest total in T.  c's candidates are the products with
``top_amount > m``, products c already bought included; the top ``n`` by
popularity, then top_amount (both descending), then product name are
recommended.

Plan: customers are never compared with every product.  Each product gets the
range of customer maxima for which it is in the top n (a prefix scan over the
ranking), and customers join those ranges through buckets of their maximum
(see ``_upsell_by_levels``), which costs about customers x n.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators.aggregates import customer_max_spend, product_stats
from ledgerlens.session import reliable_checkpoint, ship_library

TOP_N = 5
# Distinct amounts in an interval that candidates are counted in.
LEVELS = 1000

NO_HISTORY = "no_history"
NO_OPPORTUNITY = "no_opportunity"
OK = "ok"


def _ranking():
    return [F.col("popularity").desc(), F.col("top_amount").desc(), F.col(S.PRODUCT).asc()]


def _cut_values(stats: DataFrame, n: int) -> DataFrame:
    """Add ``_cut``: the n-th largest top_amount among the better-ranked products.

    A prefix scan in ranking order: products are range partitioned on the
    ranking and checkpointed; each partition's n largest top_amounts are
    combined into the carry of every later partition (partitions x n values);
    then every partition scans its own rows once.
    """
    spark = stats.sparkSession
    ship_library(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(
        stats.select(S.PRODUCT, "top_amount", "popularity")
        .repartitionByRange(parts, *_ranking())
        .sortWithinPartitions(*_ranking())
        .withColumn("_pid", F.spark_partition_id())
    )
    w = Window.partitionBy("_pid").orderBy(F.col("top_amount").desc())
    summaries = (
        ranged.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .groupBy("_pid")
        .agg(F.collect_list("top_amount").alias("_top"))
        .collect()
    )
    tops = {row["_pid"]: list(row["_top"]) for row in summaries}
    carry = {}
    running: list[float] = []
    for pid in range(parts):
        carry[pid] = list(running)
        running = sorted(running + tops.get(pid, []), reverse=True)[:n]

    def scan(batches):
        import bisect

        import pandas as pd

        state = None
        for pdf in batches:
            if pdf.empty:
                continue
            cuts = []
            for pid, amount in zip(pdf["_pid"], pdf["top_amount"]):
                if state is None:
                    state = sorted(carry.get(int(pid), []))
                cuts.append(state[-n] if len(state) >= n else float("-inf"))
                bisect.insort(state, float(amount))
                if len(state) > n:
                    state.pop(0)
            yield pd.DataFrame(
                {
                    S.PRODUCT: pdf[S.PRODUCT],
                    "top_amount": pdf["top_amount"],
                    "popularity": pdf["popularity"],
                    "_cut": cuts,
                }
            )

    out_schema = "product string, top_amount double, popularity long, _cut double"
    return ranged.mapInPandas(scan, out_schema)


def _upsell_by_levels(maxima: DataFrame, stats: DataFrame, n: int = TOP_N) -> DataFrame:
    """Customer maxima joined to the products that can reach their top n.

    A product can be in a customer's top n only if fewer than n better-ranked
    products also qualify.  With ``cut`` the n-th largest top_amount among the
    better-ranked products (minus infinity when fewer than n exist), product p
    is in the top n of exactly the customers with ``cut <= m < top_amount``;
    every m lies in at most n such intervals.  The intervals are joined to the
    customers through buckets of m cut at approximate quantiles of the
    customer maxima (so buckets hold similar numbers of customers): each
    interval is exploded over the buckets it touches, which stays within n
    rows per bucket plus the interval ends, and customers join on their
    bucket.  Only the bucket boundaries (a bounded number) reach the Spark driver.
    """
    intervals = _cut_values(stats, n)
    buckets = max(1, int(maxima.sparkSession.sparkContext.defaultParallelism) * 64)
    probabilities = [i / buckets for i in range(1, buckets)]
    inner = sorted(set(maxima.approxQuantile("max_amount", probabilities, 1.0 / (10 * buckets))))
    finite = [v for v in inner if v not in (float("-inf"), float("inf"))]
    # Without customers, or with few, one boundary still makes two valid buckets.
    splits = [float("-inf")] + (finite or [0.0]) + [float("inf")]
    bucketizer = Bucketizer(
        splitsArray=[splits, splits],
        inputCols=["_cut", "top_amount"],
        outputCols=["_first_bucket", "_last_bucket"],
        handleInvalid="keep",
    )
    bounded = bucketizer.transform(intervals)
    spread = bounded.select(
        S.PRODUCT,
        "top_amount",
        "popularity",
        "_cut",
        F.explode(F.sequence(F.col("_first_bucket").cast("int"), F.col("_last_bucket").cast("int"))).alias("_bucket"),
    )
    keyed = Bucketizer(splits=splits, inputCol="max_amount", outputCol="_b", handleInvalid="keep").transform(maxima)
    keyed = keyed.withColumn("_bucket", F.col("_b").cast("int")).drop("_b")
    return (
        keyed.join(spread, "_bucket")
        .where((F.col("top_amount") > F.col("max_amount")) & (F.col("_cut") <= F.col("max_amount")))
        .drop("_bucket", "_cut")
    )


def recommend_upsell(totals: DataFrame, n: int = TOP_N, clients: DataFrame | None = None) -> DataFrame:
    """One row per (client, rank): product, amount (= top_amount), popularity.

    ``clients`` restricts the answer to some clients; product statistics
    always come from every client's totals.
    """
    maxima = customer_max_spend(totals)
    if clients is not None:
        maxima = maxima.join(clients.select(S.CLIENT), S.CLIENT, "left_semi")
    cand = _upsell_by_levels(maxima, product_stats(totals), n)
    w = Window.partitionBy(S.CLIENT).orderBy(*_ranking())
    ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        S.CLIENT,
        F.col("rank").cast("long").alias("rank"),
        S.PRODUCT,
        F.col("top_amount").alias(S.AMOUNT),
        F.col("popularity").cast("long").alias("popularity"),
    )


def upsell_lists(recommendations: DataFrame) -> DataFrame:
    """Each client's recommendations as one array of records ordered by rank."""
    rec = F.struct(
        F.col("rank").cast("long").alias("rank"),
        F.col(S.PRODUCT).alias(S.PRODUCT),
        F.col(S.AMOUNT).cast("double").alias(S.AMOUNT),
        F.col("popularity").cast("long").alias("popularity"),
    )
    return recommendations.groupBy(S.CLIENT).agg(F.sort_array(F.collect_list(rec)).alias("recommendations"))


def products_above(maxima: DataFrame, stats: DataFrame) -> DataFrame:
    """Per client: how many products have ``top_amount`` strictly above its ``max_amount``.

    The distinct amounts are packed into intervals of about ``LEVELS`` each, with
    the number of products in all higher intervals.  A client looks up its own
    interval and counts there; neither clients nor products are ranked.
    """
    levels = reliable_checkpoint(stats.groupBy("top_amount").agg(F.count(F.lit(1)).alias("n")))
    intervals = levels.count() // LEVELS + 1
    shares = [i / intervals for i in range(1, intervals)] or [0.5]
    edges = [float("-inf"), *sorted(set(levels.approxQuantile("top_amount", shares, 0.1 / intervals)) or [0.0]), float("inf")]

    def place(df: DataFrame, amount: str) -> DataFrame:
        return Bucketizer(splits=edges, inputCol=amount, outputCol="_i").transform(df).withColumn("_i", F.col("_i").cast("int"))

    packed = place(levels, "top_amount").groupBy("_i").agg(F.sum("n").alias("_n"), F.collect_list(F.struct("top_amount", "n")).alias("_levels"))
    every = maxima.sparkSession.range(len(edges) - 1).select(F.col("id").cast("int").alias("_i")).join(packed, "_i", "left")
    higher = Window.orderBy(F.desc("_i")).rowsBetween(Window.unboundedPreceding, -1)
    table = every.select("_i", "_levels", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_higher"))
    here = F.aggregate(
        F.coalesce("_levels", F.array()),
        F.lit(0).cast("long"),
        lambda total, level: total + F.when(level["top_amount"] > F.col("max_amount"), level["n"]).otherwise(F.lit(0)),
    )
    clients = place(maxima.where(F.col("max_amount").isNotNull()), "max_amount")
    return clients.join(table, "_i").select(S.CLIENT, "max_amount", (F.col("_higher") + here).cast("long").alias("candidates"))


def upsell_status(totals: DataFrame, clients: DataFrame) -> DataFrame:
    """For each distinct requested client: no_history, no_opportunity or ok, and the candidate count."""
    wanted = clients.select(S.CLIENT).where(F.col(S.CLIENT).isNotNull()).distinct()
    maxima = customer_max_spend(totals).join(wanted, S.CLIENT, "left_semi")
    above = products_above(maxima, product_stats(totals))
    counted = wanted.join(above, S.CLIENT, "left")
    status = (
        F.when(F.col("max_amount").isNull(), F.lit(NO_HISTORY))
        .when(F.col("candidates") == 0, F.lit(NO_OPPORTUNITY))
        .otherwise(F.lit(OK))
    )
    return counted.select(
        S.CLIENT, status.alias("status"), F.coalesce(F.col("candidates"), F.lit(0)).cast("long").alias("candidates")
    )
