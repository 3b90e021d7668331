"""Customers grouped by when they first bought and by how they buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators.aggregates import EXACT, with_month
from ledgerlens.operators.customers import attach_scalars
from ledgerlens.session import reliable_checkpoint

SEGMENTS = 4
SEGMENT_FEATURES = ["total_quantity", "total_amount", "purchase_frequency"]
SEED = 42


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Active customers and spend per month of first purchase and months since then.

    Every cohort has a row for each month up to the latest sale, also for months
    in which none of its customers bought.
    """
    # One row per customer and month, so that no customer is large in what follows.
    active = (
        with_month(sales)
        .where(F.col(S.CLIENT).isNotNull() & F.col(S.YEAR_MONTH).isNotNull())
        .groupBy(S.CLIENT, S.YEAR_MONTH)
        .agg(F.sum(F.col(S.AMOUNT).cast(EXACT)).alias(S.AMOUNT))
        .withColumn("cohort_month", F.min(S.YEAR_MONTH).over(Window.partitionBy(S.CLIENT)))
    )
    months = F.months_between(S.YEAR_MONTH, "cohort_month").cast("long")
    observed = reliable_checkpoint(
        active.groupBy("cohort_month", months.alias("months_since")).agg(
            F.count(F.lit(1)).alias("active_clients"), F.sum(S.AMOUNT).alias(S.AMOUNT)
        )
    )
    # In its first month all of a cohort is active.
    sizes = observed.where(F.col("months_since") == 0).select("cohort_month", F.col("active_clients").alias("clients"))
    last = observed.agg(F.max(F.add_months("cohort_month", F.col("months_since").cast("int"))).alias("last_month"))
    span = F.months_between("last_month", "cohort_month").cast("long")
    grid = attach_scalars(sizes, last).select(
        "cohort_month", F.explode(F.sequence(F.lit(0).cast("long"), span)).alias("months_since"), "clients"
    )
    active_clients = F.coalesce("active_clients", F.lit(0))
    return grid.join(observed, ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        "months_since",
        "clients",
        active_clients.alias("active_clients"),
        (active_clients / F.col("clients")).alias("retention"),
        F.coalesce(F.col(S.AMOUNT).cast("double"), F.lit(0.0)).alias(S.AMOUNT),
    )


def customer_segments(features: DataFrame, segments: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Customers in ``segments`` groups of like quantity, spend and frequency; group 1 spends most on average.

    Clusters are found by k-means on the standardised logarithms of the
    features.  Customers with equal features share a segment; with fewer distinct
    customers than segments, each is a segment of its own.
    """
    spark = features.sparkSession
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in SEGMENT_FEATURES]
    # Starting points are drawn by partition and row order: fixed by the customer's name.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = reliable_checkpoint(
        features.select(S.CLIENT, *SEGMENT_FEATURES, *logs).repartition(parts, S.CLIENT).sortWithinPartitions(S.CLIENT)
    )
    names = [f"log_{c}" for c in SEGMENT_FEATURES]
    if placed.select(*names).distinct().limit(segments).count() < segments:
        clustered = placed.withColumn("cluster", F.struct(*names))
    else:
        vectors = VectorAssembler(inputCols=names, outputCol="logs").transform(placed)
        points = StandardScaler(inputCol="logs", outputCol="scaled", withMean=True).fit(vectors).transform(vectors)
        means = KMeans(k=segments, featuresCol="scaled", predictionCol="cluster", maxIter=200, tol=1e-6, seed=seed)
        clustered = means.fit(points).transform(points)
    found = clustered.select(S.CLIENT, "cluster", *SEGMENT_FEATURES)
    spend = found.groupBy("cluster").agg(F.avg("total_amount").alias("mean_amount"))
    order = Window.orderBy(F.col("mean_amount").desc(), "cluster")
    numbers = spend.select("cluster", F.row_number().over(order).alias("segment"))
    return found.join(F.broadcast(numbers), "cluster").select(S.CLIENT, "segment", *SEGMENT_FEATURES)


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Number of customers and mean features per segment."""
    means = [F.avg(c).alias(f"mean_{c}") for c in SEGMENT_FEATURES]
    return segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), *means)
