"""Customer profiles: lifetime value, ranking, segmentation and high-value labels."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators.aggregates import customer_features
from ledgerlens.session import reliable_checkpoint

AVG_MARGIN = 0.3
RETENTION_RATE = 0.5
HIGH_VALUE_QUANTILE = 0.8
# Intervals that values are counted in at once, and so few values that they are simply sorted.
HISTOGRAM_BUCKETS = 500
SMALL = 10_000


def _one_row_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_ll_one", F.lit(0))


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``df``.

    An equi-join on a constant key with the one-row side broadcast; the
    broadcast side holds exactly one row.
    """
    return _one_row_key(df).join(F.broadcast(_one_row_key(one_row)), "_ll_one").drop("_ll_one")


def lifetime_value(features: DataFrame, avg_margin: float = AVG_MARGIN, retention_rate: float = RETENTION_RATE) -> DataFrame:
    """clv = total_amount * avg_margin / (1 - retention_rate)."""
    if not 0 <= retention_rate < 1:
        raise ValueError("retention_rate must satisfy 0 <= rate < 1")
    factor = avg_margin / (1 - retention_rate)
    return features.withColumn("clv", F.col("total_amount") * F.lit(factor))


def clv(sales: DataFrame, avg_margin: float = AVG_MARGIN, retention_rate: float = RETENTION_RATE) -> DataFrame:
    return lifetime_value(customer_features(sales), avg_margin, retention_rate).select(S.CLIENT, "total_amount", "clv")


def top_customers(df: DataFrame, n: int = 10, by: str = "clv") -> DataFrame:
    """The n customers with the highest ``by``, ties by name; rank 1..n.

    A global top-k: Spark plans it as a per-partition top-k followed by a merge
    of n rows per partition (TakeOrderedAndProject).
    """
    top = df.orderBy(F.col(by).desc(), F.col(S.CLIENT).asc()).limit(n)
    w = Window.orderBy(F.col(by).desc(), F.col(S.CLIENT).asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), S.CLIENT, by)


def segmentation(features: DataFrame) -> DataFrame:
    """Spend against purchase frequency with a marker weight 20..200 scaled from quantity."""
    bounds = features.agg(F.min("total_quantity").alias("_qmin"), F.max("total_quantity").alias("_qmax"))
    joined = attach_scalars(features, bounds)
    span = F.col("_qmax") - F.col("_qmin")
    weight = F.when(span == 0, F.lit(20.0)).otherwise(
        F.lit(20.0) + F.lit(180.0) * (F.col("total_quantity") - F.col("_qmin")) / span
    )
    return joined.select(S.CLIENT, "total_amount", "purchase_frequency", "total_quantity", weight.alias("weight"))


def _narrow(values: DataFrame, value: str, rank: int) -> tuple[float, float, int] | float:
    """The value with ``rank`` rows below it, or the open interval it lies in and the rank within that."""
    shares = [i / HISTOGRAM_BUCKETS for i in range(1, HISTOGRAM_BUCKETS)]
    (cuts,) = values.agg(F.percentile_approx(value, shares, 10 * HISTOGRAM_BUCKETS)).first()
    edges = [float("-inf"), *sorted(set(cuts)), float("inf")]
    bucket = Bucketizer(splits=edges, inputCol=value, outputCol="_bucket").transform(values)
    on_edge = F.col(value) == F.element_at(F.lit(edges), F.col("_bucket").cast("int") + 1)
    counts = bucket.groupBy(F.col("_bucket").cast("int").alias("i"), (~on_edge).alias("inside")).count().collect()
    for i, inside, count in sorted(map(tuple, counts)):
        if rank < count:
            return (edges[i], edges[i + 1], rank) if inside else edges[i]
        rank -= count
    raise ValueError("fewer rows than the rank asked for")


def order_statistic(values: DataFrame, value: str, rank: int) -> float:
    """The value with exactly ``rank`` rows before it in ascending order, without sorting them.

    Every round counts the rows between approximate quantiles, which leaves a
    small part of them to look at.
    """
    left = values.select(F.col(value).cast("double").alias(value))
    while left.limit(SMALL + 1).count() > SMALL:
        found = _narrow(left, value, rank)
        if isinstance(found, float):
            return found
        low, high, rank = found
        left = left.where((F.col(value) > low) & (F.col(value) < high))
    return sorted(row[0] for row in left.collect())[rank]


def exact_quantile(values: DataFrame, value: str, q: float) -> DataFrame:
    """Exact quantile with linear interpolation (numpy's default): one row of ``customers`` and ``threshold``.

    ``values`` is read several times, so it should be a stored table.  Without
    rows the threshold is null.
    """
    n = values.count()
    threshold = None
    if n:
        place = q * (n - 1)
        rank = int(place)
        threshold = order_statistic(values, value, rank)
        if place > rank:
            above = F.col(value) > threshold
            not_above, following = values.agg(F.count_if(~above), F.min(F.when(above, F.col(value)))).first()
            upper = threshold if not_above > rank + 1 else following
            threshold += (place - rank) * (upper - threshold)
    return values.sparkSession.createDataFrame([(n, threshold)], "customers long, threshold double")


def spend_threshold(features: DataFrame, quantile: float = HIGH_VALUE_QUANTILE) -> DataFrame:
    """Exact interpolated quantile of customer total spend."""
    return exact_quantile(reliable_checkpoint(features.select("total_amount")), "total_amount", quantile)


def label_high_value(features: DataFrame, quantile: float = HIGH_VALUE_QUANTILE) -> DataFrame:
    """Adds ``high_value``: 1 when total spend is strictly above the quantile.

    The features are written to the shared folder first, so the lines behind
    them are read once for the threshold, the labels and whatever follows.
    """
    features = reliable_checkpoint(features)
    threshold = exact_quantile(features, "total_amount", quantile).select("threshold")
    joined = attach_scalars(features, threshold)
    label = F.when(F.col("total_amount") > F.col("threshold"), F.lit(1)).otherwise(F.lit(0)).cast("int")
    return joined.withColumn("high_value", label).drop("threshold")


def customer_scorecard(sales: DataFrame) -> DataFrame:
    """Features, lifetime value, segmentation weight and high-value label per customer."""
    labelled = label_high_value(customer_features(sales))
    seg = segmentation(labelled).select(S.CLIENT, "weight")
    return (
        lifetime_value(labelled)
        .join(seg, S.CLIENT)
        .select(
            S.CLIENT, "total_quantity", "total_amount", "purchase_frequency", "clv", "weight", "high_value"
        )
    )


# Approximate variants for very large tables: bounded memory per group,
# one pass, and a stated error.

APPROX_RELATIVE_SD = 0.01
APPROX_QUANTILE_ACCURACY = 10_000
# A sketch with that error has 2^14 registers, and counts up to so many values by the number of registers in use.
REGISTER_BITS = 14
SKETCH_FROM = 11_500


def approx_spend_threshold(features: DataFrame, quantile: float = HIGH_VALUE_QUANTILE) -> DataFrame:
    """Quantile of customer spend with rank error at most n / accuracy (0.01% of n)."""
    return features.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.percentile_approx("total_amount", quantile, APPROX_QUANTILE_ACCURACY).cast("double").alias("threshold"),
    )


def approx_product_reach(sales: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per product (about 1% relative error)."""
    return (
        sales.where(F.col(S.PRODUCT).isNotNull())
        .groupBy(S.PRODUCT)
        .agg(F.approx_count_distinct(S.CLIENT, APPROX_RELATIVE_SD).cast("long").alias("approx_clients"))
    )


def approx_purchase_frequency(sales: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct invoices per client (about 1% relative error).

    A sketch takes some 10 KB, which is too much for every client of a large table.
    While few of a sketch's registers are in use, their number alone gives the
    estimate, so only clients with more than ``SKETCH_FROM`` invoices get a sketch.
    """
    named = sales.where(F.col(S.CLIENT).isNotNull())
    register = F.when(F.col(S.INVOICE).isNotNull(), F.shiftrightunsigned(F.xxhash64(S.INVOICE), 64 - REGISTER_BITS).cast("int"))
    used = reliable_checkpoint(named.groupBy(S.CLIENT).agg(F.count_distinct(register).alias("used")))
    registers = float(1 << REGISTER_BITS)
    estimate = F.lit(registers) * F.log(F.lit(registers) / (F.lit(registers) - F.col("used")))
    small = (F.col("used") < registers) & (estimate <= SKETCH_FROM)
    # At most one client for every SKETCH_FROM lines.
    large = F.broadcast(used.where(~F.coalesce(small, F.lit(False))).select(S.CLIENT))
    sketched = named.join(large, S.CLIENT, "left_semi").groupBy(S.CLIENT).agg(F.approx_count_distinct(S.INVOICE, APPROX_RELATIVE_SD))
    return used.where(small).select(S.CLIENT, F.round(estimate).cast("long").alias("approx_invoices")).union(sketched)
