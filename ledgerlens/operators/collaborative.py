"""Collaborative filtering: each line's quantity as a customer's rating of a product.

Model: estimate = global mean + client bias + product bias + the dot product
of client and product factor vectors, clipped to the rating scale
[0, scale_max] (Koren, Bell and Volinsky, 2009).  Biases are damped means of
the residuals, computed by aggregation; the factors come from MLlib's ALS
fitted on what the biases leave over, averaged per client and product.  A client or product missing from the
training rows contributes no bias and no factors.

Names are mapped to compact 32-bit ids by their rank in sorted order
(``global_positions``), which is the same for any partitioning and never
collides, unlike a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators.copies import COPY_INDEX, count_copies, expand_copies
from ledgerlens.operators.customers import attach_scalars
from ledgerlens.operators.propensity import SEED, TEST_SIZE, split_flag
from ledgerlens.operators.ranking import global_positions
from ledgerlens.session import reliable_checkpoint, ship_library

RANK = 100
# Each ALS iteration solves the factors exactly; on the bias residuals the
# held-out error settles within a few iterations (measured equal to four
# decimals at 5 and 15 iterations).
MAX_ITER = 5
REG_PARAM = 0.5
CLIENT_BIAS_DAMPING = 15.0
PRODUCT_BIAS_DAMPING = 10.0
TOP_N = 5
EXACT_RATING = "decimal(38,18)"

# Clients that meet the catalogue together in one task.
GROUP_CLIENTS = 50_000

# Scores a task holds at once.
SCORES_AT_ONCE = 5_000_000

# Decimals of an estimate that are the same on every run.
DECIMALS = 4


def ratings(sales: DataFrame) -> DataFrame:
    """One row per line with both names: client, product, rating = quantity, and scale_max."""
    scale = sales.agg(F.max(S.QUANTITY).cast("double").alias("scale_max"))
    rated = sales.where(F.col(S.CLIENT).isNotNull() & F.col(S.PRODUCT).isNotNull()).select(
        S.CLIENT, S.PRODUCT, F.col(S.QUANTITY).cast("double").alias("rating")
    )
    return attach_scalars(rated, scale)


def name_ids(names: DataFrame, column: str) -> DataFrame:
    """Distinct names of ``column`` with ids 0..n-1 (rank in code-point order)."""
    distinct = names.select(column).where(F.col(column).isNotNull()).distinct()
    ranked = global_positions(distinct, [column], position="id")
    return ranked.select(column, F.col("id").cast("int").alias("id"))


def rating_ids(rated: DataFrame) -> DataFrame:
    """kind (client or product), name and id for every rated name."""
    clients = name_ids(rated, S.CLIENT).select(F.lit("client").alias("kind"), F.col(S.CLIENT).alias("name"), "id")
    products = name_ids(rated, S.PRODUCT).select(F.lit("product").alias("kind"), F.col(S.PRODUCT).alias("name"), "id")
    return clients.unionByName(products)


def rating_split(rated: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Every rating row with ``is_test`` from a seeded hash of the row and its copy number.

    Equal rows are numbered 1..n (by expanding their counts, which spreads a
    hot group over tasks), so equal rows can fall on different sides while the
    split stays the same for any partitioning.
    """
    cols = [S.CLIENT, S.PRODUCT, "rating", "scale_max"]
    counted = count_copies(rated.select(*cols), cols)
    rows = expand_copies(counted, cols)
    flag = split_flag([S.CLIENT, S.PRODUCT, "rating", COPY_INDEX], test_size, seed)
    return rows.select(*cols, flag.alias("is_test"))


@dataclass
class FactorModel:
    mean: float
    scale_max: float
    client_bias: DataFrame  # client_name, b_client
    product_bias: DataFrame  # product, b_product
    client_factors: DataFrame  # client_name, cf (array<float>)
    product_factors: DataFrame  # product, pf (array<float>)


def rating_sums(rating: str = "rating") -> list[Column]:
    """Aggregates that a client and product need for the model: the ``total`` of their ratings and how many (``n``).

    Sums are exact decimals, so that the biases do not depend on row order.
    """
    return [F.sum(F.col(rating).cast("double").cast(EXACT_RATING)).alias("total"), F.count(F.lit(1)).alias("n")]


def fit_factors(train: DataFrame, **options) -> FactorModel:
    """The model of single ratings: client_name, product, rating and scale_max.  See :func:`fit_totals`."""
    # One row per client and product from here on: however many lines a client
    # has, it weighs no more than the catalogue.
    pairs = train.groupBy(S.CLIENT, S.PRODUCT).agg(*rating_sums(), F.max("scale_max").alias("scale_max"))
    return fit_totals(reliable_checkpoint(pairs), **options)


def fit_totals(
    pairs: DataFrame,
    rank: int = RANK,
    reg_param: float = REG_PARAM,
    max_iter: int = MAX_ITER,
    seed: int = SEED,
) -> FactorModel:
    """Fit biases by aggregation and factors by ALS on the residual ratings.

    ``pairs`` is a stored table with a row per client_name and product, the sums of
    :func:`rating_sums` and scale_max.  Without ratings every estimate is 0.
    """
    stats = pairs.agg(F.sum("total").alias("total"), F.sum("n").alias("n"), F.max("scale_max").alias("scale_max")).first()
    mu = float(stats["total"] / stats["n"]) if stats["n"] else 0.0
    scale_max = float(stats["scale_max"]) if stats["scale_max"] is not None else 0.0
    above_mean = F.sum("total").cast("double") - F.sum("n") * F.lit(mu)
    product_bias = reliable_checkpoint(
        pairs.groupBy(S.PRODUCT).agg((above_mean / (F.lit(PRODUCT_BIAS_DAMPING) + F.sum("n"))).alias("b_product"))
    )
    with_pb = pairs.join(product_bias, S.PRODUCT)
    explained = F.sum((F.col("b_product") * F.col("n")).cast(EXACT_RATING)).cast("double")
    client_bias = reliable_checkpoint(
        with_pb.groupBy(S.CLIENT).agg(
            ((above_mean - explained) / (F.lit(CLIENT_BIAS_DAMPING) + F.sum("n"))).alias("b_client")
        )
    )
    if not stats["n"]:
        factors = [pairs.sparkSession.createDataFrame([], f"{c} string, {f} array<float>") for c, f in ((S.CLIENT, "cf"), (S.PRODUCT, "pf"))]
        return FactorModel(mu, scale_max, client_bias, product_bias, *factors)
    client_ids = reliable_checkpoint(name_ids(client_bias, S.CLIENT))
    product_ids = reliable_checkpoint(name_ids(product_bias, S.PRODUCT))
    mean = F.col("total").cast("double") / F.col("n")
    residual = (
        with_pb.join(client_bias.join(client_ids.withColumnRenamed("id", "cid"), S.CLIENT), S.CLIENT)
        .join(product_ids.withColumnRenamed("id", "pid"), S.PRODUCT)
        .select("cid", "pid", (mean - F.lit(mu) - F.col("b_product") - F.col("b_client")).alias("residual"))
    )
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        userCol="cid",
        itemCol="pid",
        ratingCol="residual",
        seed=seed,
        nonnegative=False,
        implicitPrefs=False,
        coldStartStrategy="nan",
    )
    # In a fixed order, so that the solver adds up in the same order on every run; stored, as it reads them more than once.
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = als.fit(reliable_checkpoint(residual.repartition(parts, "cid").sortWithinPartitions("cid", "pid")))
    client_factors = model.userFactors.join(client_ids, model.userFactors["id"] == client_ids["id"]).select(
        S.CLIENT, F.col("features").alias("cf")
    )
    product_factors = model.itemFactors.join(product_ids, model.itemFactors["id"] == product_ids["id"]).select(
        S.PRODUCT, F.col("features").alias("pf")
    )
    return FactorModel(mu, scale_max, client_bias, product_bias, client_factors, product_factors)


def _dot(a: str, b: str):
    return F.aggregate(F.zip_with(F.col(a), F.col(b), lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def predict(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add ``estimate`` to rows holding client_name and product."""
    clients = model.client_bias.join(model.client_factors, S.CLIENT, "left")
    products = model.product_bias.join(model.product_factors, S.PRODUCT, "left")
    joined = pairs.join(clients, S.CLIENT, "left").join(products, S.PRODUCT, "left")
    dot = F.when(F.col("cf").isNotNull() & F.col("pf").isNotNull(), _dot("cf", "pf")).otherwise(F.lit(0.0))
    raw = F.lit(model.mean) + F.coalesce(F.col("b_client"), F.lit(0.0)) + F.coalesce(F.col("b_product"), F.lit(0.0)) + dot
    clean = F.when(F.isnan(raw) | raw.isNull(), F.lit(model.mean)).otherwise(raw)
    # The factors are 32-bit floats whose last digits depend on the order in
    # which the solver adds its contributions, which may differ between runs.
    estimate = F.round(F.least(F.greatest(clean, F.lit(0.0)), F.lit(model.scale_max)), DECIMALS)
    return joined.withColumn("estimate", estimate.cast("double")).drop("b_client", "b_product", "cf", "pf")


def heldout_predictions(split: DataFrame, model: FactorModel) -> DataFrame:
    """Estimates for the test rows: client_name, product, rating, estimate."""
    test = split.where(F.col("is_test")).select(S.CLIENT, S.PRODUCT, "rating")
    return predict(model, test)


def rmse_report(split: DataFrame, predictions: DataFrame) -> DataFrame:
    """test_rows, model RMSE and the RMSE of predicting the training mean."""
    mean = split.where(~F.col("is_test")).agg(F.avg("rating").alias("_mu"))
    scored = attach_scalars(predictions, mean)
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("estimate") - F.col("rating"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("_mu") - F.col("rating"), 2))).alias("baseline_rmse"),
    )


class _TopProducts:
    """The best products so far of a group of clients, who meet the products in order of falling norm."""

    def __init__(self, model_mean: float, scale_max: float, n: int):
        self.mean, self.top, self.n = model_mean, scale_max, n
        self.names: list[np.ndarray] = []
        self.parts: list[np.ndarray] = []

    def add_clients(self, names: np.ndarray, factors: np.ndarray, biases: np.ndarray) -> None:
        self.names.append(names)
        self.parts.append(np.column_stack([factors, biases]))

    def start(self) -> None:
        """All clients are here: prepare for products."""
        stacked = np.concatenate(self.parts)
        self.clients = np.concatenate(self.names)
        self.factors, self.base = stacked[:, :-1], self.mean + stacked[:, -1]
        self.norm = np.sqrt((self.factors**2).sum(1) + 1)
        self.floor = np.full(len(self.clients), -np.inf)
        self.best = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, object)
        self.width = 16

    def _estimate(self, raw: np.ndarray) -> np.ndarray:
        return np.round(np.clip(np.nan_to_num(raw, nan=self.mean), 0.0, self.top), DECIMALS)

    def add_products(self, names: np.ndarray, factors: np.ndarray, biases: np.ndarray) -> None:
        norm = np.sqrt((factors**2).sum(1) + biases**2)
        at = 0
        while at < len(names):
            part = slice(at, at + self.width)
            # No product from here on scores above this, by the norms; ties still count.
            reachable = self._estimate(self.base + self.norm * norm[at] * (1 + 1e-9) + 1e-9) >= self.floor
            open_clients = np.flatnonzero(reachable)
            if not len(open_clients):
                return
            raw = self.base[open_clients, None] + biases[None, part] + self.factors[open_clients] @ factors[part].T
            estimate = self._estimate(raw)
            row, column = np.nonzero(estimate >= self.floor[open_clients, None])
            self._merge(open_clients[row], estimate[row, column], names[part][column])
            at += self.width
            self.width = min(2 * self.width, max(16, SCORES_AT_ONCE // len(self.clients)))

    def _merge(self, client: np.ndarray, estimate: np.ndarray, product: np.ndarray) -> None:
        client, estimate, product = (np.concatenate(x) for x in zip(self.best, (client, estimate, product)))
        _, name_order = np.unique(product, return_inverse=True)
        order = np.lexsort((name_order, -estimate, client))
        client, estimate, product = client[order], estimate[order], product[order]
        place = np.arange(len(client)) - np.searchsorted(client, client)
        last = place == self.n - 1
        self.floor[client[last]] = estimate[last]
        self.best = tuple(x[place < self.n] for x in (client, estimate, product))

    def result(self) -> pa.RecordBatch:
        client, estimate, product = self.best
        rank = np.arange(len(client)) - np.searchsorted(client, client) + 1
        columns = {S.CLIENT: pa.array(self.clients[client], pa.string()), "rank": pa.array(rank, pa.int64())}
        return pa.RecordBatch.from_pydict({**columns, S.PRODUCT: pa.array(product, pa.string()), "estimate": pa.array(estimate, pa.float64())})


def recommend_products(model: FactorModel, n: int = TOP_N) -> DataFrame:
    """Top n products per client with training rows, by clipped estimate, ties by product.

    Clients are dealt into groups of bounded size, and every group meets the whole
    catalogue in one task, as a stream sorted by falling norm.  A dot product is at
    most the product of the norms, so once a client's n-th best estimate is out of
    reach for the next product, it is for all that follow.  Neither clients nor
    products pass through Spark's driver.
    """
    spark = model.client_factors.sparkSession
    ship_library(spark)
    clients = model.client_factors.join(model.client_bias, S.CLIENT, "left")
    products = model.product_factors.join(model.product_bias, S.PRODUCT, "left")
    bias = {name: F.coalesce(F.col(name), F.lit(0.0)) for name in ("b_client", "b_product")}
    n_clients = clients.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = max(-(-n_clients // GROUP_CLIENTS), min(tasks, -(-n_clients // 1000)), 1)
    group = F.pmod(F.xxhash64(S.CLIENT), F.lit(groups)).cast("int")
    squares = F.aggregate("pf", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    norm = F.sqrt(squares + bias["b_product"] * bias["b_product"])
    asking = clients.select(group.alias("group"), F.lit(float("-inf")).alias("place"), F.col(S.CLIENT).alias("name"), F.col("cf").alias("factors"), bias["b_client"].alias("bias"))
    offered = products.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), (-norm).alias("place"), F.col(S.PRODUCT).alias("name"), F.col("pf").alias("factors"), bias["b_product"].alias("bias")
    )
    dealt = asking.unionByName(offered).repartition(groups, "group").sortWithinPartitions("group", "place", "name")
    mean, scale_max = model.mean, model.scale_max

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found, started = None, None, False
        for batch in batches:
            keys = np.stack([batch.column("group").to_numpy(), ~np.isneginf(batch.column("place").to_numpy())], 1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for first, end in zip(edges, edges[1:]):
                if first == end:
                    continue
                part = batch.slice(first, end - first)
                names = part.column("name").to_numpy(zero_copy_only=False)
                factors = part.column("factors").flatten().to_numpy().astype(np.float64).reshape(len(part), -1)
                biases = part.column("bias").to_numpy()
                if keys[first, 0] != current:
                    if started:
                        yield found.result()
                    current, found, started = keys[first, 0], _TopProducts(mean, scale_max, n), False
                if not keys[first, 1]:
                    found.add_clients(names, factors, biases)
                elif found.names:
                    if not started:
                        found.start()
                        started = True
                    found.add_products(names, factors, biases)
        if started:
            yield found.result()

    return dealt.mapInArrow(rank, f"{S.CLIENT} string, rank long, {S.PRODUCT} string, estimate double")
