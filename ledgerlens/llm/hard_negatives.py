"""Hard negatives for contrastive training, by exact integer inner products.

Vectors are quantised to integers, and their inner products are computed as
matrix products modulo several small primes.  Each prime is so small that a
product of residues fits the 24 exact bits of 32-bit floats, so the fast float
routines give exact residues; the Chinese remainder theorem joins them to the
signed 64-bit score.

Anchors and vectors are dealt into groups of bounded size, and every group of
anchors meets every group of vectors in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import reliable_checkpoint, ship_library
from ledgerlens.sources.tables import read_table

POSITIVES = 5
NEGATIVES = 10
# A negative's score lies between these percentages of its positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
SCALE = 256
# Bytes of vectors, and number of anchors, that one task compares.
GROUP_BYTES = 32 << 20
GROUP_ANCHORS = 1024

# Integers up to this size are exact in 32-bit floats.
EXACT = 1 << 24
# Components multiplied at once: more would leave too few primes.
SLICE = 4096
SMALLEST = np.iinfo(np.int64).min
LARGEST = np.iinfo(np.int64).max


def residue_primes(dims: int, bound: int) -> list[int]:
    """Odd primes whose product exceeds ``2 * bound + 1``, small enough for ``dims`` products of residues."""
    candidate = 2 * int(((EXACT - 1) / dims) ** 0.5) + 1
    primes, product = [], 1
    while product <= 2 * bound + 1:
        while candidate > 2 and any(candidate % d == 0 for d in range(3, int(candidate**0.5) + 1, 2)):
            candidate -= 2
        if candidate < 3:
            raise ValueError("vectors are too large for exact 64-bit scores")
        primes.append(candidate)
        product *= candidate
        candidate -= 2
    return primes


def _balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """``x`` modulo ``prime``, between -prime/2 and prime/2; ``x`` must be exact in its type."""
    for _ in range(2):  # The first quotient may round the wrong way near a half.
        x = x - prime * np.rint(x / x.dtype.type(prime))
    return x


def _residues(x: np.ndarray, prime: int) -> np.ndarray:
    return _balanced(np.fmod(x, prime), prime).astype(np.float32)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of whole numbers held as doubles, as exact 64-bit integers."""
    total = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, left.shape[1], SLICE):
        a, b = left[:, start : start + SLICE], right[:, start : start + SLICE]
        # The inner product is at most the product of the norms.
        norms = [float(np.sqrt((x * x).sum(1).max(initial=0.0))) for x in (a, b)]
        if not norms[0] * norms[1] < 2.0**56:
            raise ValueError("vectors are too large for exact 64-bit scores")
        primes = residue_primes(a.shape[1], int(norms[0] * norms[1] * (1 + 1e-9)) + 1)
        digits: list[np.ndarray] = []
        weight = 1
        for k, prime in enumerate(primes):
            digit = _balanced(_residues(a, prime) @ _residues(b, prime).T, prime)
            # Mixed radix: take off what the earlier digits stand for, then divide by the earlier primes.
            place = 1
            for earlier, d in zip(primes[:k], digits):
                step = place % prime
                digit = _balanced(digit - _balanced(d * np.float32(step), prime), prime)
                place *= earlier
            digit = _balanced(digit * np.float32(pow(weight % prime, -1, prime) if k else 1), prime)
            digits.append(digit)
            total += digit.astype(np.int64) * weight
            weight *= prime
    return total


def best_in_windows(
    anchors: np.ndarray,
    rows: np.ndarray,
    allowed: Callable[[slice], np.ndarray],
    low: np.ndarray,
    high: np.ndarray,
    count: int,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``count`` best rows of every anchor, in each of its score windows.

    ``low`` and ``high`` have one line per anchor and one column per window.
    ``allowed(part)`` tells which of a slice of rows each anchor may take.
    Returns for each window the arrays anchor, score and row; of equal scores the
    earlier rows win.
    """
    none = np.zeros(0, np.int64)
    best = [(none, none, none)] * low.shape[1]
    floor = low.copy()
    start, width = 0, 256
    while start < len(rows):
        part = slice(start, min(start + width, len(rows)))
        scores, may = exact_products(anchors, rows[part]), allowed(part)
        for w in range(low.shape[1]):
            at, column = np.nonzero(may & (scores >= floor[:, w, None]) & (scores <= high[:, w, None]))
            if not len(at):
                continue
            anchor, score, row = (np.concatenate(x) for x in zip(best[w], (at, scores[at, column], column + start)))
            order = np.lexsort((row, -score, anchor))
            anchor, score, row = anchor[order], score[order], row[order]
            place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
            # Later rows lose ties, so with a full list only higher scores matter.
            full = place == count - 1
            floor[anchor[full], w] = score[full] + 1
            best[w] = tuple(x[place < count] for x in (anchor, score, row))
        # With the best so far known, few of the rows that follow get through.
        start, width = part.stop, min(2 * width, max(256, (1 << 22) // len(anchors)))
    return best


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Quantised vectors, one per line; shorter ones end in zeros."""
    out = np.zeros((len(column), dims))
    row = 0
    for chunk in column.chunks:
        sizes = np.diff(chunk.offsets.to_numpy())
        values = np.floor(SCALE * chunk.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        at = np.repeat(np.arange(row, row + len(chunk)), sizes)
        out[at, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
        row += len(chunk)
    return out


def _longest(column: pa.ChunkedArray) -> int:
    return max((int(np.diff(c.offsets.to_numpy()).max(initial=0)) for c in column.chunks), default=0)


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy().astype(np.int64)


def _search(anchors: pa.Table, rows: pa.Table, low: np.ndarray, high: np.ndarray, count: int, same_label: bool):
    """Best rows of each window as (window, anchor line, score, vec_id)."""
    rows = rows.sort_by("vec_id")
    dims = max(1, _longest(anchors.column("embedding")), _longest(rows.column("embedding")))
    ids, labels = _numbers(rows, "vec_id"), _numbers(rows, "label")
    own, own_label = _numbers(anchors, "anchor_id"), _numbers(anchors, "label")

    def allowed(part: slice) -> np.ndarray:
        same = own_label[:, None] == labels[None, part]
        return same & (own[:, None] != ids[None, part]) if same_label else ~same

    left, right = _matrix(anchors.column("embedding"), dims), _matrix(rows.column("embedding"), dims)
    for window, (anchor, score, row) in enumerate(best_in_windows(left, right, allowed, low, high, count)):
        yield window, anchor, score, ids[row]


def _nearest_positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        every = np.full((len(anchors), 1), SMALLEST)
        ((_, anchor, score, ids),) = _search(anchors, rows, every, np.full_like(every, LARGEST), count, True)
        found = {"anchor_id": _numbers(anchors, "anchor_id")[anchor], "positive_score": score, "positive_id": ids}
        return pa.table(found)

    return search


def _negatives_in_windows(count: int, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        positives = anchors.column("positives").to_pylist()
        width = max(map(len, positives), default=0)
        # A window that no score fits stands for a missing positive.
        low, high = np.full((len(anchors), width), LARGEST), np.full((len(anchors), width), SMALLEST)
        ids, scores = np.zeros_like(low), np.zeros_like(low)
        for i, found in enumerate(positives):
            for j, positive in enumerate(found):
                score = positive["positive_score"]
                ids[i, j], scores[i, j] = positive["positive_id"], score
                low[i, j], high[i, j] = -(-least * score // 100), most * score // 100
        own = _numbers(anchors, "anchor_id")
        out = [
            pa.table(
                {
                    "anchor_id": own[anchor],
                    "positive_id": ids[anchor, window],
                    "negative_id": negative,
                    "positive_score": scores[anchor, window],
                    "negative_score": score,
                }
            )
            for window, anchor, score, negative in _search(anchors, rows, low, high, count, False)
        ]
        return pa.concat_tables(out)

    return search


def _first(found: DataFrame, group: list[str], score: str, identity: str, count: int) -> DataFrame:
    """The ``count`` highest scores of each group, numbered by ``rank``; ties by identity."""
    place = Window.partitionBy(*group).orderBy(F.desc(score), identity)
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least: int = LEAST_PERCENT,
    most: int = MOST_PERCENT,
) -> DataFrame:
    """Close vectors of other labels for every anchor and each of its nearest vectors of the same label.

    ``vectors`` has ``vec_id``, ``embedding`` and a whole-number ``label``;
    ``is_anchor`` is a condition on them.  A score is the inner product of the
    vectors, each component ``x`` taken as ``floor(256 * x)``.  An anchor's
    positives are the ``positives`` best-scoring other vectors of its label.
    Its negatives for one positive are the ``negatives`` best-scoring vectors of
    other labels with a score from ``least`` to ``most`` percent of the
    positive's.  Equal scores go by the smaller id.

    Rows with a null id, label, vector or component, or with a component that is
    not finite, take no part.  Of rows that share an id the one with the smallest
    label and vector counts.  Shorter vectors count as ending in zeros.  An anchor
    without positives, or a positive without negatives, has no rows.
    """
    ship_library(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in ("vec_id", "label", "embedding")])
    chosen = F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("v")
    rows = vectors.where(complete & finite).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(chosen)
    rows = reliable_checkpoint(rows.select("vec_id", "v.label", "v.embedding"))
    anchors = rows.where(is_anchor).toDF("anchor_id", "label", "embedding")

    size, queries = rows.agg(F.sum(4 * F.size("embedding")), F.count_if(is_anchor)).first()
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchor_groups = -(-queries // GROUP_ANCHORS) or 1
    row_groups = max(-(-(size or 0) // GROUP_BYTES), -(-tasks // anchor_groups))

    def meet(queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Every group of anchors with every group of rows, each pair of groups in one call."""
        parts = min(anchor_groups * row_groups, max(tasks, 10_000))

        def deal(table: DataFrame, key: str, own: str, groups: int, other: str, others: int) -> DataFrame:
            return (
                table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(groups)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
                .repartition(parts, "anchor_group", "row_group")
                .groupBy("anchor_group", "row_group")
            )

        left = deal(queries, "anchor_id", "anchor_group", anchor_groups, "row_group", row_groups)
        right = deal(rows, "vec_id", "row_group", row_groups, "anchor_group", anchor_groups)
        empty = pa.schema([(name.split()[0], pa.int64()) for name in schema.split(", ")]).empty_table()

        def compare(a: pa.Table, b: pa.Table) -> pa.Table:
            return search(a, b).select(empty.column_names) if len(a) and len(b) else empty

        return left.cogroup(right).applyInArrow(compare, schema)

    near = meet(anchors, _nearest_positives(positives), "anchor_id long, positive_score long, positive_id long")
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    windows = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_score", "positive_id")).alias("positives"))
    found = meet(
        anchors.join(windows, "anchor_id"),
        _negatives_in_windows(negatives, least, most),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_hard_negatives(spark, folder: str) -> DataFrame:
    """Hard negatives from all embeddings, with every hundredth vector as an anchor.

    Every seventh vector gets the next of the ten labels, so that some labels are wrong.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").withColumn("label", moved)
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
