"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random sign flips and fast Hadamard transforms, and hashed
to the coordinate axis it then lies closest to.  Vectors at a small angle
mostly pick the same axis.  A bucket is a pair of such axes; a vector is entered
in several tables, and in each table also in its next-best bucket (multiprobe),
so that few close pairs never meet.  Pairs that meet are compared exactly.

Large buckets are split into blocks that are compared two by two in separate
tasks.  A task sends on the number of links of each vector and just enough links
to keep its groups connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.session import reliable_checkpoint, ship_library
from ledgerlens.sources.tables import read_table

MIN_COSINE = 0.95
TABLES = 6
# Vectors compared with each other at once.
BLOCK = 1024
SEED = 11


def _turn(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation: three rounds of sign flips and fast Hadamard transforms."""
    for flip in signs:
        x = x * flip
        width = 1
        while width < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, width)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
            width *= 2
    return x


def bucket_keys(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Two bucket keys per table for every row: the closest bucket and the next.

    A bucket is the pair of axes closest to two rotations of the vector; the next
    one replaces the axis that won by less with its runner-up.
    """
    n, dims = vectors.shape
    size = 1 << max(1, (dims - 1).bit_length())
    padded = np.zeros((n, size), np.float64)
    padded[:, :dims] = vectors
    rng = np.random.default_rng(SEED)
    keys = np.empty((n, tables, 2), np.int64)
    row = np.arange(n)
    for table in range(tables):
        best, second, margin = [], [], []
        for _ in range(2):
            turned = _turn(padded, rng.choice([-1.0, 1.0], (3, size)))
            strength = np.abs(turned)
            top = np.argpartition(strength, size - 2, axis=1)[:, -2:]
            swap = strength[row, top[:, 0]] > strength[row, top[:, 1]]
            winner, runner = np.where(swap, top[:, 0], top[:, 1]), np.where(swap, top[:, 1], top[:, 0])
            best.append(2 * winner + (turned[row, winner] < 0))
            second.append(2 * runner + (turned[row, runner] < 0))
            margin.append((strength[row, winner] - strength[row, runner]) / np.maximum(strength[row, winner], 1e-300))
        weaker = margin[0] <= margin[1]
        base = table * (2 * size) ** 2
        keys[:, table, 0] = base + best[0] * 2 * size + best[1]
        keys[:, table, 1] = base + np.where(weaker, second[0], best[0]) * 2 * size + np.where(weaker, best[1], second[1])
    return keys


def _met_before(keys: np.ndarray, rows: np.ndarray, columns: np.ndarray, key: int) -> np.ndarray:
    """Whether row and column vectors share a bucket with a smaller key than this one."""
    met = np.zeros((len(rows), len(columns)), bool)
    for table in range(keys.shape[1]):
        for i in range(2):
            left = keys[rows, table, i]
            for j in range(2):
                met |= (left[:, None] == keys[columns, table, j]) & (left < key)[:, None]
    return met


def compare_block(
    key: int, pair: tuple[int, int], ids: np.ndarray, copies: np.ndarray, side: np.ndarray, unit: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links within a block, or between two blocks, of a bucket.

    Returns parallel arrays: vector, the smallest vector of its group here, and
    its number of links, counting copies and leaving out pairs that an earlier
    bucket reports.
    """
    rows = np.flatnonzero(side == pair[0])
    columns = rows if pair[0] == pair[1] else np.flatnonzero(side == pair[1])
    close = unit[rows] @ unit[columns].T >= least
    if pair[0] == pair[1]:
        np.fill_diagonal(close, False)
    near, far = close.any(1), close.any(0)
    if not near.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, columns, close = rows[near], columns[far], close[near][:, far]
    keys = bucket_keys(unit)
    new = close & ~_met_before(keys, rows, columns, key)
    links = np.zeros(len(ids), np.int64)
    links[rows] = new @ copies[columns]
    if pair[0] != pair[1]:
        links[columns] = copies[rows] @ new
    label = ids.copy()
    while True:
        old = label.copy()
        label[rows] = np.minimum(label[rows], np.where(close, label[columns], np.iinfo(np.int64).max).min(1))
        label[columns] = np.minimum(label[columns], np.where(close, label[rows][:, None], np.iinfo(np.int64).max).min(0))
        if (old == label).all():
            break
    used = np.union1d(rows, columns)
    return ids[used], label[used], links[used]


def _bucket_links(classes: DataFrame, least: float) -> DataFrame:
    """``a``, ``b``, ``links``: partial link counts and connecting links from every bucket."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("unit")
            dims = np.diff(vectors.offsets.to_numpy())
            flat, starts = vectors.values.to_numpy(), vectors.offsets.to_numpy()[:-1]
            for size in np.unique(dims):
                at = np.flatnonzero(dims == size)
                keys = bucket_keys(flat[starts[at][:, None] + np.arange(size)]).reshape(len(at), -1)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": pa.array(np.repeat(batch.column("id").to_numpy()[at], keys.shape[1])),
                        "dims": pa.array(np.full(keys.size, size, np.int32)),
                        "key": pa.array(keys.ravel()),
                    }
                )

    entries = reliable_checkpoint(classes.select("id", "unit").mapInArrow(enter, "id long, dims int, key long"))
    # Only buckets in which vectors meet go on, and only then with the vectors.
    full = entries.groupBy("dims", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = (
        entries.join(full, ["dims", "key"])
        .withColumn("side", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("id", "dims", "key", "side", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))
    )
    group = ["dims", "key", "i", "j"]
    dealt = placed.join(classes, "id").repartition(*group).sortWithinPartitions(*group)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None

        def runs(table: pa.Table, last: bool):
            """Links of every whole run of equal group columns, and the run that may go on."""
            columns = np.stack([table.column(c).to_numpy().astype(np.int64) for c in group])
            ids, copies, side = (table.column(c).to_numpy().astype(np.int64) for c in ("id", "copies", "side"))
            edges = np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(0)) + 1
            bounds = [0, *edges.tolist(), table.num_rows]
            whole = len(bounds) - 1 if last else len(bounds) - 2
            flat = table.column("unit").combine_chunks()
            flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
            values, starts = flat.values.to_numpy(), flat.offsets.to_numpy()
            out = []
            for s, e in zip(bounds[:whole], bounds[1 : whole + 1]):
                if e - s > 1:
                    size, key, i, j = columns[:, s].tolist()
                    unit = values[starts[s] : starts[e]].reshape(e - s, size)
                    out.append(compare_block(key, (i, j), ids[s:e], copies[s:e], side[s:e], unit, least))
            a, b, links = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3
            found = pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b), "links": pa.array(links)})
            return found, table.slice(bounds[whole])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            found, waiting = runs(pa.concat_tables([waiting, table]) if waiting is not None else table, False)
            yield found
        if waiting is not None:
            yield runs(waiting, True)[0]

    return dealt.mapInArrow(compare, "a long, b long, links long")


def embedding_groups(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Two vectors are linked when their cosine, in double precision, is at least
    ``least``.  ``n_links`` counts the other rows linked to this one,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    that vector.  Equal vectors are searched once.  Vectors that are null, of
    length zero, or hold null, NaN or infinite components have no links, and
    vectors of different dimension never link.
    """
    ship_library(vectors.sparkSession)
    wide = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("wide", F.lit(0.0), lambda total, x: total + x * x))
    usable = F.forall("wide", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (norm > 0)
    rows = reliable_checkpoint(
        vectors.select("vec_id", wide.alias("wide"))
        .select("vec_id", F.when(usable, F.transform("wide", lambda x: x / norm)).alias("unit"))
    )
    classes = reliable_checkpoint(
        rows.where("unit IS NOT NULL").groupBy("unit").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    found = reliable_checkpoint(_bucket_links(classes, least))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b"))
    named = (
        classes.join(counts, "id", "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select(
            "unit",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        rows.join(named, "unit", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return embedding_groups(read_table(spark, folder, "embeddings"))
