"""Shards of nearly equal size in bytes, by histogram sort.

Documents are put in a fixed order, and shards are ranges of that order.  The
boundaries are found without sorting: the bytes below a set of candidate keys
are counted exactly in one pass over the partitions, the candidates are refined
around each wanted share, and this repeats until every boundary is within
tolerance.  Only then do rows move, once.

The order key is a hash of the text followed by a hash of the id.  Equal texts
are neighbours, so they mostly share a shard, yet a text that fills a third of
the corpus can still be divided.
"""

from __future__ import annotations

import bisect

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import global_positions
from ledgerlens.session import reliable_checkpoint
from ledgerlens.sources.tables import read_table

SHARDS = 16
# Largest error of a boundary, as a share of one shard's bytes.
TOLERANCE = 0.001
# Candidate keys counted per boundary and pass.
PROBES = 8
ID_BITS = 24
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def _below(key: Column, bounds: list[int]) -> Column:
    """Number of ascending ``bounds`` that are at most ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    middle = len(bounds) // 2
    right = _below(key, bounds[middle + 1 :]) + F.lit(middle + 1)
    return F.when(key < F.lit(bounds[middle]), _below(key, bounds[:middle])).otherwise(right)


def find_boundaries(sized: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[int]:
    """Keys that divide the rows of ``sized`` (``key``, ``size``) into ranges of nearly equal bytes.

    A shard holds the keys from one boundary up to the next.  A boundary is final
    when the bytes below it are within tolerance, or when no key lies between its
    candidates, so rows with equal keys stay together.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    wanted = [total * i / shards for i in range(1, shards)]
    # Per boundary: a key with at most, and one with at least, the wanted bytes below it.
    low = [(LOWEST, 0)] * len(wanted)
    high = [(HIGHEST, total)] * len(wanted)

    def nearest(i: int) -> tuple[int, int]:
        return min(low[i], high[i], key=lambda bound: abs(bound[1] - wanted[i]))

    while True:
        probes = set()
        for i, goal in enumerate(wanted):
            (a, _), (b, _) = low[i], high[i]
            if abs(nearest(i)[1] - goal) > tolerance * total / shards and b - a > 1:
                probes |= {a + (b - a) * k // (PROBES + 1) for k in range(1, PROBES + 1)} - {a, b}
        if not probes:
            return [nearest(i)[0] for i in range(len(wanted))]
        keys = sorted(probes)
        counted = {
            r["range"]: r
            for r in sized.groupBy(_below(F.col("key"), keys).alias("range"))
            .agg(F.sum("size").alias("bytes"), F.min("key").alias("least"), F.max("key").alias("most"))
            .collect()
        }
        below = 0
        for i, key in enumerate(keys):
            below += counted[i]["bytes"] if i in counted else 0
            for j, goal in enumerate(wanted):
                if below <= goal and low[j][0] < key:
                    low[j] = (key, below)
                if below >= goal and key < high[j][0]:
                    high[j] = (key, below)

        for j in range(len(wanted)):
            # Between neighbouring candidates, only keys that exist are worth trying.
            between = counted.get(bisect.bisect_right(keys, low[j][0]))
            if between:
                low[j] = (max(low[j][0], between["least"]), low[j][1])
                high[j] = (min(high[j][0], between["most"] + 1), high[j][1])


def shard_documents(documents: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``size`` is the text's UTF-8 bytes plus one for its end; null and empty texts
    have size 1.  Shards are numbered from 0 and slots from 0 within each shard.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    id_part = F.lit((1 << ID_BITS) - 1)
    key = F.xxhash64("text").bitwiseAND(F.lit(-(1 << ID_BITS))).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(id_part))
    sized = reliable_checkpoint(
        documents.select(
            "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), key.alias("key")
        )
    )
    shard = _below(F.col("key"), sorted(find_boundaries(sized, shards, tolerance))).cast("int")
    placed = global_positions(sized.withColumn("shard", shard), ["key", "doc_id"])
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def write_shards(documents: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the documents to one folder ``shard=N`` per shard under ``path``."""
    shard = placed.select("doc_id", "shard", "slot")
    documents.join(shard, "doc_id").write.partitionBy("shard").parquet(path)


def balanced_shards(spark, folder: str) -> DataFrame:
    """Shards of nearly equal bytes for all documents."""
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
