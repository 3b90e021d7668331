"""Distributed positions in a total order, without a single-partition window.

``global_positions`` numbers rows 0..n-1 in a given order.  Rows are range
partitioned on the order, so each task sorts only its own slice, and numbered
within their partition.  That table is written to the shared folder before
anything is counted: the range bounds come from a sample, and a second
evaluation could draw others.  Row counts of all earlier partitions, one row per
partition, are then added to each number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import reliable_checkpoint

# monotonically_increasing_id() holds the partition above this bit and the row
# number within the partition below it.
PARTITION_BIT = 33


def global_positions(
    df: DataFrame, order: list[Column | str], position: str = "position", num_partitions: int | None = None
) -> DataFrame:
    """Add ``position``: the 0-based rank of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is deterministic.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = reliable_checkpoint(
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number"))
    )
    partition = F.shiftright("number", PARTITION_BIT)
    counts = numbered.groupBy(partition.alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("partition", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    place = F.col("offset") + F.col("number").bitwiseAND(F.lit((1 << PARTITION_BIT) - 1))
    return numbered.join(F.broadcast(offsets), partition == F.col("partition")).select(
        "row.*", place.cast("long").alias(position)
    )
