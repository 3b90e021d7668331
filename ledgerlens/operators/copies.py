"""Bag helpers: collapse equal rows into counts and expand counts back into rows.

Collapsing is a partial + final aggregate, so a group of equal rows holding a
large share of a table is pre-aggregated map-side.  Where copies are rare, short
hashes are shuffled in place of whole rows.  Expanding emits the copies
in bounded chunks that are spread round-robin over tasks first, so no single
task produces a hot group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "copies"
COPY_INDEX = "copy_index"

# Largest number of rows one chunk expands into.
CHUNK = 10_000

# Bits of the filter that tells which rows may have copies; it takes 16 MB at most.
FILTER_BITS = 1 << 27


def count_copies(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct value of ``columns`` with its number of occurrences."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))


def count_rare_copies(df: DataFrame, columns: list[str]) -> DataFrame:
    """As :func:`count_copies`, for a stored table of which few rows have copies.

    Only a hash of every row is shuffled.  Rows whose hash no other row has are
    distinct; the others, and those that share a bit of the filter with them, are
    grouped by their values.  ``df`` is read three times and must be the same each time.
    """
    # Grouping takes -0.0 for 0.0, so a hash has to as well.
    numbers = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    row_hash = F.xxhash64(*[F.col(c) + F.lit(0.0) if c in numbers else F.col(c) for c in columns])
    bit = F.pmod(F.col("_ll_hash"), F.lit(FILTER_BITS))
    word, flag = F.shiftright(bit, 6), F.expr("shiftleft(1L, CAST(_ll_bit % 64 AS INT))")
    hashes = df.select(row_hash.alias("_ll_hash")).groupBy("_ll_hash").agg(F.count(F.lit(1)).alias("_ll_n"))
    shared = hashes.where(F.col("_ll_n") > 1).select(word.alias("_ll_word"), bit.alias("_ll_bit"))
    flags = shared.groupBy("_ll_word").agg(F.bit_or(flag).alias("_ll_flags"))
    hashed = df.select(*columns, row_hash.alias("_ll_hash")).select(*columns, word.alias("_ll_word"), bit.alias("_ll_bit"))
    rows = hashed.join(F.broadcast(flags), "_ll_word", "left")
    flagged = F.coalesce(F.col("_ll_flags").bitwiseAND(flag), F.lit(0)) != 0
    alone = rows.where(~flagged).select(*columns, F.lit(1).cast("long").alias(COPIES))
    return alone.unionByName(count_copies(rows.where(flagged), columns))


def expand_copies(counted: DataFrame, columns: list[str], first: int = 1, count_col: str = COPIES) -> DataFrame:
    """Rows ``first..copies`` of every counted row, with ``copy_index`` numbering them.

    ``first=2`` gives every copy after the first (n equal rows give n - 1).
    """
    total = F.col(count_col) - F.lit(first - 1)
    chunks = counted.where(total > 0).select(
        *columns,
        total.alias("_ll_total"),
        F.explode(F.sequence(F.lit(0), ((total - 1) / CHUNK).cast("long"))).alias("_ll_chunk"),
    )
    spread = chunks.repartition(int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    start = F.col("_ll_chunk") * CHUNK + F.lit(first)
    end = F.least(F.col("_ll_chunk") * CHUNK + F.lit(CHUNK), F.col("_ll_total")) + F.lit(first - 1)
    return spread.select(*columns, F.explode(F.sequence(start, end)).alias(COPY_INDEX))
