"""Joining rows back to facts about their group when one group may hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups with more than one in so many rows count as large.  There can't be more of them than this.
LARGE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, members: str, spread: str) -> DataFrame:
    """Left join of ``rows`` with ``groups`` on ``key``, without sending a large group's rows to one task.

    ``groups`` has one row per key and ``members``, the number of rows it stands
    for.  The few large groups are broadcast, and their rows are dealt by
    ``spread``, a column that tells rows apart, when the others meet their groups.
    Adds the columns of ``groups`` except ``members``; they are null without a group.
    """
    facts = F.struct(*[c for c in groups.columns if c not in (key, members)])
    total = groups.agg(F.sum(members)).first()[0] or 0
    large = groups.where(F.col(members) > total / LARGE).select(key, facts.alias("_large"))
    small = groups.where(F.col(members) <= total / LARGE).select(key, facts.alias("_small"), F.lit(0).cast("long").alias("_deal"))
    dealt = rows.join(F.broadcast(large), key, "left").withColumn(
        "_deal", F.when(F.col("_large").isNull(), F.lit(0)).otherwise(F.xxhash64(spread))
    )
    joined = dealt.join(small, [key, "_deal"], "left").withColumn("_group", F.coalesce("_large", "_small"))
    return joined.select(*rows.columns, "_group.*")
