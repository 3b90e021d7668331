"""One master name for each customer and product whose spellings differ after cleaning.

Spellings are the same name when they are equal up to letter case, Unicode
compatibility forms and white space.  Accents, digits and punctuation count, so
that numbered branches of a chain stay apart.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.session import ship_library

KINDS = {"client": S.CLIENT, "product": S.PRODUCT}


def name_key(name: str) -> str:
    """What all spellings of a name have in common."""
    folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", name).casefold())
    return " ".join(folded.split())


def _with_keys(batches):
    for names in batches:
        yield names.assign(key=[name_key(name) for name in names["spelling"]])


def name_master(clean: DataFrame) -> DataFrame:
    """Per kind (client or product) and name: the commonest spelling, all spellings and their lines."""
    ship_library(clean.sparkSession)
    counted = None
    for kind, column in KINDS.items():
        spellings = clean.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling"))
        one = spellings.agg(F.count(F.lit(1)).alias("lines")).select(F.lit(kind).alias("kind"), "spelling", "lines")
        counted = one if counted is None else counted.unionByName(one)
    keyed = counted.mapInPandas(_with_keys, "kind string, spelling string, lines long, key string")
    return keyed.groupBy("kind", "key").agg(
        F.min_by("spelling", F.struct(-F.col("lines"), "spelling")).alias("name"),
        F.array_sort(F.collect_list("spelling")).alias("spellings"),
        F.sum("lines").alias("lines"),
    ).drop("key")


def with_master_names(clean: DataFrame, master: DataFrame) -> DataFrame:
    """The clean lines with each client and product under its master name."""
    lines = clean
    for kind, column in KINDS.items():
        names = master.where(F.col("kind") == kind).select(F.explode("spellings").alias(column), F.col("name").alias("_name"))
        lines = lines.join(names, column, "left").withColumn(column, F.col("_name")).drop("_name")
    return lines.select(*clean.columns)
