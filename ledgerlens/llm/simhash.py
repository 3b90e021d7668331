"""SimHash near-duplicates through an index on byte positions.

A text's 64-bit fingerprint is a majority vote of the hashes of its word
shingles, so similar texts differ in few bits.  Fingerprints that differ in at
most ``d`` bits differ in at most ``d`` of their eight bytes, and so share at
least ``8 - d`` bytes in the same positions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from ledgerlens.llm.components import connected_components
from ledgerlens.session import reliable_checkpoint, ship_library
from ledgerlens.sources.tables import read_table

SEED = 42
SHINGLE_WORDS = 3
BITS = 64
MAX_DISTANCE = 3


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    A-Z count as a-z, and words are runs of anything but ASCII white space.
    With fewer words than a shingle holds, the whole sequence is the one
    shingle; without words the fingerprint is zero.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(line, SEED)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    ends = np.cumsum(lengths)
    starts = (ends - lengths)[: len(tokens) - words + 1].tolist()
    ends = (ends[words - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), 1 << 14):
        chunk = [digest(line[s:e], SEED) for s, e in zip(starts[i : i + (1 << 14)], ends[i : i + (1 << 14)])]
        hashes = np.array(chunk, ">u8").view(np.uint8)
        votes += np.unpackbits(hashes).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def _byte_mask(positions: tuple[int, ...]) -> int:
    """The bytes in ``positions`` set to ones, as a signed 64-bit number."""
    mask = sum(0xFF << (8 * p) for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(classes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a`` > ``b`` of the ``id`` whose ``bits`` differ in 1 to ``max_distance`` bits (7 at most).

    ``classes`` holds every fingerprint once.  A pair that meets in several
    entries of the index is reported by the first.
    """
    least = 8 - max_distance
    halves = (range(4), range(4, 8))
    masks = [_byte_mask(chosen) for half in halves for chosen in combinations(half, (least + 1) // 2)]
    entries = F.explode(F.array(*[F.struct(F.lit(i).alias("e"), F.col("bits").bitwiseAND(F.lit(m)).alias("v")) for i, m in enumerate(masks)]))
    index = classes.select("id", "bits", entries.alias("entry")).select("id", "bits", "entry.e", "entry.v")
    a, b = index.alias("a"), index.alias("b")
    differ = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    same = [(differ.bitwiseAND(F.lit(_byte_mask((p,)))) == 0).cast("int") for p in range(8)]
    first = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    met = (F.col("a.e") == F.col("b.e")) & (F.col("a.v") == F.col("b.v")) & (F.col("a.id") > F.col("b.id"))
    enough = reduce(Column.__add__, same) >= least
    return a.join(b, met & enough & (F.bit_count(differ) <= max_distance) & (first == F.col("a.e"))).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b")
    )


def simhash_groups(documents: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id that links lead
    to.  Equal fingerprints count once in the search, so a text that fills a
    third of the corpus costs no more than any other.  Null and empty texts have
    the fingerprint zero and are linked like any other.
    """
    ship_library(documents.sparkSession)

    @arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    prints = reliable_checkpoint(documents.select("doc_id", bits("text").alias("bits")))
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("id"))
    components = connected_components(fingerprint_links(classes, max_distance))
    component = F.coalesce("component", "id").alias("component_id")
    named = classes.join(components, F.col("id") == F.col("node"), "left").select("bits", component)
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), BITS // 4, "0")).alias("fingerprint"), "component_id"
    )


def simhash_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash_groups(read_table(spark, folder, "documents"))
