"""Prepare a corpus of documents for language-model training, stage by stage.

Every stage takes the documents that the one before kept.  All but the last
return documents with the same columns; the last returns packed sequences.  A
null text is judged, linked and packed as an empty one.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import packing, passage_attention, secret_scan, simhash, toxicity
from ledgerlens.session import new_work_folder, reliable_checkpoint, staged_table
from ledgerlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, does not reject."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, "text", spark) < toxicity.THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the passage classifier, learnt from the labelled ones, finds good enough."""
    model = passage_attention.train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(passage_attention.quality_score(model, "text", spark) >= passage_attention.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group with nearly equal SimHash fingerprints: the one with the smallest id.

    Rows are told apart by a key of their own, so ids may repeat or be null; a null
    id counts as the largest.
    """
    # The key depends on how the rows are read, so it is fixed before it is used twice.
    rows = reliable_checkpoint(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key")))
    groups = simhash.simhash_groups(rows.select(F.col("row_key").alias("doc_id"), "row.text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "row_key")
    first = rows.join(groups, "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row_key"), "row_key", "left_semi").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts masked.

    Where documents carry their length, ``n_chars``, it is counted anew.
    """
    masked = docs.withColumn("text", secret_scan.masked_text("text", spark))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of fixed length that hold all documents."""
    return packing.pack_documents(docs, packing.tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the table ``documents``.

    Each result is written to the shared folder and read again; those between the
    stages are deleted at the end.  The last one stays.
    """
    docs = read_table(spark, sf_dir, "documents")
    *before, (_, last) = STAGES
    with ExitStack() as staged:
        for _, stage in before:
            docs = staged.enter_context(staged_table(stage(spark, docs, sf_dir), "corpus"))
        path = new_work_folder(spark, "corpus")
        last(spark, docs, sf_dir).write.parquet(path)
    return spark.read.parquet(path)
