"""Monthly totals kept up to date while clean lines arrive as a stream.

A streaming aggregation keyed by (client, product, month) in update mode: each
micro-batch emits only the months it changed, with their new totals.  There is
no watermark, because a late line whose month was seen long ago must still
update that month; the state holds one row per (client, product, month).
Amounts are summed as exact decimals so the running totals equal the batch
totals whatever the batch sizes.

Each micro-batch's updates go to their own ``batch=<id>`` folder (overwritten
if the batch is replayed); the current table is the latest update of every
key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import schema as S
from ledgerlens.operators.aggregates import EXACT, with_month
from ledgerlens.session import state_on_disk
from ledgerlens.streaming.cleaning import BATCH, write_batch

KEYS = [S.CLIENT, S.PRODUCT, S.YEAR_MONTH]


def monthly_updates(lines: DataFrame) -> DataFrame:
    """Running totals per (client, product, month) of a stream of clean lines."""
    named = with_month(lines).where(
        F.col(S.CLIENT).isNotNull() & F.col(S.PRODUCT).isNotNull() & F.col(S.YEAR_MONTH).isNotNull()
    )
    return named.groupBy(*KEYS).agg(
        F.sum(S.QUANTITY).alias(S.QUANTITY),
        F.sum(F.coalesce(F.col(S.AMOUNT).cast(EXACT), F.lit(0).cast(EXACT))).alias("_amount"),
    )


def start_monthly_stream(
    lines: DataFrame, out_folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start maintaining monthly totals of a stream of clean lines under ``out_folder``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_folder}/updates", batch_id)

    writer = (
        monthly_updates(lines)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(lines.sparkSession):
        return writer.start()


def read_monthly_sink(spark: SparkSession, out_folder: str) -> DataFrame:
    """The current monthly totals: the latest update of every key."""
    updates = spark.read.parquet(f"{out_folder}/updates")
    latest = updates.groupBy(*KEYS).agg(
        F.max_by(F.struct(S.QUANTITY, "_amount"), F.col(BATCH)).alias("_latest")
    )
    return latest.select(
        *KEYS,
        F.col("_latest").getField(S.QUANTITY).cast("double").alias(S.QUANTITY),
        F.col("_latest").getField("_amount").cast("double").alias(S.AMOUNT),
    )


def read_sales_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean lines arriving as Parquet files in a landing folder."""
    reader = spark.readStream.schema(S.SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)
