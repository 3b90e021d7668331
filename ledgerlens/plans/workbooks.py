"""Jobs over uploaded invoice workbooks: ingest, clean, report, incremental load.

Rows of all workbooks are cleaned together by the rules of the cleaning job.
Among rows equal in the seven raw values, the first in order of (upload time,
path, row number) is kept and every later copy is a Duplicate of its own
file.  The kept copy of each group is found with one partial + final
aggregate (``min`` of that order), then joined back on (path, row number),
which is unique, so a hot group of copies never lands in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions.parsing import parse_amount
from ledgerlens.operators import cleaning as C
from ledgerlens.operators import workbook_ledger as WL
from ledgerlens.session import new_work_folder, reliable_checkpoint, staged_table
from ledgerlens.sources.tables import read_workbook_files
from ledgerlens.sources.workbooks import ingest_workbooks, stream_workbooks
from ledgerlens.streaming import cleaning as SC

ROW_ID = WL.ROW_ID
WITHDRAWN_DAYS = 90


def label_workbook_rows(rows: DataFrame, log_missing: bool = False) -> DataFrame:
    """Ingested rows with ``reason`` (null when clean)."""
    firsts = WL.first_copies(rows).select(*ROW_ID, F.lit(True).alias("_kept"))
    marked = rows.join(firsts, ROW_ID, "left").withColumn("_kept", F.coalesce(F.col("_kept"), F.lit(False)))
    return SC.label_marked(marked, log_missing)


def workbook_report(files: DataFrame, labelled: DataFrame, log_missing: bool = False) -> DataFrame:
    """Per file: rows, clean, each reason and unlogged; files without data rows report zeros."""
    counts = labelled.groupBy("path").agg(*SC.report_columns(log_missing))
    listing = files.select("path").distinct()
    out = listing.join(counts, "path", "left")
    return out.select(
        "path",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias("rows" if c == "input_rows" else c) for c in C.REPORT_COLUMNS],
    )


def clean_workbook_files(files: DataFrame, out_folder: str, log_missing: bool = False) -> dict:
    """Ingest, clean and write the clean table, the audit table and the per-file report.

    Every workbook is parsed once: its rows, and then the labelled rows, are
    staged as tables in the shared folder until the three outputs are written.  Fails before writing any output when a kept row's amount
    is not a number.
    """
    # Ingested rows are staged before they are labelled: labelling reads them twice.
    with (
        staged_table(ingest_workbooks(files), "workbooks-ingested") as rows,
        staged_table(label_workbook_rows(rows, log_missing), "workbooks-labelled") as labelled,
    ):
        clean = SC.clean_projection(labelled, ROW_ID, log_missing)
        q = F.col(S.QUANTITY)
        kept = labelled.where(F.col(S.REASON).isNull() & ~(q.isNull() | F.isnan(q)))
        bad = kept.where(F.col(S.AMOUNT).isNotNull() & parse_amount(S.AMOUNT).isNull()).limit(5).collect()
        if bad:
            raise C.BadAmountError(f"kept workbook rows have an amount that is not a number, e.g. {[r[S.AMOUNT] for r in bad]}")
        paths = {name: f"{out_folder}/{name}" for name in ("clean", "rejected", "report")}
        clean.write.mode("errorifexists").parquet(paths["clean"])
        labelled.where(F.col(S.REASON).isNotNull()).select(*ROW_ID, *S.RAW_COLUMNS, S.REASON).write.mode(
            "errorifexists"
        ).parquet(paths["rejected"])
        workbook_report(files, labelled, log_missing).write.mode("errorifexists").parquet(paths["report"])
    return paths


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the first sheet of every uploaded workbook."""
    rows = ingest_workbooks(read_workbook_files(spark, folder))
    return rows.select(*ROW_ID, *S.RAW_COLUMNS)


def clean_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job on all uploaded workbooks; returns the clean table it wrote."""
    paths = clean_workbook_files(read_workbook_files(spark, folder), new_work_folder(spark, "workbooks"))
    return spark.read.schema(S.CLEAN_SCHEMA).parquet(paths["clean"])


def workbook_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The audit table of the workbook cleaning: path, row number, raw values and reason."""
    paths = clean_workbook_files(read_workbook_files(spark, folder), new_work_folder(spark, "workbooks"))
    return spark.read.parquet(paths["rejected"]).select(*ROW_ID, *S.RAW_COLUMNS, S.REASON)


def workbook_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded workbook: rows, kept, rejected per reason and dropped unlogged."""
    files = read_workbook_files(spark, folder)
    return workbook_report(files, label_workbook_rows(reliable_checkpoint(ingest_workbooks(files))))


def load_new_workbooks(spark: SparkSession, landing: str, table_folder: str) -> None:
    """One incremental run: load every workbook in ``landing`` not loaded by an earlier run.

    A file stream with an available-now trigger finds the new files, so no run reads
    an old one again; its checkpoint lies inside ``table_folder``.  Each batch of files
    becomes one change of the workbook ledger.  A batch repeated after a stop finds its
    files loaded and changes nothing.
    """
    query = (
        stream_workbooks(spark, landing)
        .writeStream.foreachBatch(lambda files, _: WL.load_workbooks(files, table_folder))
        .option("checkpointLocation", f"{table_folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_loaded_table(spark: SparkSession, table_folder: str) -> DataFrame:
    """The clean table built by the incremental runs so far."""
    return WL.clean_table(spark, table_folder)


def workbook_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table after the uploads of the latest 90 days were loaded and then taken back."""
    files = read_workbook_files(spark, folder)
    table = new_work_folder(spark, "workbook-withdrawal")
    WL.load_workbooks(files, table)
    latest = F.broadcast(files.agg(F.max("modified_at").alias("latest")))
    recent = F.col("modified_at") > F.col("latest") - F.make_dt_interval(F.lit(WITHDRAWN_DAYS))
    WL.withdraw_workbooks(files.select("path", "modified_at").join(latest, recent), table)
    return WL.clean_table(spark, table)
