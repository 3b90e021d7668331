"""A clean table kept up to date as workbooks are loaded and withdrawn.

Each load or withdrawal adds one change to a folder.  A change holds three tables,
appears in one step and is never altered afterwards, so a run that stops midway
leaves nothing behind and can be started again:

* ``files``: the paths that it loaded or withdrew;
* ``rows``: raw rows with their origin, whether they are the kept copy, and their
  reason for rejection;
* ``clean``: the kept clean rows, standardised and typed.

A row counts while the load that brought it is the latest change of its file.
Withdrawing a workbook therefore rewrites nothing.  It only promotes the first
remaining copy of each row whose kept copy went with the workbook.

One run at a time may change a folder; of two at once, one fails and can be repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.session import staged_table
from ledgerlens.sources.publishing import published_together
from ledgerlens.sources.workbooks import ingest_workbooks
from ledgerlens.streaming.cleaning import KEPT, clean_projection, label_marked

ROW_ID = ["path", "row_number"]
ORDER = ["modified_at", "path", "row_number"]
LOAD = "load"

_RAW = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.RAW_SCHEMA.fields)
_CLEAN = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.CLEAN_SCHEMA.fields)
_ORIGIN = f"path string, row_number long, {LOAD} long"
SCHEMAS = {
    "files": "path string, modified_at timestamp_ntz, change long, loaded boolean",
    "rows": f"{_ORIGIN}, modified_at timestamp_ntz, {_RAW}, {KEPT} boolean, {S.REASON} string, promoted boolean",
    "clean": f"{_ORIGIN}, {_CLEAN}",
}


def _changes(spark: SparkSession, folder: str) -> list[str]:
    """The finished changes; the names of unfinished ones are longer."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/change-??????")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().toString() for status in found or [])


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    paths = [f"{change}/{table}" for change in _changes(spark, folder)]
    return spark.read.schema(SCHEMAS[table]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[table])


def _write(df: DataFrame, change: str, table: str) -> None:
    columns = [c.split()[0] for c in SCHEMAS[table].split(", ")]
    df.select(*columns).write.parquet(f"{change}/{table}")


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    """Equality in all seven raw values, nulls and NaN included."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in S.RAW_COLUMNS])


def known_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, ``modified_at``, ``loaded`` (false: withdrawn) and ``load``, its latest change, of every file seen."""
    latest = F.max_by(F.struct("modified_at", "loaded", F.col("change").alias(LOAD)), "change")
    return _read(spark, folder, "files").groupBy("path").agg(latest.alias("f")).select("path", "f.*")


def _of_loaded_files(df: DataFrame, folder: str) -> DataFrame:
    loaded = known_files(df.sparkSession, folder).where("loaded").select("path", LOAD)
    return df.join(loaded, ["path", LOAD], "left_semi")


def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row of the loaded files, once, with its present ``reason`` (null when it is not rejected)."""
    rows = _of_loaded_files(_read(spark, folder, "rows"), folder)
    promoted = rows.where("promoted").select(*ROW_ID)
    return rows.where(F.col(KEPT)).unionByName(rows.where(~F.col(KEPT)).join(promoted, ROW_ID, "left_anti"))


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean rows of the loaded files."""
    return _of_loaded_files(_read(spark, folder, "clean"), folder).select(*S.CLEAN_SCHEMA.names)


def audit_table(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected rows of the loaded files: origin, raw values and reason."""
    return current_rows(spark, folder).where(F.col(S.REASON).isNotNull()).select(*ROW_ID, *S.RAW_COLUMNS, S.REASON)


def first_copies(rows: DataFrame, *extra: str) -> DataFrame:
    """The seven values of each distinct row with the origin of its first copy by upload time, path and row number."""
    first = F.min(F.struct(*ORDER, *extra)).alias("_first")
    return rows.groupBy(*S.RAW_COLUMNS).agg(first).select(*S.RAW_COLUMNS, "_first.*")


def load_workbooks(files: DataFrame, folder: str, again: bool = False) -> bool:
    """Load the workbooks of a binary-file listing that were not loaded before; false if there are none.

    A row equal to one of a loaded file, or to an earlier one of this run, is a
    Duplicate.  Withdrawn files stay out unless ``again`` is set.  A kept row whose
    amount is not a number fails the run, and nothing changes.
    """
    spark = files.sparkSession
    known = known_files(spark, folder)
    new = files.join(known.where("loaded") if again else known, "path", "left_anti").dropDuplicates(["path"])
    if new.select("path").isEmpty():
        return False
    number = len(_changes(spark, folder)) + 1
    with published_together(spark, f"{folder}/change-{number:06d}") as change:
        listing = new.select("path", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"))
        _write(listing.withColumns({"change": F.lit(number), "loaded": F.lit(True)}), change, "files")
        with staged_table(ingest_workbooks(new), "workbooks-ingested") as rows:
            before = _of_loaded_files(_read(spark, folder, "rows").where(KEPT), folder).select(*S.RAW_COLUMNS)
            firsts = first_copies(rows)
            kept = firsts.join(before, _same_row(firsts, before), "left_anti").select(*ROW_ID, F.lit(True).alias(KEPT))
            marked = rows.join(kept, ROW_ID, "left").withColumn(KEPT, F.coalesce(KEPT, F.lit(False)))
            _add_rows(marked.withColumn(LOAD, F.lit(number)), change, promoted=False)
    return True


def withdraw_workbooks(paths: DataFrame, folder: str) -> bool:
    """Take back the loaded files whose ``path`` is listed; false if none of them is loaded.

    Rows that only they held go.  A row that they share with other loaded files stays
    once, and the clean and audit tables become those of the remaining files.
    """
    spark = paths.sparkSession
    loaded = known_files(spark, folder).where("loaded")
    gone = loaded.join(paths.select("path"), "path", "left_semi")
    if gone.isEmpty():
        return False
    number = len(_changes(spark, folder)) + 1
    with published_together(spark, f"{folder}/change-{number:06d}") as change:
        _write(gone.withColumns({"change": F.lit(number), "loaded": F.lit(False)}), change, "files")
        withdrawn = spark.read.schema(SCHEMAS["files"]).parquet(f"{change}/files").select("path")
        rows = _of_loaded_files(_read(spark, folder, "rows"), folder)
        lost = rows.where(KEPT).join(withdrawn, "path", "left_semi").select(*S.RAW_COLUMNS)
        copies = first_copies(rows.where(~F.col(KEPT)).join(withdrawn, "path", "left_anti"), LOAD)
        promoted = copies.join(lost, _same_row(copies, lost), "left_semi")
        _add_rows(promoted.withColumn(KEPT, F.lit(True)), change, promoted=True)
    return True


def _add_rows(marked: DataFrame, change: str, promoted: bool) -> None:
    _write(label_marked(marked).withColumn("promoted", F.lit(promoted)), change, "rows")
    labelled = marked.sparkSession.read.schema(SCHEMAS["rows"]).parquet(f"{change}/rows")
    _write(clean_projection(labelled.where(KEPT), [*ROW_ID, LOAD]), change, "clean")
