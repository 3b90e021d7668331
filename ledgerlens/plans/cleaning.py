"""Cleaning jobs over the raw invoice lines of a table folder.

Each function takes a session and the folder holding ``raw_lines.parquet``
and returns a DataFrame.  Jobs that write (the cleaning job, CSV round trips)
write under a fresh folder inside ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators import cleaning as C
from ledgerlens.operators import names as N
from ledgerlens.session import new_work_folder
from ledgerlens.sources.csv_io import read_csv, write_csv
from ledgerlens.sources.publishing import published_together
from ledgerlens.sources.tables import EXPORT_HEADERS, read_export_csv, read_raw_lines

# Formats that branches type dates in besides the standard one; the day comes first.
OTHER_DATE_FORMATS = ("D/M/YYYY", "YYYY-M-D", "YYYY.M.D", "YYYYMMDD")


def run_cleaning(spark: SparkSession, folder: str, **options) -> C.CleaningResult:
    """Run the cleaning job on ``raw_lines`` and write both tables to a new work folder."""
    out = new_work_folder(spark, "cleaning")
    raw = read_raw_lines(spark, folder)
    return C.run_cleaning_job(raw, f"{out}/clean", f"{out}/rejected", **options)


def clean_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table written by the cleaning job, read back."""
    result = run_cleaning(spark, folder)
    return spark.read.schema(S.CLEAN_SCHEMA).parquet(result.clean_path)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The audit table written by the cleaning job, read back."""
    result = run_cleaning(spark, folder)
    return spark.read.schema(S.AUDIT_SCHEMA).parquet(result.audit_path)


def recovered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that the cleaning rejected only because their date was typed in another format.

    Publishes them as ``recovered``, the clean table with them as ``clean``, and
    every reject that is left as ``rejected``.
    """
    result = run_cleaning(spark, folder)
    audit = spark.read.schema(S.AUDIT_SCHEMA).parquet(result.audit_path)
    out = new_work_folder(spark, "recovered")
    with published_together(spark, out) as staging:
        again = C.read_dates_again(audit, OTHER_DATE_FORMATS)
        C.clean_rows(again).write.parquet(f"{staging}/recovered")
        recovered = spark.read.schema(S.CLEAN_SCHEMA).parquet(f"{staging}/recovered")
        clean = spark.read.schema(S.CLEAN_SCHEMA).parquet(result.clean_path)
        clean.unionByName(recovered).write.parquet(f"{staging}/clean")
        left = again.where(F.col(C.KEPT_REASON).isNotNull()).withColumn(S.REASON, F.col(C.KEPT_REASON)).drop(C.KEPT_REASON)
        audit.where(F.col(S.REASON) != S.INVALID_DATE).unionByName(left).write.parquet(f"{staging}/rejected")
    return spark.read.schema(S.CLEAN_SCHEMA).parquet(f"{out}/recovered")


def name_master(spark: SparkSession, folder: str) -> DataFrame:
    """Master list of the customers and products in the cleaned raw lines.

    Writes ``names`` and, with every line under its master names, ``lines``.
    """
    clean = clean_invoice_lines(spark, folder)
    out = new_work_folder(spark, "name-master")
    N.name_master(clean).write.parquet(f"{out}/names")
    master = spark.read.parquet(f"{out}/names")
    N.with_master_names(clean, master).write.parquet(f"{out}/lines")
    return master


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the cleaning job: input, kept, each reason, unlogged."""
    return C.cleaning_report(C.label_rows(read_raw_lines(spark, folder)))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus copies of raw lines that repeat an earlier line exactly."""
    return C.duplicate_rows(read_raw_lines(spark, folder))


def deduplicated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct raw line."""
    return C.deduplicated_rows(read_raw_lines(spark, folder))


def nonpositive_quantity_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw lines with a zero or negative quantity."""
    return C.nonpositive_quantity_rows(read_raw_lines(spark, folder))


def invalid_date_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw lines with a positive quantity and no valid sale date."""
    return C.invalid_date_rows(read_raw_lines(spark, folder))


def unlogged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw lines with no quantity, which the cleaning drops without a log entry."""
    return C.unlogged_rows(read_raw_lines(spark, folder))


def standardized_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw client, product and unit text next to its standard form."""
    return C.standardized_text(read_raw_lines(spark, folder))


def parsed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw amount text with its decimal value."""
    return C.parsed_amounts(read_raw_lines(spark, folder))


def parsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw sale-date text with its timestamp, null when invalid."""
    return C.parsed_dates(read_raw_lines(spark, folder))


def clean_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean rows as a CSV folder with a header, then read them back."""
    clean = C.clean_rows(C.label_rows(read_raw_lines(spark, folder)))
    path = new_work_folder(spark, "clean-csv")
    write_csv(clean, path)
    return read_csv(spark, path, S.CLEAN_SCHEMA)


def typed_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw lines as CSV, then load them typed, as every dashboard does first."""
    raw = read_raw_lines(spark, folder)
    path = new_work_folder(spark, "export-csv")
    write_csv(raw.select(*[F.col(name).alias(header) for name, header in EXPORT_HEADERS.items()]), path)
    return read_export_csv(spark, path)


def audit_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the audit table as a CSV folder with a header, then read it back."""
    rejected = C.rejected_rows(C.label_rows(read_raw_lines(spark, folder)))
    path = new_work_folder(spark, "audit-csv")
    write_csv(rejected, path)
    return read_csv(spark, path, S.AUDIT_SCHEMA)


def raw_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw lines, then profile each standardised client in the same job.

    The total amount stays an exact decimal.
    """
    clean = C.clean_rows(C.label_rows(read_raw_lines(spark, folder)))
    return (
        clean.where(F.col(S.CLIENT).isNotNull())
        .groupBy(S.CLIENT)
        .agg(
            F.sum(S.QUANTITY).cast("double").alias("total_quantity"),
            F.coalesce(F.sum(S.AMOUNT), F.lit(0).cast("decimal(28,4)")).cast("decimal(28,4)").alias("total_amount"),
            F.count_distinct(S.INVOICE).alias("purchase_frequency"),
        )
    )



# What the cleaning queries return, stated in SQL (DuckDB dialect) over the
# raw_lines view.  Outer white space is Unicode white space plus U+001C..U+001F;
# title case upper-cases the first letter of every run of cased letters.

_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _standard_sql(expr: str) -> str:
    runs = f"regexp_extract_all({_strip_sql(expr)}, '[{_CASED}]+|[^{_CASED}]+')"
    return f"array_to_string(list_transform({runs}, lambda t: upper(t[1]) || lower(t[2:])), '')"


def _date_sql(expr: str) -> str:
    text = _strip_sql(expr)
    shape = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    return f"CASE WHEN regexp_full_match({text}, '{shape}') THEN try_cast({text} AS TIMESTAMP) END"


def _amount_sql(expr: str) -> str:
    text = _strip_sql(f"regexp_replace({expr}, '[$,]', '', 'g')")
    shape = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)"
    return f"CASE WHEN regexp_full_match({text}, '{shape}') THEN try_cast({text} AS DECIMAL(18,4)) END"


_RAW = "invoice_no, sold_on, client_name, product, unit, quantity, amount"

_DISTINCT_SQL = f"SELECT {_RAW}, count(*) AS copies FROM raw_lines GROUP BY ALL"

DUPLICATE_ROWS_SQL = f"""
SELECT {_RAW} FROM ({_DISTINCT_SQL}) d, range(1, d.copies) AS r(i)
"""

DEDUPLICATED_ROWS_SQL = f"""
SELECT {_RAW} FROM ({_DISTINCT_SQL})
"""

NONPOSITIVE_QUANTITY_ROWS_SQL = f"""
SELECT {_RAW} FROM ({_DISTINCT_SQL}) WHERE quantity <= 0 AND NOT isnan(quantity)
"""

INVALID_DATE_ROWS_SQL = f"""
SELECT {_RAW} FROM ({_DISTINCT_SQL})
WHERE quantity > 0 AND NOT isnan(quantity) AND ({_date_sql('sold_on')}) IS NULL
"""

UNLOGGED_ROWS_SQL = f"""
SELECT {_RAW} FROM ({_DISTINCT_SQL}) WHERE quantity IS NULL OR isnan(quantity)
"""

STANDARDIZED_TEXT_SQL = f"""
SELECT column_name, raw_value, {_standard_sql('raw_value')} AS clean_value
FROM (
  SELECT DISTINCT 'client_name' AS column_name, client_name AS raw_value FROM raw_lines WHERE client_name IS NOT NULL
  UNION ALL SELECT DISTINCT 'product', product FROM raw_lines WHERE product IS NOT NULL
  UNION ALL SELECT DISTINCT 'unit', unit FROM raw_lines WHERE unit IS NOT NULL
)
"""

PARSED_AMOUNTS_SQL = f"""
SELECT raw_amount, {_amount_sql('raw_amount')} AS amount, ({_amount_sql('raw_amount')}) IS NOT NULL AS is_number
FROM (SELECT DISTINCT amount AS raw_amount FROM raw_lines WHERE amount IS NOT NULL)
"""

PARSED_DATES_SQL = f"""
SELECT raw_date, {_date_sql('raw_date')} AS sold_at
FROM (SELECT DISTINCT sold_on AS raw_date FROM raw_lines WHERE sold_on IS NOT NULL)
"""

_KEPT_REASON_SQL = f"""
CASE WHEN quantity IS NULL OR isnan(quantity) THEN NULL
     WHEN quantity <= 0 THEN 'Zero or Negative Quantity'
     WHEN ({_date_sql('sold_on')}) IS NULL THEN 'Invalid Date' END
"""

CLEAN_INVOICE_LINES_SQL = f"""
SELECT invoice_no, {_date_sql('sold_on')} AS sold_at, {_standard_sql('client_name')} AS client_name,
       {_standard_sql('product')} AS product, {_standard_sql('unit')} AS unit, quantity,
       {_amount_sql('amount')} AS amount
FROM ({_DISTINCT_SQL})
WHERE quantity > 0 AND NOT isnan(quantity) AND ({_date_sql('sold_on')}) IS NOT NULL
"""

REJECTED_LINES_SQL = f"""
SELECT {_RAW}, 'Duplicate' AS reason FROM ({_DISTINCT_SQL}) d, range(1, d.copies) AS r(i)
UNION ALL
SELECT {_RAW}, reason FROM (SELECT *, {_KEPT_REASON_SQL} AS reason FROM ({_DISTINCT_SQL})) WHERE reason IS NOT NULL
"""

CLEANING_REPORT_SQL = f"""
SELECT CAST(sum(copies) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE quantity > 0 AND NOT isnan(quantity) AND ({_date_sql('sold_on')}) IS NOT NULL) AS BIGINT) AS clean_rows,
       CAST(sum(copies - 1) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE quantity <= 0 AND NOT isnan(quantity)) AS BIGINT) AS nonpositive_quantity_rows,
       CAST(count(*) FILTER (WHERE quantity > 0 AND NOT isnan(quantity) AND ({_date_sql('sold_on')}) IS NULL) AS BIGINT) AS invalid_date_rows,
       CAST(count(*) FILTER (WHERE quantity IS NULL OR isnan(quantity)) AS BIGINT) AS unlogged_rows
FROM ({_DISTINCT_SQL})
"""

CLEAN_CSV_ROUNDTRIP_SQL = CLEAN_INVOICE_LINES_SQL

AUDIT_CSV_ROUNDTRIP_SQL = REJECTED_LINES_SQL

RAW_CUSTOMER_FEATURES_SQL = f"""
SELECT client_name, CAST(sum(quantity) AS DOUBLE) AS total_quantity,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,4)) AS total_amount,
       count(DISTINCT invoice_no) AS purchase_frequency
FROM ({CLEAN_INVOICE_LINES_SQL})
WHERE client_name IS NOT NULL
GROUP BY client_name
"""
