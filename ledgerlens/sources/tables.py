"""Readers for the tables the jobs start from.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions.parsing import amount_as_double, month_start, parse_sale_date
from ledgerlens.functions.text import strip_outer_space
from ledgerlens.sources.csv_io import READ_OPTIONS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice lines as exported, every column as typed by the export."""
    df = read_table(spark, folder, "raw_lines")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.RAW_SCHEMA.fields])


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean invoice lines as the analyses read them."""
    df = read_table(spark, folder, "cleaned_lines")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.SALES_SCHEMA.fields])


def read_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requested customer-product reports: request_id, client_name, product, requested_at."""
    return read_table(spark, folder, "report_requests")


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """A binary-file listing of uploaded workbooks (path, modified_at, length, content).

    It has the shape of ``spark.read.format("binaryFile")`` output, so a landing
    folder of .xlsx files can be read with :func:`ledgerlens.sources.workbooks.list_workbooks`
    instead.
    """
    return read_table(spark, folder, "workbook_files")


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Clean lines from a CSV folder with a header (as the cleaning job's CSV sink writes them).

    Every column is read as text and converted leniently: a date or number
    that does not parse becomes null and the row stays.  Adds ``year_month``.
    """
    text_schema = ", ".join(f"{f.name} string" for f in S.SALES_SCHEMA.fields)
    reader = spark.read.schema(text_schema)
    for key, value in READ_OPTIONS.items():
        reader = reader.option(key, value)
    raw = reader.csv(path)

    def number(c):
        value = strip_outer_space(c).try_cast("double")
        return F.when(~F.isnan(value), value)

    # ISO text with a space or a "T" before the time; anything else is null.
    sold_at = strip_outer_space(S.SOLD_AT).try_cast("timestamp_ntz")
    typed = raw.select(
        S.INVOICE,
        sold_at.alias(S.SOLD_AT),
        S.CLIENT,
        S.PRODUCT,
        S.UNIT,
        number(S.QUANTITY).alias(S.QUANTITY),
        number(S.AMOUNT).alias(S.AMOUNT),
    )
    return typed.withColumn(S.YEAR_MONTH, month_start(S.SOLD_AT))


# Header of each column in the CSV exports that the dashboards load.
EXPORT_HEADERS = {
    S.INVOICE: "Invoice No.",
    "sold_on": "Date",
    S.CLIENT: "Client Name",
    S.PRODUCT: "Product",
    S.UNIT: "Unit",
    S.QUANTITY: "Quantity",
    S.AMOUNT: "Amount",
}


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sales lines from an exported CSV folder, typed, with the sale month.

    Columns are found by their header, in any order.  Text stays as it is; a date
    or number that does not parse becomes null and the row stays.
    """
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    column = {name: F.col(f"`{header}`") for name, header in EXPORT_HEADERS.items()}
    quantity = column[S.QUANTITY].try_cast("double")
    return raw.select(
        column[S.INVOICE].alias(S.INVOICE),
        parse_sale_date(column["sold_on"]).alias(S.SOLD_AT),
        *[column[name].alias(name) for name in (S.CLIENT, S.PRODUCT, S.UNIT)],
        F.when(~F.isnan(quantity), quantity).alias(S.QUANTITY),
        amount_as_double(column[S.AMOUNT]).alias(S.AMOUNT),
    ).withColumn(S.YEAR_MONTH, month_start(S.SOLD_AT))
