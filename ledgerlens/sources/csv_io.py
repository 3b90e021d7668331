"""CSV sinks and sources that round-trip text exactly.

Spark's CSV writer trims outer white space and escapes quotes with a
backslash by default, which would alter audit rows.  These options keep
padding, write quotes doubled (RFC 4180), mark null as an empty unquoted field
and empty text as ``""``, and read multi-line values back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "nanValue": "NaN",
    "quoteAll": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# On read, an unquoted empty field must become null while a quoted empty field
# stays empty text.  The parser reports an unquoted empty field as the null
# marker, so the marker is set to a NUL character, which the writer never
# produces for an empty field.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "nanValue": "NaN",
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


# Texts can hold line breaks, so a file is read by one task as a whole.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with a header row and no index column, in files of bounded length."""
    writer = df.write.mode(mode).option("maxRecordsPerFile", ROWS_PER_FILE)
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a fixed schema."""
    reader = spark.read.schema(schema)
    for key, value in READ_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(path)
