"""The cleaning job: raw invoice lines in, clean typed lines and an audit table out.

Rules, in order (the first that applies wins):

1. A row equal to an earlier row in every column (exact text; null equals null,
   NaN equals NaN) is a ``Duplicate``; one copy goes on.
2. Quantity zero or negative: ``Zero or Negative Quantity``.  A null or NaN
   quantity is dropped without a log entry (``log_missing=True`` logs it as
   ``Missing Quantity``).
3. Client, product and unit are stripped and title-cased.
4. A sale date that is not a real ``YYYY-MM-DD[ HH:MM:SS]`` is ``Invalid Date``.
5. The amount loses ``$`` and commas and is read as a decimal; a kept row
   whose amount is not a number fails the job (``on_bad_amount="reject"``
   logs it as ``Invalid Amount`` instead).

Plan: every set of equal rows becomes one row with its number of copies (written
once as a staging table).  A shuffle of row hashes tells which rows may have
copies, and only those are grouped by all columns; a group of copies holding a
large share of the table collapses map-side.  Every later rule is a projection over the distinct rows.
Duplicate audit rows are re-expanded from the copy counts in bounded chunks
that are spread over tasks, so no single task emits a hot group's copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions.parsing import is_number, parse_amount, parse_sale_date
from ledgerlens.functions.text import standardize_text
from ledgerlens.operators.copies import COPIES, COPY_INDEX, count_rare_copies, expand_copies
from ledgerlens.session import staged_table

KEPT_REASON = "kept_reason"

REPORT_COLUMNS = [
    "input_rows",
    "clean_rows",
    "duplicate_rows",
    "nonpositive_quantity_rows",
    "invalid_date_rows",
    "unlogged_rows",
]


def _missing_quantity(q: Column) -> Column:
    return q.isNull() | F.isnan(q)


def distinct_rows(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct raw row with ``copies``, its number of occurrences.

    Grouping treats nulls as equal and NaN as equal to NaN.  ``raw`` is read
    three times, so it should be a stored table.
    """
    return count_rare_copies(raw, columns or S.RAW_COLUMNS)


def kept_reason(log_missing: bool = False, on_bad_amount: str = "error") -> Column:
    """Reason the kept copy of a distinct row is rejected; null when it is clean."""
    q = F.col(S.QUANTITY)
    missing = F.lit(S.MISSING_QUANTITY) if log_missing else F.lit(None).cast("string")
    reason = (
        F.when(_missing_quantity(q), missing)
        .when(q <= 0, F.lit(S.NONPOSITIVE_QUANTITY))
        .when(parse_sale_date(S.SOLD_ON).isNull(), F.lit(S.INVALID_DATE))
    )
    if on_bad_amount == "reject":
        reason = reason.when(is_number(S.AMOUNT) == F.lit(False), F.lit(S.INVALID_AMOUNT))
    elif on_bad_amount != "error":
        raise ValueError("on_bad_amount must be 'error' or 'reject'")
    return reason.otherwise(F.lit(None).cast("string"))


def _is_dropped(log_missing: bool) -> Column:
    return F.lit(False) if log_missing else _missing_quantity(F.col(S.QUANTITY))


def label_rows(
    raw: DataFrame, log_missing: bool = False, on_bad_amount: str = "error", keys: list[str] | None = None
) -> DataFrame:
    """Distinct raw rows with their copy count and the kept copy's reason.

    ``keys`` are extra columns that pass through and take part in duplicate
    detection (for example a source file); by default only the raw columns.
    """
    cols = (keys or []) + S.RAW_COLUMNS
    return distinct_rows(raw, cols).withColumn(KEPT_REASON, kept_reason(log_missing, on_bad_amount))


def clean_rows(
    labelled: DataFrame, text_columns: list[str] | None = None, log_missing: bool = False, keys: list[str] | None = None
) -> DataFrame:
    """Kept rows, standardised and typed.

    A kept row whose amount is not a number raises an error when the result
    is computed, so nothing downstream can consume a half-parsed table.
    """
    texts = S.TEXT_COLUMNS if text_columns is None else text_columns
    kept = labelled.where(F.col(KEPT_REASON).isNull() & ~_is_dropped(log_missing))
    amount = parse_amount(S.AMOUNT)
    bad = F.col(S.AMOUNT).isNotNull() & amount.isNull()
    checked_amount = F.when(
        bad,
        F.raise_error(F.concat(F.lit("amount is not a number: "), F.col(S.AMOUNT))).cast(S.MONEY),
    ).otherwise(amount)
    out = []
    for name in keys or []:
        out.append(F.col(name))
    for field in S.CLEAN_SCHEMA.fields:
        if field.name == S.SOLD_AT:
            out.append(parse_sale_date(S.SOLD_ON).alias(S.SOLD_AT))
        elif field.name == S.AMOUNT:
            out.append(checked_amount.alias(S.AMOUNT))
        elif field.name in texts:
            out.append(standardize_text(field.name).alias(field.name))
        else:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return kept.select(*out)


def duplicate_copies(labelled: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every copy after the first of each set of equal rows, raw values unchanged."""
    cols = (keys or []) + S.RAW_COLUMNS
    return expand_copies(labelled, cols, first=2).drop(COPY_INDEX)


def rejected_rows(labelled: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The audit table: raw values plus reason for every rejected row."""
    cols = (keys or []) + S.RAW_COLUMNS
    dups = duplicate_copies(labelled, keys).withColumn(S.REASON, F.lit(S.DUPLICATE))
    kept = labelled.where(F.col(KEPT_REASON).isNotNull()).select(*cols, F.col(KEPT_REASON).alias(S.REASON))
    return dups.unionByName(kept)


def report_aggregates(log_missing: bool = False) -> list[Column]:
    """Aggregates over labelled rows giving the cleaning report's counts."""
    copies = F.col(COPIES)
    reason = F.col(KEPT_REASON)
    kept_clean = reason.isNull() & ~_is_dropped(log_missing)
    unlogged = reason.isNull() & _is_dropped(log_missing)

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long"), F.lit(0).cast("long"))

    return [
        F.coalesce(F.sum(copies), F.lit(0)).cast("long").alias("input_rows"),
        total(kept_clean).alias("clean_rows"),
        F.coalesce(F.sum(copies - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        total(reason == F.lit(S.NONPOSITIVE_QUANTITY)).alias("nonpositive_quantity_rows"),
        total(reason == F.lit(S.INVALID_DATE)).alias("invalid_date_rows"),
        total(unlogged).alias("unlogged_rows"),
    ]


def cleaning_report(labelled: DataFrame, log_missing: bool = False) -> DataFrame:
    """One row of counts: input, kept, each reason and rows dropped unlogged."""
    return labelled.agg(*report_aggregates(log_missing))


def bad_amount_rows(labelled: DataFrame, log_missing: bool = False) -> DataFrame:
    """Kept rows whose amount is present but not a number (these fail the job)."""
    kept = labelled.where(F.col(KEPT_REASON).isNull() & ~_is_dropped(log_missing))
    return kept.where(F.col(S.AMOUNT).isNotNull() & parse_amount(S.AMOUNT).isNull())


@dataclass
class CleaningResult:
    clean_path: str
    audit_path: str
    report: dict


class BadAmountError(ValueError):
    """A row that passed every other rule holds an amount that is not a number."""


def run_cleaning_job(
    raw: DataFrame,
    clean_path: str,
    audit_path: str,
    text_columns: list[str] | None = None,
    log_missing: bool = False,
    on_bad_amount: str = "error",
    keys: list[str] | None = None,
    audit_partition_by_reason: bool = False,
) -> CleaningResult:
    """Clean ``raw`` and write the clean table and the audit table as Parquet.

    The distinct rows are labelled once and written as a staging table in the
    shared folder, which cuts the lineage and survives lost executors; the
    counts, the amount check and both outputs read it back.  The counts and
    the amount check run before any output is written, so a bad amount fails
    the job without output.
    """
    with staged_table(label_rows(raw, log_missing, on_bad_amount, keys), "cleaning-labelled") as labelled:
        counts = labelled.agg(
            *report_aggregates(log_missing),
            F.count(
                F.when(
                    F.col(KEPT_REASON).isNull()
                    & ~_is_dropped(log_missing)
                    & F.col(S.AMOUNT).isNotNull()
                    & parse_amount(S.AMOUNT).isNull(),
                    F.lit(1),
                )
            ).alias("_bad_amounts"),
        ).first()
        report = {name: int(counts[name]) for name in REPORT_COLUMNS}
        if counts["_bad_amounts"]:
            examples = [r[S.AMOUNT] for r in bad_amount_rows(labelled, log_missing).select(S.AMOUNT).limit(5).collect()]
            raise BadAmountError(f"{counts['_bad_amounts']} kept rows have an amount that is not a number, e.g. {examples}")
        clean_rows(labelled, text_columns, log_missing, keys).write.mode("errorifexists").parquet(clean_path)
        writer = rejected_rows(labelled, keys).write.mode("errorifexists")
        if audit_partition_by_reason:
            writer = writer.partitionBy(S.REASON)
        writer.parquet(audit_path)
    return CleaningResult(clean_path, audit_path, report)


def read_dates_again(audit: DataFrame, formats: Sequence[str]) -> DataFrame:
    """The Invalid Date rejects of an audit table, judged anew with more date formats.

    Gives labelled rows as :func:`label_rows` does, ready for :func:`clean_rows`,
    with a readable ``sold_on`` in the standard format.  A date that no format
    fits stays invalid; a row with a readable date whose amount is no number, or
    too large for the money type, becomes an Invalid Amount.
    """
    date = parse_sale_date(S.SOLD_ON, formats)
    usable = F.col(S.AMOUNT).isNull() | parse_amount(S.AMOUNT).isNotNull()
    reason = F.when(date.isNull(), F.lit(S.INVALID_DATE)).when(~usable, F.lit(S.INVALID_AMOUNT))
    rows = audit.where(F.col(S.REASON) == S.INVALID_DATE).withColumn(KEPT_REASON, reason)
    return rows.withColumn(S.SOLD_ON, F.when(F.col(KEPT_REASON).isNull(), date.cast("string")).otherwise(F.col(S.SOLD_ON)))


# Narrow views of the raw table used to inspect one rule at a time.


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Surplus copies of repeated raw rows: n equal rows give n - 1 rows."""
    return duplicate_copies(distinct_rows(raw)).select(*S.RAW_COLUMNS)


def deduplicated_rows(raw: DataFrame) -> DataFrame:
    """One copy of each distinct raw row."""
    return distinct_rows(raw).select(*S.RAW_COLUMNS)


def nonpositive_quantity_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows whose quantity is a number at or below zero."""
    q = F.col(S.QUANTITY)
    return deduplicated_rows(raw).where(q.isNotNull() & ~F.isnan(q) & (q <= 0))


def invalid_date_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with a positive quantity and no valid sale date."""
    q = F.col(S.QUANTITY)
    return deduplicated_rows(raw).where(
        q.isNotNull() & ~F.isnan(q) & (q > 0) & parse_sale_date(S.SOLD_ON).isNull()
    )


def unlogged_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with a null or NaN quantity, which the cleaning drops."""
    return deduplicated_rows(raw).where(_missing_quantity(F.col(S.QUANTITY)))


def standardized_text(raw: DataFrame, text_columns: list[str] | None = None) -> DataFrame:
    """Every distinct raw text of the standardised columns next to its standard form."""
    texts = S.TEXT_COLUMNS if text_columns is None else text_columns
    stacked = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in texts])
        ).alias("_t")
    ).select("_t.*")
    distinct = stacked.where(F.col("raw_value").isNotNull()).distinct()
    return distinct.select("column_name", "raw_value", standardize_text("raw_value").alias("clean_value"))


def parsed_amounts(raw: DataFrame) -> DataFrame:
    """Every distinct amount text with its decimal value and whether it parsed."""
    texts = raw.select(F.col(S.AMOUNT).alias("raw_amount")).where(F.col("raw_amount").isNotNull()).distinct()
    return texts.select(
        "raw_amount", parse_amount("raw_amount").alias(S.AMOUNT), is_number("raw_amount").alias("is_number")
    )


def parsed_dates(raw: DataFrame) -> DataFrame:
    """Every distinct sale-date text with its zone-less timestamp, null when invalid."""
    texts = raw.select(F.col(S.SOLD_ON).alias("raw_date")).where(F.col("raw_date").isNotNull()).distinct()
    return texts.select("raw_date", parse_sale_date("raw_date").alias(S.SOLD_AT))
