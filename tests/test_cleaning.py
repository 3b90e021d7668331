from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators import cleaning as C
from ledgerlens.sources.csv_io import read_csv, write_csv
from tests.fixtures import RAW_ROWS, raw_frame


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_golden_cleaning_outcomes(spark, scratch):
    raw = raw_frame(spark)
    result = C.run_cleaning_job(raw, f"{scratch}/clean", f"{scratch}/rejected")
    assert result.report == {
        "input_rows": 11,
        "clean_rows": 4,
        "duplicate_rows": 2,
        "nonpositive_quantity_rows": 2,
        "invalid_date_rows": 2,
        "unlogged_rows": 1,
    }
    clean = spark.read.parquet(result.clean_path)
    got = sorted(
        (r.invoice_no, r.client_name, r.product, r.unit, r.amount) for r in clean.collect()
    )
    assert got == sorted(
        [
            ("A1", "Ann Cafe", "Bean Sprout", "Kg", Decimal("1200.5000")),
            ("A1", "Ann Cafe", "Bean Sprout", "Kg", Decimal("1200.5000")),
            ("A7", "O'Brien'S (North)", "Stir-Fry Mix", "10Kg Bag", None),
            ("A8", None, "Tofu", "Box", Decimal("5.0000")),
        ],
        key=repr,
    )
    rejected = spark.read.parquet(result.audit_path)
    reasons = sorted((r.invoice_no, r.reason) for r in rejected.collect())
    assert reasons == [
        ("A1", "Duplicate"),
        ("A2", "Zero or Negative Quantity"),
        ("A3", "Duplicate"),
        ("A3", "Zero or Negative Quantity"),
        ("A4", "Invalid Date"),
        ("A5", "Invalid Date"),
    ]
    # Rejects keep their raw values.
    a1 = [r for r in rejected.collect() if r.invoice_no == "A1"][0]
    assert (a1.client_name, a1.product, a1.amount) == (" ann cafe ", "BEAN sprout", "$1,200.50")


def test_bad_amount_on_kept_row_fails_without_output(spark, scratch):
    rows = RAW_ROWS + [("A9", "2024-03-01", "Bay Thai", "Tofu", "box", 1.0, "€5")]
    with pytest.raises(C.BadAmountError):
        C.run_cleaning_job(raw_frame(spark, rows), f"{scratch}/clean", f"{scratch}/rejected")
    import os

    assert not os.path.exists(f"{scratch}/clean") and not os.path.exists(f"{scratch}/rejected")


def test_bad_amount_can_be_rejected_instead(spark, scratch):
    rows = RAW_ROWS + [("A9", "2024-03-01", "Bay Thai", "Tofu", "box", 1.0, "€5")]
    result = C.run_cleaning_job(
        raw_frame(spark, rows), f"{scratch}/clean", f"{scratch}/rejected", on_bad_amount="reject"
    )
    rejected = spark.read.parquet(result.audit_path)
    assert [r.reason for r in rejected.where("invoice_no = 'A9'").collect()] == ["Invalid Amount"]


def test_missing_quantity_can_be_logged(spark):
    labelled = C.label_rows(raw_frame(spark), log_missing=True)
    reasons = [r.reason for r in C.rejected_rows(labelled).where("invoice_no = 'A6'").collect()]
    assert reasons == ["Missing Quantity"]


def test_duplicates_are_a_bag_difference(spark):
    raw = raw_frame(spark, RAW_ROWS * 3)
    dups = C.duplicate_rows(raw)
    assert _bag(dups) == _bag(raw.exceptAll(raw.distinct()))
    assert _bag(C.deduplicated_rows(raw)) == _bag(raw.distinct())


@pytest.mark.parametrize("bits", [1, 64, 1 << 27])
def test_rare_copies_are_counted_without_shuffling_all_rows(spark, scratch, monkeypatch, bits):
    from ledgerlens.operators import copies

    monkeypatch.setattr(copies, "FILTER_BITS", bits, raising=False)
    # Made-up rows with nulls in different places, both zeros and NaN.
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("b", "", float("nan")), ("b", "", float("nan")), (None, None, None)]
    odd = spark.createDataFrame(rows * 2 + [(f"k{i}", "x", 1.0) for i in range(300)], "k string, v string, q double")
    counts = sorted(r.copies for r in C.distinct_rows(odd, ["k", "v", "q"]).collect())
    assert counts == [1] * 300 + [2, 2, 4, 4]

    # Distinct rows stay where they were read.
    spark.range(4000, numPartitions=4).selectExpr("id AS k", "spark_partition_id() AS file").write.parquet(f"{scratch}/rows")
    kept = C.distinct_rows(spark.read.parquet(f"{scratch}/rows"), ["k", "file"])
    order = [r.k for r in kept.collect()]
    assert sorted(order) == list(range(4000))
    if bits > 4000:
        assert sum(a + 1 != b for a, b in zip(order, order[1:])) < 20


def test_rows_are_conserved(spark):
    raw = raw_frame(spark, RAW_ROWS * 2)
    labelled = C.label_rows(raw)
    clean = C.clean_rows(labelled).count()
    rejected = C.rejected_rows(labelled).count()
    unlogged = C.unlogged_rows(raw).count()
    assert raw.count() == clean + rejected + unlogged


def test_hot_duplicate_group_is_expanded_exactly(spark):
    # One row repeated far more often than one expansion chunk holds.
    from ledgerlens.operators import copies

    counted = spark.createDataFrame([("x", 25_003), ("y", 1)], "k string, copies long")
    out = copies.expand_copies(counted, ["k"], first=2)
    counts = {r.k: r.n for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"x": 25_002}
    indexes = out.agg(F.min("copy_index"), F.max("copy_index"), F.count_distinct("copy_index")).first()
    assert tuple(indexes) == (2, 25_003, 25_002)


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    import math

    rows = RAW_ROWS + [
        ("Q1", "", '  quoted "name", with comma ', "multi\nline", "\tunit\xa0", float("nan"), ""),
        ("Q2", "2024-01-01", "x" * 600, "café", None, -0.5, '"'),
    ]
    raw = raw_frame(spark, rows).withColumn(S.REASON, F.lit("Duplicate"))
    write_csv(raw, f"{scratch}/audit")
    back = read_csv(spark, f"{scratch}/audit", S.AUDIT_SCHEMA)

    def norm(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(norm, back.collect()), key=repr) == sorted(map(norm, raw.collect()), key=repr)


def test_csv_files_are_bounded(spark, scratch, monkeypatch):
    # Texts can hold line breaks, so one task reads a whole file.
    from ledgerlens.sources import csv_io

    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 100, raising=False)
    rows = spark.range(1000, numPartitions=1).selectExpr("CAST(id AS STRING) AS id")
    write_csv(rows, f"{scratch}/many")
    back = read_csv(spark, f"{scratch}/many", rows.schema)
    assert len(back.inputFiles()) == 10
    assert sorted(r.id for r in back.collect()) == sorted(map(str, range(1000)))


def test_sales_csv_typed_load_keeps_rows_with_bad_values(spark, scratch):
    from ledgerlens.sources.tables import read_sales_csv

    # Made-up clean lines written as text, one with a bad date and a bad amount.
    rows = [
        ("I1", "2024-01-05T00:00:00", "Ann Cafe", "Rice", "Kg", "2", "20.5"),
        ("I2", "not a date", "Bay Thai", "Tofu", "Box", "1", "n/a"),
    ]
    text = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in S.SALES_SCHEMA.fieldNames()))
    write_csv(text, f"{scratch}/sales")
    got = sorted(read_sales_csv(spark, f"{scratch}/sales").collect(), key=lambda r: r.invoice_no)
    assert [(r.invoice_no, r.quantity, r.amount, str(r.year_month)) for r in got] == [
        ("I1", 2.0, 20.5, "2024-01-01"),
        ("I2", 1.0, None, "None"),
    ]
