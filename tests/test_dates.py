"""Dates in several formats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.functions.parsing import parse_sale_date
from ledgerlens.operators import cleaning as C
from ledgerlens.plans.cleaning import OTHER_DATE_FORMATS, recovered_lines
from tests.fixtures import raw_frame

# The second one skips an hour that the first does not.
ZONES = ["UTC", "America/New_York"]
DATES = {
    "03/04/2023": dt.datetime(2023, 4, 3),
    " 3/4/2023\t": dt.datetime(2023, 4, 3),
    "2023-9-5": dt.datetime(2023, 9, 5),
    "2023.12.31 23:59:59": dt.datetime(2023, 12, 31, 23, 59, 59),
    "20230312 02:30:00": dt.datetime(2023, 3, 12, 2, 30),
    "2023-03-12": dt.datetime(2023, 3, 12),
    "29/2/2024": dt.datetime(2024, 2, 29),
    **dict.fromkeys(["2023-02-30", "29/2/2023", "3/13/2023", "2023/1/1", "202311", "2023912", "TBD", "", "1/1/2023 24:00:00", "1/1/23", "１/1/2023"]),
    "1/1/2023  10:00:00": None,
}


@pytest.mark.parametrize("zone", ZONES)
def test_formats_are_tried_in_order_in_any_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(text,) for text in DATES], "t string")
        got = rows.select("t", parse_sale_date("t", OTHER_DATE_FORMATS).alias("d")).collect()
        assert {r.t: r.d for r in got} == DATES
        both = rows.limit(1).select(parse_sale_date("t", ["M/D/YYYY", "D/M/YYYY"]).alias("d"))
        assert both.first().d == dt.datetime(2023, 3, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_formats_must_name_a_whole_date():
    for wrong in ("YYYY-MM", "DD/MM/YY", "D/D/YYYY", "YYYY-MM-DD-D"):
        with pytest.raises(ValueError):
            parse_sale_date(F.lit("x"), [wrong])


def test_rejects_are_recovered_or_keep_a_reason(spark):
    rows = [
        ("A1", "5/1/2024", " ann cafe ", "BEAN sprout", "kg", 2.0, "$1,200.50"),
        ("A2", "2024.1.6", "Bay Thai", "Tofu", "box", 1.0, "n/a"),
        ("A3", "2024-02-30", "Bay Thai", "Tofu", "box", 1.0, "n/a"),
        ("A4", "6/1/2024", "Bay Thai", "Tofu", "box", 1.0, None),
        ("A5", "6/1/2024", "Bay Thai", "Tofu", "box", 1.0, "9" * 30),
        ("A6", "6/1/2024", "Bay Thai", "Tofu", "box", 0.0, "1"),
    ]
    again = C.read_dates_again(C.rejected_rows(C.label_rows(raw_frame(spark, rows))), OTHER_DATE_FORMATS)
    assert {r.invoice_no: r[C.KEPT_REASON] for r in again.collect()} == {
        "A1": None,
        "A2": S.INVALID_AMOUNT,
        "A3": S.INVALID_DATE,
        "A4": None,
        "A5": S.INVALID_AMOUNT,
    }
    clean = {r.invoice_no: r for r in C.clean_rows(again).collect()}
    assert sorted(clean) == ["A1", "A4"]
    assert clean["A1"].client_name == "Ann Cafe" and clean["A1"].sold_at == dt.datetime(2024, 1, 5)


def test_no_reject_is_lost(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    recovered = recovered_lines(spark, folder)
    out = recovered.inputFiles()[0].rsplit("/", 2)[0]
    left = {r.reason: r["count"] for r in spark.read.parquet(f"{out}/rejected").groupBy("reason").count().collect()}
    report = C.cleaning_report(C.label_rows(spark.read.parquet(f"{folder}/raw_lines.parquet"))).first()
    assert recovered.count() > 0
    assert report.invalid_date_rows == recovered.count() + left[S.INVALID_DATE] + left.get(S.INVALID_AMOUNT, 0)
    assert spark.read.parquet(f"{out}/clean").count() == report.clean_rows + recovered.count()
