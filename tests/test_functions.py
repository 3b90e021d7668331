import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.functions.parsing import is_number, parse_amount, parse_sale_date
from ledgerlens.functions.text import standardize_text, standardize_text_expr

EDGE_TEXTS = [
    "  mama lin's 10kg ",
    "straße",
    "o'brien's (north)",
    "stir-fry mix",
    "\tHELLO  world　",
    "\xa0padded\xa0",
    "",
    "   ",
    "1st 2nd 3rd",
    "ÉCOLE élève",
    "хлеб ржаной",
    "café-bar",
    "abc\x1c",
    "line\nbreak",
]


def _standardize(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r.t for r in df.select(standardize_text("s").alias("t")).collect()]


def test_standardize_keeps_repeated_and_missing_texts_in_place(spark):
    values = [" a\xa0", None, "b 2c", " a\xa0", "", None, "b 2c", "a"] * 50
    assert _standardize(spark, values) == ["A", None, "B 2C", "A", "", None, "B 2C", "A"] * 50


def test_standardize_matches_python_strip_title(spark):
    got = _standardize(spark, EDGE_TEXTS)
    assert got == [v.strip().title() for v in EDGE_TEXTS]


def test_expression_form_agrees_on_edge_texts(spark):
    df = spark.createDataFrame([(v,) for v in EDGE_TEXTS + [None]], "s string")
    got = [r.t for r in df.select(standardize_text_expr("s").alias("t")).collect()]
    assert got == [v.strip().title() for v in EDGE_TEXTS] + [None]


def test_standardize_keeps_null(spark):
    assert _standardize(spark, [None]) == [None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aAbZ éÉ'-(1\t\xa0ßçÇ", max_size=12), min_size=1, max_size=30))
def test_standardize_random_latin_text(spark, values):
    assert _standardize(spark, values) == [v.strip().title() for v in values]


def test_standardize_is_idempotent(spark):
    once = _standardize(spark, EDGE_TEXTS)
    assert _standardize(spark, once) == once


def test_parse_sale_date(spark):
    cases = {
        "2024-02-29": dt.datetime(2024, 2, 29),
        " 2023-01-05\t": dt.datetime(2023, 1, 5),
        "2023-02-28 23:59:59": dt.datetime(2023, 2, 28, 23, 59, 59),
        "2023-02-30": None,
        "2023-13-01": None,
        "2023-02-28 24:00:00": None,
        "31/12/2022": None,
        "2022.07.14": None,
        "2023-9-5": None,
        "20230105": None,
        "2024": None,
        "TBD": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_sale_date("s").alias("t")).collect()}
    assert got == cases


def test_parse_amount(spark):
    cases = {
        "$1,234.50": Decimal("1234.5"),
        "-$12.00": Decimal("-12"),
        " 12 ": Decimal("12"),
        ".5": Decimal("0.5"),
        "+3": Decimal("3"),
        "n/a": None,
        "€12.50": None,
        "1.2.3": None,
        "": None,
        "12,50 EUR": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    rows = df.select("s", parse_amount("s").alias("a"), is_number("s").alias("ok")).collect()
    assert {r.s: (None if r.a is None else Decimal(r.a).normalize()) for r in rows} == {
        k: (None if v is None else v.normalize()) for k, v in cases.items()
    }
    assert all(r.ok == (cases[r.s] is not None) for r in rows)
