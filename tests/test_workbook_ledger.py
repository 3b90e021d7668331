"""Loading and withdrawing workbooks leaves the tables of the remaining files (made-up rows)."""

import datetime as dt
import itertools
import random

import pytest

from ledgerlens import schema as S
from ledgerlens.operators import workbook_ledger as WL
from ledgerlens.plans import workbooks as W
from tests.xlsx_maker import make_workbook

HEADER = ["Invoice No.", "Date", "Client Name", "Product", "Unit", "Quantity", "Amount"]
# Clean, zero quantity, no valid date, no quantity, and all but empty.
KINDS = [
    ["P-1", "2024-01-05", "ann cafe", "Tofu", "box", ("num", 2), "$1.50"],
    ["P-2", "2024-01-05", "ann cafe", "Tofu", "box", ("num", 0), "1"],
    ["P-3", "soon", "ann cafe", "Tofu", "box", ("num", 2), "1"],
    ["P-4", "2024-01-05", "ann cafe", None, "box", None, "1"],
    ["P-5", None, None, None, None, None, None],
    ["P-6", "2024-01-05", "bay thai", "Rice", None, ("num", 1), None],
]


def _listing(spark, books):
    rows = [(f"file:/w/{i}.xlsx", dt.datetime(2024, 1, 1 + i), len(b), b) for i, b in books.items()]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")


def _bag(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def _tables(spark, folder):
    return _bag(WL.clean_table(spark, folder), S.CLEAN_SCHEMA.names), _bag(WL.audit_table(spark, folder), [*S.RAW_COLUMNS, S.REASON])


def _cleaned_alone(spark, books, folder):
    paths = W.clean_workbook_files(_listing(spark, books), folder)
    clean, audit = spark.read.parquet(paths["clean"]), spark.read.parquet(paths["rejected"])
    return _bag(clean, S.CLEAN_SCHEMA.names), _bag(audit, [*S.RAW_COLUMNS, S.REASON])


@pytest.fixture(scope="module")
def books():
    rng = random.Random(4)
    found = {i: make_workbook([HEADER, *rng.choices(KINDS, k=rng.randint(1, 5))]) for i in range(4)}
    return found | {4: make_workbook([HEADER, *KINDS, *KINDS]), 5: make_workbook([HEADER])}


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4, 5), (4, 5, 3, 2, 1, 0)])
def test_remaining_files_decide_whatever_the_order_of_loads(spark, scratch, books, order):
    table = f"{scratch}/table"
    for part in itertools.batched(order, 3):
        assert WL.load_workbooks(_listing(spark, {i: books[i] for i in part}), table)
    everything = _tables(spark, table)
    assert everything == _cleaned_alone(spark, books, f"{scratch}/all")

    gone = _listing(spark, {i: books[i] for i in (0, 4)})
    assert WL.withdraw_workbooks(gone, table)
    rest = _cleaned_alone(spark, {i: books[i] for i in (1, 2, 3, 5)}, f"{scratch}/rest")
    assert _tables(spark, table) == rest
    # Again, or offered by a routine load: nothing changes.
    assert not WL.withdraw_workbooks(gone, table)
    assert not WL.load_workbooks(gone, table)
    assert _tables(spark, table) == rest

    assert WL.load_workbooks(gone, table, again=True)
    assert _tables(spark, table) == everything
    # Files whose rows were promoted go in turn, and at last all do.
    assert WL.withdraw_workbooks(_listing(spark, {i: books[i] for i in (1, 2)}), table)
    assert _tables(spark, table) == _cleaned_alone(spark, {i: books[i] for i in (0, 3, 4, 5)}, f"{scratch}/third")
    assert WL.withdraw_workbooks(_listing(spark, books), table)
    assert _tables(spark, table) == ([], [])


def test_failed_load_changes_nothing(spark, scratch, books):
    table = f"{scratch}/table"
    WL.load_workbooks(_listing(spark, {0: books[0]}), table)
    before = _tables(spark, table)
    bad = make_workbook([HEADER, ["P-9", "2024-01-05", "ann cafe", "Tofu", "box", ("num", 2), "a lot"]])
    with pytest.raises(Exception, match="amount is not a number"):
        WL.load_workbooks(_listing(spark, {7: bad, 1: books[1]}), table)
    assert _tables(spark, table) == before
    assert WL.load_workbooks(_listing(spark, {1: books[1]}), table)


def test_empty_folder_and_listing(spark, scratch):
    assert not WL.load_workbooks(_listing(spark, {}), f"{scratch}/none")
    assert not WL.withdraw_workbooks(_listing(spark, {}), f"{scratch}/none")
    assert WL.clean_table(spark, f"{scratch}/none").count() == 0
