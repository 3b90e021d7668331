import datetime as dt
import os

from ledgerlens.plans import workbooks as W
from ledgerlens.sources.workbooks import ingest_workbooks, parse_workbook
from tests.xlsx_maker import make_workbook

HEADER = ["Invoice No.", "Date", "Client Name", "Product", "Unit", "Quantity", "Amount"]
# The same columns in another order.
SHUFFLED = ["Amount", "Product", "Invoice No.", "Quantity", "Unit", "Client Name", "Date"]


def _reorder(row):
    values = dict(zip(HEADER, row))
    return [values[h] for h in SHUFFLED]


ROWS = [
    ["POS-1", ("date", 45296), " ann cafe ", "BEAN sprout", "kg", ("num", 2), "$1,200.50"],
    ["POS-1", ("date", 45296), " ann cafe ", "BEAN sprout", "kg", ("num", 2), "$1,200.50"],
    ["POS-2", "2024-01-06", "Bay Thai", "Tofu", "box", ("num", 0), ("num", 38.93)],
    ["POS-3", "31/12/2023", "Bay Thai", "Tofu", "box", "1.5", ("num", 8)],
    ["POS-4", ("datetime", 45296.5), "Bay Thai", "Tofu", None, "lots", None],
    ["POS-5", None, None, None, None, None, "12"],
]


def test_parse_first_sheet_by_header(spark):
    book = make_workbook([HEADER] + ROWS)
    rows = parse_workbook("file:/a.xlsx", book)
    assert [r[1] for r in rows] == [2, 3, 4, 5, 6, 7]
    first = rows[0]
    assert first[2:] == ("POS-1", "2024-01-05", " ann cafe ", "BEAN sprout", "kg", 2.0, "$1,200.50")
    assert rows[2][2:] == ("POS-2", "2024-01-06", "Bay Thai", "Tofu", "box", 0.0, "38.93")
    assert rows[3][7:] == (1.5, "8")
    assert rows[4][3] == "2024-01-05 12:00:00" and rows[4][7] is None and rows[4][6] is None
    assert rows[5][2:] == ("POS-5", None, None, None, None, None, "12")


def test_column_order_inline_strings_and_1904_dates(spark):
    book = make_workbook([SHUFFLED] + [_reorder(r) for r in ROWS], date1904=True, inline=True)
    rows = parse_workbook("file:/b.xlsx", book)
    # Serial 45296 in the 1904 system is four years and a day later.
    assert rows[0][2:] == ("POS-1", "2028-01-06", " ann cafe ", "BEAN sprout", "kg", 2.0, "$1,200.50")
    assert len(rows) == len(ROWS)


def test_clean_workbooks_and_per_file_report(spark, scratch):
    first = make_workbook([HEADER] + ROWS)
    # A later upload repeating one row of the first file, plus an empty file.
    second = make_workbook([HEADER, ROWS[2], ["POS-9", "2024-02-01", "Cove Bar", "Basil", "bunch", ("num", 1), "3"]])
    empty = make_workbook([HEADER])
    listing = spark.createDataFrame(
        [
            ("file:/w/1.xlsx", dt.datetime(2024, 1, 7), len(first), first),
            ("file:/w/2.xlsx", dt.datetime(2024, 2, 2), len(second), second),
            ("file:/w/3.xlsx", dt.datetime(2024, 2, 3), len(empty), empty),
        ],
        "path string, modified_at timestamp, length long, content binary",
    )
    paths = W.clean_workbook_files(listing, f"{scratch}/out")
    clean = spark.read.parquet(paths["clean"]).collect()
    assert sorted((r.invoice_no, r.client_name, r.product) for r in clean) == [
        ("POS-1", "Ann Cafe", "Bean Sprout"),
        ("POS-9", "Cove Bar", "Basil"),
    ]
    report = {r.path: tuple(r)[1:] for r in spark.read.parquet(paths["report"]).collect()}
    assert report == {
        "file:/w/1.xlsx": (6, 1, 1, 1, 1, 2),
        "file:/w/2.xlsx": (2, 1, 1, 0, 0, 0),
        "file:/w/3.xlsx": (0, 0, 0, 0, 0, 0),
    }
    audit = spark.read.parquet(paths["rejected"]).collect()
    dup_paths = sorted((r.path, r.row_number) for r in audit if r.reason == "Duplicate")
    assert dup_paths == [("file:/w/1.xlsx", 3), ("file:/w/2.xlsx", 2)]


def test_incremental_load_reads_each_file_once(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/table"
    os.makedirs(landing)
    books = {
        "1.xlsx": make_workbook([HEADER] + ROWS),
        "2.xlsx": make_workbook([HEADER, ROWS[0], ["POS-9", "2024-02-01", "Cove Bar", "Basil", "bunch", ("num", 1), "3"]]),
    }
    with open(os.path.join(landing, "1.xlsx"), "wb") as fh:
        fh.write(books["1.xlsx"])
    W.load_new_workbooks(spark, landing, table)
    with open(os.path.join(landing, "2.xlsx"), "wb") as fh:
        fh.write(books["2.xlsx"])
    W.load_new_workbooks(spark, landing, table)
    W.load_new_workbooks(spark, landing, table)
    loaded = sorted(r.invoice_no for r in W.read_loaded_table(spark, table).collect())
    assert loaded == ["POS-1", "POS-9"]


def test_ingest_runs_on_executors(spark):
    book = make_workbook([HEADER] + ROWS)
    listing = spark.createDataFrame(
        [(f"file:/w/{i}.xlsx", dt.datetime(2024, 1, 1), len(book), book) for i in range(5)],
        "path string, modified_at timestamp, length long, content binary",
    )
    assert ingest_workbooks(listing).count() == 5 * len(ROWS)
