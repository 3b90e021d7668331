"""Reading uploaded .xlsx invoice workbooks, in parallel over files.

Spark has no Excel source, so each workbook is parsed on an executor with the
standard library (``zipfile`` and ``xml.etree``) inside ``mapInPandas``.  A
workbook cannot be split, so the work is spread by file: the listing is
hash-partitioned on the path before parsing, and Arrow batches are bounded in
bytes by ``spark.sql.execution.arrow.maxBytesPerBatch``.

Only the first sheet is read.  Its first row is the header, and columns are
bound by header text whatever their order.  Every later row holding a cell
becomes one output row with the file's path and the sheet's own row number.
Text cells (shared or inline) keep their text unchanged; number cells give
their shortest decimal text; date-formatted numbers give ``YYYY-MM-DD`` (plus
``HH:MM:SS`` when a time is present) in the workbook's date system (1900 or
1904); blank or missing cells give null.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.session import ship_library

# Header texts of the workbook columns and the names they bind to.
HEADER_TO_COLUMN = {
    "invoice no.": S.INVOICE,
    "date": S.SOLD_ON,
    "client name": S.CLIENT,
    "product": S.PRODUCT,
    "unit": S.UNIT,
    "quantity": S.QUANTITY,
    "amount": S.AMOUNT,
}

INGEST_SCHEMA = (
    "path string, row_number bigint, invoice_no string, sold_on string, client_name string, "
    "product string, unit string, quantity double, amount string"
)

# Built-in number formats that display dates or times (ECMA-376, 18.8.30).
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
_R_ID = "{%s}id" % _NS["r"]
_PLAIN_NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$")
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _is_date_format(code: str) -> bool:
    """True when a custom number format shows a date or time."""
    stripped = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", code)
    return bool(re.search(r"[ymdhs]", stripped, re.IGNORECASE))


def _text_of(node) -> str:
    """Text of a string item: its own <t>, or the <t> of each rich-text run.

    Phonetic guides (<rPh>) are not part of the text.
    """
    parts = []
    for child in node:
        if child.tag == _M + "t":
            parts.append(child.text or "")
        elif child.tag == _M + "r":
            t = child.find(_M + "t")
            parts.append((t.text or "") if t is not None else "")
    return "".join(parts)


def _shortest_number_text(value: float) -> str:
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return repr(value)


def _serial_to_text(serial: float, date1904: bool) -> str:
    """Date text of a serial day number in the 1900 or 1904 date system."""
    if date1904:
        base = _dt.datetime(1904, 1, 1)
    elif serial >= 61:
        # The 1900 system counts a 29 February 1900 that never existed.
        base = _dt.datetime(1899, 12, 30)
    else:
        base = _dt.datetime(1899, 12, 31)
    days = int(serial // 1)
    seconds = int(round((serial - days) * 86400))
    moment = base + _dt.timedelta(days=days, seconds=seconds)
    if moment.hour or moment.minute or moment.second:
        return moment.strftime("%Y-%m-%d %H:%M:%S")
    return moment.strftime("%Y-%m-%d")


def _first_sheet_path(z: zipfile.ZipFile) -> tuple[str, bool]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(_R_ID)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = None
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
    if target is None:
        raise ValueError("workbook has no first sheet")
    if target.startswith("/"):
        path = target.lstrip("/")
    else:
        path = "xl/" + target
    return path, date1904


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        data = z.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(data)
    return [_text_of(si) for si in root.findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell formats that display dates."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", _NS):
        custom[int(fmt.get("numFmtId"))] = fmt.get("formatCode", "")
    dates = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
            dates.add(i)
    return dates


def parse_workbook(path: str, content: bytes) -> list[tuple]:
    """Rows of the first sheet of one workbook, as tuples in ``INGEST_SCHEMA`` order."""
    z = zipfile.ZipFile(io.BytesIO(content))
    sheet_path, date1904 = _first_sheet_path(z)
    strings = _shared_strings(z)
    date_styles = _date_styles(z)
    header: dict[int, str] | None = None
    out = []
    with z.open(sheet_path) as fh:
        for _, row in ET.iterparse(fh, events=("end",)):
            if row.tag != _M + "row":
                continue
            cells: dict[int, tuple[str | None, float | None]] = {}
            position = 0
            for c in row.findall(_M + "c"):
                ref = c.get("r")
                m = _CELL_REF.match(ref or "")
                col = _column_index(m.group(1)) if m else position
                position = col + 1
                kind = c.get("t", "n")
                v = c.find(_M + "v")
                text: str | None
                number: float | None = None
                if kind == "s":
                    text = strings[int(v.text)] if v is not None and v.text is not None else None
                elif kind == "inlineStr":
                    node = c.find(_M + "is")
                    text = _text_of(node) if node is not None else None
                elif kind in ("str", "e", "d"):
                    text = v.text if v is not None else None
                    if text is None and v is not None:
                        text = ""
                elif kind == "b":
                    text = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
                else:
                    if v is None or v.text is None or v.text == "":
                        text = None
                    else:
                        number = float(v.text)
                        if int(c.get("s", "0")) in date_styles:
                            text = _serial_to_text(number, date1904)
                        else:
                            text = _shortest_number_text(number)
                cells[col] = (text, number)
            row_number = int(row.get("r")) if row.get("r") else (len(out) + (2 if header is not None else 1))
            row.clear()
            if header is None:
                header = {}
                for col, (text, _) in cells.items():
                    name = HEADER_TO_COLUMN.get((text or "").strip().lower())
                    if name:
                        header[col] = name
                continue
            if not cells:
                continue
            record = {name: None for name in HEADER_TO_COLUMN.values()}
            quantity = None
            for col, name in header.items():
                if col not in cells:
                    continue
                text, number = cells[col]
                if name == S.QUANTITY:
                    if number is not None:
                        quantity = number
                    elif text is not None and _PLAIN_NUMBER.match(text):
                        quantity = float(text)
                else:
                    record[name] = text
            out.append(
                (
                    path,
                    row_number,
                    record[S.INVOICE],
                    record[S.SOLD_ON],
                    record[S.CLIENT],
                    record[S.PRODUCT],
                    record[S.UNIT],
                    quantity,
                    record[S.AMOUNT],
                )
            )
    return out


_COLUMNS = ["path", "row_number", S.INVOICE, S.SOLD_ON, S.CLIENT, S.PRODUCT, S.UNIT, S.QUANTITY, S.AMOUNT]


def _parse_batches(batches):
    for pdf in batches:
        frames = []
        for path, modified_at, content in zip(pdf["path"], pdf["modified_at"], pdf["content"]):
            frame = pd.DataFrame(parse_workbook(path, bytes(content)), columns=_COLUMNS)
            frame["modified_at"] = modified_at
            frames.append(frame)
        out = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=_COLUMNS + ["modified_at"])
        out["row_number"] = out["row_number"].astype("int64")
        out[S.QUANTITY] = out[S.QUANTITY].astype("float64")
        yield out


def ingest_workbooks(files: DataFrame) -> DataFrame:
    """Rows of every workbook's first sheet: path, row_number, the seven raw columns and modified_at.

    ``files`` has the binary-file shape (path, modified_at, content, ...).
    Works on batch and streaming listings alike.
    """
    spark = files.sparkSession
    ship_library(spark)
    listing = files.select("path", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"), "content")
    if not files.isStreaming:
        listing = listing.repartition(max(1, spark.sparkContext.defaultParallelism), "path")
    return listing.mapInPandas(_parse_batches, INGEST_SCHEMA + ", modified_at timestamp_ntz")


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """A landing folder of .xlsx files as a binary-file listing."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )


def stream_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """New .xlsx files arriving in a landing folder, as a streaming binary-file listing.

    The file source remembers every path it has read (in the query's
    checkpoint), so a file offered again is not read twice.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.xlsx")
        .option("maxFileAge", "36500d")
        .load(folder)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )
