"""Web archives in the WARC format: writing pages, and putting captures together again.

A page becomes three records: the request, the response, and metadata.  The
request and the metadata name the response as concurrent to them.  A page whose
payload equals that of another is a revisit, which refers to the other page
instead of repeating the payload.

Archives are written and read by Spark's text source, so they may lie wherever
Spark can write.  Each file is one gzip stream, which a single task reads in
order and never as a whole.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.groups import join_groups
from ledgerlens.session import new_work_folder, ship_library, staged_table
from ledgerlens.sources.tables import read_table

LINE = "\r\n"
GAP = "\r\n\r\n"
# Every record begins with this; reading cuts the files there.
START = "WARC/1."
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are always written out.
SMALLEST_REVISIT = 0
CAPTURES = ("response", "revisit", "resource")
BATCH_BYTES = 16 << 20

RECORD = (
    "record_id string, record_type string, concurrent_to string, url string, captured_at string, "
    "refers_to_url string, payload_digest string, head string, payload binary, intact boolean, fields map<string,string>"
)


def base32_sha1(content: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest of a binary column."""
    digest = F.sha1(content)
    # Five hexadecimal digits are 20 bits, four digits in base 32.
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column | str) -> Column:
    """A header line, or nothing for a null value."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))


def _record(kind: Column | str, record_id: str, headers: list[Column], content_type: str, *block: Column) -> Column:
    length = sum((F.octet_length(b) for b in block), F.lit(0))
    return F.concat(
        F.lit(f"{START}1{LINE}"),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.col(record_id), F.lit(">"))),
        *headers,
        _header("Content-Type", content_type),
        _header("Content-Length", length),
        F.lit(LINE),
        *block,
    )


def write_archive(pages: DataFrame, folder: str, smallest_revisit: int = SMALLEST_REVISIT) -> None:
    """Write a request, a response or revisit, and a metadata record for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``, whose UTF-8 bytes are the
    payload (null: empty).  Of pages with equal payloads of at least
    ``smallest_revisit`` bytes, that with the smallest id is written as response
    and the others revisit it.  A null id counts as the largest, and rows that
    repeat both id and payload of the response are responses too.  Line breaks in
    a url are percent-encoded; without a url the record names none.
    """
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), address.alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html").cast("binary"))).withColumn("bytes", F.octet_length("html"))
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "url")).alias("first")
    groups = rows.where(F.col("bytes") >= smallest_revisit).groupBy("digest").agg(F.count(F.lit(1)).alias("members"), first)
    # Written first: its size then decides how it is joined, and whether pages move at all.
    with staged_table(groups.where("members > 1"), "payloads") as repeated:
        rows = join_groups(rows, repeated, "digest", "members", "page_id")
        revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
        rows = rows.withColumn("revisit", revisit & (F.col("bytes") >= smallest_revisit))
        for name in ("capture_id", "request_id", "metadata_id"):
            rows = rows.withColumn(name, F.expr("uuid()"))
        common = [
            _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            _header("WARC-Target-URI", F.col("url")),
        ]
        concurrent = _header("WARC-Concurrent-To", F.concat(F.lit("<urn:uuid:"), F.col("capture_id"), F.lit(">")))
        host = F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
        asked = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{LINE}"), _header("Host", host), F.lit(LINE))
        answer = F.concat(
            F.lit(f"HTTP/1.1 200 OK{LINE}"), _header("Content-Type", "text/html; charset=utf-8"), _header("Content-Length", F.col("bytes")), F.lit(LINE)
        )
        about_revisit = [
            _header("WARC-Profile", F.when(F.col("revisit"), F.lit(PROFILE))),
            _header("WARC-Refers-To-Target-URI", F.when(F.col("revisit"), F.col("first.url"))),
            _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ]
        kind = F.when(F.col("revisit"), "revisit").otherwise("response")
        known = F.concat(
            _header("page-id", F.col("page_id")),
            _header("payload-bytes", F.col("bytes")),
            _header("refers-to-page-id", F.when(F.col("revisit"), F.col("first.page_id"))),
        )
        body = F.when(F.col("revisit"), F.lit("")).otherwise(F.col("html"))
        records = [
            _record("request", "request_id", [*common, concurrent], "application/http; msgtype=request", asked),
            _record(kind, "capture_id", [*common, *about_revisit], "application/http; msgtype=response", answer, body),
            _record("metadata", "metadata_id", [*common, concurrent], "application/warc-fields", known),
        ]
        rows.select(F.concat_ws(GAP, *records)).write.option("lineSep", GAP).option("compression", "gzip").text(folder)


def _fields(lines: bytes) -> dict[str, str]:
    """Header lines as a dictionary with lower-case names."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split(LINE))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _parsed(headers: dict[str, str], block: bytes) -> dict:
    """One record as a row; HTTP messages are split into head and payload."""
    kind, media = headers.get("warc-type"), headers.get("content-type", "")
    head, payload = None, block
    if media.startswith("application/http"):
        top, _, payload = block.partition(GAP.encode())
        head = top.decode("utf-8", "replace")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    intact = None
    if digest and kind != "revisit":
        intact = base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": kind,
        "concurrent_to": headers.get("warc-concurrent-to"),
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "refers_to_url": headers.get("warc-refers-to-target-uri"),
        "payload_digest": digest,
        "head": head,
        "payload": payload,
        "intact": intact,
        "fields": list(_fields(block).items()) if media.startswith("application/warc-fields") else None,
    }


def parse_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[dict]:
    """Records from the pieces between record starts, given in order with their file.

    A payload may hold a record start itself, so pieces are joined until the
    stated length is reached.
    """
    file, parts, missing = None, [], 0
    for path, piece in pieces:
        if path != file:
            if parts:
                raise ValueError(f"{file} ends within a record")
            # What comes before the first record start is nothing, or not an archive.
            if piece.strip():
                raise ValueError(f"{path} is not a WARC file")
            file = path
            continue
        if parts:
            parts.append(START.encode())
            missing -= len(START)
        parts.append(piece)
        missing -= len(piece)
        if len(parts) == 1 or headers is None:
            joined = b"".join(parts)
            top, gap, _ = joined.partition(GAP.encode())
            headers = _fields(top) if gap else None
            parts = [joined]
            missing = len(top) + len(gap) + int(headers["content-length"]) - len(joined) if gap else 1
        if missing <= 0:
            begin = len(top) + len(gap)
            yield _parsed(headers, b"".join(parts)[begin : begin + int(headers["content-length"])])
            parts = []
    if parts:
        raise ValueError(f"{file} ends within a record")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed WARC files in ``path``, with its block as ``payload``.

    ``intact`` tells whether a payload has the digest that its record states.
    ``fields`` holds the lines of metadata records.
    """
    ship_library(spark)
    schema = pa.schema(
        [
            *[(n, pa.string()) for n in ("record_id", "record_type", "concurrent_to", "url", "captured_at", "refers_to_url", "payload_digest", "head")],
            ("payload", pa.binary()),
            ("intact", pa.bool_()),
            ("fields", pa.map_(pa.string(), pa.string())),
        ]
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            for file, piece in zip(batch.column("file"), batch.column("piece")):
                name = file.as_py()
                if not name.endswith(".gz"):
                    raise ValueError(f"{name} is not compressed, so it may be read from the middle; compress it with gzip")
                yield name, piece.as_py()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in parse_records(pieces(batches)):
            rows.append(row)
            size += len(row["payload"]) + 500
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    cut = spark.read.option("lineSep", START).text(path)
    return cut.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")).mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response, revisit or resource, with its ``request`` and ``metadata`` nested.

    Records belong together when they name the same record as concurrent to them,
    or are that record; either side may name the other.  Without a request or
    metadata the columns are null.
    """
    named = records.withColumn("transaction", F.coalesce("concurrent_to", "record_id"))
    is_capture = F.col("record_type").isin(*CAPTURES)
    request = F.when(F.col("record_type") == "request", F.struct("record_id", "captured_at", "head", "payload"))
    fields = F.when(F.col("record_type") == "metadata", F.struct("record_id", "captured_at", "fields"))
    others = (
        named.where(F.col("record_type").isin("request", "metadata"))
        .groupBy("transaction")
        .agg(F.first(request, True).alias("request"), F.first(fields, True).alias("metadata"))
    )
    captures = named.where(is_capture).drop("concurrent_to", "fields")
    return captures.join(others, "transaction", "left").drop("transaction")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to an archive in the shared folder, and list the captures read back from it."""
    archive = new_work_folder(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), archive)
    captures = assemble_captures(read_records(spark, archive))
    known = F.col("metadata.fields")
    stated = known["payload-bytes"].cast("long")
    return captures.select(
        known["page-id"].cast("long").alias("page_id"),
        F.when(F.col("record_type") == "revisit", stated).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        known["refers-to-page-id"].cast("long").alias("refers_to"),
    )
