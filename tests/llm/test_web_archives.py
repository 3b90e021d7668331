"""Web archives: exact round trips, and the text of the records."""

import base64
import gzip
import hashlib
import random

import pytest

from ledgerlens.llm import groups, web_archives


def _digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _pages():
    rng = random.Random(3)
    # A payload may look like an archive, or end in the middle of a record start.
    tricky = ["WARC/1.1\r\nWARC-Type: response\r\n\r\n", "\r\n\r\nWARC/1.", "WARC/1.", "WARC/1.WARC/1.WARC/1.x", "a\r\n\r\nb", "é　😀", "\0\r\n"]
    pages = [(i, f"http://a.example/{i}", t) for i, t in enumerate(tricky)]
    pages += [(i, f"http://b.example/{i}", "x" * rng.choice([1, 70_000]) + str(i)) for i in range(10, 40)]
    pages += [(i, "http://c.example/", "same text") for i in range(100, 160)] + [(i, "http://d.example", None) for i in range(90, 94)]
    pages += [(80, "http://d.example", ""), (None, None, "same text"), (None, "line\r\nbreak", "alone"), (5, "http://e.example", "é　😀")]
    rng.shuffle(pages)
    return pages


def _table(spark, pages):
    return spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int").repartition(3)


@pytest.mark.parametrize("smallest", [0, 5])
def test_every_page_comes_back(spark, scratch, smallest, monkeypatch):
    monkeypatch.setattr(groups, "LARGE", 4)  # Large and small groups of equal payloads.
    pages = _pages()
    web_archives.write_archive(_table(spark, pages), f"{scratch}/archive", smallest)
    got = web_archives.assemble_captures(web_archives.read_records(spark, f"{scratch}/archive")).collect()
    want = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        equal = [i for i, _, other in pages if (other or "") == (html or "") and i is not None] or [None]
        revisit = len(payload) >= smallest and page_id != min(equal)
        want.append((page_id, url and url.replace("\r\n", "%0D%0A"), b"" if revisit else payload, _digest(payload), min(equal) if revisit else None))
    rows = []
    for r in got:
        fields = r.metadata.fields
        number = fields.get("page-id")
        refers = fields.get("refers-to-page-id")
        rows.append((number and int(number), r.url, bytes(r.payload), r.payload_digest, refers and int(refers)))
        assert r.record_type == ("revisit" if refers else "response")
        assert r.intact or refers
        assert r.request.head.startswith(f"GET {r.url or '/'} HTTP/1.1")
    assert sorted(rows, key=str) == sorted(want, key=str)


def test_stated_lengths_are_right(spark, scratch):
    web_archives.write_archive(_table(spark, _pages()), f"{scratch}/archive")
    text = b"".join(gzip.decompress(bytes(r.content)) for r in spark.read.format("binaryFile").load(f"{scratch}/archive/*.gz").collect())
    count = 0
    while text:
        top, _, rest = text.partition(b"\r\n\r\n")
        assert top.startswith(b"WARC/1.1\r\n")
        length = int(top.rpartition(b"Content-Length: ")[2])
        assert rest[length : length + 4] == b"\r\n\r\n"
        text, count = rest[length + 4 :], count + 1
    assert count == 3 * len(_pages())


def test_records_of_other_writers(spark):
    # The response may name its request instead, and either may be missing.
    rows = [("q", "request", None), ("r", "response", "q"), ("s", "response", None), ("m", "metadata", "s"), ("x", "request", "gone")]
    records = spark.createDataFrame([(*r, "h", None, None, None, None, None, None, None) for r in rows], web_archives.RECORD)
    got = {r.record_id: (r.request and r.request.record_id, r.metadata and r.metadata.record_id) for r in web_archives.assemble_captures(records).collect()}
    assert got == {"r": ("q", None), "s": (None, "m")}


def test_empty_table_and_broken_files(spark, scratch):
    web_archives.write_archive(_table(spark, _pages()).limit(0), f"{scratch}/none")
    assert web_archives.read_records(spark, f"{scratch}/none").count() == 0
    with pytest.raises(ValueError, match="ends within a record"):
        list(web_archives.parse_records(iter([("f", b""), ("f", b"1\r\nContent-Length: 9\r\n\r\nabc")])))
    with pytest.raises(ValueError, match="not a WARC file"):
        list(web_archives.parse_records(iter([("f", b"<html>")])))


def test_archive_of_the_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = web_archives.archived_pages(spark, folder).toPandas()
    pages = spark.read.parquet(f"{folder}/pages.parquet").toPandas()
    assert sorted(got["page_id"]) == sorted(pages["page_id"])
    sizes = {p: len((h or "").encode()) for p, h in zip(pages["page_id"], pages["html"])}
    assert [sizes[p] for p in got["page_id"]] == got["payload_bytes"].tolist()
