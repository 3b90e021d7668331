"""Secret scans; every credential here is made up for the tests."""

import base64
import gzip
import hashlib
import urllib.parse
import zlib

import pytest

from ledgerlens.llm import secret_scan

SECRET = "password=hunter2hunter2"


def _base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


ENCODED = {
    "percent": urllib.parse.quote(SECRET, safe=""),
    "value only": "password=" + "".join(f"%{b:02x}" for b in b"hunter2hunter2"),
    "unicode": "".join(f"\\u{ord(c):04x}" for c in SECRET),
    "base64": _base64(SECRET.encode()),
    "gzip": _base64(gzip.compress(SECRET.encode())),
    "nested": urllib.parse.quote(_base64(zlib.compress(_base64(SECRET.encode()).encode())), safe=""),
}


@pytest.mark.parametrize("encoded", ENCODED.values(), ids=ENCODED)
def test_encoded_secrets_map_to_their_place(encoded):
    text = f"né {encoded} end"
    known = secret_scan.find_secrets(text)
    (found,) = secret_scan.find_hidden_secrets(text, known)
    assert text[found[0] : found[1]] == encoded
    assert secret_scan.mask_secrets(text) == f"né {secret_scan.MASK} end"


def test_a_value_encoded_in_part_is_found_whole():
    value = "secret=wJalrXUtnFEMI%2FK7MDENG%2FbPxRfiCY"
    text = f"a {value} b"
    known = secret_scan.find_secrets(text)
    assert [text[s:e] for s, e, _ in known] == ["secret=wJalrXUtnFEMI"]
    assert [text[s:e] for s, e, _ in secret_scan.find_hidden_secrets(text, known)] == [value]
    assert secret_scan.mask_secrets(text) == f"a {secret_scan.MASK} b"


@pytest.mark.parametrize("odd", ["\u00a0", "\u3000", "\ufeff", "\f", "\0"])
def test_unprintable_characters_hide_nothing(odd):
    plain = f"{odd} {SECRET}".encode()
    for encoded in (_base64(plain), _base64(gzip.compress(plain)), "".join(f"%{b:02x}" for b in plain)):
        assert secret_scan.mask_secrets(f"see {encoded} end") == f"see {secret_scan.MASK} end"


@pytest.mark.parametrize("width", [64, 75, 76])
@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_wrapped_base64_is_one_piece(width, newline):
    noise = hashlib.sha512(b"noise").hexdigest().upper()
    for length in range(100, 128):
        # The secret lies across the first line end.
        plain = f"{noise[:40]} {SECRET} {noise[:length]}".encode()
        for data in (plain, gzip.compress(plain), zlib.compress(plain)):
            encoded = _base64(data)
            encoded = newline.join(encoded[i : i + width] for i in range(0, len(encoded), width))
            for before, after in [("", ""), ("-----BEGIN CERTIFICATE-----", "-----END CERTIFICATE-----"), ("see", "Regards, A")]:
                masked = secret_scan.mask_secrets(newline.join([before, encoded, after]))
                assert masked.startswith(f"{before}{newline}{secret_scan.MASK}")
                assert masked.removesuffix(after).endswith((secret_scan.MASK, secret_scan.MASK + newline, ", A"))


LINES = "".join(f"{i} nothing here\n" for i in range(1_100_000)).encode()


@pytest.mark.parametrize(
    "data",
    [
        gzip.compress(LINES + SECRET.encode(), 1),
        gzip.compress(gzip.compress(LINES + SECRET.encode(), 1)),
        zlib.compress(bytes(100 << 20) + _base64(SECRET.encode()).encode() + bytes(1 << 20)),
        gzip.compress(b"first ") + gzip.compress(b"") + gzip.compress(SECRET.encode()),
    ],
    ids=["long", "long, packed twice", "bomb", "members"],
)
def test_all_of_a_compressed_piece_is_scanned(data):
    encoded = _base64(data)
    text = f"a {encoded} b {encoded} c"
    assert secret_scan.mask_secrets(text) == f"a {secret_scan.MASK} b {secret_scan.MASK} c"


def test_many_large_pieces_in_one_text():
    pieces = [_base64(zlib.compress(b" " * (10 << 20) + f"{SECRET}{i}".encode())) for i in range(4)]
    assert secret_scan.mask_secrets(" ".join(pieces)) == " ".join([secret_scan.MASK] * 4)


def test_readable_secrets():
    text = "API_KEY: 'abcdefgh' token=short AKIAABCDEFGHIJKL " + "0f" * 16 + " AKIASHORT " + "0f" * 15
    assert [(text[s:e], k) for s, e, k in secret_scan.find_secrets(text)] == [
        ("API_KEY: 'abcdefgh", 0),
        ("AKIAABCDEFGHIJKL", 1),
        ("0f" * 16, 2),
    ]


def test_plain_and_repeating_layers_end():
    for text in ["", "100%25252525 sure", "%25" * 500, "\\u005cu0041" * 50, "A" * 100_000, "ſecret=abcdefgh1"]:
        assert secret_scan.find_hidden_secrets(text, []) == []


def test_scan_of_a_table(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, SECRET), (3, SECRET)], "doc_id long, text string")
    got = secret_scan.scan_secrets(rows).collect()
    empty = hashlib.sha256(b"").hexdigest()
    spans = f"assign:0:{len(SECRET)}"
    assert [tuple(r) for r in got] == [(1, 0, 0, 0, empty, ""), (2, 0, 0, 0, empty, "")] + [
        (3, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)
    ] * 2
    assert secret_scan.scan_secrets(rows.limit(0)).count() == 0


def test_thousands_of_layers():
    encoded = "password%" + "25" * 5_000 + "3Dhunter2hunter2"
    text = f"née {encoded} end %41%42"
    # The long run of digits is readable as a key of its own.
    (found,) = secret_scan.find_hidden_secrets(text, secret_scan.find_secrets(text))
    assert text[found[0] : found[1]] == encoded
