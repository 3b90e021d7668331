"""Finding secrets in texts, however deeply they are encoded.

Passwords, access keys and hexadecimal keys are found by pattern.  To find those
that are percent-encoded, escaped, in base64 or compressed, every encoded piece
of a text is replaced by what it stands for, which gives a new layer of the
text; layers are unwrapped and scanned again until nothing changes or a layer
repeats.  Replacing in place keeps the context, so ``password=`` in front of an
encoded value still counts.  Each layer remembers where its characters came
from, so all findings are spans of the original text.
"""

from __future__ import annotations

import base64
import binascii
import bisect
import contextlib
import functools
import hashlib
import itertools
import re
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from ledgerlens.session import ship_library
from ledgerlens.sources.tables import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE = 8
MIN_ACCESS = 16

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
# The first line of base64 that goes on in the next one.
FIRST_LINE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?=\r?\n[A-Za-z0-9+/_-])")
# Bytes that compressed pieces may add to a layer.  What does not fit is scanned by
# itself, in parts of this size that overlap by half, so that a decompression bomb
# cannot take a task down.
PART = 1 << 24
# Bytes that are unpacked at a time.
BLOCK = 1 << 16

MASK = "[SECRET]"

Span = tuple[int, int, int]  # start, end, number of the kind


def find_secrets(text: str) -> list[Span]:
    """Secrets that are readable in ``text``, by start and kind."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _readable(data: bytes) -> Iterator[str]:
    """The data as text, whatever characters it holds; nothing if it is not UTF-8."""
    with contextlib.suppress(UnicodeDecodeError):
        yield data.decode("utf-8")


def _has_header(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"x" and int.from_bytes(data[:2], "big") % 31 == 0)


def _is_packed(data: bytes) -> bool:
    """Whether this is gzip or zlib data: its first block can be unpacked, or all if it is shorter."""
    if not _has_header(data):
        return False
    unpacker = zlib.decompressobj(wbits=47)
    try:
        return len(unpacker.decompress(data, BLOCK)) == BLOCK or unpacker.eof
    except zlib.error:
        return False


def _unpack(source: Iterator[bytes]) -> Iterator[bytes]:
    """Contents of gzip or zlib data, member after member, up to a damaged place; then what follows the last one."""
    data = next(source, b"")
    while _has_header(data):
        unpacker = zlib.decompressobj(wbits=47)
        while not unpacker.eof:
            try:
                out = unpacker.decompress(data, BLOCK)
            except zlib.error:
                return
            data = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
            if out:
                yield out
            elif not data and not unpacker.eof:
                data = next(source, b"")
                if not data:
                    return
        if len(data) < 2:
            data += next(source, b"")
    yield data
    yield from source


def _gather(source: Iterator[bytes], size: int) -> tuple[bytes, Iterator[bytes]]:
    """The next ``size`` bytes, or up to a block more, and what is left."""
    blocks, found = [], 0
    for block in source:
        blocks.append(block)
        found += len(block)
        if found >= size:
            return b"".join(blocks), source
    return b"".join(blocks), iter(())


def _from_base64(piece: str) -> Iterator[str]:
    """The text that base64 stands for, unpacked; in overlapping parts if it is long."""
    body = piece.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except binascii.Error:
        return
    if not _is_packed(data):
        yield from _readable(data)
        return
    rest: Iterator[bytes] = iter(())
    seen: set[int] = set()  # some data unpack to themselves
    while _is_packed(data) and hash(data) not in seen:
        seen.add(hash(data))
        blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
        data, rest = _gather(_unpack(itertools.chain(blocks, rest)), PART)
    while data:
        yield data.decode("utf-8", "replace")
        more, rest = _gather(rest, PART // 2)
        data = more and data[-PART // 2 :] + more


def _from_escapes(piece: str) -> Iterator[str]:
    # Surrogate pairs are joined by the round trip through UTF-16.
    units = piece.encode("ascii").decode("unicode_escape")
    yield units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


Piece = tuple[int, int, Iterator[str]]  # start, end, parts of what it stands for


def _pieces(pattern: re.Pattern, decode: Callable[[str], Iterator[str]]) -> Callable[[str], Iterator[Piece]]:
    return lambda text: ((m.start(), m.end(), decode(m[0])) for m in pattern.finditer(text))


@functools.lru_cache(maxsize=256)
def _lines_of(width: int) -> re.Pattern:
    """Lines of base64 that are ``width`` long, and the shorter one that may end them, unless a PEM footer begins there."""
    char = "[A-Za-z0-9+/_-]"
    full = f"{char}{{{width}}}(?!{char})"
    last = f"(?!-----)(?:{char}{{1,{width - 1}}}+(?!{char})={{0,2}}|={{1,2}})"
    return re.compile(f"({full}(?:\\r?\\n{full})*+={{0,2}})((?<!=)\\r?\\n{last})?")


def _wrapped_base64(text: str) -> Iterator[Piece]:
    """Base64 over several lines of equal length; the last may be shorter.

    A shorter line that spoils the data is text that follows them.
    """
    at = 0
    while first := FIRST_LINE.search(text, at):
        lines = _lines_of(len(first[0])).match(text, first.start())
        at = lines.end(1)
        for end in dict.fromkeys((lines.end(), lines.end(1))):
            piece = text[lines.start() : end]
            parts = _from_base64("".join(piece.split())) if "\n" in piece else iter(())
            if plain := next(parts, None):
                yield lines.start(), end, itertools.chain([plain], parts)
                at = end
                break


# Lines are also decoded one by one, as each may be a piece of its own.
DECODERS = (
    ("%", _pieces(PERCENT, lambda piece: _readable(unquote_to_bytes(piece)))),
    ("\\", _pieces(ESCAPE, _from_escapes)),
    ("", _pieces(BASE64, _from_base64)),
    ("\n", _wrapped_base64),
)


Segment = tuple[int, int, int, bool]  # start here, start and end in the original text, whether decoded


class _Layer:
    """A decoded text and, for each of its segments, where in the original text it came from."""

    def __init__(self, text: str, segments: list[Segment]):
        self.text = text
        self.segments = segments
        self.starts = [s[0] for s in segments]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Span of the original text that holds this span."""
        here, low, _, decoded = self.segments[bisect.bisect_right(self.starts, start) - 1]
        first = low if decoded else low + start - here
        here, low, high, decoded = self.segments[bisect.bisect_left(self.starts, end) - 1]
        return first, high if decoded else low + end - here

    def moved(self, start: int, end: int, to: int) -> Iterator[Segment]:
        """Segments of a span that stands at ``to`` in the next layer."""
        for i in range(bisect.bisect_right(self.starts, start) - 1, bisect.bisect_left(self.starts, end)):
            here, low, high, decoded = self.segments[i]
            skipped = max(start - here, 0)
            yield to + here + skipped - start, low if decoded else low + skipped, high, decoded

    def unwrap(
        self, marker: str, pieces: Callable[[str], Iterator[Piece]], large: dict[str, set[int]]
    ) -> tuple[_Layer | None, list[Span]]:
        """The next layer, with every piece that can be decoded replaced in place, or None if there is none.

        Pieces too large for that stay, and come back as spans of the original text
        for the kinds of secrets in them, which ``large`` remembers.
        """
        apart: list[Span] = []
        if marker not in self.text:
            return None, apart
        out: list[str] = []
        segments: list[Segment] = []
        at = size = 0
        for start, end, parts in pieces(self.text):
            piece = self.text[start:end]
            if piece not in large:
                plain = next(parts, None)
                if not plain or plain == piece:
                    continue
                more = next(parts, None)
                if more or size + len(plain) > len(self.text) + PART:
                    large[piece] = _kinds_within(itertools.chain([plain, more or ""], parts))
            if piece in large:
                apart += [(*self.origin(start, end), kind) for kind in large[piece]]
                continue
            if start > at:
                segments += self.moved(at, start, size)
                out.append(self.text[at:start])
                size += start - at
            segments.append((size, *self.origin(start, end), True))
            out.append(plain)
            size += len(plain)
            at = end
        if not out:
            return None, apart
        if at < len(self.text):
            segments += self.moved(at, len(self.text), size)
            out.append(self.text[at:])
        return _Layer("".join(out), segments), apart


def _kinds_within(parts: Iterator[str]) -> set[int]:
    """Kinds of the secrets in any part, readable or encoded."""
    kinds: set[int] = set()
    seen: set[int] = set()
    for text in parts:
        if hash(text) in seen:
            continue
        seen.add(hash(text))
        known = find_secrets(text)
        kinds.update(kind for _, _, kind in known + find_hidden_secrets(text, known))
        if len(kinds) == len(KINDS):
            break
    return kinds


def find_hidden_secrets(text: str, known: list[Span]) -> list[Span]:
    """Secrets that show only after decoding, as spans of ``text``.

    A span is left out if a ``known`` or another hidden one of its kind holds all
    of it.  One that reaches further than a known one is a secret that is encoded
    in part, and stands beside it.
    """
    found = set(known)
    seen = {hash(text)}
    work = [_Layer(text, [(0, 0, len(text), False)])]
    large: dict[str, set[int]] = {}
    while work:
        layer = work.pop()
        for marker, pieces in DECODERS:
            below, apart = layer.unwrap(marker, pieces, large)
            found.update(apart)
            if below is None or hash(below.text) in seen:
                continue
            seen.add(hash(below.text))
            work.append(below)
            found.update((*below.origin(start, end), kind) for start, end, kind in find_secrets(below.text))
    hidden = []
    reached = [0] * len(KINDS)
    readable = set(known)
    for span in sorted(found, key=lambda s: (s[0], -s[1])):
        _, end, kind = span
        if end > reached[kind]:
            reached[kind] = end
            if span not in readable:
                hidden.append(span)
    return hidden


def _join(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, e, k in sorted(spans, key=lambda s: (s[0], s[2], s[1])))


def mask_secrets(text: str | None, mask: str = MASK) -> str | None:
    """The text with every secret, readable or encoded, replaced by ``mask``."""
    if not text:
        return text
    known = find_secrets(text)
    out, at = [], 0
    for start, end, _ in sorted(known + find_hidden_secrets(text, known)):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


RESULT = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the readable ones, and all spans.

    Spans are ``kind:start:end`` in characters, by start, joined by commas; the
    end is exclusive.  The counts and ``base_sha256`` cover the readable secrets,
    ``spans`` also those found by decoding.  A null text has none.  Rows are
    scanned one by one, so ids may repeat or be null.
    """
    ship_library(documents.sparkSession)

    @arrow_udf(RESULT)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for value in texts:
                text = value.as_py() or ""
                known = find_secrets(text)
                base = _join(known)
                hidden = find_hidden_secrets(text, known)
                rows.append(
                    (
                        *(sum(s[2] == k for s in known) for k in range(len(KINDS))),
                        hashlib.sha256(base.encode()).hexdigest(),
                        _join(known + hidden) if hidden else base,
                    )
                )
            names = [field.split()[0] for field in RESULT.split(", ")]
            types = [pa.int64()] * 3 + [pa.string()] * 2
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.StructArray.from_arrays(columns, names)

    return documents.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*")


def masked_text(text: Column | str, spark) -> Column:
    """Text column with its secrets masked; null stays null."""
    ship_library(spark)

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([mask_secrets(t.as_py()) for t in texts], pa.string())

    return mask(F.col(text) if isinstance(text, str) else text)


def secret_spans(spark, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(read_table(spark, folder, "documents"))
