"""Vectorised hashing of the words and character n-grams of many texts at once.

The text classifiers of this package work on hashed terms.  Hashing word by
word in Python would dominate their cost, so the texts of an Arrow batch are
joined into byte blocks of bounded size and every term of a block is hashed
with a handful of NumPy operations: with prefix sums of ``byte * M**position``
the hash of any span is one subtraction and one multiplication.

Every feature built on this is a sum over terms, so a text longer than a block
is simply cut at white space and its parts add up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)

# Letters, digits and every byte of a non-ASCII character belong to a word.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
WORD_BYTE[128:] = True
# Everything but ASCII white space belongs to a token.
TOKEN_BYTE = np.ones(256, bool)
TOKEN_BYTE[[*b" \t\n\v\f\r"]] = False

_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """M**i and M**-i modulo 2**64 for i < n."""
    size = 2 * BLOCK_BYTES if n <= 2 * BLOCK_BYTES else n
    if size not in _tables:
        _tables.clear()
        ups = np.full(size, _MULTIPLIER, np.uint64)
        downs = np.full(size, _INVERSE, np.uint64)
        ups[0] = downs[0] = 1
        _tables[size] = np.cumprod(ups), np.cumprod(downs)
    return _tables[size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def buckets(h: np.ndarray, bits: int) -> np.ndarray:
    return (h >> np.uint64(64 - bits)).astype(np.int64)


class Block:
    """Texts (or parts of texts) joined by spaces, with the number of the text at every position."""

    def __init__(self, owners: list[int], parts: list[bytes]):
        self.data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
        self.owners = np.asarray(owners, np.int64)
        self.bounds = np.cumsum([len(p) + 1 for p in parts])
        up, self._down = _powers(len(self.data) + 1)
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=self._sums[1:])

    def spans(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every maximal run of bytes that are ``members``."""
        inside = np.zeros(len(self.data) + 2, np.int8)
        inside[1:-1] = members[self.data]
        edges = np.flatnonzero(np.diff(inside))
        return edges[::2], edges[1::2]

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Number of the text that each of the ascending ``positions`` lies in."""
        return self.owners[self.part(positions)]

    def part(self, positions: np.ndarray) -> np.ndarray:
        """Number of the text part that each of the ascending ``positions`` lies in."""
        counts = np.diff(np.searchsorted(positions, self.bounds), prepend=0)
        return np.repeat(np.arange(len(self.owners)), counts)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes of every span."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def blocks(texts: Iterable[str | None], fold_case: bool = True, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts as blocks of about ``limit`` bytes; null texts are empty.

    A longer text is cut at white space: the last before the limit, or else the
    first after it, so no word is ever cut.
    """
    owners: list[int] = []
    parts: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        text = text or ""
        data = (text.lower() if fold_case else text).encode("utf-8", "replace")
        at = 0
        while at < len(data):
            end = len(data)
            if end - at > limit:
                cut = max(data.rfind(b" ", at, at + limit), data.rfind(b"\n", at, at + limit))
                if cut < 0:
                    cut = min((c for c in (data.find(b" ", at), data.find(b"\n", at)) if c >= 0), default=len(data) - 1)
                end = cut + 1
            if parts and size + end - at > limit:
                yield Block(owners, parts)
                owners, parts, size = [], [], 0
            owners.append(i)
            parts.append(data[at:end])
            size += end - at + 1
            at = end
    if parts:
        yield Block(owners, parts)


Terms = Callable[[Block], tuple[np.ndarray, np.ndarray]]


def count_terms(texts: list[str | None], terms: Terms, chosen: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, ...]:
    """Text, bucket and number of occurrences of every chosen term, ascending by text.

    ``terms(block)`` gives the text number and the bucket of each term of a
    block; ``chosen`` says for every bucket whether it counts.
    """
    size = len(chosen)
    keys = [np.zeros(0, np.int64)]
    for block in blocks(texts, fold_case):
        owner, bucket = terms(block)
        used = chosen[bucket]
        keys.append(owner[used] * size + bucket[used])
    keys, count = np.unique(np.concatenate(keys), return_counts=True)
    return keys // size, keys % size, count


def associated_terms(
    texts: list[str | None],
    labels: np.ndarray,
    terms: Terms,
    size: int,
    deviations: float,
    fold_case: bool = True,
    both_ways: bool = False,
) -> np.ndarray:
    """For every bucket, whether texts labelled 1 hold it more often than chance explains.

    With ``both_ways``, also whether they hold it less often.

    Most terms of a text say nothing about its label, and a model that sees
    them all learns its sample by heart.  ``deviations`` is the distance from
    the expected number of texts, in standard deviations.  A few texts labelled 1
    can't lie that far from chance, so less is asked of them.
    """
    deviations = min(deviations, 1.5 * float(labels.sum()) ** 0.5)
    holding = np.zeros((2, size))
    for i in range(0, len(texts), 256):
        owner, bucket, _ = count_terms(texts[i : i + 256], terms, np.ones(size, bool), fold_case)
        label = labels[i + owner]
        for k in (0, 1):
            holding[k] += np.bincount(bucket[label == k], minlength=size)
    share = labels.mean()
    expected = holding.sum(0) * share
    surplus = holding[1] - expected
    return (np.abs(surplus) if both_ways else surplus) > deviations * np.sqrt(expected * (1 - share) + 0.5)
