"""Packing tokenised documents into training sequences of fixed length.

Best fit puts each document into the fullest sequence that still has room.  Done
one document after another this cannot be spread over machines, so it runs in
bulk-synchronous rounds: all waiting documents and all gaps are sorted by size,
every document looks for its successor (the smallest gap that holds it), larger
documents win where several want the same gap, the gaps shrink, and the next
round begins.

Lengths are whole numbers up to the sequence length.  Documents of equal length
are interchangeable, and so are sequences with equal gaps, so a round is decided
by how many there are of each size; that table has at most ``capacity`` rows
however large the corpus is.  The documents themselves are range-sorted by
length once, and each finds its sequence from its rank.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from ledgerlens.operators.ranking import global_positions
from ledgerlens.session import reliable_checkpoint, ship_library
from ledgerlens.sources.tables import read_table

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0

# Words whose ids a Python worker remembers, and their characters; past either it starts afresh.
REMEMBERED_WORDS = 800_000
REMEMBERED_CHARACTERS = 20 * REMEMBERED_WORDS
_BREAK = "|"


def _folded(text: str) -> str:
    """The text in lower case where that provably leaves its ids alone.

    The tokenizer composes characters first and lowers them one by one, so text
    that composing would change, and the sigma that looks at its neighbours, stay.
    """
    if text.isascii():
        return text.lower()
    lower = text.lower()
    same = "Σ" not in text and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lower)
    return lower if same else text


class WordEncoder:
    """Encodes whole texts with a ``tokenizers`` tokenizer, each distinct word once.

    For tokenizers that drop white space and split letters from punctuation, where
    the ids of a text are those of its words one after the other; others are refused.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}
        self.characters = 0
        (self.break_id,) = self._ids(_BREAK)
        apart, folded = (self._ids(t).tolist() for t in ("Ab, cD", "ab, cd"))
        if folded != [i for word in ("ab", ",", "cd") for i in self._ids(word).tolist()]:
            raise ValueError("this tokenizer does not encode texts word by word")
        self.fold = _folded if apart == folded else str

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        # A full stop or comma after letters is a token of its own.
        ended = [word for word in words if word[-1] in ".," and word[:-1].isalpha()]
        if ended:
            stems = {word[:-1] for word in ended} | {".", ","}
            self._learn([stem for stem in stems if stem not in self.known])
            for word in ended:
                self.known[word] = self.known[word[:-1]] + self.known[word[-1]]
        plain = []
        for word in words:
            if _BREAK in word:
                self.known[word] = self._ids(word).tobytes()
            elif word not in self.known:
                plain.append(word)
        if plain:
            # One call for all words, with a mark between them that none contains.
            ids = self._ids(f" {_BREAK} ".join(plain))
            ends = np.append(np.flatnonzero(ids == self.break_id), len(ids))
            data, start = ids.tobytes(), 0
            for word, end in zip(plain, ends.tolist()):
                self.known[word] = data[4 * start : 4 * end]
                start = end + 1

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of every text as little-endian 32-bit numbers; null counts as empty."""
        for i in range(0, len(texts), 64):
            split = [self.fold(text or "").replace("\n", " ").split(" ") for text in texts[i : i + 64]]
            if len(self.known) > REMEMBERED_WORDS or self.characters > REMEMBERED_CHARACTERS:
                self.known, self.characters = {"": b""}, 0
            new = list(set().union(*split).difference(self.known))
            self.characters += sum(map(len, new))
            self._learn(new)
            for words in split:
                yield b"".join(map(self.known.__getitem__, words))


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this process, which keeps its words from task to task."""
    return WordEncoder(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def token_pieces(documents: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and token ``ids`` of every piece of every document.

    The ids are little-endian 32-bit numbers.  A document is its token ids followed by one end id.  Only a document longer
    than ``capacity`` is cut, and only its last piece may be shorter than that.
    """
    spark = documents.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(definition)
    end = np.array([END_ID], np.uint32).tobytes()

    @arrow_udf("array<binary>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(shared.value)
        for texts in batches:
            pieces = []
            for ids in encoder.encode(texts.to_pylist()):
                ids += end
                pieces.append([ids[at : at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)])
            yield pa.array(pieces, pa.list_(pa.binary()))

    pieces = documents.select("doc_id", F.posexplode(cut("text")).alias("piece", "ids"))
    start = (F.col("piece") * F.lit(capacity)).cast("long")
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "piece", start.alias("start"), length.alias("length"), F.crc32("ids").alias("ids_crc32"), "ids")


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Best-fit plan for ``counts[n]`` pieces of each length n, up to the capacity ``len(counts) - 1``.

    Rows of the result are ``(first, sequence, offset)``: pieces ranked by
    length from ``first`` on, up to the next row, go to ``sequence`` and the ones
    after it, one each, at ``offset``.
    """
    capacity = len(counts) - 1
    waiting = counts.astype(np.int64).copy()
    rank = np.cumsum(waiting) - waiting
    sizes = np.arange(capacity + 1)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    plan: list[tuple[int, int, int]] = []
    opened = 0

    def place(length: int, sequence: int, n: int, gap: int, after: list) -> None:
        plan.append((int(rank[length]), sequence, capacity - gap))
        rank[length] += n
        waiting[length] -= n
        if gap > length:
            after[gap - length].append((sequence, n))

    while waiting.any():
        after: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        open_gaps: list[tuple[int, int, int]] = []
        matched = False
        for size in range(capacity, 0, -1):
            # The last gap on the pile is the smallest one not below this size.
            open_gaps += [(size, sequence, n) for sequence, n in gaps[size]]
            while waiting[size] and open_gaps:
                gap, sequence, n = open_gaps.pop()
                used = min(n, int(waiting[size]))
                place(size, sequence, used, gap, after)
                matched = True
                if used < n:
                    open_gaps.append((gap, sequence + used, n - used))
        for gap, sequence, n in open_gaps:
            after[gap].append((sequence, n))
        if not matched:
            # No gap holds any waiting piece: the longest ones begin new sequences,
            # as many as the waiting pieces fill at least.
            need = max(int(waiting[capacity // 2 + 1 :].sum()), -(-int(waiting @ sizes) // capacity))
            for size in range(capacity, 0, -1):
                n = min(need, int(waiting[size]))
                if n:
                    place(size, opened, n, capacity, after)
                    opened += n
                    need -= n
        gaps = after
    return np.array(sorted(plan), np.int64).reshape(-1, 3)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``."""
    spark = pieces.sparkSession
    ship_library(spark)
    pieces = reliable_checkpoint(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = spark.sparkContext.broadcast(plan_sequences(counts))

    @arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def find(ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy(zero_copy_only=False)
        row = plan.value[np.searchsorted(plan.value[:, 0], rank, "right") - 1]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 1] + rank - row[:, 0]), pa.array(row[:, 2])], ["sequence_id", "offset"]
        )

    ranked = global_positions(pieces, ["length", "doc_id", "piece"], "_rank")
    return ranked.select(*pieces.columns, find("_rank").alias("_place")).select(*pieces.columns, "_place.*")


def pack_documents(documents: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, its token ``ids``, ``sequence_id`` and ``offset``.  Null and empty texts are a
    single end id.  Pieces of a sequence lie end to end from offset 0.
    """
    # The ids stay where they are while lengths are sorted and placed.
    pieces = reliable_checkpoint(token_pieces(documents, definition, capacity).withColumn("_key", F.monotonically_increasing_id()))
    placed = pack_pieces(pieces.drop("ids"), capacity).select("_key", "sequence_id", "offset")
    return pieces.join(placed, "_key").drop("_key")


def packed_sequences(spark, folder: str) -> DataFrame:
    """Pack all documents with the default tokenizer; the pieces come without their ids."""
    return pack_pieces(token_pieces(read_table(spark, folder, "documents"), tokenizer_definition()).drop("ids"))
