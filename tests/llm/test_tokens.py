"""Token counts, segmentation, packing and shards against brute force and the tokenizer libraries."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest

from ledgerlens.llm import packing, sharding, unigram

TEXTS = [None, "", " ", "The cat, sat.\nTHE  end…", "naïve ☃ café ½ x|y ||| don't. It's", "ΟΔΟΣ. J̌ ǅ ", "aaaa " * 700]


@pytest.fixture(scope="module")
def vocabulary():
    return unigram.load_vocabulary()


def _all_ways(word, vocabulary):
    if not word:
        yield 0.0, ()
    for end in range(1, len(word) + 1):
        piece = vocabulary.pieces.get(word[:end])
        if piece:
            for score, rest in _all_ways(word[end:], vocabulary):
                yield piece[0] + score, (piece[1], *rest)


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    definition = packing.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    rows = spark.createDataFrame(list(enumerate(TEXTS * 5)), "doc_id long, text string")
    got = packing.pack_documents(rows, definition, 64).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, pieces in got.groupby("doc_id"):
        ids = tokenizer.encode((TEXTS * 5)[doc_id] or "", add_special_tokens=False).ids + [0]
        cut = [np.array(ids[i : i + 64], "<u4") for i in range(0, len(ids), 64)]
        assert pieces["length"].tolist() == list(map(len, cut))
        assert pieces["ids_crc32"].tolist() == [zlib.crc32(c.tobytes()) for c in cut]
        assert list(map(bytes, pieces["ids"])) == [c.tobytes() for c in cut]
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *np.cumsum(pieces["length"])[:-1]]
        assert pieces["length"].sum() <= 64
    assert packing.pack_documents(rows.limit(0), definition).count() == 0


def test_case_matters_to_some_tokenizers():
    import json

    definition = json.loads(packing.tokenizer_definition())
    definition["normalizer"] = None
    encoder = packing.WordEncoder(json.dumps(definition))
    ids = encoder.tokenizer.encode("The CAT", add_special_tokens=False).ids
    assert list(encoder.encode(["The CAT"])) == [np.array(ids, "<u4").tobytes()]
    definition["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    with pytest.raises(ValueError, match="word by word"):
        packing.WordEncoder(json.dumps(definition))


def test_plan_fills_sequences():
    rng = np.random.default_rng(1)
    counts = np.append(0, rng.integers(0, 50, 512))
    plan = packing.plan_sequences(counts)
    length = np.repeat(np.arange(513), counts)
    row = plan[np.searchsorted(plan[:, 0], np.arange(len(length)), "right") - 1]
    sequence = row[:, 1] + np.arange(len(length)) - row[:, 0]
    filled = np.bincount(sequence, length)
    assert filled.max() <= 512
    assert len(filled) <= 1.02 * length.sum() / 512 + 1


def test_shards_are_even_and_split_a_hot_text(spark):
    rng = random.Random(2)
    texts = ["the same text"] * 3000 + ["x" * rng.randint(0, 60) for _ in range(6000)] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sharding.shard_documents(rows, 8).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(size) == 8 and size.max() < 1.02 * size.mean() and size.min() > 0.98 * size.mean()
    assert all(sorted(shard["slot"]) == list(range(len(shard))) for _, shard in got.groupby("shard"))
    assert got.set_index("doc_id")["size"].to_dict() == {i: len(t or "") + 1 for i, t in enumerate(texts)}
    assert sharding.shard_documents(rows.limit(0)).count() == 0


def test_default_files_come_from_the_tokenizer_folder():
    assert os.path.exists(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
