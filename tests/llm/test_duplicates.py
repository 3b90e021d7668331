"""Near-duplicate search against brute force."""

import random

import numpy as np
import xxhash

from ledgerlens.llm import embedding_duplicates, simhash
from ledgerlens.llm.components import connected_components


def _components(n, links):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(200)] + [(300, i) for i in range(301, 400)] + [(450, 450)]
    links += [(rng.randint(500, 900), rng.randint(500, 900)) for _ in range(250)]
    rng.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _components(901, links)
    assert got == {i: want[i] for a, b in links if a != b for i in (a, b)}


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    texts = [None, "", "\t\n", "One two", "one TWO", "ÉCOLE  x\x0by z"]
    for _ in range(12):
        text = rng.choices(words, k=300)
        for _ in range(12):
            text = text.copy()
            text[rng.randrange(300)] = rng.choice(words)
            texts.append(" ".join(text))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    got = simhash.simhash_groups(rows).toPandas().sort_values("doc_id")
    prints = list(map(_plain_fingerprint, texts))
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert got["fingerprint"].tolist() == [f"{p:016x}" for p in prints]
    assert got["component_id"].tolist() == _components(len(texts), links)
    assert len(links) > 20
    assert simhash.simhash_groups(rows.limit(0)).count() == 0


def test_fingerprint_links_for_every_distance(spark):
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(5)}
    for p in list(prints):
        for _ in range(60):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    classes = spark.createDataFrame(rows, "id long, bits long")
    for most in (1, 2, 3, 5):
        got = sorted((r.a, r.b) for r in simhash.fingerprint_links(classes, most).collect())
        assert got == [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= most]


def test_embedding_groups_equal_all_pairs(spark, monkeypatch):
    # Small blocks, so that one cluster is compared in several tasks.
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 50)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(700, 48))
    x[:200] = x[0] + 0.12 * rng.normal(size=(200, 48))
    x[200:230] = x[200]
    x = x.astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 48, [float("nan")] + [1.0] * 47, [None] + [1.0] * 47, [float("inf")] * 48, [1.0, 2.0], [2.0, 4.0]]
    rows += [(700 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = embedding_duplicates.embedding_groups(table).toPandas().sort_values("vec_id")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    links = got["n_links"].to_numpy()
    assert (links[:700] <= close.sum(1)).all()
    assert links[:700].sum() >= 0.98 * close.sum()
    assert links[200:230].tolist() == [29] * 30
    assert links[700:].tolist() == [0, 0, 0, 0, 0, 0, 1, 1]
    assert got["component_id"].tolist() == [*_components(700, np.argwhere(close).tolist()), *range(700, 707), 706]
    assert (got["kept"] == (got["vec_id"] == got["component_id"])).all()
