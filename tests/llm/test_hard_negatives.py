"""Hard negatives against plain integer arithmetic."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives


def test_exact_products_of_small_and_huge_numbers():
    rng = np.random.default_rng(1)
    for dims, size in ((1, 3), (64, 260), (64, 10**6), (5000, 40), (3, 2**26), (768, 300)):
        a, b = (rng.integers(-size, size + 1, (20, dims)) for _ in range(2))
        a[0], b[0], b[1] = size, size, -size
        want = [[sum(x * y for x, y in zip(r, c)) for c in b.tolist()] for r in a.tolist()]
        assert hard_negatives.exact_products(a.astype(float), b.astype(float)).tolist() == want


def _plain(rows, positives=5, negatives=10):
    """Every anchor against every row, in Python integers."""
    quantised = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, v, label in rows}
    out = []
    for anchor in sorted(quantised):
        if anchor % 10:
            continue
        label, vector = quantised[anchor]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in quantised.items() if i != anchor)
        for high, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [(i, -s) for s, i, own in scored if own != label and -30 * high <= -100 * s <= -90 * high]
            out += [(anchor, positive, r, i, -high, s) for r, (i, s) in enumerate(fitting[:negatives], 1)]
    return out


def test_equals_all_pairs_with_ties_repeats_and_broken_rows(spark, monkeypatch):
    # Small groups, so that lists are joined from many tasks.
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "GROUP_BYTES", 4000)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 16))
    vectors = (centres[rng.integers(0, 4, 400)] + 0.8 * rng.normal(size=(400, 16))).astype(np.float32)
    vectors[100:160] = vectors[100]
    vectors[300] = 0
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    rows += [(410, [1.0, 2.0], 1), (420, [], 2), (430, [-1.0] * 16, 9)]
    odd = [(500, None, 1), (510, [float("nan")] * 16, 1), (520, [None] * 16, 1), (530, [1.0] * 16, None), (None, [1.0] * 16, 1)]
    table = [*rows, *odd, *rows[:50]]
    random.Random(1).shuffle(table)
    table = spark.createDataFrame([(*r, "x") for r in table], "vec_id long, embedding array<float>, label int, rank string")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = _plain(rows)
    assert len(want) > 500
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_hard_negatives_of_the_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = hard_negatives.embedding_hard_negatives(spark, folder).toPandas()
    assert got.groupby(["anchor_id", "positive_id"])["rank"].apply(lambda r: r.tolist() == list(range(1, len(r) + 1))).all()
    assert (30 * got["positive_score"] <= 100 * got["negative_score"]).all()
    assert (100 * got["negative_score"] <= 90 * got["positive_score"]).all()
