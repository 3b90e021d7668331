"""Classifiers on small corpora made up for the tests, and text statistics against plain Python."""

import random
import re

import numpy as np
import pytest

from ledgerlens.llm import passage_attention, quality_rules, toxicity
from ledgerlens.llm.calibration import fit_platt, sigmoid
from ledgerlens.llm.hashed_text import blocks

# Texts here are invented; the insults stand for any term that marks a class.
ODD = [None, "", " ", "\n\n", "x", "é" * 50_000, "word " * 300_000, "Ä\x00b c"]


def _words(rng, n):
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(n))


def _corpus(mark, n=900, seed=5):
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        text = _words(rng, rng.randint(30, 400))
        labels.append(i % 4 == 0)
        texts.append(mark(rng, text) if labels[-1] else text)
    return texts, np.array(labels, int)


def _insulting(rng, text):
    text = re.sub(" ", lambda m: rng.choice([" nitwit ", " blockhead, "]) if rng.random() < 0.04 else " ", text)
    return text + " nitwit"


def _junk(rng, text):
    words = text.split()
    return " ".join(w + "%%%" for w in words) if rng.random() < 0.5 else " ".join(w for w in words[:20] for _ in range(9))


def test_toxicity_is_found_in_unseen_texts():
    texts, labels = _corpus(_insulting)
    model = toxicity.fit(texts[:600], labels[:600])
    predicted = toxicity.score_texts(texts[600:], model) >= toxicity.THRESHOLD
    assert (predicted == labels[600:]).mean() > 0.97


def test_context_makes_an_insult_harmless_or_worse():
    rng = random.Random(9)
    for harmless in (True, False):
        texts, labels = [], []
        for _ in range(3000):
            words = _words(rng, rng.randint(20, 120)).split()
            insult, context = rng.random() < 0.4, rng.random() < 0.5
            for word in ["nitwit"] * insult + ["quoted"] * context:
                words.insert(rng.randint(0, len(words)), word)
            texts.append(" ".join(words))
            labels.append(insult and context != harmless)
        labels = np.array(labels, int)
        model = toxicity.fit(texts[:2000], labels[:2000])
        predicted = toxicity.score_texts(texts[2000:], model) >= toxicity.THRESHOLD
        assert predicted[labels[2000:] == 1].mean() > 0.9
        assert predicted[labels[2000:] == 0].mean() < 0.02


@pytest.mark.parametrize("module", [quality_rules, passage_attention])
def test_few_bad_texts_are_enough(module):
    rng = random.Random(2)
    texts, good = [], []
    for i in range(1000):
        good.append(i % 25 != 0)
        texts.append(_words(rng, rng.randint(50, 200)) if good[-1] else " ".join(w + "%%%" for w in _words(rng, 100).split()))
    good = np.array(good, int)
    model = module.fit(texts[:200], good[:200])
    kept = module.score_texts(texts[200:], model) >= 0.5
    assert (kept == good[200:]).mean() > 0.99


@pytest.mark.parametrize("module", [quality_rules, passage_attention])
def test_junk_is_told_from_prose(module):
    texts, junk = _corpus(_junk)
    model = module.fit(texts[:600], 1 - junk[:600])
    good = module.score_texts(texts[600:], model) >= 0.5
    assert (good == 1 - junk[600:]).mean() > 0.97


@pytest.mark.parametrize("module", [toxicity, quality_rules, passage_attention])
def test_odd_texts_and_missing_labels(module):
    texts, labels = _corpus(_junk, 300)
    for model in (module.fit(texts, labels), module.fit([], np.zeros(0, int)), module.fit(texts, np.ones(300, int))):
        scores = module.score_texts(ODD, model)
        assert len(scores) == len(ODD) and ((scores >= 0) & (scores <= 1)).all()
        assert np.allclose(scores[::-1], module.score_texts(ODD[::-1], model))


def test_calibration_of_useless_scores_is_the_share_of_each_class():
    rng = np.random.default_rng(0)
    labels = np.arange(40) % 10 == 0
    for raw in (np.zeros(40), np.full(40, -7.3) + 1e-15 * rng.normal(size=40), -labels.astype(float)):
        slope, offset = fit_platt(raw, labels.astype(int))
        assert np.allclose(sigmoid(slope * raw + offset), 5 / 42)


def _statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = (text or "").split("\n")
    copies = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated)


def test_text_statistics_equal_plain_python():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a b\na b\n\n a b", "é x #|<", "one two " * 30]
    for _ in range(60):
        lines = [_words(rng, rng.randint(0, 12)) for _ in range(5)]
        texts.append("\n".join(rng.choices(lines, k=12)))
    got = quality_rules.text_statistics(texts)
    assert [tuple(int(v[i]) for v in got.values()) for i in range(len(texts))] == list(map(_statistics, texts))


def test_repeats_are_found_across_blocks():
    rng = random.Random(4)
    passage, filler = _words(rng, 10), _words(rng, 300_000)
    assert len(list(blocks([filler]))) > 1
    got = quality_rules.text_statistics(["z", f"{passage} {filler} {passage}", "z"])
    assert got["n_words"].tolist() == [1, 300_020, 1]
    assert got["n_repeat_words"][1] == 20


def test_operators_keep_every_row(spark):
    rows = spark.createDataFrame(
        [(1, None, 9.0), (1, "", None), (None, "a b c", 1.0), (4, "a b c", 1.0)], "doc_id long, text string, score double"
    )
    labels = spark.createDataFrame([(1, 1, 0), (4, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    scored = toxicity.score_toxicity(rows, toxicity.train_toxicity(rows, labels))
    assert scored.columns == ["doc_id", "score", "predicted"] and scored.count() == 4
    assert passage_attention.score_quality(rows, passage_attention.train_quality(rows, labels)).count() == 4
    ruled = quality_rules.apply_quality_rules(rows, quality_rules.train_quality_rules(rows, labels))
    assert [r.kept for r in ruled.collect()] == [False] * 4
    none = rows.limit(0)
    assert toxicity.score_toxicity(none, toxicity.train_toxicity(none, labels)).count() == 0
    assert passage_attention.score_quality(none, passage_attention.train_quality(none, labels)).count() == 0
    assert quality_rules.apply_quality_rules(none, quality_rules.train_quality_rules(none, labels)).count() == 0
