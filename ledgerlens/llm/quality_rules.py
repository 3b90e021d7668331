"""Rule-based text statistics and a hashed n-gram classifier for keeping good texts.

The statistics state in numbers what bad text looks like (too short, made of
repeated passages).  What such rules miss is learnt: a logistic regression over
hashed word and character n-grams, fitted to labelled rows and calibrated to
probabilities, so that its thresholds are fixed numbers with a meaning.

Texts are scored in Arrow batches; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from ledgerlens.llm import hashed_text
from ledgerlens.llm.calibration import fit_platt, sigmoid
from ledgerlens.llm.training import SAMPLE_ROWS, Arrays, id_remainder, labelled_sample, learn
from ledgerlens.session import ship_library
from ledgerlens.sources.tables import read_table

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
SPACE = " \t\n\v\f\r"

BITS = 18
CHARS = 4
ASSOCIATION = 6.0
# Texts with at least this probability of being good are kept.
KEEP = 0.5

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(owner: np.ndarray, token: np.ndarray, n: int) -> np.ndarray:
    """Per text, the words inside a run of ``WINDOW_WORDS`` words that the text holds twice or more."""
    if len(token) < WINDOW_WORDS:
        return np.zeros(n)
    window = np.zeros(len(token) - WINDOW_WORDS + 1, np.uint64)
    for i in range(WINDOW_WORDS):
        window = hashed_text.mix(window + token[i : len(window) + i])
    first = np.flatnonzero(owner[: len(window)] == owner[WINDOW_WORDS - 1 :])
    window = window[first] ^ hashed_text.mix(owner[first].astype(np.uint64))
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    begin = first[order[twice]]
    edge = np.zeros(len(token) + 1, np.int64)
    np.add.at(edge, begin, 1)
    np.add.at(edge, begin + WINDOW_WORDS, -1)
    return np.bincount(owner, np.cumsum(edge[:-1]) > 0, n)


def text_statistics(texts: list[str | None]) -> dict[str, np.ndarray]:
    """The ``STATISTICS`` of every text; a null text has none of anything.

    Words are runs of anything but ASCII white space.  ``word_chars`` counts
    their characters, ``n_symbols`` the characters in ``SYMBOLS``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in passages of eight words that occur twice or more.
    """
    n = len(texts)
    out = {name: np.zeros(n) for name in STATISTICS}
    for i, text in enumerate(texts):
        if not text:
            continue
        data = text.encode("utf-8", "replace")
        out["word_chars"][i] = len(text) - len(data) + len(data.translate(None, SPACE.encode()))
        out["n_symbols"][i] = len(data) - len(data.translate(None, SYMBOLS))
        if "\n" in text:
            lines = [line for line in text.split("\n") if line.strip(SPACE)]
            out["n_dup_lines"][i] = len(lines) - len(set(lines))
    waiting: tuple[np.ndarray, np.ndarray] = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for block in hashed_text.blocks(texts, fold_case=False):
        start, end = block.spans(hashed_text.TOKEN_BYTE)
        owner = block.owner(start)
        out["n_words"] += np.bincount(owner, minlength=n)
        owner, token = np.concatenate([waiting[0], owner]), np.concatenate([waiting[1], block.hashes(start, end)])
        # The last text may go on in the next block.
        whole = np.searchsorted(owner, block.owners[-1])
        out["n_repeat_words"] += _repeated_words(owner[:whole], token[:whole], n)
        waiting = owner[whole:], token[whole:]
    out["n_repeat_words"] += _repeated_words(*waiting, n)
    return {name: values.astype(np.int64) for name, values in out.items()}


def _terms(block: hashed_text.Block) -> tuple[np.ndarray, np.ndarray]:
    """Words, runs of three words and character n-grams.

    A run is hashed by the differences between its words' hashes.  A word
    repeated three times is therefore the same term whatever the word, which is
    how the classifier recognises stuttering text.
    """
    start, end = block.spans(hashed_text.TOKEN_BYTE)
    word, part = block.hashes(start, end), block.part(start)
    step = word[1:] - word[:-1]
    near = part[2:] == part[:-2]
    run = hashed_text.mix(hashed_text.mix(step[:-1] + np.uint64(1)) + step[1:])[near]
    at = np.arange(max(0, len(block.data) - CHARS), dtype=np.int64)
    at_part = block.part(at)
    inside = at + CHARS < block.bounds[at_part]
    owner = np.concatenate([part, part[2:][near], at_part[inside]])
    hashes = np.concatenate([word, run, block.hashes(at[inside], at[inside] + CHARS)])
    return block.owners[owner], hashed_text.buckets(hashes, BITS)


def _features(texts: list[str | None], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text, term, count = hashed_text.count_terms(texts, _terms, chosen, fold_case=False)
    size = np.array([len(t or "") for t in texts], float)
    return text, term, np.sqrt(count / np.maximum(size, 1)[text])


def fit(texts: list[str | None], labels: np.ndarray, epochs: int = 20, rate: float = 0.1, decay: float = 1e-3) -> Arrays:
    """Fit the regression to texts labelled 1 (good) and 0, calibrated on a quarter of the rows kept apart.

    Without rows of both classes every probability is 0.5.
    """
    size = 1 << BITS
    model = {"chosen": np.zeros(size, bool), "weight": np.zeros(size), "platt": np.zeros(2)}
    if len(np.unique(labels)) < 2:
        return model
    rng = np.random.default_rng(7)
    order = rng.permutation(len(texts))
    apart, used = order[: len(order) // 4], order[len(order) // 4 :]
    model["chosen"] = hashed_text.associated_terms(
        [texts[i] for i in used], 1 - labels[used], _terms, size, ASSOCIATION, fold_case=False
    )
    text, term, value = _features(texts, model["chosen"])
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    weight, seen = model["weight"], np.full(size, 1e-2)
    bias, seen_bias = 0.0, 1.0
    for _ in range(epochs):
        rng.shuffle(used)
        for i in range(0, len(used), 128):
            rows = used[i : i + 128]
            at = np.concatenate([np.arange(bounds[r], bounds[r + 1]) for r in rows])
            owner = np.repeat(np.arange(len(rows)), bounds[rows + 1] - bounds[rows])
            error = sigmoid(bias + np.bincount(owner, weight[term[at]] * value[at], len(rows))) - labels[rows]
            touched, place = np.unique(term[at], return_inverse=True)
            step = np.bincount(place, error[owner] * value[at]) + decay * len(rows) * weight[touched]
            seen[touched] += step**2
            weight[touched] -= rate * step / np.sqrt(seen[touched])
            seen_bias += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(seen_bias)
    raw = np.bincount(text, weight[term] * value, len(texts))
    if len(apart):
        model["platt"][:] = fit_platt(raw[apart], labels[apart])
    return model


def score_texts(texts: list[str | None], model: Arrays) -> np.ndarray:
    """Probability of being good for every text."""
    text, term, value = _features(texts, model["chosen"])
    return sigmoid(model["platt"][0] * np.bincount(text, model["weight"][term] * value, len(texts)) + model["platt"][1])


def train_quality_rules(documents: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = SAMPLE_ROWS) -> Arrays:
    """Learn from at most ``rows`` documents with a value in ``labels.quality``."""
    ship_library(documents.sparkSession)
    return learn(labelled_sample(documents, labels, "quality", usable, rows), fit)


def apply_quality_rules(documents: DataFrame, model: Arrays, keep: float = KEEP) -> DataFrame:
    """``doc_id``, the text statistics, ``base_failed``, ``score`` and ``kept`` of every document.

    A document fails the rules with fewer than 20 words, or with more than 30% of
    its words in repeated passages; null and empty texts therefore fail.  The
    others are kept when the classifier gives them at least ``keep``.
    """
    spark = documents.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf(", ".join(f"{name} long" for name in STATISTICS) + ", score double")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            texts = column.to_pylist()
            values = [*text_statistics(texts).values(), score_texts(texts, shared.value)]
            yield pa.StructArray.from_arrays([pa.array(v) for v in values], [*STATISTICS, "score"])

    measured = documents.select("doc_id", measure("text").alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.select(
        "doc_id", *STATISTICS, failed.alias("base_failed"), "score", (~failed & (F.col("score") >= keep)).alias("kept")
    )


def quality_rules(spark, folder: str) -> DataFrame:
    """Judge all documents; a fifth of the labels stays unseen, for measuring the classifier."""
    documents = read_table(spark, folder, "documents")
    model = train_quality_rules(documents, read_table(spark, folder, "labels"), id_remainder("doc_id", 5) != 0)
    return apply_quality_rules(documents, model)
