"""Toxicity scores from a factorisation machine over hashed terms.

A linear model adds up the weights of single terms.  A factorisation machine
also gives each term a short vector, and adds the dot product of the vectors of
every pair of terms in the text, so an insult next to the mention of a group
can weigh more than the two apart.  All pairs together cost no more than the
single terms, because their sum is half of ``|sum of vectors|**2 - sum of |vector|**2``.

Terms are the words of the text in lower case and the beginnings of longer
words, so that inflected and compound forms share what was learnt for the stem.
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

BITS = 18
FACTORS = 4
STEM_BYTES = (6, 8)
THRESHOLD = 0.7
LENGTH_CLASSES = 32
# Standard deviations from chance at which a term takes part.
ASSOCIATION = 4.0
# The same for context, which must be plainer: words that merely go with the subject would blur the model.
CONTEXT = 8.0


def _terms(block: hashed_text.Block) -> tuple[np.ndarray, np.ndarray]:
    start, end = block.spans(hashed_text.WORD_BYTE)
    words = block.owner(start)
    owners, hashes = [words], [block.hashes(start, end)]
    for length in STEM_BYTES:
        longer = end - start > length
        owners.append(words[longer])
        hashes.append(block.hashes(start[longer], start[longer] + length))
    return np.concatenate(owners), hashed_text.buckets(np.concatenate(hashes), BITS)


def _features(texts: list[str | None], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value of every non-zero feature, ascending by text.

    A chosen term has the value ``log(1 + occurrences)``.  One more feature, past
    the terms, stands for the length class of the text: paired with a term, it
    tells three occurrences in a sentence from three in a book.
    """
    text, term, count = hashed_text.count_terms(texts, _terms, chosen)
    size = np.array([len(t or "") for t in texts], float)
    text = np.concatenate([text, np.arange(len(texts))])
    feature = np.concatenate([term, len(chosen) + np.minimum(np.log2(size + 1).astype(np.int64), LENGTH_CLASSES - 1)])
    value = np.concatenate([np.log1p(count), np.ones(len(texts))])
    order = np.argsort(text, kind="stable")
    return text[order], feature[order], value[order]


def _output(model: Arrays, text: np.ndarray, feature: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Raw machine output of ``n`` texts, and the sum of their factor vectors."""
    weight, factor = model["weight"], model["factor"]
    sums = np.stack([np.bincount(text, factor[feature, k] * value, n) for k in range(FACTORS)])
    squares = np.bincount(text, (factor[feature] ** 2).sum(1) * value**2, n)
    linear = np.bincount(text, weight[feature] * value, n)
    return model["bias"][0] + linear + 0.5 * ((sums**2).sum(0) - squares), sums


def _choose_terms(texts: list[str | None], labels: np.ndarray) -> np.ndarray:
    """Terms typical of toxic texts, and those that tell toxic from harmless among the texts that hold one.

    The second kind may say nothing by itself: it is the context of the first.
    """
    typical = hashed_text.associated_terms(texts, labels, _terms, 1 << BITS, ASSOCIATION)
    holding = np.zeros(len(texts), bool)
    for i in range(0, len(texts), 256):
        holding[i + hashed_text.count_terms(texts[i : i + 256], _terms, typical)[0]] = True
    if len(np.unique(labels[holding])) < 2:
        return typical
    near = [text for text, held in zip(texts, holding) if held]
    return typical | hashed_text.associated_terms(near, labels[holding], _terms, 1 << BITS, CONTEXT, both_ways=True)


def fit(texts: list[str | None], labels: np.ndarray, epochs: int = 20, rate: float = 0.1, decay: float = 1e-3) -> Arrays:
    """Learn the machine with Adagrad, and calibrate it on a quarter of the rows kept apart.

    Without rows of both classes there is nothing to learn, and every score is 0.5.
    """
    size = (1 << BITS) + LENGTH_CLASSES
    model = {
        "chosen": np.zeros(1 << BITS, bool),
        "weight": np.zeros(size),
        "factor": np.zeros((size, FACTORS)),
        "bias": np.zeros(1),
        "platt": np.zeros(2),
    }
    if len(np.unique(labels)) < 2:
        return model
    rng = np.random.default_rng(7)
    order = rng.permutation(len(texts))
    apart, used = order[: len(order) // 4], order[len(order) // 4 :]
    model["chosen"] = _choose_terms([texts[i] for i in used], labels[used])
    text, feature, value = _features(texts, model["chosen"])
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    weight, factor = model["weight"], model["factor"]
    factor[np.unique(feature)] = rng.normal(0, 0.05, (len(np.unique(feature)), FACTORS))
    seen_weight, seen_factor, seen_bias = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2), 1.0

    def rows_of(rows):
        at = np.concatenate([np.arange(bounds[r], bounds[r + 1]) for r in rows])
        return np.repeat(np.arange(len(rows)), bounds[rows + 1] - bounds[rows]), feature[at], value[at]

    for _ in range(epochs):
        rng.shuffle(used)
        for i in range(0, len(used), 128):
            rows = used[i : i + 128]
            owner, term, x = rows_of(rows)
            raw, sums = _output(model, owner, term, x, len(rows))
            error = sigmoid(raw) - labels[rows]
            touched, place = np.unique(term, return_inverse=True)
            step = np.bincount(place, error[owner] * x) + decay * len(rows) * weight[touched]
            seen_weight[touched] += step**2
            weight[touched] -= rate * step / np.sqrt(seen_weight[touched])
            for k in range(FACTORS):
                pull = error[owner] * x * (sums[k][owner] - factor[term, k] * x)
                step = np.bincount(place, pull) + decay * len(rows) * factor[touched, k]
                seen_factor[touched, k] += step**2
                factor[touched, k] -= rate * step / np.sqrt(seen_factor[touched, k])
            seen_bias += error.sum() ** 2
            model["bias"] -= rate * error.sum() / np.sqrt(seen_bias)
    if len(apart):
        model["platt"][:] = fit_platt(_output(model, *rows_of(apart), len(apart))[0], labels[apart])
    return model


def score_texts(texts: list[str | None], model: Arrays) -> np.ndarray:
    """Probability of being toxic for every text; null counts as empty."""
    raw, _ = _output(model, *_features(texts, model["chosen"]), len(texts))
    return sigmoid(model["platt"][0] * raw + model["platt"][1])


def train_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = SAMPLE_ROWS) -> Arrays:
    """Learn from at most ``rows`` documents with a value in ``labels.toxic``."""
    ship_library(documents.sparkSession)
    return learn(labelled_sample(documents, labels, "toxic", usable, rows), fit)


def toxicity_score(model: Arrays, text: Column | str, spark) -> Column:
    """Score column, from 0 to 1, of a text column."""
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_texts(texts.to_pylist(), shared.value), pa.float64())

    return score(F.col(text) if isinstance(text, str) else text)


def score_toxicity(documents: DataFrame, model: Arrays, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every document.

    Every row of ``documents`` gives one row, repeated ids included.  Null and
    empty texts are scored as texts without terms.
    """
    scored = documents.select("doc_id", toxicity_score(model, "text", documents.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Score all documents with a model that never sees the held-out third of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    model = train_toxicity(documents, read_table(spark, folder, "labels"), ~held_out)
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
