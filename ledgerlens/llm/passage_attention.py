"""Document quality from its passages, weighted by learnt attention.

A label says that a document is good or bad, not where.  Multiple-instance
learning treats the document as a bag of passages: each passage is encoded as a
short vector, a gated attention network decides how much each one matters, and
the classifier sees only the weighted sum.  A few pages of junk in a long
document are then not averaged away.

The encoder sums learnt vectors of hashed terms (words, word endings, and runs
of three words).  Everything is learnt together from the document labels.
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

PASSAGE_WORDS = 100
BITS = 18
ENDING_BYTES = 3
WIDTH = 8
ASSOCIATION = 6.0
THRESHOLD = 0.3


def _block_terms(block: hashed_text.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Passage and bucket of every term of a block, and text of every passage with its number of words."""
    start, end = block.spans(hashed_text.TOKEN_BYTE)
    part = block.part(start)
    first = np.searchsorted(part, part)
    local = (np.arange(len(start)) - first) // PASSAGE_WORDS
    begins = np.ones(len(start), bool)
    begins[1:] = (part[1:] != part[:-1]) | (local[1:] != local[:-1])
    passage = np.cumsum(begins) - 1
    word = block.hashes(start, end)
    ending = block.hashes(np.maximum(start, end - ENDING_BYTES), end)
    step = word[1:] - word[:-1]
    near = part[2:] == part[:-2]
    # By differences, a word repeated three times is one term whatever the word.
    run = hashed_text.mix(hashed_text.mix(step[:-1] + np.uint64(1)) + step[1:])[near]
    terms = np.concatenate([passage, passage, passage[2:][near]])
    bucket = hashed_text.buckets(np.concatenate([word, hashed_text.mix(ending + np.uint64(1)), run]), BITS)
    return terms, bucket, block.owners[part[begins]], np.bincount(passage)


def _document_terms(block: hashed_text.Block) -> tuple[np.ndarray, np.ndarray]:
    passage, bucket, text, _ = _block_terms(block)
    return text[passage], bucket


def _passages(texts: list[str | None], chosen: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text of every passage, then passage, bucket and share of words of every chosen term."""
    owners, passages, terms, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    seen = 0
    for block in hashed_text.blocks(texts, fold_case=False):
        passage, bucket, text, words = _block_terms(block)
        used = chosen[bucket]
        key, count = np.unique(passage[used] << BITS | bucket[used], return_counts=True)
        owners.append(text)
        passages.append(seen + (key >> BITS))
        terms.append(key & (len(chosen) - 1))
        values.append(np.sqrt(count / words[key >> BITS]))
        seen += len(text)
    return np.concatenate(owners), np.concatenate(passages), np.concatenate(terms), np.concatenate(values)


def _forward(model: Arrays, owner: np.ndarray, passage: np.ndarray, term: np.ndarray, value: np.ndarray, n: int) -> dict:
    """Every layer's output for ``n`` texts whose passages belong to ``owner``."""
    out = {}
    codes = model["codes"]
    out["h"] = h = np.stack([np.bincount(passage, codes[term, k] * value, len(owner)) for k in range(WIDTH)], 1)
    out["content"] = content = np.tanh(h @ model["content"])
    out["gate"] = gate = sigmoid(h @ model["gate"])
    # The attention score is bounded by the sum of |attention|, so exp cannot overflow.
    weight = np.exp((content * gate) @ model["attention"])
    out["a"] = a = weight / np.bincount(owner, weight, n)[owner]
    out["z"] = z = np.stack([np.bincount(owner, a * h[:, k], n) for k in range(WIDTH)], 1)
    out["raw"] = z @ model["output"] + model["bias"][0]
    return out


def fit(texts: list[str | None], labels: np.ndarray, epochs: int = 15, rate: float = 0.1, decay: float = 1e-4) -> Arrays:
    """Learn encoder, attention and classifier by gradient descent; calibrate on a quarter of the rows kept apart.

    Without rows of both classes every probability is 0.5.
    """
    rng = np.random.default_rng(7)
    size = 1 << BITS
    model = {
        "codes": np.zeros((size, WIDTH)),
        "content": rng.normal(0, 0.5, (WIDTH, WIDTH)),
        "gate": rng.normal(0, 0.5, (WIDTH, WIDTH)),
        "attention": np.zeros(WIDTH),
        "output": rng.normal(0, 0.5, WIDTH),
        "bias": np.zeros(1),
    }
    learnt = list(model)
    model |= {"chosen": np.zeros(size, bool), "platt": np.zeros(2)}
    if len(np.unique(labels)) < 2:
        return model
    order = rng.permutation(len(texts))
    apart, used = order[: len(order) // 4], order[len(order) // 4 :]
    model["chosen"] = hashed_text.associated_terms(
        [texts[i] for i in used], 1 - labels[used], _document_terms, size, ASSOCIATION, fold_case=False
    )
    owner, passage, term, value = _passages(texts, model["chosen"])
    model["codes"][model["chosen"]] = rng.normal(0, 0.1, (int(model["chosen"].sum()), WIDTH))
    of_text = np.searchsorted(owner, np.arange(len(texts) + 1))
    of_passage = np.searchsorted(passage, np.arange(len(owner) + 1))
    seen = {name: np.full(model[name].shape, 1e-1) for name in learnt}

    def rows_of(rows):
        passages = np.concatenate([np.arange(of_text[r], of_text[r + 1]) for r in rows]).astype(np.int64)
        counts = of_passage[passages + 1] - of_passage[passages]
        at = np.repeat(of_passage[passages] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        text = np.repeat(np.arange(len(rows)), of_text[rows + 1] - of_text[rows])
        return text, np.repeat(np.arange(len(passages)), counts), term[at], value[at]

    for _ in range(epochs):
        rng.shuffle(used)
        for i in range(0, len(used), 64):
            rows = used[i : i + 64]
            text, part, t, x = rows_of(rows)
            out = _forward(model, text, part, t, x, len(rows))
            error = sigmoid(out["raw"]) - labels[rows]
            to_z = error[:, None] * model["output"]
            to_a = (to_z[text] * out["h"]).sum(1)
            to_score = out["a"] * (to_a - np.bincount(text, out["a"] * to_a, len(rows))[text])
            to_mixed = to_score[:, None] * model["attention"]
            to_content = to_mixed * out["gate"] * (1 - out["content"] ** 2)
            to_gate = to_mixed * out["content"] * out["gate"] * (1 - out["gate"])
            to_h = out["a"][:, None] * to_z[text] + to_content @ model["content"].T + to_gate @ model["gate"].T
            touched, place = np.unique(t, return_inverse=True)
            to_codes = np.stack([np.bincount(place, to_h[part, k] * x, len(touched)) for k in range(WIDTH)], 1)
            steps = {
                "content": out["h"].T @ to_content,
                "gate": out["h"].T @ to_gate,
                "attention": (out["content"] * out["gate"]).T @ to_score,
                "output": out["z"].T @ error,
                "bias": error.sum(keepdims=True),
            }
            for name, step in steps.items():
                seen[name] += step**2
                model[name] -= rate * step / np.sqrt(seen[name])
            step = to_codes + decay * len(rows) * model["codes"][touched]
            seen["codes"][touched] += step**2
            model["codes"][touched] -= rate * step / np.sqrt(seen["codes"][touched])
    if len(apart):
        model["platt"][:] = fit_platt(_forward(model, *rows_of(apart), len(apart))["raw"], labels[apart])
    return model


def score_texts(texts: list[str | None], model: Arrays) -> np.ndarray:
    """Probability of being good for every text; a text without words gets the score of no evidence."""
    raw = _forward(model, *_passages(texts, model["chosen"]), len(texts))["raw"]
    return sigmoid(model["platt"][0] * raw + model["platt"][1])


def train_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = SAMPLE_ROWS) -> Arrays:
    """Learn from at most ``rows`` documents with a value in ``labels.quality``."""
    ship_library(documents.sparkSession)
    return learn(labelled_sample(documents, labels, "quality", usable, rows), fit)


def quality_score(model: Arrays, text: Column | str, spark) -> Column:
    """Score column, from 0 to 1, of a text column."""
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_texts(texts.to_pylist(), shared.value), pa.float64())

    return score(F.col(text) if isinstance(text, str) else text)


def score_quality(documents: DataFrame, model: Arrays, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1, good, from ``threshold`` on) of every document.

    Every row of ``documents`` gives one row, repeated ids included.  Null and
    empty texts get the score of a text without evidence.
    """
    scored = documents.select("doc_id", quality_score(model, "text", documents.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark, folder: str) -> DataFrame:
    """Score all documents with a model that never sees the held-out fifth of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    model = train_quality(documents, read_table(spark, folder, "labels"), ~held_out)
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
