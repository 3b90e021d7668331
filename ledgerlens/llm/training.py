"""Learning a small model from a bounded, reproducible sample of labelled rows.

Classifiers here have a fixed number of parameters, and a few thousand labelled
rows settle them, so learning is one task over a sample whose size is a
parameter.  Everything else (scoring, filtering) covers every row.
"""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows a classifier learns from at most.
SAMPLE_ROWS = 12_000

Arrays = dict[str, np.ndarray]


def id_remainder(column: str, modulus: int) -> Column:
    """Fold of a row: the CRC-32 of its id, written as text, modulo ``modulus``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, usable: Column | None = None, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Columns ``text`` and ``label`` of at most ``rows`` labelled documents.

    The rows with the smallest hash of ``doc_id`` are taken, so that a rerun
    learns from the same ones.  Rows without a label are left out, and so are
    those that ``usable``, a condition on ``doc_id``, excludes.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if usable is not None:
        chosen = chosen.where(usable)
    chosen = (
        chosen.select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def pack_arrays(arrays: Arrays) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpack_arrays(data: bytes) -> Arrays:
    with np.load(io.BytesIO(data)) as stored:
        return {name: stored[name] for name in stored.files}


def learn(sample: DataFrame, fit: Callable[[list[str | None], np.ndarray], Arrays]) -> Arrays:
    """Run ``fit(texts, labels)`` over the whole sample in one task and return its arrays.

    Texts arrive in the order of their ids' hashes, so the result does not
    depend on how the rows were partitioned.  ``fit`` also runs on an empty
    sample.
    """

    def run(batches):
        texts: list[str | None] = []
        labels: list[np.ndarray] = []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            labels.append(batch.column("label").to_numpy(zero_copy_only=False))
        result = fit(texts, np.concatenate(labels).astype(np.int64) if labels else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_pydict({"model": pa.array([pack_arrays(result)], pa.binary())})

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text").select("text", "label")
    found = ordered.mapInArrow(run, "model binary").collect()
    return unpack_arrays(found[0][0]) if found else fit([], np.zeros(0, np.int64))
