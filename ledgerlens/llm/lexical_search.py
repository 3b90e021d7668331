"""Ranked search over whole documents with a K2-treap.

Term weights and lengths come from all documents.  Each task then lays the
documents it reads out as a grid of terms by documents, held as a quadtree of
its non-empty cells in which every cell knows the largest impact below it.  For a
query, the paths of all its terms go down the tree together, over one range of
documents at a time: the sum of their cells' maxima bounds every score in the
range, the most promising ranges are split first, and ranges that can't reach the
best documents found so far are never opened.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ship_library
from ledgerlens.sources.tables import read_table

TOP = 50
# Bytes of query texts that are searched for at once, in one reading of the documents.
QUERY_BYTES = 16 << 20
# Grid cells (distinct query terms, summed over documents) in one tree.
TREE_CELLS = 2_000_000
# Ranges split at once, and term cells held for ranges not yet split.
SPLIT = 128
WAITING_CELLS = 8_000_000
SLICE_BYTES = 1 << 20

# Terms are runs of ASCII letters, digits and anything beyond ASCII; A-Z count as a-z.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_slices(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a UTF-8 text, in lists of bounded size."""
    folded = text.translate(_FOLD)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + SLICE_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def count_terms(text: bytes, wanted: dict[bytes, int]) -> tuple[int, dict[int, int]]:
    """Number of terms of a text, and occurrences of the ``wanted`` ones by their number."""
    length, found = 0, Counter()
    for terms in term_slices(text):
        length += len(terms)
        counts = Counter(terms)
        found.update({wanted[t]: counts[t] for t in counts.keys() & wanted.keys()})
    return length, found


class Treap:
    """Quadtree over a grid of terms and documents, with the largest impact of every cell.

    Node 0 stands for empty cells, then come the single grid cells, then all
    larger ones; the root is the last.
    """

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_terms: int, n_documents: int):
        term_bits = max(1, (n_terms - 1).bit_length())
        self.depth = max(term_bits, (n_documents - 1).bit_length())
        # Terms are spread over the whole side, so that the first splits tell them apart.
        self.spread = self.depth - term_bits
        side = np.arange(1 << self.depth, dtype=np.int64)
        woven = sum(((side >> b) & 1) << (2 * b) for b in range(self.depth))
        keys = 2 * woven[terms << self.spread] + woven[documents]
        order = np.argsort(keys)
        keys, largest = keys[order], impacts[order]
        self.single = len(keys)
        levels, children, first = [np.zeros(1, np.int64), largest], [np.zeros((1, 4), np.int32)], 1
        for _ in range(self.depth):
            parents = keys >> 2
            starts = np.flatnonzero(np.diff(parents, prepend=-1))
            child = np.zeros((len(starts), 4), np.int32)
            child[np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys))), keys & 3] = np.arange(first, first + len(keys))
            first += len(keys)
            keys, largest = parents[starts], np.maximum.reduceat(largest, starts)
            levels.append(largest)
            children.append(child)
        self.largest, self.children = np.concatenate(levels), np.concatenate(children)

    def search(self, terms: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], count: int):
        """Merge the best-scoring documents for a set of terms into ``best``.

        ``ids`` are the documents' ascending ids.  ``best`` holds scores and ids of
        at most ``count`` documents, the best first; of equal scores the smaller id wins.
        """
        rows = terms << self.spread
        # Which half of a cell each term lies in, by level.
        halves = np.stack([2 * ((rows >> (self.depth - 1 - level)) & 1) for level in range(self.depth)])
        nodes = np.full((1, len(terms)), len(self.largest) - 1, np.int32)
        start, level, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), self.largest[nodes].sum(1)
        while len(start):
            if len(best[0]) == count:
                lowest, last = best[0][-1], best[1][-1]
                keep = (bound > lowest) | ((bound == lowest) & (ids[start] < last))
                start, level, bound, nodes = start[keep], level[keep], bound[keep], nodes[keep]
                if not len(start):
                    break
            # Most promising first; with too many waiting, the deepest first, which leaves few behind.
            merit = bound if nodes.size < WAITING_CELLS else level
            chosen = np.zeros(len(start), bool)
            chosen[np.argpartition(-merit, SPLIT)[:SPLIT] if len(start) > SPLIT else slice(None)] = True
            inner = np.maximum(nodes[chosen] - self.single, 0)
            half = halves[level[chosen]]
            child = np.concatenate([self.children[inner, half], self.children[inner, half + 1]])
            width = 1 << (self.depth - 1 - level[chosen])
            child_start = np.concatenate([start[chosen], start[chosen] + width])
            child_level = np.tile(level[chosen] + 1, 2)
            child_bound = self.largest[child].sum(1)
            done = (child_level == self.depth) & (child_bound > 0)
            if done.any():
                best = merge_best(best, (child_bound[done], ids[child_start[done]]), count)
            more = (child_level < self.depth) & (child_bound > 0)
            start = np.concatenate([start[~chosen], child_start[more]])
            level = np.concatenate([level[~chosen], child_level[more]])
            bound = np.concatenate([bound[~chosen], child_bound[more]])
            nodes = np.concatenate([nodes[~chosen], child[more]])
        return best


def merge_best(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    scores, ids = (np.concatenate(x) for x in zip(a, b))
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impact(weight: int, occurrences: int, length: int, documents: int, all_terms: int) -> int:
    """What a term adds to a document's score; long documents need more occurrences."""
    norm = 50 + 50 * length * documents // all_terms
    return weight * (1_000_000_000 * occurrences // (1000 * occurrences + 20 * norm))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            yield doc_id.as_py(), text.as_py() or b""


def _statistics(documents: DataFrame, wanted: dict[bytes, int]) -> tuple[int, int, list[int]]:
    """Documents with a term, all their terms, and documents that hold each wanted term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(wanted) + 2, np.int64)
        for _, text in _texts(batches):
            length, found = count_terms(text, wanted)
            holding[list(found)] += 1
            holding[-2:] += (length > 0, length)
        yield pa.RecordBatch.from_pydict({"term": pa.array(np.arange(len(holding))), "n": pa.array(holding)})

    sums = documents.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    totals = dict(map(tuple, sums))
    *holding, n_documents, all_terms = [totals.get(i, 0) for i in range(len(wanted) + 2)]
    return n_documents, all_terms, holding


def _rank_block(documents: DataFrame, queries: dict[int | None, set[bytes]], count: int) -> DataFrame:
    """The best documents of every task for each query."""
    wanted = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    n_documents, all_terms, holding = _statistics(documents, wanted)
    weights = [term_weight(n_documents, n) for n in holding]
    # Neighbours in the grid share cells, so terms of like weight stand together.
    place = np.argsort(np.argsort(weights, kind="stable"))
    paths = {item: place[sorted(wanted[t] for t in terms if holding[wanted[t]])] for item, terms in queries.items()}
    paths = {item: path for item, path in paths.items() if len(path)}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in paths}
        ids, terms, columns, impacts = (array("q") for _ in range(4))

        def search_tree() -> None:
            order = np.argsort(np.array(ids), kind="stable")
            column = np.empty(len(ids), np.int64)
            column[order] = np.arange(len(ids))
            tree = Treap(place[np.array(terms)], column[np.array(columns)], np.array(impacts), len(wanted), len(ids))
            # Ranges may reach beyond the last document, but no cell there has an impact.
            ascending = np.array(ids)[order]
            for item, path in paths.items():
                best[item] = tree.search(path, ascending, best[item], count)
            for numbers in (ids, terms, columns, impacts):
                del numbers[:]

        for doc_id, text in _texts(batches):
            length, found = count_terms(text, wanted)
            if found:
                terms.extend(found)
                columns.extend([len(ids)] * len(found))
                impacts.extend(impact(weights[t], n, length, n_documents, all_terms) for t, n in found.items())
                ids.append(doc_id)
            if len(terms) >= TREE_CELLS:
                search_tree()
        if ids:
            search_tree()
        items = [item for item, (scores, _) in best.items() for _ in scores]
        scores, found_ids = (np.concatenate([b[i] for b in best.values()] or [np.zeros(0, np.int64)]) for i in (0, 1))
        yield pa.RecordBatch.from_pydict({"item_id": pa.array(items, pa.int64()), "doc_id": pa.array(found_ids), "score": pa.array(scores)})

    return documents.where("doc_id IS NOT NULL").mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, count: int = TOP) -> DataFrame:
    """The ``count`` best documents for every item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  A score adds up, over an item's distinct terms, their rarity times
    a saturating count of their occurrences, and long documents count less.  Only
    scores above 0 are listed; equal ones go by the smaller ``doc_id``.

    Null and empty texts have no terms.  Items that share an id are one item with
    the terms of all.  Documents that share an id are ranked each; those without
    one count in the statistics but are not ranked.  Items are searched for in
    blocks of bounded size, each in two readings of the documents.
    """
    spark = documents.sparkSession
    ship_library(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        queries: dict[int | None, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            queries.setdefault(item, set()).update(*term_slices(bytes(text or b"")))
        if any(queries.values()):
            found = found.unionByName(_rank_block(documents, queries, count))
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark, folder: str) -> DataFrame:
    """The documents closest in wording to each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
