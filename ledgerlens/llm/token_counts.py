"""Token counts under a unigram vocabulary, computed once per shared word beginning.

The best segmentation of a word is found from left to right: the best score of
each prefix follows from those of shorter prefixes.  Words with a common
beginning therefore share that work.  The distinct words of a batch form a trie;
visiting them in sorted order walks it depth first, keeping the forward scores of
the current branch, and every word's count is stored where it ends.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.functions import arrow_udf

from ledgerlens.llm.unigram import Vocabulary, load_vocabulary
from ledgerlens.session import ship_library
from ledgerlens.sources.tables import read_table

# Words whose counts a Python worker remembers, and their characters; past either it starts afresh.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_CHARACTERS = 20 * REMEMBERED_WORDS


def count_words(words: Iterable[str], vocabulary: Vocabulary) -> Iterator[tuple[str, int]]:
    """Each distinct word with the number of tokens of its best segmentation.

    Of equally likely segmentations the one with fewer tokens counts.
    """
    pieces, endings, unknown = vocabulary.pieces, vocabulary.endings, vocabulary.unknown
    # Forward score and minus the token count of every prefix on the current branch.
    branch: list[tuple[float, int]] = [(0.0, 0)]
    before = ""
    for word in sorted(set(words)):
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del branch[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best = None
            for start in range(end - 1, -1, -1):
                stretch = word[start:end]
                if stretch not in endings:
                    break
                piece = pieces.get(stretch)
                if piece:
                    score, tokens = branch[start]
                    found = (score + piece[0], tokens - 1)
                    if best is None or found > best:
                        best = found
            if word[end - 1] not in pieces:
                score, tokens = branch[end - 1]
                found = (score + unknown, tokens - len(word[end - 1].encode("utf-8", "replace")))
                if best is None or found > best:
                    best = found
            branch.append(best)
        before = word
        yield word, -branch[-1][1]


class TokenCounter:
    """Counts tokens of texts, remembering words between batches."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, int] = {}
        self.characters = 0

    def _learn(self, words: set[str]) -> None:
        # A last character that no piece joins to the one before, such as a full
        # stop, is counted apart, and the rest is shared with the bare word.
        joined, known = self.vocabulary.joined, self.known
        self.characters += sum(map(len, words))
        ended = [w for w in words if len(w) > 1 and w[-2:] not in joined]
        parts = {p for w in ended for p in (w[:-1], w[-1])}
        whole = words.difference(ended) | parts.difference(known)
        known.update(count_words(whole, self.vocabulary))
        for word in ended:
            known[word] = known[word[:-1]] + known[word[-1]]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of every text; null and empty texts have none."""
        counts = []
        for i in range(0, len(texts), 256):
            split = [self.vocabulary.split(text) if text else [] for text in texts[i : i + 256]]
            if len(self.known) > REMEMBERED_WORDS or self.characters > REMEMBERED_CHARACTERS:
                self.known, self.characters = {}, 0
            self._learn({word for words in split for word in words if word not in self.known})
            counts += [sum(map(self.known.__getitem__, words)) for words in split]
        return counts


@functools.lru_cache(maxsize=1)
def token_counter(vocabulary: Vocabulary) -> TokenCounter:
    """The counter of this process, which keeps its words from task to task."""
    return TokenCounter(vocabulary)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``documents``; null and empty texts have none."""
    spark = documents.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(shared.value)
        for texts in batches:
            yield pa.array(counter.count(texts.to_pylist()), pa.int64())

    return documents.select("doc_id", count("text").alias("n_tokens"))


def document_token_counts(spark, folder: str) -> DataFrame:
    """Token counts of all documents under the default vocabulary."""
    return count_tokens(read_table(spark, folder, "documents"), load_vocabulary())
