"""Unigram scores for the pieces of a SentencePiece vocabulary, and the words texts are segmented by."""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# How much less likely a character without a piece is than the rarest piece.
UNKNOWN_PENALTY = 10.0
# A run of spaces and the word after it, a word without spaces in front, or a line break.
WORD = re.compile(f"{SPACE}+[^{SPACE}\\n]*|[^{SPACE}\\n]+|\\n")
# Longer words are cut wherever no piece joins two characters.  Scripts without
# spaces write whole texts as one word.
LONG_WORD = 32


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Pieces with their log-probabilities and ids; unknown characters become their UTF-8 bytes.

    ``endings`` holds the ends of all pieces: a stretch of text that is none of
    them cannot be the end of a longer piece either.  ``joined`` holds the pairs
    of characters that stand side by side in some piece.
    """

    pieces: dict[str, tuple[float, int]]
    byte_ids: tuple[int, ...]
    unknown: float
    endings: frozenset[str]
    joined: frozenset[str]

    def split(self, text: str) -> list[str]:
        """The text in words that can be segmented apart, spaces marked; no piece spans two of them."""
        marked = SPACE + text.replace(" ", SPACE)
        if SPACE + SPACE in marked:
            words = WORD.findall(marked)
        else:
            marked = marked.replace(SPACE, " " + SPACE).replace("\n", " \n ")
            words = [word for word in marked.split(" ") if word]
        if max(map(len, words)) <= LONG_WORD:
            return words
        return [part for word in words for part in (self._cut(word) if len(word) > LONG_WORD else [word])]

    def _cut(self, word: str) -> list[str]:
        """The word in parts that no piece joins."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]


def load_vocabulary(path: str | None = None, ranked: bool = True) -> Vocabulary:
    """Read a SentencePiece model file; by default ``piece_bpe_32k.model`` in the folder ``$TOKENIZER_DIR``.

    A merge-based (BPE) model stores ranks, not probabilities.  With ``ranked``,
    they are turned into probabilities by Zipf's law: the r-th piece is 1/r as
    likely as the first.  Pass False for a unigram model, whose scores are
    probabilities already.  Pieces that join a line break to anything, or a space
    to a character before it that is none, are left out, so that words can be
    segmented one by one, each with the run of spaces in front of it.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    normal = [
        i
        for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    named = [(model.id_to_piece(i), i) for i in normal]
    named = [(p, i) for p, i in named if SPACE not in p.lstrip(SPACE) and ("\n" not in p or p == "\n")]
    if ranked:
        named.sort(key=lambda piece: (-model.get_score(piece[1]), piece[1]))
        total = math.log(sum(1 / r for r in range(1, len(named) + 1)))
        pieces = {p: (-math.log(r) - total, i) for r, (p, i) in enumerate(named, 1)}
    else:
        pieces = {p: (model.get_score(i), i) for p, i in named}
    return Vocabulary(
        pieces=pieces,
        byte_ids=tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)),
        unknown=min(s for s, _ in pieces.values()) - UNKNOWN_PENALTY,
        endings=frozenset(p[i:] for p in pieces for i in range(len(p))),
        joined=frozenset(p[i : i + 2] for p in pieces for i in range(len(p) - 1)),
    )
