"""Linear-time byte-pair encoding using a table of each prefix's last token.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding their concatenation yields those same two tokens. Each prefix therefore has a
unique last token: the only piece that ends there and is compatible with the preceding token.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache

import ahocorasick

_NO_MERGE_SCORE = -math.inf
_REMEMBERED_PAIRS = 2**18


class PrefixTable:
    """A tokenizer equivalent to repeatedly merging the highest-scoring, leftmost symbol pair."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._history = lru_cache(None)(self._merge_history)
        self._pairs_tested = 0
        self._automaton = ahocorasick.Automaton()
        for piece in {*scores, *"".join(scores)}:
            self._automaton.add_word(piece, (piece, {}))
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Tokenize ``text``. A character that appears in no piece becomes its own token."""
        last_tokens = [""] * (len(text) + 1)
        for index, (piece, compatibility_cache) in self._automaton.iter(text):
            if not last_tokens[index + 1]:
                prev_token = last_tokens[index + 1 - len(piece)]
                if prev_token not in compatibility_cache:
                    compatibility_cache[prev_token] = self._tested(prev_token, piece)
                if compatibility_cache[prev_token]:
                    last_tokens[index + 1] = piece

        tokens, end = [], len(text)
        while end:
            tokens.append(last_tokens[end] or text[end - 1])
            end -= len(tokens[-1])
        return tokens[::-1]

    def _tested(self, left: str, right: str) -> bool:
        """Check an uncached pair, periodically clearing the per-piece caches to bound memory."""
        self._pairs_tested += 1
        if self._pairs_tested % _REMEMBERED_PAIRS == 0:
            for _, compatibility_cache in self._automaton.values():
                compatibility_cache.clear()
        return self._stay_apart(left, right)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both tokens' merges in order and check that no cross-boundary merge has priority.

        An empty ``left`` represents the start of the text.
        """
        right_history = self._history(right)
        if not right_history or not left:
            return bool(right_history)
        left_history, i, j = self._history(left), 0, 0
        while True:
            (_, left_symbol, left_score), (right_symbol, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(
                left_symbol + right_symbol, _NO_MERGE_SCORE
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _merge_history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of building a piece.

        The list is empty if the piece is unreachable by merging.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, _NO_MERGE_SCORE)
                for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == _NO_MERGE_SCORE:
                return []
            steps.append((symbols[0], symbols[-1], best_score))
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*steps, (piece, piece, _NO_MERGE_SCORE)]
