"""Byte-pair encoding in a single left-to-right pass, without performing the merges.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is *compatible*,
meaning that their concatenation encodes to those two pieces. Each prefix of a text therefore has a
unique last piece: the only one that ends there and is compatible with the last piece of the prefix
before it. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, partial
from itertools import pairwise
from math import inf
from typing import NamedTuple

import ahocorasick

PAIR_CACHE_SIZE = 1 << 20


class MergeStage(NamedTuple):
    """One step in a piece's merge sequence: its first and last parts, and the next merge's score."""

    first: str
    last: str
    next_score: float


def _find_merge_stages(scores: Mapping[str, float], piece: str) -> list[MergeStage]:
    """Return the merge stages that build a piece from its characters, or [] if it's unreachable."""
    parts, stages = list(piece), []
    while len(parts) > 1:
        merge_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(parts)
        ]
        best_score = max(merge_scores)
        if best_score == -inf:
            return []
        stages.append(MergeStage(parts[0], parts[-1], best_score))
        idx = merge_scores.index(best_score)
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return [*stages, MergeStage(piece, piece, -inf)]


class PrefixTableEncoder:
    """BPE tokenizer equivalent to repeatedly merging the highest-scoring pair, leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._stages = cache(partial(_find_merge_stages, scores))
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            # Each piece has a cache of compatibility results, keyed by the preceding piece.
            self._automaton.add_word(piece, (piece, len(piece), {}))
        self._automaton.make_automaton()
        self._remembered = 0

    def cut(self, text: str) -> list[str]:
        """Tokenize a text into pieces. Each out-of-vocabulary character becomes its own piece."""
        # The extra entry at index -1 is a sentinel for the empty prefix.
        last_piece: list[str | None] = [None] * (len(text) + 1)
        for end, (piece, length, pair_cache) in self._automaton.iter(text):
            if last_piece[end] is None:
                previous = last_piece[end - length]
                is_compatible = pair_cache.get(previous)
                if is_compatible is None:
                    self._make_room()
                    is_compatible = pair_cache[previous] = self.compatible(
                        previous, piece
                    )
                if is_compatible:
                    last_piece[end] = piece

        reversed_pieces = []
        end = len(text) - 1
        while end >= 0:
            piece = last_piece[end] or text[end]
            reversed_pieces.append(piece)
            end -= len(piece)
        return reversed_pieces[::-1]

    def _make_room(self) -> None:
        self._remembered = (self._remembered + 1) % PAIR_CACHE_SIZE
        if not self._remembered:
            for _, _, pair_cache in self._automaton.values():
                pair_cache.clear()

    def compatible(self, left: str | None, right: str) -> bool:
        """Check whether both pieces are fully merged before any merge across their boundary."""
        if left is None or not self._stages(right):
            return bool(self._stages(right))
        left_stages = iter(self._stages(left))
        right_stages = iter(self._stages(right))
        left_stage = next(left_stages)
        right_stage = next(right_stages)
        while True:
            boundary_score = self._scores.get(left_stage.last + right_stage.first, -inf)
            if (
                boundary_score > left_stage.next_score
                and boundary_score >= right_stage.next_score
            ):
                return False
            if left_stage.next_score == right_stage.next_score == -inf:
                return True
            if left_stage.next_score >= right_stage.next_score:
                left_stage = next(left_stages)
            else:
                right_stage = next(right_stages)
