"""Language-agnostic text statistics that describe writing style."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from topicloom.llm.batches import map_texts

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "sentence_end",
    "pause",
    "symbol",
)
STATISTICS = (
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
    "short_word_share",
    "letterless_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
    "unfinished_line_share",
    "log_words",
    "log_word_length",
    "log_line_words",
)
SENTENCE_ENDS = ".!?…。！？"
PAUSE_PUNCTUATION = ",;:'\"()-–—‘’“”«»、，"
SHORT_WORD_LENGTH = 3
PHRASE_WORDS = 4
_UNCLASSIFIED = len(CHARACTER_CLASSES)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column with a ``statistics`` array, ordered as in ``STATISTICS``.

    Maps over whole texts of any length; null and empty texts produce zeros. Rows and other columns
    are preserved, except that an existing ``statistics`` column is replaced.
    """

    def make_batch_mapper():
        extractor = TextStatisticsExtractor()
        return lambda texts: [
            [extractor(content.decode(errors="replace")) for content in texts]
        ]

    return map_texts(docs, text, "statistics array<float>", make_batch_mapper)


def classify_character(character: str) -> str:
    """Return one of ``CHARACTER_CLASSES``. Uncased letters and combining marks count as lowercase."""
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "upper" if category == "Lu" else "lower"
    if category[0] == "N":
        return "digit"
    if character.isspace():
        return "space"
    if character in SENTENCE_ENDS:
        return "sentence_end"
    return "pause" if character in PAUSE_PUNCTUATION else "symbol"


class TextStatisticsExtractor:
    """Computes ``STATISTICS`` for a text, caching the class of each character it encounters."""

    def __init__(self) -> None:
        self._kinds = np.full(0x110000, _UNCLASSIFIED, np.uint8)

    def __call__(self, text: str) -> list[float]:
        words = text.split()
        if not words:
            return [0.0] * len(STATISTICS)
        word_counts = Counter(words)
        lines = [line for line in map(str.strip, text.split("\n")) if line]
        n_phrases = len(words) - PHRASE_WORDS + 1
        distinct_phrases = set(zip(*(words[offset:] for offset in range(PHRASE_WORDS))))
        n_short = sum(
            n
            for word, n in word_counts.items()
            if len(word) <= SHORT_WORD_LENGTH and word.isalpha()
        )
        n_letterless = sum(
            n
            for word, n in word_counts.items()
            if not (word[0].isalpha() or any(map(str.isalpha, word)))
        )
        return [
            *self._character_shares(text),
            n_short / len(words),
            n_letterless / len(words),
            (max(word_counts.values()) - 1) / len(words),
            1 - len(word_counts) / len(words),
            1 - len(distinct_phrases) / n_phrases if distinct_phrases else 0.0,
            1 - sum(map(len, set(lines))) / sum(map(len, lines)),
            sum(line[-1] not in SENTENCE_ENDS for line in lines) / len(lines),
            math.log1p(len(words)),
            math.log1p(sum(map(len, words)) / len(words)),
            math.log1p(len(words) / len(lines)),
        ]

    def _character_shares(self, text: str) -> list[float]:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        class_ids = self._kinds[code_points]
        if class_ids.max() == _UNCLASSIFIED:
            for code_point in np.unique(code_points[class_ids == _UNCLASSIFIED]):
                self._kinds[code_point] = CHARACTER_CLASSES.index(
                    classify_character(chr(code_point))
                )
            class_ids = self._kinds[code_points]
        return (
            np.bincount(class_ids, minlength=_UNCLASSIFIED) / len(code_points)
        ).tolist()
