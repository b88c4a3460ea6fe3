"""Tokenizers for training, serving and keyword extraction."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicloom.functions.arrays import adjacent_pairs, let, matches

# The classifier's token delimiters. Patterns here list their characters individually, since Java
# uses a lookup table for such lists; with ranges like ``A-Za-z`` a pass took ten times as long.
SERVING_DELIMITERS = string.whitespace + string.punctuation


def tokenize_training_words(text: Column) -> Column:
    """Lowercase the text and extract runs of Unicode letters and numbers."""
    return matches(F.lower(text), r"[\p{L}\p{N}]+")


def training_terms(text: Column) -> Column:
    """Return the training unigrams followed by their bigrams."""
    return let(
        tokenize_training_words(text),
        lambda words: F.concat(words, adjacent_pairs(words)),
    )


def is_pair(term: Column) -> Column:
    """Check whether a training term is a bigram."""
    return term.contains(" ")


def serving_tokens(text: Column) -> Column:
    """Split on ASCII whitespace and punctuation, preserving case and dropping empty tokens."""
    return matches(text, f"[^{re.escape(SERVING_DELIMITERS)}]+")


# The tokenizers that a model can select for the texts it classifies.
ANALYSERS = {"serving": serving_tokens, "training": training_terms}


def count_serving_splits(text: Column) -> Column:
    """Count the tokens between serving delimiters, including empty ones unless they're trailing."""
    trimmed = F.rtrim(text, F.lit(SERVING_DELIMITERS))
    delimiter_count = F.regexp_count(
        trimmed, F.lit(f"[{re.escape(SERVING_DELIMITERS)}]")
    )
    return (
        F.when((text != "") & (trimmed == ""), 0)
        .otherwise(delimiter_count + 1)
        .cast("long")
    )


def keyword_candidates(text: Column) -> Column:
    """Extract words of ASCII letters, preserving case and dropping most under three letters."""
    cleaned = F.regexp_replace(text, f"[^{string.ascii_letters} ]+", "")
    for short_word_pattern in (" .. ", " . "):
        cleaned = F.regexp_replace(cleaned, short_word_pattern, " ")
    return F.array_remove(F.split(cleaned, " "), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_last_letter(word: Column) -> Column:
    """Drop the last letter, which singularizes a regular plural."""
    return F.left(word, F.length(word) - 1)
