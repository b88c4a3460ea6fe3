"""Regex replacement helpers shared by the markup cleaners."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

REGEX_METACHARACTERS = frozenset("\\.^$|?*+()[]{}")


def apply_replacements(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply ``(pattern, replacement)`` rules in sequence.

    A rule without regex metacharacters uses literal replacement, which is several times faster.
    """
    for pattern, replacement in rules:
        if REGEX_METACHARACTERS.isdisjoint(pattern + replacement):
            text = F.replace(text, F.lit(pattern), F.lit(replacement))
        else:
            text = F.regexp_replace(text, pattern, replacement)
    return text


def span_removal_rule(
    start_char: str,
    opener: str,
    remainder: str,
    unclosed: str = ".*",
    flags: str = "is",
) -> tuple[str, str]:
    """Build a rule that removes spans matching ``start_char``, ``opener`` and ``remainder``.

    When an opener is never closed, the text that ``unclosed`` matches after it is kept and
    skipped, because no opener within it can be closed either. Without the skip, a page full of
    unclosed openers would take quadratic time. ``start_char`` is factored out of the alternation,
    since a pattern that starts with a single literal character is much faster to scan for.
    """
    skip_pattern = f"(?={opener})(?<=({start_char}))({opener}{unclosed})"
    return f"(?{flags}){start_char}(?:{opener}{remainder}|{skip_pattern})", "$1$2"
