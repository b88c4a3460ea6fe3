"""Removal of wiki markup: templates, tables, links and emphasis."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from topicloom.functions.arrays import rewrite_matches
from topicloom.functions.html_markup import clean_html
from topicloom.functions.patterns import span_removal_rule, apply_replacements

# Opening and closing delimiters of templates and tables.
NESTING_DELIMITERS = (("{{", "}}"), ("{|", "|}"))

# Rules for bracketed markup that remains after internal links are expanded.
BRACKET_RULES = (
    # Links that contained nested links, such as image captions.
    span_removal_rule(r"\[", r"\[", r".*?\]\]", flags="d"),
    # Replace ``[url label]`` with its label; if it is unclosed, skip the rest of the line.
    (r"(?d)\[(?:\w[^ \n]*+ ([^\]\n]*+)\]|(?=\w)(?<=(\[))(.*))", "$1$2$3"),
    # Footnote markers like ``[12]``.
    (r"\[\w++[&\]]*\]", ""),
)

# Bold italics and bold.
BOLD_RULES = (
    (r"'''''([^']*+)'''''", "$1"),
    (r"(?d)'''(.*?)'''", "$1"),
)
# Italics around a quotation.
QUOTED_ITALICS_PATTERN = "''\"(.*?)\"''"
# Other italics, doubled quotes, and unmatched delimiters.
ITALIC_RULES = (
    (r"''([^']*+)''", "&quot;$1&quot;"),
    (r'(?d)""(.*?)""', "$1"),
    ("'''", ""),
    ("''", "&quot;"),
)


def _remove_balanced_pairs(text: str) -> str:
    for opener, closer in NESTING_DELIMITERS:
        if opener not in text:
            continue
        output_tokens: list[str] = []
        opener_stack: list[int] = []
        for token in re.split(f"({re.escape(opener)}|{re.escape(closer)})", text):
            if token == closer and opener_stack:
                del output_tokens[opener_stack.pop() :]
                continue
            if token == opener:
                opener_stack.append(len(output_tokens))
            output_tokens.append(token)
        text = "".join(output_tokens)
    return text


def drop_nested(text: Column) -> Column:
    """Remove templates and tables at any depth, then blank out preformatted lines.

    Matching brackets needs a stack, so this is the only cleaning step that runs in Python. Only
    pages with an opening delimiter are sent to the UDF.
    """

    @F.pandas_udf(StringType())
    def remove_balanced_pairs_udf(texts: pd.Series) -> pd.Series:
        return texts.map(_remove_balanced_pairs, na_action="ignore")

    nested_text = F.when(
        text.rlike("|".join(re.escape(opener) for opener, _ in NESTING_DELIMITERS)),
        text,
    )
    return F.regexp_replace(
        F.coalesce(remove_balanced_pairs_udf(nested_text), text), "(?md)^ .*", ""
    )


def _link_text_pattern(stop_chars: str = "") -> str:
    """Build a pattern for internal link text that excludes ``[``, ``]]`` and ``stop_chars``."""
    return rf"(?:[^\[\]{stop_chars}]++|\](?!\]))"


def _expand_internal_links(
    text: Column, namespaces: Sequence[str], keep_links: bool
) -> Column:
    namespace_lookaheads = "".join(rf"(?!\Q{name}\E:)" for name in namespaces)
    excluded_link = rf"{namespace_lookaheads}{_link_text_pattern('|:')}++:{_link_text_pattern()}*+\]\]\w*+"
    labelled_link = rf"({_link_text_pattern('|')}*+)\|({_link_text_pattern()}++)"
    bare_link = rf"({_link_text_pattern('|')}*+)\|?"
    # Capture groups: a labelled link's target and label, a bare link's target, and the link trail.
    link_pattern = rf"\[\[(?:{excluded_link}|(?:{labelled_link}|{bare_link})\]\](\w*+))"
    if not keep_links:
        return F.regexp_replace(text, link_pattern, "$2$3$4")

    def to_anchor(link: Column) -> Column:
        tag = F.regexp_replace(link, link_pattern, '<a href="$1$3">$2$3$4</a>')
        return F.when(link.rlike(rf"^\[\[{excluded_link}"), "").otherwise(tag)

    return rewrite_matches(
        text, link_pattern, lambda links: F.transform(links, to_anchor)
    )


def expand_links(
    text: Column, namespaces: Sequence[str] = (), keep_links: bool = False
) -> Column:
    """Replace links with their visible text, or internal links with anchors if ``keep_links``.

    Links into a namespace (files, categories) are removed unless it is one of ``namespaces``.
    """
    return apply_replacements(
        _expand_internal_links(text, namespaces, keep_links), BRACKET_RULES
    )


def strip_emphasis(text: Column) -> Column:
    """Remove bold markup and wrap italic text in ``&quot;``."""

    def replace_quoted_italics(span: Column) -> Column:
        return F.regexp_replace(
            span, f"(?d)^{QUOTED_ITALICS_PATTERN}", "&quot;$1&quot;"
        )

    # An unclosed opener is matched to the end of its line and left unchanged, for linear runtime.
    span_pattern = "(?d)''\"(?:.*?\"''|.*)"
    text = apply_replacements(text, BOLD_RULES)
    text = rewrite_matches(
        text, span_pattern, lambda spans: F.transform(spans, replace_quoted_italics)
    )
    return apply_replacements(text, ITALIC_RULES)


def clean_wikitext(
    text: Column,
    entity_passes: int = 2,
    namespaces: Sequence[str] = (),
    keep_links: bool = False,
) -> Column:
    """Convert wiki markup to plain text, preserving heading and list markers."""
    text = strip_emphasis(expand_links(drop_nested(text), namespaces, keep_links))
    return clean_html(text, entity_passes, keep_links)
