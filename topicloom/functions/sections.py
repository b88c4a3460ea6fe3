"""Extraction of paragraphs and their headings from a cleaned page.

The page is split into blocks of lines that each end with a paragraph. Whether a heading is kept
depends only on its own block, so processing stays within the row and needs no window or shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicloom.functions.arrays import let, matches

# List items, and leftover table markup and parenthetical lines.
LIST_ITEM_PATTERN = r"^[*#:;]|:\z"
MARKUP_RESIDUE_PATTERN = r"(?d)^(?:[{|]|\(.*\)\z|[.-]*+\z|.*\}\z)"


def _line_struct(kind: str, text: Column, level: Column | None = None) -> Column:
    level = F.lit(0) if level is None else level
    return F.struct(F.lit(kind).alias("kind"), text.alias("text"), level.alias("level"))


def _as_sentence(title: Column) -> Column:
    return F.when(title.rlike(r"[^!?]\z"), F.concat(title, F.lit("."))).otherwise(title)


def _heading_level(line: Column) -> Column:
    """Count the leading ``=`` that recur later as a run; two or more indicate a heading."""

    def matched_length(runs: Column) -> Column:
        opening_length = F.length(runs[0])
        closing_length = F.length(F.array_max(F.slice(runs, 2, F.size(runs))))
        return F.least(
            opening_length, F.greatest(F.shiftright(opening_length, 1), closing_length)
        )

    return F.when(
        line.startswith("=="), let(matches(line, "=+"), matched_length)
    ).otherwise(0)


def _parse_line(line: Column, level: Column, as_html: bool) -> Column:
    """Parse a line into its kind, text and heading level, or null if the line is dropped."""
    heading_text = F.split_part(line, F.repeat(F.lit("="), level), F.lit(2))
    title = F.substr(line, F.lit(3), F.length(line) - 4)
    item = F.concat(F.lit("<li>"), F.substr(line, F.lit(2)), F.lit("</li>"))
    return (
        F.when(
            level >= 2,
            _line_struct(
                "heading", F.btrim(heading_text, F.lit(string.whitespace)), level
            ),
        )
        .when(
            line.startswith("++"),
            F.when(title != "", _line_struct("title", _as_sentence(title))),
        )
        .when(
            line.rlike(LIST_ITEM_PATTERN),
            _line_struct("item", item) if as_html else None,
        )
        .when(~line.rlike(MARKUP_RESIDUE_PATTERN), _line_struct("body", line))
    )


def _split_after_paragraphs(lines: Column) -> Column:
    """Split the lines after each paragraph. The last block has no paragraph and may be empty."""
    boundaries = F.transform(
        lines, lambda line, i: F.when(line["kind"] == "body", i + 1)
    )
    return let(
        F.filter(boundaries, lambda boundary: boundary.isNotNull()),
        lambda ends: F.zip_with(
            F.concat(F.array(F.lit(0)), ends),
            F.concat(ends, F.array(F.size(lines))),
            lambda start, end: F.slice(lines, start + 1, end - start),
        ),
    )


def _filter_by_kind(lines: Column, *kinds: str) -> Column:
    return F.filter(lines, lambda line: line["kind"].isin(*kinds))


def _open_headings(block: Column) -> Column:
    """Return the headings of sections still open at the end of the block, outermost first."""

    def push_heading(stack: Column, heading: Column) -> Column:
        ancestors = F.filter(stack, lambda entry: entry["level"] < heading["level"])
        sentence = _line_struct(
            "heading", _as_sentence(heading["text"]), heading["level"]
        )
        return F.concat(ancestors, F.array(sentence))

    empty_stack = F.array().cast(
        "array<struct<kind: string, text: string, level: int>>"
    )
    return F.aggregate(_filter_by_kind(block, "heading"), empty_stack, push_heading)


def _render_html_heading(line: Column) -> Column:
    tag = F.format_string("<h%1$s>%2$s</h%1$s>", line["level"], line["text"])
    return F.when(line["kind"] == "heading", _line_struct("markup", tag)).otherwise(
        line
    )


def compact_lines(text: Column, as_html: bool = False) -> Column:
    """Return a page's retained lines as an array of ``(kind, text, level)``.

    Lists, leftover markup and the headings of sections without a paragraph are dropped. ``as_html``
    also emits every heading as ``<hN>`` and every list item as ``<li>``, in its original position.
    """

    def render_block(block: Column) -> Column:
        if as_html:
            always_emitted = F.transform(
                _filter_by_kind(block, "heading", "title", "item"), _render_html_heading
            )
        else:
            always_emitted = _filter_by_kind(block, "title")
        last_line = F.try_element_at(block, F.lit(-1))
        with_paragraph = F.concat(
            always_emitted, _open_headings(block), F.array(last_line)
        )
        return F.when(last_line["kind"] == "body", with_paragraph).otherwise(
            always_emitted
        )

    def parse(line: Column) -> Column:
        return let(
            _heading_level(line), lambda level: _parse_line(line, level, as_html)
        )

    lines = F.transform(F.split(text, "\n"), parse)
    blocks = let(
        F.filter(lines, lambda line: line.isNotNull()), _split_after_paragraphs
    )
    return F.flatten(F.transform(blocks, render_block))
