"""HTML removal for wiki and web pages, using Spark's built-in string functions."""

from __future__ import annotations

from collections.abc import Iterable
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicloom.functions.arrays import (
    first_occurrence_indices,
    let,
    matches,
    rewrite_matches,
)
from topicloom.functions.patterns import span_removal_rule, apply_replacements

# Tags that are removed when self-closing.
SELF_CLOSING_TAGS = "br hr nobr ref references".split()

# Formatting tags, which are removed while their content is kept.
FORMATTING_TAGS = (
    "a b big blockquote center cite div em font h1 h2 h3 h4 hiero i kbd nowiki p plaintext "
    "s small span strike strong sub sup tt u var"
).split()

# Elements that are removed with their content, in this order.
DISCARDED_ELEMENTS = (
    "gallery timeline noinclude pre table tr td th caption form input select option textarea "
    "ul li ol dl dt dd menu dir ref references img imagemap source"
).split()

# Elements replaced by a numbered placeholder, mapped to the placeholder's prefix.
PLACEHOLDERS = {"math": "formula", "code": "codice"}

# Rules that fix spacing and punctuation after markup removal, applied in this order.
CLEANUP_RULES = (
    ("<<", "«"),
    (">>", "»"),
    ("\t", " "),
    ("  +", " "),
    (r"\.\.\.\.+", "..."),
    (r" (?:(?=[,:.)\]»])|(?<=[\[(«] ))", ""),
    (r"\n\W+?\n", "\n"),
    (",,", ","),
    (r",\.", "."),
)

# Longer numbers are outside the Unicode range, so they aren't matched at all.
_ENTITY_PATTERN = r"&(?:#0*\d{1,7}|#x0*\p{XDigit}{1,6}|\p{Alnum}{2,8});"


def _tag_name_pattern(names: Iterable[str]) -> str:
    return rf"(?:{'|'.join(names)})(?!\w)"


def _named_entity_map() -> Column:
    """Return a literal map from HTML 4 entities to their characters."""
    entries = " ".join(f"&{name};={chr(code)}" for name, code in name2codepoint.items())
    return F.str_to_map(F.lit(entries), F.lit(" "), F.lit("="))


def _code_point_to_char(code_point: Column, drop_astral: bool) -> Column:
    """Return the character for a code point, or null if the code point is invalid."""
    # Prepend a byte order mark so that U+FEFF itself isn't interpreted as one.
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0")))
    character = F.decode(utf32, "UTF-32")
    if drop_astral:
        character = F.when(code_point > 0xFFFF, "").otherwise(character)
    return F.when(
        (code_point <= 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF), character
    )


def decode_entities(text: Column, passes: int = 2, drop_astral: bool = False) -> Column:
    """Decode named and numeric entities; a second pass handles double escaping.

    Unknown entities are left unchanged. ``drop_astral`` removes numeric entities above U+FFFF.
    """

    def decode(entity: Column) -> Column:
        digits = F.btrim(entity, F.lit("&#x;"))
        number = F.when(entity.startswith("&#x"), F.conv(digits, 16, 10)).otherwise(
            digits
        )
        numeric = let(
            number.cast("int"), lambda code: _code_point_to_char(code, drop_astral)
        )
        named = F.try_element_at(_named_entity_map(), entity)
        return F.coalesce(
            F.when(entity.startswith("&#"), numeric).otherwise(named), entity
        )

    def decode_once(source: Column, _: Column) -> Column:
        return rewrite_matches(
            source, _ENTITY_PATTERN, lambda entities: F.transform(entities, decode)
        )

    return F.aggregate(F.array_repeat(F.lit(0), passes), text, decode_once)


def strip_tags(text: Column, keep_links: bool = False) -> Column:
    """Remove comments and self-closing tags, and unwrap formatting tags."""
    formatting_tags = [
        name for name in FORMATTING_TAGS if not (keep_links and name == "a")
    ]
    rules = (
        span_removal_rule("<", "!--", ".*?-->"),
        span_removal_rule(
            "<", _tag_name_pattern(SELF_CLOSING_TAGS), r"[^>]*/\s*+>", unclosed="[^>]*+"
        ),
        span_removal_rule("<", f"/?{_tag_name_pattern(formatting_tags)}", "[^>]*+>"),
    )
    return apply_replacements(text, rules)


def discard_elements(text: Column) -> Column:
    """Remove tables, lists, forms, footnotes and galleries together with their content.

    Runs one pass per tag name, skipping the pass unless the page contains that closing tag.
    """
    pattern, replacement = span_removal_rule(
        "<", _tag_name_pattern(["%1$s"]), "[^>]*+>.*?</%1$s>"
    )

    def with_closing_tags(source: Column) -> Column:
        closing_tags = F.lower(F.array_join(matches(source, r"</\w++>"), ""))
        return F.struct(source.alias("text"), closing_tags.alias("closers"))

    def remove_element(page: Column, tag: Column) -> Column:
        remaining = F.regexp_replace(
            page["text"], F.format_string(pattern, tag), replacement
        )
        has_closing_tag = page["closers"].contains(
            F.concat(F.lit("</"), tag, F.lit(">"))
        )
        return F.when(has_closing_tag, let(remaining, with_closing_tags)).otherwise(
            page
        )

    return F.aggregate(
        F.lit(DISCARDED_ELEMENTS), let(text, with_closing_tags), remove_element
    )["text"]


def _replace_with_placeholders(text: Column, tag: str, prefix: str) -> Column:
    closing_tag = rf"<\s*+/\s*+{tag}\s*+>"
    # An unclosed element is matched as far as it was scanned, then written back unchanged.
    element_pattern = rf"(?is)<\s*+{tag}(?:\s[^/>]*+)?(?:>(?:.*?{closing_tag}|.*))?"

    def is_closed(element: Column) -> Column:
        return element.rlike(rf"(?i){closing_tag}\z")

    def with_index(index: Column, replacement: Column) -> Column:
        return F.struct(index.alias("at"), replacement.alias("text"))

    def number_elements(elements: Column) -> Column:
        def build_replacements(closed_indices: Column) -> Column:
            first_indices = first_occurrence_indices(
                F.transform(closed_indices, lambda i: elements[i])
            )
            numbered = F.zip_with(
                closed_indices,
                first_indices,
                lambda i, first: with_index(
                    i, F.concat(F.lit(f"{prefix}_"), first + 1)
                ),
            )
            unclosed = F.transform(
                F.array_except(indices, closed_indices),
                lambda i: with_index(i, elements[i]),
            )
            return F.sort_array(F.concat(numbered, unclosed))["text"]

        indices = F.transform(elements, lambda _, i: i)
        return let(
            F.filter(indices, lambda i: is_closed(elements[i])), build_replacements
        )

    return rewrite_matches(text, element_pattern, number_elements)


def number_placeholders(text: Column) -> Column:
    """Replace formulas and code with numbered placeholders; duplicates reuse the first number."""
    for tag, prefix in PLACEHOLDERS.items():
        text = _replace_with_placeholders(text, tag, prefix)
    return text


def tidy(text: Column) -> Column:
    """Collapse whitespace, fix spacing around punctuation and drop lines with no words."""
    return apply_replacements(text, CLEANUP_RULES)


def clean_html(
    text: Column, entity_passes: int = 2, keep_links: bool = False
) -> Column:
    """Run all HTML cleaning steps. Entities are decoded first, so escaped tags count as tags."""
    text = strip_tags(decode_entities(text, entity_passes), keep_links)
    return tidy(number_placeholders(discard_elements(text)))
