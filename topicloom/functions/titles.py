"""Encyclopedia page titles: normalization, namespaces, redirects and derived ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicloom.functions.arrays import let


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def normalize_title(title: Column, namespaces: Sequence[str] = ()) -> Column:
    """Normalize a title's case, underscores and whitespace.

    Text after a colon is left as written, unless the prefix is one of ``namespaces``; in that case
    it is treated as a separate title and is also trimmed and capitalized.
    """

    def normalize_case(cleaned: Column) -> Column:
        prefix = capitalize(F.substring_index(cleaned, ":", 1))
        suffix = F.substr(cleaned, F.instr(cleaned, ":") + 1)
        if namespaces:
            suffix = F.when(
                prefix.isin(*namespaces), capitalize(F.ltrim(suffix))
            ).otherwise(suffix)
        prefixed = F.concat(prefix, F.lit(":"), suffix)
        return F.when(cleaned.rlike(": ?[^ ]"), prefixed).otherwise(capitalize(cleaned))

    return let(
        F.regexp_replace(F.btrim(title, F.lit(" _")), r"[\s_]+", " "), normalize_case
    )


def in_other_namespace(title: Column, namespaces: Sequence[str] = ()) -> Column:
    """Check whether the title has a prefix before a colon that isn't one of ``namespaces``."""
    return title.contains(":") & ~F.substring_index(title, ":", 1).isin(*namespaces)


def redirect_target(wikitext: Column) -> Column:
    """Return the redirect's target title without its section anchor, or null if not a redirect."""
    # An unclosed link consumes the rest of its line, so no line is scanned twice.
    links = F.regexp_extract_all(
        wikitext, F.lit(r"(?id)#REDIRECT \[\[(?:(.*?\]\])|.*)"), 1
    )
    target = F.substring_index(F.get(F.array_remove(links, ""), 0), "]]", 1)
    return F.translate(F.substring_index(target, "#", 1), "_", " ")


def find(text: Column, substring: Column) -> Column:
    """Return the first 0-based code point index of ``substring``; -1 if it is absent or empty."""
    return (
        F.coalesce(F.when(substring != "", F.position(substring, text)), F.lit(0)) - 1
    )


def negative_id(*key: Column) -> Column:
    """Return a generated post's id: a 63-bit hash of its key, negative to avoid real ids."""
    return F.xxhash64(*key).bitwiseOR(F.lit(-(2**63)))
