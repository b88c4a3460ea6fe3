"""Helpers for URLs and form-encoded query strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def form_decode(text: Column) -> Column:
    """Decode ``+`` and ``%XX``. An unescaped ``%`` is kept, and invalid UTF-8 becomes U+FFFD."""
    return F.url_decode(F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25"))


def form_encode(text: Column) -> Column:
    """Encode everything but ASCII letters, digits and ``_.-``; a space becomes ``+``."""
    return F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))


def encode_query_parameter(name: str, value: Column) -> Column:
    """Return ``name=value`` with the value form-encoded."""
    return F.concat(F.lit(f"{name}="), form_encode(value))


def query_parameters(query_string: Column) -> Column:
    """Return the decoded ``(name, value)`` pairs in order, skipping those without a value."""
    pairs = F.transform(
        F.split(query_string, "&"), lambda param: F.split(param, "=", 2)
    )
    return F.transform(
        F.filter(pairs, lambda pair: F.get(pair, 1) != ""),
        lambda pair: F.struct(
            form_decode(pair[0]).alias("name"), form_decode(pair[1]).alias("value")
        ),
    )


def get_first_parameter(query_string: Column, name: str) -> Column:
    """Return the first non-empty value of a parameter, or null."""
    matching_pairs = F.filter(
        query_parameters(query_string), lambda pair: pair["name"] == name
    )
    return F.get(matching_pairs, 0)["value"]


def extract_request_target(url: Column) -> Column:
    """Return the HTTP request target: the URL without its scheme, host and fragment."""
    return F.regexp_replace(F.substring_index(url, "#", 1), "^[A-Za-z]++://[^/?]*+", "")


def extract_path(target: Column) -> Column:
    """Return the text before the first question mark."""
    return F.substring_index(target, "?", 1)


def extract_query_string(target: Column) -> Column:
    """Return the text after the last question mark, or null if there is none."""
    return F.when(target.contains("?"), F.substring_index(target, "?", -1))
