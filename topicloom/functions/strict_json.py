"""Strict, typed access to JSON on top of Spark's lenient parser.

By default, ``from_json`` accepts single quotes and ``NaN``, ignores anything after the first
value, and can't distinguish ``7`` from ``"7"`` in a string field. ``parse_document`` therefore
validates the text and prefixes each JSON string with a marker. The other functions represent JSON
values as text: a string is the marker plus its decoded content, and any other value is its JSON.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from topicloom.functions.arrays import let

_STRING_MARKER = "s"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
# Matches a string with an optional trailing colon, a bracket, or the text between those.
_TOKEN_PATTERN = re.compile(
    r'"[^"\\]*(?:\\.?[^"\\]*)*"?(?:\s*:)?|[\[\]{}]|[^"\[\]{}]+', re.DOTALL
)
_SAFE_DEPTH = 400
_SAFE_KEY_LENGTH = 10_000

_UNLIMITED = str(2**31 - 1)
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}


def parse_document(text: Column) -> Column:
    """Parse a text that is exactly one JSON value; return null for any other text.

    No option disables the limits of Spark's parser on nesting depth and key length. A long text
    that it rejects is therefore parsed again, after the standard library has validated and emptied
    its deepest values and longest keys. Only those texts are sent to Python, and a text that can't
    exceed the limits is parsed just once. ``text`` should be a column.
    """

    @F.pandas_udf(StringType())
    def prune_udf(texts: pd.Series) -> pd.Series:
        return texts.map(_prune_to_parser_limits, na_action="ignore")

    text_to_retry = F.when(
        could_exceed_limits(text) & _parse_within_limits(text).isNull(), text
    )
    return let(F.coalesce(prune_udf(text_to_retry), text), _parse_within_limits)


def could_exceed_limits(text: Column) -> Column:
    """Check whether a text is long enough for an oversized key or could be nested too deeply."""
    size = F.octet_length(text)
    without_openers = F.replace(F.replace(text, F.lit("[")), F.lit("{"))
    has_many_brackets = (size > _SAFE_DEPTH) & (
        size - F.octet_length(without_openers) > _SAFE_DEPTH
    )
    return (size > _SAFE_KEY_LENGTH) | has_many_brackets


def _prune_to_parser_limits(text: str) -> str | None:
    """Empty deeply nested values and oversized keys; return None if any of them is invalid."""
    output_tokens: list[str] = []
    opener_stack: list[int] = []
    for token in _TOKEN_PATTERN.findall(text):
        output_tokens.append(token)
        if token in ("[", "{"):
            opener_stack.append(len(output_tokens) - 1)
        elif token in ("]", "}") and opener_stack:
            start = opener_stack.pop()
            if opener_stack and len(opener_stack) % _SAFE_DEPTH == 0:
                if not _is_valid_json("".join(output_tokens[start:])):
                    return None
                output_tokens[start:] = ["[]"]
        elif (
            len(token) > _SAFE_KEY_LENGTH
            and token.startswith('"')
            and token.endswith(":")
        ):
            if not _is_valid_json(token[:-1]):
                return None
            output_tokens[-1] = '"":'
    return "".join(output_tokens)


def _is_valid_json(text: str) -> bool:
    try:
        # Keep integers as strings, since they may be any length; ``int`` rejects NaN and Infinity.
        json.loads(text, parse_int=str, parse_constant=int)
    except ValueError:
        return False
    return True


def _parse_within_limits(text: Column) -> Column:
    """Parse like ``parse_document``, but subject to the limits of Spark's parser.

    The text is parsed as the first element of an array, followed by its own hash as a sentinel.
    The sentinel is the second element only if the text is complete and has no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    marked = F.regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit("["), marked, F.lit(","), sentinel, F.lit("]"))
    return let(
        F.from_json(wrapped, "array<string>", _PARSER_OPTIONS),
        lambda parsed: F.when(
            F.get(parsed, 1) == sentinel, F.coalesce(F.get(parsed, 0), F.lit("null"))
        ),
    )


def _parse_container(value: Column, opener: str, schema: str) -> Column:
    return let(
        value,
        lambda text: F.when(
            text.startswith(opener), F.from_json(text, schema, _PARSER_OPTIONS)
        ),
    )


def members(value: Column, *keys: str) -> Column:
    """Return a struct of an object's values for the keys, or null if the value isn't an object.

    A field is null if its key is missing or its value is null. Duplicate keys use the last value.
    """

    def build_schema(prefix: str) -> str:
        return "struct<" + ", ".join(f"`{prefix}{key}`: string" for key in keys) + ">"

    return _parse_container(value, "{", build_schema(_STRING_MARKER)).cast(
        build_schema("")
    )


def member(value: Column, key: str) -> Column:
    """Return an object's value for one key, or null."""
    return members(value, key).getField(key)


def first_member(value: Column) -> Column:
    """Return the first value in an object, or null."""
    return F.get(F.map_values(_parse_container(value, "{", "map<string, string>")), 0)


def has_key(value: Column, key: str) -> Column:
    """Check whether an object contains the key, even if its value is null."""
    return F.array_contains(F.json_object_keys(value), _STRING_MARKER + key)


def array_elements(value: Column) -> Column:
    """Return the elements of an array, or null if the value isn't an array."""
    return _parse_container(value, "[", "array<string>")


def as_string(value: Column) -> Column:
    """Return the value if it is a string, otherwise null."""
    return F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    )


def as_long(value: Column) -> Column:
    """Return the value if it is an integer literal that fits in 64 bits, otherwise null."""
    return value.try_cast("long")
