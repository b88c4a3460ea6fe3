"""Column expression helpers for arrays and regex matches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def adjacent_pairs(words: Column) -> Column:
    """Return the space-joined bigrams of ``words``, which should be a plain column reference."""
    next_words = F.slice(words, 2, F.array_size(words))
    return F.transform(
        next_words, lambda word, i: F.concat(F.get(words, i), F.lit(" "), word)
    )


def first_occurrence_indices(values: Column) -> Column:
    """Return the index of each element's first occurrence, using a sort instead of a linear search."""

    def from_sorted(sorted_entries: Column) -> Column:
        def is_run_start(i: Column) -> Column:
            return ~sorted_entries[i]["value"].eqNullSafe(
                F.get(sorted_entries, i - 1)["value"]
            )

        def fill_first_indices(starts: Column) -> Column:
            def repeat_first_index(start: Column, run_index: Column) -> Column:
                stop = F.coalesce(F.get(starts, run_index + 1), F.size(sorted_entries))
                return F.array_repeat(sorted_entries[start]["at"], stop - start)

            return F.flatten(F.transform(starts, repeat_first_index))

        run_starts = F.filter(F.transform(sorted_entries, lambda _, i: i), is_run_start)
        first_indices = let(run_starts, fill_first_indices).alias("first")
        return F.sort_array(F.arrays_zip(sorted_entries["at"], first_indices))["first"]

    indexed_values = F.transform(
        values, lambda value, i: F.struct(value.alias("value"), i.alias("at"))
    )
    return let(F.sort_array(indexed_values), from_sorted)


def value_counts(values: Column) -> Column:
    """Return a ``(value, occurrences)`` struct for each distinct array element, computed by sorting."""

    def from_sorted(sorted_values: Column) -> Column:
        def is_run_start(i: Column) -> Column:
            return (i == 0) | ~sorted_values[i].eqNullSafe(F.get(sorted_values, i - 1))

        def count_runs(starts: Column) -> Column:
            def to_value_count(start: Column, run_index: Column) -> Column:
                run_length = (
                    F.coalesce(
                        F.get(starts, run_index + 1), F.size(sorted_values)
                    ).cast("long")
                    - start
                )
                return F.struct(
                    sorted_values[start].alias("value"), run_length.alias("occurrences")
                )

            return F.transform(starts, to_value_count)

        return let(
            F.filter(F.transform(sorted_values, lambda _, i: i), is_run_start),
            count_runs,
        )

    return let(F.sort_array(values), from_sorted)


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regex, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def rewrite_matches(
    text: Column, pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Replace the matches of a regex with computed values.

    ``rewrite`` maps the array of all matches to the array of their replacements.
    """

    def interleave(source: Column, all_matches: Column) -> Column:
        segments = F.zip_with(
            F.split(source, pattern),
            rewrite(all_matches),
            lambda gap, replacement: F.concat_ws("", gap, replacement),
        )
        return F.when(F.size(all_matches) > 0, F.array_join(segments, "")).otherwise(
            source
        )

    return let(
        text, lambda source: let(matches(source, pattern), partial(interleave, source))
    )
