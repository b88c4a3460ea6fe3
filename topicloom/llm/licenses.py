"""License detection: an exact set-similarity join of text blocks with templates, all in Spark SQL.

The join uses prefix filtering. Words are ordered by corpus frequency, rarest first. A block that
meets a template's containment threshold must then share one of the template's first few words, so
only that prefix is indexed. Length and positional filters prune the candidates before their overlap
is computed. See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection"
(2008).

Only the templates are broadcast, and no text is shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.arrays import let, matches
from topicloom.llm.license_templates import TEMPLATES, WORD_PATTERN, Template, tokenize
from topicloom.workspace import scratch_scope, snapshot

_INDEX_SCHEMA = (
    "array<struct<rank int, template_rest int, template int, label string, phrase array<string>, "
    "template_ranks array<int>, needed int>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, stride: int = 32
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, sorted ``labels``, ``score`` and ``matches`` for each row.

    Texts are split into overlapping blocks of ``2 * stride`` words, one starting every ``stride``
    words. Any ``stride`` consecutive words therefore lie within one block, regardless of line
    breaks. Templates must not exceed ``stride`` words; use
    ``license_templates.split_into_templates`` to split a longer text.

    ``matches`` has one struct per matched template, in template order: its index ``template``, its
    ``label``, the highest ``containment``, and the number of match positions ``places``, which
    range from ``first_word`` to ``last_word``. A position is the zero-based word offset of the
    phrase, or of the matching block for non-phrase templates. ``score`` is the highest containment,
    or 0 if nothing matches.

    Each row is scanned independently, even if its id is null or duplicated. Null and empty texts
    have no words. Columns other than ``doc_id`` and ``text`` are ignored. Empty input returns no
    rows.
    """
    template_words = [_tokenize_template(template, stride) for template in templates]
    vocabulary = sorted({word for words in template_words for word in words})
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    with scratch_scope() as scope:
        blocks = rows.select(
            "row",
            "doc_id",
            F.inline(_split_into_blocks(F.col("text"), vocabulary, stride)),
        )
        blocks = snapshot(blocks).frame
        words_by_frequency = _sort_words_by_frequency(blocks, vocabulary)
        index = _build_prefix_index(templates, template_words, words_by_frequency)
        block_matches = _with_match_positions(
            _containment_join(blocks, index, words_by_frequency), stride
        )
        return scope.keep(
            snapshot(_aggregate_by_document(blocks, block_matches, templates))
        ).frame


def _tokenize_template(template: Template, stride: int) -> list[str]:
    words = tokenize(template.text)
    if not (0 < len(words) <= stride and 0 < template.containment <= 1):
        raise ValueError(
            f"{template} needs 1 to {stride} words and a containment up to 1"
        )
    return words


def _split_into_blocks(text: Column, vocabulary: list[str], stride: int) -> Column:
    """Split a text into one or more blocks, keeping only vocabulary words and their positions."""

    def build_block(words: Column, start: Column) -> Column:
        def to_struct(positions: Column) -> Column:
            return F.struct(
                F.size(words).alias("n_words"),
                start.alias("start"),
                positions.alias("positions"),
                F.transform(positions, lambda pos: words[pos]).alias("words"),
            )

        span = F.sequence(start, start + (2 * stride - 1))
        return let(
            F.filter(span, lambda pos: F.get(words, pos).isin(vocabulary)), to_struct
        )

    def build_blocks(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(stride)
        )
        return F.transform(starts, lambda start: build_block(words, start))

    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return let(matches(lowercased, WORD_PATTERN), build_blocks)


def _sort_words_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the vocabulary by the number of corpus blocks containing each word, descending."""
    block_words = blocks.select(F.explode(F.array_distinct("words")).alias("word"))
    counts = dict(block_words.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: -counts.get(word, 0))


def _build_prefix_index(
    templates: Sequence[Template],
    template_words: list[list[str]],
    words_by_frequency: list[str],
) -> list[dict]:
    """Index each template's rarest words, one more than a matching block is allowed to miss."""
    rank_by_word = {
        word: -position for position, word in enumerate(words_by_frequency, start=1)
    }
    entries = []
    for template_idx, (template, words) in enumerate(zip(templates, template_words)):
        ranks = sorted({rank_by_word[word] for word in words})
        threshold = 1 if template.phrase else template.containment
        min_overlap = max(math.ceil(round(threshold * len(ranks), 9)), 1)
        entries += [
            {
                "rank": rank,
                "template_rest": len(ranks) - offset,
                "template": template_idx,
                "label": template.label,
                "phrase": words if template.phrase else None,
                "template_ranks": ranks,
                "needed": min_overlap,
            }
            for offset, rank in enumerate(ranks[: len(ranks) - min_overlap + 1])
        ]
    return entries


def _containment_join(
    blocks: DataFrame, index: list[dict], words_by_frequency: list[str]
) -> DataFrame:
    """Return one row per (block, template) pair that meets the template's threshold."""
    word_order = F.lit(words_by_frequency).cast("array<string>")
    ranks = F.transform(
        F.array_distinct("words"), lambda word: -F.array_position(word_order, word)
    )
    ranked_blocks = blocks.withColumn("ranks", F.sort_array(ranks.cast("array<int>")))
    slack = F.size("ranks") - min((entry["needed"] for entry in index), default=1)
    prefix = F.slice("ranks", 1, F.greatest(slack + 1, F.lit(0)))
    probes = ranked_blocks.select("*", F.posexplode(prefix).alias("at", "rank"))
    entries = F.inline(F.from_json(F.lit(json.dumps(index)), _INDEX_SCHEMA))
    candidates = probes.join(
        F.broadcast(blocks.sparkSession.range(1).select(entries)), "rank"
    )

    length_filter = F.size("ranks") >= F.col("needed")
    positional_filter = F.least(
        F.size("ranks") - F.col("at"), "template_rest"
    ) >= F.col("needed")
    shared_ranks = F.array_intersect("ranks", "template_ranks")
    is_verified = (F.size(shared_ranks) >= F.col("needed")) & (
        F.array_min(shared_ranks) == F.col("rank")
    )
    pairs = candidates.filter(length_filter & positional_filter & is_verified)
    return pairs.withColumn(
        "containment", F.size(shared_ranks) / F.size("template_ranks")
    )


def _with_match_positions(pairs: DataFrame, stride: int) -> DataFrame:
    """Explode pairs into one row per match position, ``place``.

    Blocks overlap, so a phrase is only counted in the block in whose first half it starts.
    """
    phrase_length = F.size("phrase")

    def is_phrase_start(position: Column, idx: Column) -> Column:
        return (
            (position < F.col("start") + stride)
            & (
                F.get("positions", idx + phrase_length - 1)
                == position + phrase_length - 1
            )
            & (F.slice("words", idx + 1, phrase_length) == F.col("phrase"))
        )

    phrase_starts = F.when(
        F.isnotnull("phrase"), F.filter("positions", is_phrase_start)
    )
    return pairs.withColumn(
        "place", F.explode(F.coalesce(phrase_starts, F.array("start")))
    )


def _drop_superseded_matches(
    doc_matches: Column, templates: Sequence[Template]
) -> Column:
    """Drop matches whose template's ``yields_to`` label also matched in the same document."""
    superseding_labels = F.lit([template.yields_to for template in templates]).cast(
        "array<string>"
    )

    def should_keep(match: Column) -> Column:
        is_superseded = F.array_contains(
            doc_matches["label"], superseding_labels[match["template"]]
        )
        return ~F.coalesce(is_superseded, F.lit(False))

    return F.filter(doc_matches, should_keep)


def _aggregate_by_document(
    blocks: DataFrame, block_matches: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    by_template = block_matches.groupBy("row", "template", "label").agg(
        F.max("containment").alias("containment"),
        F.count("*").alias("places"),
        F.min("place").cast("long").alias("first_word"),
        F.max("place").cast("long").alias("last_word"),
    )
    sorted_matches = F.sort_array(F.collect_list(F.struct(*by_template.columns[1:])))
    by_row = by_template.groupBy("row").agg(sorted_matches.alias("matches"))
    by_row = by_row.withColumn(
        "matches", _drop_superseded_matches(F.col("matches"), templates)
    )
    rows = blocks.filter(F.col("start") == 0).join(by_row, "row", "left")
    return rows.withColumn("matches", F.coalesce("matches", F.array())).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.sort_array(F.array_distinct("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
        "matches",
    )
