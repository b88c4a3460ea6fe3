"""Mix sources to target weights by balanced sampling of whole documents.

If a source's target is 2.4 times its size, every document is included twice, and a third time with
probability 0.4. The cube method samples the extra copies so that both the word count and the
document count of the source meet their targets. It runs on blocks of bounded size. The few
documents that a block leaves undecided are merged into the blocks of the next level, until each
source has a single block, where the landing phase runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm import cube
from topicloom.operators.ranking import with_sequential_index
from topicloom.workspace import scratch_scope, snapshot

BLOCK_DOCS = 1024
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: output size as a multiple of the corpus, and maximum copies per document."""

    volume: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign each ``source`` a ``weight`` cycling from 1 to ``period``, by name with nulls last."""
    sources = docs.select("source").distinct()
    sources = sources.withColumn(
        "order", F.struct(F.isnull("source").alias("last"), "source")
    )
    indexed = with_sequential_index(sources, "order", "place").frame
    return indexed.select("source", (F.col("place") % period + 1).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` has ``source`` and ``weight`` columns. A document's size is the word count of its
    ``text``, or ``size`` if provided, such as a token count. Other columns are ignored. A source's
    ``target`` is capped at ``max_repeats`` times its size, and the excess is redistributed to the
    other sources by weight. A source's sampled size differs from its target by less than its
    largest document. The result is deterministic.

    Null is treated as a regular source. A source without a positive weight contributes nothing, and
    multiple weights for one source are summed. Rows with the same id (including null) and source
    are treated as one document, and their sizes are summed. Null and empty texts have size 0. Very
    long texts are counted in full and never split. Ties between equal sizes are broken by a hash of
    the id. Empty input returns an empty DataFrame.
    """
    size = F.greatest(word_count("text") if size is None else size, F.lit(0)).cast(
        "long"
    )
    # Wrap the source in a struct to make the join key null-safe.
    stratum = F.struct("source").alias("stratum")
    with scratch_scope() as scope:
        units = snapshot(
            docs.groupBy("doc_id", stratum).agg(F.sum(size).alias("size"))
        ).frame
        weight = F.sum(F.greatest("weight", F.lit(0))).cast("double").alias("weight")
        sources = units.groupBy("stratum").agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"),
        )
        sources = sources.join(weights.groupBy(stratum).agg(weight), "stratum", "left")
        sources = _with_targets(snapshot(sources.fillna({"weight": 0})).frame, config)

        expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        doc_hash = F.xxhash64("doc_id", F.lit(config.seed))
        sampled = _sample_copy_counts(
            units.join(sources, "stratum").withColumns(
                {
                    "copies": expected_copies,
                    "ticket": doc_hash,
                    "block": F.pmod(doc_hash, "blocks"),
                }
            )
        )
        copies = F.col("copies").cast("int")
        plan = sampled.select(
            "doc_id", "stratum.source", "size", "source_size", "target", copies
        )
        return scope.keep(snapshot(plan)).frame


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target``, raising the size per unit of weight until uncapped sources fill the volume."""
    cap = F.col("source_size") * config.max_repeats
    size_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * size_per_weight >= cap
        volume, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size") * config.volume,
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (volume - capped_size) / uncapped_weight <= size_per_weight
        ):
            target = F.least(cap, F.col("weight") * size_per_weight)
            return sources.select(
                "stratum", "source_size", "blocks", target.alias("target")
            )
        size_per_weight = (volume - capped_size) / uncapped_weight


def _sample_copy_counts(units: DataFrame) -> DataFrame:
    """Randomly round each unit's expected ``copies`` to an integer, merging blocks at each level."""
    is_undecided = F.col("copies") != F.floor("copies")
    merge_factor = BLOCK_DOCS // cube.LANDING_UNITS
    decided = []
    while True:
        # Repartition, or the preceding join would leave all of a source's rows in a single task.
        blocks = units.repartition("stratum", "block").groupBy("stratum", "block")
        sampled = snapshot(
            blocks.applyInArrow(_sample_block, units.schema),
            open=F.count_if(is_undecided),
        )
        decided.append(sampled.frame.filter(~is_undecided))
        if not sampled.totals["open"]:
            return reduce(DataFrame.unionByName, decided)
        units = sampled.frame.filter(is_undecided).withColumns(
            {
                "block": F.floor(F.col("block") / merge_factor),
                "blocks": F.ceil(F.col("blocks") / merge_factor),
            }
        )


def _sample_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("ticket")
    n_blocks = block["blocks"][0].as_py()
    rng = np.random.default_rng([block["ticket"][0].as_py() % 2**64, n_blocks])
    sizes = block["size"].to_numpy()
    probabilities, base_copies = np.modf(block["copies"].to_numpy())
    probabilities = cube.run_flight_phase(probabilities, sizes, rng)
    if n_blocks == 1:
        probabilities = cube.land(probabilities, sizes)
    return block.set_column(
        block.schema.get_field_index("copies"), "copies", [base_copies + probabilities]
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its ``copies`` in the plan."""
    selected = (
        plan.select("doc_id", "source", "copies")
        .filter(F.col("copies") > 0)
        .alias("wanted")
    )
    join_conditions = [
        F.col(f"doc.{key}").eqNullSafe(F.col(f"wanted.{key}"))
        for key in ("doc_id", "source")
    ]
    copy_index = F.explode(F.sequence(F.lit(1), F.col("wanted.copies")))
    return (
        docs.alias("doc")
        .join(selected, join_conditions)
        .select("doc.*", copy_index)
        .select("doc.*")
    )
