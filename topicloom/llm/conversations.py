"""Repair the structure of chat logs by streaming over secondary-sorted turns.

Turns are shuffled once by conversation and sorted by turn within each partition. A backward pass
runs the dynamic programme in ``turn_edits`` from the latest turn, carrying its four cost values
across Arrow batches and emitting each row immediately with a two-byte backpointer. Spark then
reverses the sort order, spilling to disk for very large conversations, and a forward pass follows
the backpointers. Python therefore never holds more than one batch, and a failed task can be
recomputed from its shuffle input alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache, partial
from hashlib import sha256
from io import StringIO
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.llm import turn_edits
from topicloom.llm.batches import CHUNK_BYTES
from topicloom.llm.turn_edits import EditCosts

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")
FAULT_TYPES = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = frozenset({"su", "ua", "au"})

# Ids and turn numbers are passed as strings because pandas coerces nullable integers to floats.
_BACKPOINTERS_SCHEMA = (
    "conv_id string, turn string, role string, text string, fault string, backpointer short, "
    "place long"
)
_EDITS_SCHEMA = (
    "conv_id string, step long, edit string, turn string, old_role string, role string, "
    "text string, fault string, cost long"
)
_AUDITS_SCHEMA = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)
_EXCHANGES_SCHEMA = (
    "conv_id string, exchange long, system string, prompt string, response string, cost long, "
    "is_whole boolean"
)
# Estimated size of a row, excluding its large text columns. Used to size output batches.
_ROW_BYTES = 128


class _EditStep(NamedTuple):
    conv_id: str | None
    step: int
    edit: str
    turn: str | None
    old_role: str | None
    role: str | None
    text: str | None
    fault: str | None
    cost: int


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return the minimum-cost edits that make conversations match ``(system? (user assistant)+)?``.

    There is one row per edit. ``step`` is its 0-based index within the conversation, and ``edit``
    is ``keep``, ``rerole``, ``delete`` or ``insert``. The ``role`` and ``text`` of the non-deleted
    rows form the repaired conversation. ``turn``, ``old_role`` and ``fault`` describe the input
    row, and ``cost`` is the cost of the edit. Ties between repairs are broken by the ASCII order of
    their edit initials.

    A row's fault is the first that applies of ``blank``, ``duplicate`` (same role and text as an
    earlier row) and ``truncated`` (no sentence terminator at the end). Blank and duplicate rows are
    always deleted, which covers null or empty texts and repeated rows. Texts are compared in full,
    regardless of length. Null turns sort first, and rows with the same turn are ordered by role and
    text. Roles are matched by their initial, and a null or empty role is never valid. Rows with a
    null ``conv_id`` form one conversation. Columns other than ``conv_id``, ``turn``, ``role`` and
    ``text`` are ignored. Empty input produces empty output.
    """
    edits = _map_partitions(
        _with_backpointers(turns, costs),
        partial(_follow, costs=costs),
        _EDITS_SCHEMA,
        "text",
    )
    return _restore_input_types(edits, turns, "conv_id", "turn")


def audit_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Summarize the edits for each conversation, using the rules of ``repair_conversations``.

    ``gaps`` counts missing turn numbers between the lowest and the highest. ``blank``,
    ``duplicate`` and ``truncated`` count faults, and ``illegal`` counts role transitions other than
    system to user, user to assistant and assistant to user. ``cost`` is the total repair cost,
    ``audit`` holds the edit initials, and ``repaired_sha256`` is the incrementally computed digest
    of the repaired ``role:text`` lines.
    """
    audits = _map_partitions(
        _with_backpointers(turns, costs),
        lambda rows: _summarize_edits(_follow(rows, costs)),
        _AUDITS_SCHEMA,
        "audit",
    )
    return _restore_input_types(audits, turns, "conv_id")


def repaired_exchanges(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return prompt-response training pairs, using the rules of ``repair_conversations``.

    ``exchange`` is the 0-based index of each ``prompt`` and ``response`` pair in its conversation.
    The first pair carries the ``system`` text, if any. ``cost`` is the total cost of the edits
    since the previous pair. ``is_whole`` is false if either side was inserted or is truncated; use
    such a pair as context for later ones, not as a training target. Deletions after the last pair
    are not reported.
    """
    exchanges = _map_partitions(
        _with_backpointers(turns, costs),
        lambda rows: _build_exchanges(_follow(rows, costs)),
        _EXCHANGES_SCHEMA,
        "system",
        "prompt",
        "response",
    )
    return _restore_input_types(exchanges, turns, "conv_id")


def _restore_input_types(
    df: DataFrame, input_df: DataFrame, *columns: str
) -> DataFrame:
    return df.withColumns(
        {name: F.col(name).cast(input_df.schema[name].dataType) for name in columns}
    )


def _with_backpointers(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Add faults and backpointers, keeping each conversation contiguous and in turn order."""
    df = turns.select(
        "conv_id",
        "turn",
        *(F.make_valid_utf8(name).alias(name) for name in ("role", "text")),
    )
    last_char = F.right(
        F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), F.lit(1)
    )
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~last_char.isin(*SENTENCE_TERMINATORS), "truncated")
    )
    latest_first = (
        df.repartition("conv_id")
        .withColumn("copy", occurrence)
        .sortWithinPartitions("conv_id", *map(F.desc, ("turn", "role", "text", "copy")))
        .select(
            *(F.col(name).cast("string") for name in df.columns), fault.alias("fault")
        )
    )
    traced = _map_partitions(
        latest_first,
        partial(_compute_backpointers, costs=costs),
        _BACKPOINTERS_SCHEMA,
        "text",
    )
    return traced.sortWithinPartitions(F.desc("place")).drop("place")


def _map_partitions(
    df: DataFrame, transform, schema: str, *text_columns: str
) -> DataFrame:
    """Apply a generator to all rows of each partition, preserving its state across batches."""
    columns = StructType.fromDDL(schema).names
    text_indices = [columns.index(name) for name in text_columns]

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        input_rows = (
            row for batch in batches for row in batch.itertuples(index=False, name=None)
        )
        buffer, buffer_size = [], 0
        for row in transform(input_rows):
            buffer.append(row)
            buffer_size += _ROW_BYTES
            for i in text_indices:
                buffer_size += len(row[i] or "")
            if buffer_size >= CHUNK_BYTES:
                yield pd.DataFrame(buffer, columns=columns)
                buffer, buffer_size = [], 0
        if buffer:
            yield pd.DataFrame(buffer, columns=columns)

    return df.mapInPandas(process_partition, schema)


def _compute_backpointers(
    latest_first: Iterable[tuple], costs: EditCosts
) -> Iterator[tuple]:
    step_back = cache(partial(turn_edits.step_back, costs=costs))
    positions = count()
    for conv_id, rows in groupby(latest_first, itemgetter(0)):
        remaining_costs = turn_edits.terminal_costs(costs)
        for _, turn, role, text, fault in rows:
            remaining_costs, backpointer = step_back(
                remaining_costs, _role_initial(role), fault
            )
            yield conv_id, turn, role, text, fault, backpointer, next(positions)


def _follow(traced: Iterable[tuple], costs: EditCosts) -> Iterator[_EditStep]:
    apply_move = cache(partial(turn_edits.play, costs=costs))

    def make_insert_step(
        conv_id: str | None, step: int, edit: turn_edits.Edit
    ) -> _EditStep:
        return _EditStep(
            conv_id, step, edit.action, None, None, edit.role, "", None, edit.cost
        )

    for conv_id, rows in groupby(traced, itemgetter(0)):
        state, step_ids = turn_edits.START, count()
        for _, turn, role, text, fault, backpointer in rows:
            move = turn_edits.best_move(backpointer, state)
            state, (*insertions, row_edit) = apply_move(
                move, state, _role_initial(role), fault
            )
            yield from (
                make_insert_step(conv_id, next(step_ids), edit) for edit in insertions
            )
            roles = role, row_edit.role or role
            yield _EditStep(
                conv_id,
                next(step_ids),
                row_edit.action,
                turn,
                *roles,
                text,
                fault,
                row_edit.cost,
            )
        _, insertions = apply_move(turn_edits.ENDINGS[state], state, "", None)
        yield from (
            make_insert_step(conv_id, next(step_ids), edit) for edit in insertions
        )


def _summarize_edits(edits: Iterable[_EditStep]) -> Iterator[tuple]:
    for conv_id, steps in groupby(edits, itemgetter(0)):
        counts, audit, digest = Counter(), StringIO(), sha256()
        prev_turn = None
        prev_initial = None
        separator = ""
        for step in steps:
            audit.write(step.edit[0].upper())
            counts["cost"] += step.cost
            counts[step.fault] += 1
            if step.edit != "delete":
                digest.update(f"{separator}{step.role}:{step.text}".encode())
                separator = "\n"
            if step.edit != "insert":
                initial = _role_initial(step.old_role)
                if prev_initial is not None:
                    counts["illegal"] += (
                        prev_initial + initial not in VALID_ROLE_TRANSITIONS
                    )
                prev_initial = initial
            if step.turn is not None:
                if prev_turn is not None:
                    counts["gaps"] += max(int(step.turn) - prev_turn - 1, 0)
                prev_turn = int(step.turn)
        totals = (counts[name] for name in ("gaps", *FAULT_TYPES, "illegal", "cost"))
        yield conv_id, *totals, audit.getvalue(), digest.hexdigest()


def _build_exchanges(edits: Iterable[_EditStep]) -> Iterator[tuple]:
    for conv_id, steps in groupby(edits, itemgetter(0)):
        exchange_ids, system, prompt, cost = count(), None, None, 0
        for step in steps:
            cost += step.cost
            speaker = None if step.edit == "delete" else _role_initial(step.role)
            if speaker == "s":
                system = step.text
            elif speaker == "u":
                prompt = step
            elif speaker == "a":
                is_whole = not any(
                    s.fault or s.edit == "insert" for s in (prompt, step)
                )
                yield conv_id, next(
                    exchange_ids
                ), system, prompt.text, step.text, cost, is_whole
                system, cost = None, 0


def _role_initial(role: str | None) -> str:
    return (role or "")[:1]
