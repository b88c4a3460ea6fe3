"""Minimum-cost edits that make a conversation match ``(system? (user assistant)+)?``.

The pattern is a four-state automaton. A dynamic programming pass runs from the last row to the
first, tracking only the remaining cost from each state. For each row it stores a 12-bit backpointer
that encodes the best move from every state. Following these from the first row yields the edits.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# State transitions, keyed by the current state and the first letter of the role.
NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
# Possible moves for one row, one letter per edit. They are in ASCII order and prefix-free, so
# breaking cost ties by the first move also gives the lexicographically smallest edit script.
MOVES = ("D", "IK", "IR", "K", "R")
MOVE_BITS = 3
# The insertions needed to complete a conversation from each state.
ENDINGS = ("", "II", "I", "")

RemainingCosts = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for a truncated row that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("every edit must have a positive price")


class Edit(NamedTuple):
    """An edit action, the role it assigns (if any), and its cost."""

    action: str
    role: str | None
    cost: int


def play(
    move: str, state: int, initial: str, fault: str | None, costs: EditCosts
) -> tuple[int, list[Edit]] | None:
    """Apply a move to a row and return the next state and the edits, or None if it is invalid."""
    penalty = costs.truncated if fault == "truncated" else 0
    edits = []
    for op in move:
        expected_role = "assistant" if state == AFTER_USER else "user"
        if op == "D":
            edits.append(Edit("delete", None, costs.delete))
        elif op == "I":
            state = NEXT_STATE[state, expected_role[0]]
            edits.append(Edit("insert", expected_role, costs.insert))
        elif fault in ("blank", "duplicate"):
            return None
        elif op == "R":
            state = NEXT_STATE[state, expected_role[0]]
            edits.append(Edit("rerole", expected_role, costs.rerole + penalty))
        elif (state, initial) in NEXT_STATE:
            state = NEXT_STATE[state, initial]
            edits.append(Edit("keep", None, penalty))
        else:
            return None
    return state, edits


def terminal_costs(costs: EditCosts) -> RemainingCosts:
    """Return the cost of completing the conversation from each state when no rows remain."""
    return tuple(len(ending) * costs.insert for ending in ENDINGS)


def step_back(
    remaining: RemainingCosts, initial: str, fault: str | None, costs: EditCosts
) -> tuple[RemainingCosts, int]:
    """Given the remaining costs after a row, return the costs before it and its backpointer.

    Costs are normalized by subtracting their minimum. The differences are bounded, so steps repeat
    and can be cached for conversations of any length.
    """
    totals, backpointer = [], 0
    for state in STATES:
        total, move_index = min(
            (
                remaining[transition[0]] + sum(edit.cost for edit in transition[1]),
                move_index,
            )
            for move_index, move in enumerate(MOVES)
            if (transition := play(move, state, initial, fault, costs))
        )
        totals.append(total)
        backpointer |= move_index << MOVE_BITS * state
    return tuple(total - min(totals) for total in totals), backpointer


def best_move(backpointer: int, state: int) -> str:
    """Decode the best move for a state from a row's backpointer."""
    return MOVES[(backpointer >> MOVE_BITS * state) % (1 << MOVE_BITS)]
