"""Reference implementation of conversation repair by exhaustive search over edit scripts."""

import re
from hashlib import sha256
from itertools import groupby, pairwise

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")
ROLES = ("user", "assistant")


def detect_faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text or "")
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def role_initials(roles):
    return "".join((role or "?")[0] for role in roles)


def find_min_cost_edit_script(rows, faults):
    """Return the minimum ``(cost, edit script, repaired rows)`` by branch and bound.

    A valid partial script is pruned only if it already costs more than the best solution so far.
    """
    best = (4 * len(rows), "D" * len(rows), [])

    def search(index, cost, script, repaired):
        nonlocal best
        role_sequence = role_initials(role for role, _ in repaired)
        if cost > best[0] or not VALID_ROLE_PREFIX.fullmatch(role_sequence):
            return
        if index < len(rows):
            _, role, text = rows[index]
            if faults[index] in (None, "truncated"):
                keep_cost = cost + 3 * (faults[index] == "truncated")
                search(index + 1, keep_cost, script + "K", [*repaired, (role, text)])
                for new_role in ROLES:
                    search(
                        index + 1,
                        keep_cost + 3,
                        script + "R",
                        [*repaired, (new_role, text)],
                    )
            search(index + 1, cost + 4, script + "D", repaired)
        elif VALID_ROLE_SEQUENCE.fullmatch(role_sequence):
            best = min(best, (cost, script, repaired))
        for new_role in ROLES:
            search(index, cost + 3, script + "I", [*repaired, (new_role, "")])

    search(0, 0, "", [])
    return best


def reference_audits(turns):
    """Return the expected ``audit_conversations`` rows for ``(conv_id, turn, role, text)`` rows."""
    sorted_turns = sorted(
        turns, key=lambda row: [(value is not None, value) for value in row]
    )
    audits = []
    for conv_id, group in groupby(sorted_turns, lambda row: row[0]):
        rows = [row[1:] for row in group]
        faults = detect_faults(rows)
        cost, script, repaired = find_min_cost_edit_script(rows, faults)
        turn_ids = {turn for turn, _, _ in rows if turn is not None}
        gaps = max(turn_ids) - min(turn_ids) + 1 - len(turn_ids) if turn_ids else 0
        transitions = map("".join, pairwise(role_initials(role for _, role, _ in rows)))
        n_illegal = sum(
            transition not in ("su", "ua", "au") for transition in transitions
        )
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        audits.append((conv_id, gaps, *fault_counts, n_illegal, cost, script, digest))
    return audits
