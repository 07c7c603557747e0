"""Reference implementation of conversation repair: exhaustive search for the minimum-cost edits."""

import hashlib
import re
from functools import cache
from itertools import pairwise

from seqledger.llm.turn_edits import EditCosts


def reference_repair(rows: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Return the counts, cost, audit and digest for one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    messages = [row[1:] for row in rows]
    faults = [
        _detect_fault(message, messages[:index])
        for index, message in enumerate(messages)
    ]
    cost, audit, lines = _find_min_cost_edits(messages, faults, costs)
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def _detect_fault(message: tuple, previous_messages: list[tuple]) -> str | None:
    non_whitespace_chars = re.findall(r"[^\x20\x09-\x0D]", message[1])
    if not non_whitespace_chars:
        return "blank"
    if message in previous_messages:
        return "duplicate"
    return None if non_whitespace_chars[-1] in ".!?" else "truncated"


def _find_min_cost_edits(
    messages: list[tuple], faults: list, costs: EditCosts
) -> tuple:
    @cache
    def repair_suffix(index: int, prev_role_initial: str, n_inserted: int) -> tuple:
        """Return the minimum-cost repair from ``index`` onward, given the previous role's initial."""
        candidates = [
            (
                (
                    0
                    if index == len(messages) and prev_role_initial in "^a"
                    else float("inf")
                ),
                "",
                (),
            )
        ]

        def add_candidate(
            cost: int, edit: str, role: str, text: str, *next_state: int
        ) -> None:
            if prev_role_initial + role[:1] in ("^s", "^u", "su", "ua", "au"):
                suffix_cost, audit, lines = repair_suffix(
                    next_state[0], role[0], next_state[1]
                )
                candidates.append(
                    (cost + suffix_cost, edit + audit, (f"{role}:{text}", *lines))
                )

        for role in ("user", "assistant") * (n_inserted < 3):
            add_candidate(costs.insert, "I", role, "", index, n_inserted + 1)
        if index < len(messages):
            suffix_cost, audit, lines = repair_suffix(index + 1, prev_role_initial, 0)
            candidates.append((costs.delete + suffix_cost, "D" + audit, lines))
            if faults[index] in (None, "truncated"):
                penalty = costs.truncated if faults[index] else 0
                add_candidate(penalty, "K", *messages[index], index + 1, 0)
                for role in ("user", "assistant"):
                    add_candidate(
                        costs.rerole + penalty,
                        "R",
                        role,
                        messages[index][1],
                        index + 1,
                        0,
                    )
        return min(candidates)

    return repair_suffix(0, "^", 0)
