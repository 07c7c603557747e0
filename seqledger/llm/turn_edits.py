"""Detect faulty conversation turns and model their repairs as weighted state transitions.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
Roles are identified by their first letter. An edit script (the audit) has one letter per edit:
K (keep), R (reassign role), D (delete) or I (insert).
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from seqledger.llm.derivation import Step

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
LEGAL_ROLE_PAIRS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?"

# The repair state machine. The table maps a state to its expected role and next state.
EMPTY = "empty"
PROMPTED = "prompted"
ASKED = "asked"
ANSWERED = "answered"
CLOSED = "closed"
_EXPECTED_TRANSITIONS = {
    EMPTY: ("user", ASKED),
    PROMPTED: ("user", ASKED),
    ASKED: ("assistant", ANSWERED),
    ANSWERED: ("user", ASKED),
}

# Each turn's role initial and its fault, if any. A repair depends on nothing else about the turns.
TurnShape = tuple[tuple[str, str | None], ...]


class EditCosts(NamedTuple):
    """Edit costs and the penalty for retaining a truncated turn. Keeping is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def get_turn_shape(turns: Iterable[dict]) -> TurnShape:
    """Return the role initial and fault of each turn in a consecutive sequence.

    A turn's ``seen`` flag marks it as a duplicate of a turn that precedes the sequence.
    """
    shape, seen_messages = [], set()
    for turn in turns:
        message = (turn["role"], turn["text"])
        last_char = turn["text"].rstrip(_WHITE_SPACE)[-1:]
        if not last_char:
            fault = BLANK
        elif turn["seen"] or message in seen_messages:
            fault = DUPLICATE
        else:
            fault = None if last_char in _SENTENCE_ENDS else TRUNCATED
        seen_messages.add(message)
        shape.append((turn["role"][:1], fault))
    return tuple(shape)


def build_edit_steps(shape: TurnShape, costs: EditCosts) -> list[Step]:
    """Build two steps per turn: optionally insert the expected role, then edit the turn itself."""
    insertion_step = {
        state: {state: (0, ""), next_state: (costs.insert, "I")}
        for state, (_, next_state) in _EXPECTED_TRANSITIONS.items()
    }
    edit_steps = {turn: _build_turn_edit_step(*turn, costs) for turn in set(shape)}
    return [step for turn in shape for step in (insertion_step, edit_steps[turn])]


def build_closing_step(costs: EditCosts) -> Step:
    """Build the final step, which inserts any turns needed to complete the conversation."""
    missing_turns = {EMPTY: 0, PROMPTED: 2, ASKED: 1, ANSWERED: 0}
    return {
        state: {CLOSED: (n * costs.insert, n * "I")}
        for state, n in missing_turns.items()
    }


def apply_edits(turns: Iterable[dict], edit_script: str, state: str) -> Iterator[tuple]:
    """Apply an edit script from ``state``, yielding ``(turn, role, text, edit)`` per output turn."""
    remaining = iter(turns)
    for edit in edit_script:
        turn = {"turn": None, "text": ""} if edit == "I" else next(remaining)
        if edit != "D":
            role = turn["role"] if edit == "K" else _EXPECTED_TRANSITIONS[state][0]
            state = PROMPTED if role[0] == "s" else _EXPECTED_TRANSITIONS[state][1]
            yield turn["turn"], role, turn["text"], edit


def _build_turn_edit_step(
    role_initial: str, fault: str | None, costs: EditCosts
) -> Step:
    step = {state: {state: (costs.delete, "D")} for state in _EXPECTED_TRANSITIONS}
    if fault in (BLANK, DUPLICATE):
        return step
    penalty = costs.truncated if fault == TRUNCATED else 0
    for state, (role, next_state) in _EXPECTED_TRANSITIONS.items():
        step[state][next_state] = (
            (penalty, "K") if role_initial == role[0] else (costs.rerole + penalty, "R")
        )
    if role_initial == "s":
        step[EMPTY][PROMPTED] = (penalty, "K")
    return step
