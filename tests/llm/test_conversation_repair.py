"""Test conversation repair against the reference implementation. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from seqledger.llm import derivation
from seqledger.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    compute_transcript_digests,
)
from seqledger.llm.turn_edits import (
    CLOSED,
    EMPTY,
    FAULTS,
    EditCosts,
    build_closing_step,
    build_edit_steps,
)
from tests.llm.corpora import frame
from tests.llm.plain_repair import reference_repair

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, segment string, seen string"
)
ROLES = ("user", "assistant") * 4 + ("system", "sys", "User", "tool", "", None)
TEXTS = (None, "", " \t\n", " ", "Again.", "Again.", "cut", "Why? \n", "é😀!")


def collect_repair_results(repaired_df) -> dict[int, tuple]:
    joined_df = build_repair_report(repaired_df).join(
        compute_transcript_digests(repaired_df), "conv_id"
    )
    return {row[0]: row[1:] for row in joined_df.collect()}


def random_turns(rng: random.Random, conv_id: int, n_turns: int) -> list[tuple]:
    turn_numbers = (
        None if rng.random() < 0.05 else rng.randrange(-2, 2 * n_turns)
        for _ in range(n_turns)
    )
    return [
        (conv_id, turn, rng.choice(ROLES), rng.choice([*TEXTS, *[f"Text {n}."] * 12]))
        for n, turn in enumerate(turn_numbers)
    ]


@pytest.mark.parametrize(
    ("segment_turns", "costs"),
    [(1024, EditCosts()), (3, EditCosts()), (1, EditCosts(2, 9, 1, 0))],
)
def test_repair_matches_reference_for_any_segment_size(spark, segment_turns, costs):
    rng = random.Random(4)
    rows = [row for n in range(300) for row in random_turns(rng, n, 1 + n % 9)]
    rows += [*random_turns(rng, -1, 120), rows[0], (None, 0, "user", "Nobody's.")]
    rows += [
        (-2, turn, "user", "long " * 100_000 + punctuation)
        for turn, punctuation in enumerate("..!")
    ]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    del conversations[None]
    actual = collect_repair_results(
        repair_conversations(frame(spark, rows, TURNS_SCHEMA), costs, segment_turns)
    )
    assert actual == {
        key: reference_repair(turns, costs) for key, turns in conversations.items()
    }


def test_repaired_messages_record_applied_edits(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello!"),
        (2, "user", "Why?"),
        (3, "user", "Why?"),
        (6, "user", "Because"),
    ]
    repaired_df = repair_conversations(
        frame(spark, [(7, *turn) for turn in turns], TURNS_SCHEMA)
    )
    assert list(map(tuple, repaired_df.first().messages)) == [
        (0, "system", "Be brief.", "K"),
        (None, "user", "", "I"),
        (1, "assistant", "Hello!", "K"),
        (2, "user", "Why?", "K"),
        (6, "assistant", "Because", "R"),
    ]
    assert tuple(build_repair_report(repaired_df).first()) == (
        7,
        2,
        0,
        1,
        1,
        3,
        13,
        "KIKKDR",
    )


def test_large_conversation_rows_do_not_exceed_segment_size(spark):
    turns_df = spark.range(6001).selectExpr(
        "1 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role"
    )
    repaired_df = repair_conversations(
        turns_df.selectExpr("*", "turn % 6000 || '.' AS text")
    )
    assert repaired_df.selectExpr("max(size(messages))").first()[0] <= 1024
    assert tuple(build_repair_report(repaired_df).first()) == (
        1,
        0,
        0,
        1,
        0,
        0,
        4,
        "K" * 6000 + "D",
    )


def test_chunked_derivation_matches_single_pass(monkeypatch):
    rng = random.Random(5)
    roles_and_faults = tuple(
        (rng.choice("uuaas"), rng.choice([None] * 6 + [*FAULTS])) for _ in range(200)
    )
    steps = [
        *build_edit_steps(roles_and_faults, EditCosts()),
        build_closing_step(EditCosts()),
    ]
    single_pass_result = derivation.find_min_weight_derivation(steps, EMPTY, CLOSED)
    monkeypatch.setattr(derivation, "MAX_STEPS", 5)
    assert (
        derivation.find_min_weight_derivation(steps, EMPTY, CLOSED)
        == single_pass_result
    )


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    assert (
        collect_repair_results(repair_conversations(frame(spark, [], TURNS_SCHEMA)))
        == {}
    )
    with pytest.raises(ValueError, match="no insertion free"):
        repair_conversations(frame(spark, [], TURNS_SCHEMA), EditCosts(insert=0))
