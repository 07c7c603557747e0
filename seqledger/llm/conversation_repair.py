"""Repair conversation structure with minimum-cost edits.

The unit of work is a *segment* with a bounded number of turns. Nearly every conversation fits in
one segment and needs one shuffle. Longer conversations are split into segments that are distributed
across the cluster. Each segment is reduced to a small transition table of minimum-weight derivations
between all states, and a derivation over these tables determines the state at each boundary. The
segments are then repaired independently, with the same result as repairing the whole conversation.
"""

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqledger.llm import turn_edits
from seqledger.llm.derivation import Weight, compose_steps, find_min_weight_derivation
from seqledger.llm.tasks import Rows, map_groups, map_rows
from seqledger.llm.turn_edits import (
    CLOSED,
    EMPTY,
    FAULTS,
    EditCosts,
    TurnShape,
    build_closing_step,
    build_edit_steps,
)
from seqledger.llm.workspace import Materializer, broadcast_if_small, stored, workspace
from seqledger.operators.joins import prepare_for_skew_join

COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_REPAIRED_SCHEMA = f"""conv_id long, segment long, is_whole boolean,
    {", ".join(f"{name} long" for name in COUNT_COLUMNS)}, audit string,
    messages array<struct<turn long, role string, text string, edit string>>"""
_TRANSITIONS_SCHEMA = "conv_id long, segment long, step string"
_BOUNDARY_STATES_SCHEMA = "conv_id long, segment long, entry string, exit string"
_SORTED_TURNS_EXPR = "sort_array(collect_list(struct(turn, role, text, seen))) AS turns"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = 1024
) -> DataFrame:
    """Return each conversation's repaired ``messages``, fault counts and applied edits.

    ``turns`` has integer ``conv_id`` and ``turn`` columns, plus ``role`` and ``text``. Blank turns
    and duplicates of an earlier role and text are deleted. The remaining edits are the cheapest
    that make the conversation valid (see ``turn_edits``), with ties broken by the
    lexicographically smallest audit string.

    The result has one row per ``conv_id``, flagged ``is_whole``. A conversation longer than
    ``segment_turns`` instead has one row per segment, with ``segment`` giving their order.
    ``build_repair_report`` aggregates these rows.

    Rows with a null ``conv_id`` are dropped, and a null role or text is treated as empty. Null turn
    numbers sort first. Turns with the same number are ordered by role and text, so a repeated row
    is a duplicate. Texts are compared and kept in full regardless of length. Other columns are
    ignored, and empty input produces an empty result.
    """
    if min(costs) < 0 or min(costs.insert, segment_turns) < 1:
        raise ValueError(
            "no cost may be negative, no insertion free and no segment empty"
        )
    turns = turns.selectExpr(
        "CAST(conv_id AS long) AS conv_id",
        "CAST(turn AS long) AS turn",
        *(
            f"coalesce(CAST({name} AS string), '') AS {name}"
            for name in ("role", "text")
        ),
    ).where("conv_id IS NOT NULL")
    with workspace(turns.sparkSession, "repair") as materialize:
        turn_counts = turns.groupBy("conv_id").count()
        long_conversations = materialize(
            turn_counts.where(F.col("count") > segment_turns).select("conv_id")
        )
        if long_conversations.isEmpty():
            segments = _segment_short_conversations(turns)
        else:
            long_ids = broadcast_if_small(long_conversations)
            split_segments = _segment_long_conversations(
                turns.join(long_ids, "conv_id", "left_semi"),
                segment_turns,
                costs,
                materialize,
            )
            single_segments = _segment_short_conversations(
                turns.join(long_ids, "conv_id", "left_anti")
            )
            segments = single_segments.unionByName(split_segments)
        return stored(
            map_rows(segments, partial(_repair_segments, costs), _REPAIRED_SCHEMA),
            "repaired",
        )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output into fault counts, cost and audit per ``conv_id``.

    ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role transitions between
    adjacent turns. Each turn counts toward the first fault that applies: ``blank``, ``duplicate``
    or ``truncated`` (no sentence ending).
    """
    audit_expr = "array_join(sort_array(collect_list(struct(segment, audit))).audit, '') AS audit"
    sums = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return repaired.groupBy("conv_id").agg(*sums, F.expr(audit_expr))


def compute_transcript_digests(repaired: DataFrame) -> DataFrame:
    """Compute a SHA-256 ``digest`` per ``conv_id`` over its messages as ``role:text`` lines.

    Matching digests identify conversations that are duplicates after repair. The segments of a
    long conversation are hashed incrementally, so they are never all in memory at once.
    """
    lines_expr = (
        r"array_join(transform(messages, each -> each.role || ':' || each.text), '\n')"
    )
    serialized = repaired.selectExpr("*", f"binary({lines_expr}) AS lines")
    single_segment_digests = serialized.where("is_whole").selectExpr(
        "conv_id", "sha2(lines, 256) AS digest"
    )
    parts = serialized.where("NOT is_whole").select("conv_id", "segment", "lines")
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return single_segment_digests.unionByName(
        map_rows(sorted_parts, _hash_transcript_parts, "conv_id long, digest string")
    )


def _hash_transcript_parts(parts: Rows) -> Rows:
    for conv_id, group in groupby(parts, itemgetter(0)):
        hasher = hashlib.sha256()
        for index, lines in enumerate(lines for _, _, lines in group if lines):
            hasher.update(b"\n" + lines if index else lines)
        yield conv_id, hasher.hexdigest()


def _segment_short_conversations(turns: DataFrame) -> DataFrame:
    """Group each short conversation into a single segment."""
    grouped = (
        turns.withColumn("seen", F.lit(False))
        .groupBy("conv_id")
        .agg(F.expr(_SORTED_TURNS_EXPR))
    )
    boundary_exprs = (f"'{EMPTY}' AS entry", f"'{CLOSED}' AS exit")
    return grouped.selectExpr(
        "conv_id", "0L AS segment", "turns", "NULL AS previous", *boundary_exprs
    )


def _segment_long_conversations(
    turns: DataFrame, segment_turns: int, costs: EditCosts, materialize: Materializer
) -> DataFrame:
    """Split long conversations into segments, each with its preceding turn and boundary states."""
    # Partition on a text prefix so the driver does not collect full texts when sampling range bounds.
    partitioned = turns.repartitionByRange(
        "conv_id", "turn", "role", F.substring("text", 1, 32)
    )
    sorted_turns = partitioned.sortWithinPartitions("conv_id", "turn", "role", "text")
    indexed_turns = materialize(
        sorted_turns.selectExpr(
            "*",
            "monotonically_increasing_id() AS place",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    dedup_key = ["conv_id", "role", "digest"]
    segment_key = ["conv_id", "segment"]
    first_occurrences = indexed_turns.groupBy(*dedup_key).agg(
        F.min("place").alias("first_place")
    )
    flagged_turns = indexed_turns.join(
        prepare_for_skew_join(first_occurrences), dedup_key
    ).selectExpr(
        "*", "place > first_place AS seen", f"place div {segment_turns} AS segment"
    )
    segments = materialize(
        flagged_turns.groupBy(*segment_key).agg(F.expr(_SORTED_TURNS_EXPR))
    )

    transitions = map_rows(
        segments, partial(_compute_segment_transitions, costs), _TRANSITIONS_SCHEMA
    )
    boundary_states = map_groups(
        transitions,
        "conv_id",
        partial(_resolve_boundary_states, costs),
        _BOUNDARY_STATES_SCHEMA,
    )
    last_turn = F.element_at("turns", -1)
    last_turns = segments.select(
        *segment_key, F.struct(last_turn["turn"], last_turn["role"]).alias("last")
    )
    previous_turn = F.lag("last").over(Window.partitionBy("conv_id").orderBy("segment"))
    previous_turns = last_turns.select(
        *segment_key,
        previous_turn.cast("struct<turn long, role string>").alias("previous"),
    )
    return segments.join(previous_turns.join(boundary_states, segment_key), segment_key)


def _compute_segment_transitions(costs: EditCosts, segments: Rows) -> Rows:
    """Compose each segment into one step, replacing each audit with its single-digit sort rank."""
    for conv_id, segment, turns in segments:
        step = compose_steps(build_edit_steps(turn_edits.get_turn_shape(turns), costs))
        for transitions in step.values():
            audits = sorted(audit for _, audit in transitions.values())
            transitions |= {
                target: (cost, str(audits.index(audit)))
                for target, (cost, audit) in transitions.items()
            }
        yield conv_id, segment, json.dumps(step)


def _resolve_boundary_states(costs: EditCosts, conv_id: int, tables: Rows) -> Rows:
    steps = {segment: json.loads(step) for segment, step in sorted(tables)}
    _, chosen_ranks = find_min_weight_derivation(
        [*steps.values(), build_closing_step(costs)], EMPTY, CLOSED
    )
    state, last_segment = EMPTY, max(steps)
    for (segment, step), chosen_rank in zip(steps.items(), chosen_ranks):
        (next_state,) = (
            target for target, (_, rank) in step[state].items() if rank == chosen_rank
        )
        yield conv_id, segment, state, CLOSED if segment == last_segment else next_state
        state = next_state


def _repair_segments(costs: EditCosts, segments: Rows) -> Rows:
    @lru_cache(maxsize=1024)
    def find_min_cost_edits(
        shape: TurnShape, entry_state: str, exit_state: str
    ) -> Weight:
        closing_steps = [build_closing_step(costs)] if exit_state == CLOSED else []
        return find_min_weight_derivation(
            build_edit_steps(shape, costs) + closing_steps, entry_state, exit_state
        )

    for conv_id, segment, turns, previous_turn, entry_state, exit_state in segments:
        shape = turn_edits.get_turn_shape(turns)
        cost, audit = find_min_cost_edits(shape, entry_state, exit_state)
        fault_counts = _count_faults(
            [previous_turn, *turns] if previous_turn else turns, shape
        )
        messages = list(turn_edits.apply_edits(turns, audit, entry_state))
        yield conv_id, segment, not previous_turn and exit_state == CLOSED, *fault_counts, cost, audit, messages


def _count_faults(turns: list[dict], shape: TurnShape) -> Iterator[int]:
    turn_numbers = (turn["turn"] for turn in turns if turn["turn"] is not None)
    yield sum(
        max(0, current - previous - 1) for previous, current in pairwise(turn_numbers)
    )
    yield from map([fault for _, fault in shape].count, FAULTS)
    role_pairs = map("".join, pairwise(turn["role"][:1] for turn in turns))
    yield sum(pair not in turn_edits.LEGAL_ROLE_PAIRS for pair in role_pairs)
