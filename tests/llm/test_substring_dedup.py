"""Tests for substring deduplication, checked against a brute-force sliding-window reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seqledger.llm import routing
from seqledger.llm.substring_dedup import remove_repeated_passages
from seqledger.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    get_texts_by_id,
    apply_random_edits,
    frame,
    random_words,
    collect_by_doc_id,
    make_rows_with_edge_cases,
)


def reference_substring_dedup(
    texts_by_id: dict[int, str], window_size: int
) -> dict[int, tuple]:
    seen, expected = set(), {}
    for doc_id, text in texts_by_id.items():
        words, duplicate_positions = text.encode().split(), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window)
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        expected[doc_id] = (remaining_words, len(words), len(duplicate_positions))
    return expected


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=40), st.integers(1, 6))
def test_matching_statistics_return_longest_match_and_first_end_position(
    text, probe, limit
):
    automaton = SuffixAutomaton.from_bytes(SuffixAutomaton.of(text).to_bytes())
    for end, (length, first_end) in enumerate(
        automaton.matching_statistics(probe, limit), 1
    ):
        match_lengths = [
            n for n in range(min(limit, end) + 1) if probe[end - n : end] in text
        ]
        assert length == max(match_lengths)
        assert first_end == text.find(probe[end - length : end]) + length - 1


@pytest.mark.parametrize(
    "options",
    [
        {"min_words": 20},
        {
            "min_words": 5,
            "section_size": 7,
            "sections_per_shard": 100,
            "max_broadcast_bytes": 0,
        },
    ],
    ids=["broadcast", "many_shards_shuffled"],
)
def test_removes_all_words_in_duplicate_windows(spark, options):
    rng = random.Random(2)
    original = random_words(rng, 700)
    passage = random_words(rng, 60)
    texts = [
        *(
            apply_random_edits(rng, original, n_edits)
            for n_edits in (0, 0, 1, 5, 20, 60)
        ),
        *(
            random_words(rng, 30) + passage[n : 60 - n] + random_words(rng, n)
            for n in range(0, 24)
        ),
        *(random_words(rng, 200, vocabulary=2) for _ in range(10)),
        *(passage[:19] for _ in range(1200)),
        ["again"] * 600,
        random_words(rng, 300) * 3,
    ]
    rows = make_rows_with_edge_cases(
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    )
    deduped_df = remove_repeated_passages(frame(spark, rows), **options)
    actual = {
        doc_id: (text.encode().split(), *counts)
        for doc_id, (text, *counts) in collect_by_doc_id(
            deduped_df, "text", "n_words", "n_removed"
        ).items()
    }
    assert actual == reference_substring_dedup(
        get_texts_by_id(rows), options["min_words"]
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d\ne f"), (2, " x\n\nb c d e\ty  z a b c"), (3, "A b c")]
    deduped_df = remove_repeated_passages(frame(spark, rows), min_words=3)
    assert collect_by_doc_id(deduped_df, "text", "removed_spans") == {
        1: ("a b c d\ne f", []),
        2: (" x\n\ny  z ", [(1, 5), (7, 10)]),
        3: ("A b c", []),
    }


def test_dedup_with_multilevel_routing_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(routing, "MAX_FAN_OUT", 7)
    rng = random.Random(8)
    passage = random_words(rng, 300)
    rows = make_rows_with_edge_cases(
        " ".join(random_words(rng, n) + apply_random_edits(rng, passage, n % 9))
        for n in range(40)
    )
    results = collect_by_doc_id(
        remove_repeated_passages(frame(spark, rows)), "text", "n_words", "n_removed"
    )
    actual = {
        doc_id: (text.encode().split(), *counts)
        for doc_id, (text, *counts) in results.items()
    }
    assert actual == reference_substring_dedup(get_texts_by_id(rows), 20)
