"""Tests for line-level deduplication, checked against an in-memory reference implementation."""

import random

import pytest

from seqledger.llm.corpus import select_texts
from seqledger.llm.line_dedup import drop_repeated_lines, find_candidate_duplicate_lines
from tests.llm.corpora import (
    get_texts_by_id,
    frame,
    random_words,
    collect_by_doc_id,
    make_rows_with_edge_cases,
)


def reference_line_dedup(texts: dict[int, str]) -> dict[int, tuple]:
    first_doc_by_line, expected = {}, {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        dropped_lines = [
            line_number
            for line_number, key in enumerate(keys)
            if len(key) >= 10 and first_doc_by_line.setdefault(key, doc_id) != doc_id
        ]
        deduped_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in dropped_lines
        )
        expected[doc_id] = (deduped_text, len(lines), dropped_lines)
    return expected


@pytest.mark.parametrize("max_filter_bytes", [2**20, 4], ids=["roomy", "saturated"])
def test_line_dedup_matches_reference_regardless_of_filter_size(
    spark, max_filter_bytes
):
    rng = random.Random(1)
    shared_lines = [
        "Accept all cookies",
        "  ACCEPT ALL COOKIES\r",
        "123456789",
        "é" * 10,
        "É" * 10,
    ]
    line_pool = [
        *shared_lines,
        "",
        "ééééé",
        *(" ".join(random_words(rng, 4)) for _ in range(300)),
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=5) + rng.choices(shared_lines, k=2))
        for _ in range(100)
    ]
    rows = make_rows_with_edge_cases([*texts, shared_lines[0], shared_lines[0]])
    result_df = drop_repeated_lines(
        frame(spark, rows), max_filter_bytes=max_filter_bytes
    )
    assert collect_by_doc_id(
        result_df, "text", "n_lines", "dropped_lines"
    ) == reference_line_dedup(get_texts_by_id(rows))


def test_filters_out_most_unique_lines_before_shuffle(spark):
    rows = [
        (doc_id, f"the only line {doc_id}\nthe footer of every page")
        for doc_id in range(3000)
    ]
    candidates_df = find_candidate_duplicate_lines(
        select_texts(frame(spark, rows)), 10, 0.01, 2**20
    )
    counts = dict(candidates_df.groupBy("line_number").count().collect())
    assert counts[1] == 3000
    assert counts.get(0, 0) < 30
