"""Tests for benchmark decontamination, checked against brute-force containment search."""

import random
import re
from fractions import Fraction

import pytest

from seqledger.llm import workspace
from seqledger.llm.decontamination import (
    contaminations,
    flag_contaminated,
    build_sketches,
)
from tests.llm.corpora import (
    get_texts_by_id,
    apply_random_edits,
    frame,
    random_words,
    collect_by_doc_id,
    table,
    make_rows_with_edge_cases,
)

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


@pytest.mark.parametrize(
    "max_broadcast_rows", [10**6, 0], ids=["broadcast", "shuffled"]
)
def test_finds_all_contained_items_regardless_of_length(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(5)
    items = [
        random_words(rng, length) for length in (5, 6, 9, 14, 20, 21, 36, 37, 70, 300)
    ]
    texts = [
        " ".join(
            random_words(rng, rng.choice([0, 50, 2000]))
            + variant
            + random_words(rng, 20)
        )
        for item in items
        for n in range(6)
        for variant in (
            apply_random_edits(rng, item, n),
            item[: len(item) - n * len(item) // 18],
            item[n:],
        )
    ]
    benchmark = [
        *enumerate(map(" ".join, items)),
        (20, "One!"),
        (21, None),
        (22, "?"),
        (23, ""),
    ]
    benchmark += [(24, benchmark[3][1]), benchmark[3], (None, benchmark[4][1])]
    rows = make_rows_with_edge_cases(texts)
    shingles_by_item = {
        item_id: shingles(text) for item_id, text in benchmark if item_id is not None
    }
    expected = {
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, shingles(text)) for doc_id, text in get_texts_by_id(rows).items()
        )
        for item_id, item_shingles in shingles_by_item.items()
        if item_shingles
        and 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    }
    result_df = contaminations(
        frame(spark, rows), frame(spark, benchmark, ITEMS_SCHEMA)
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert 0.8 in {containment for *_, containment in expected}


def test_finds_templated_items_with_little_unique_text(spark):
    rng = random.Random(6)
    template = random_words(rng, 24)
    items = [template + random_words(rng, suffix_length) for suffix_length in range(30)]
    texts = [
        template,
        template[:6],
        *(apply_random_edits(rng, item, n) for item in items for n in range(3)),
    ]
    rows = list(
        enumerate(
            " ".join(random_words(rng, 9) + words + random_words(rng, 9))
            for words in texts
        )
    )
    benchmark = list(enumerate(map(" ".join, items)))
    expected = [
        (doc_id, item_id, len(item_shingles & shingles(text)) / len(item_shingles))
        for doc_id, text in rows
        for item_id, item_shingles in (
            (item_id, shingles(item_text)) for item_id, item_text in benchmark
        )
        if 5 * len(item_shingles & shingles(text)) >= 4 * len(item_shingles)
    ]
    result_df = contaminations(
        frame(spark, rows), frame(spark, benchmark, ITEMS_SCHEMA)
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_sketches_exclude_shingles_shared_by_all_items(spark):
    rows = [
        (form, 30, i if i < 22 else 100 * form + i)
        for form in range(200)
        for i in range(30)
    ]
    shingles_df = spark.createDataFrame(table(rows, "form long, size long, hash long"))
    entries = build_sketches(shingles_df, Fraction(4, 5)).collect()
    assert len({entry.hash for entry in entries}) == len(entries) == 200 * 8
    assert {entry.min_hits for entry in entries} == {2}


def test_flags_document_containing_entire_benchmark(spark):
    rng = random.Random(7)
    items = [" ".join(random_words(rng, 40)) for _ in range(3000)]
    rows = [(1, "\n".join(items)), (2, " ".join(random_words(rng, 500)))]
    flags_df = flag_contaminated(
        frame(spark, rows), frame(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert collect_by_doc_id(flags_df, "n_items") == {1: (3000,), 2: (0,)}


def test_returns_contamination_flag_for_every_document(spark):
    benchmark = [
        (1, "What is the capital of Freedonia?"),
        (2, "the capital of Freedonia is Bolt"),
    ]
    rows = [
        (
            1,
            "Quiz: WHAT is the\ncapital of... Freedonia? The capital of Freedonia is Bolt.",
        ),
        (2, "What is the capital of Sylvania?"),
        (3, None),
    ]
    flags_df = flag_contaminated(
        frame(spark, rows), frame(spark, benchmark, ITEMS_SCHEMA)
    )
    assert collect_by_doc_id(
        flags_df, "contaminated", "n_items", "best_item", "containment"
    ) == {
        1: (True, 2, 1, 1.0),
        2: (False, 0, None, None),
        3: (False, 0, None, None),
    }


def test_finds_short_and_cjk_items_in_longer_texts(spark):
    benchmark = enumerate(
        ["Who wrote Moby Dick?", "Name three moons.", "中国的首都是哪里？", "Yes"]
    )
    texts = [
        "Yes, she asked: who wrote Moby Dick? Nobody knew.",
        "Then name three moons of Jupiter.",
        "老师问中国的首都是哪里然后走了。",
        "Who wrote this? Moby Dick did not, and yes, I can name three.",
    ]
    result_df = contaminations(
        frame(spark, enumerate(texts)), frame(spark, benchmark, ITEMS_SCHEMA)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 0, 1.0),
        (1, 1, 1.0),
        (2, 2, 1.0),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    flags_df = flag_contaminated(
        frame(spark, [(1, "some words")]), frame(spark, [], ITEMS_SCHEMA)
    )
    assert collect_by_doc_id(flags_df, "contaminated") == {1: (False,)}
