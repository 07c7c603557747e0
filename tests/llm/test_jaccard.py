"""Tests for the grouped prefix-filter Jaccard join, checked against all-pairs comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from seqledger.llm import jaccard, routing
from seqledger.llm.corpus import select_texts
from seqledger.llm.jaccard import near_duplicate_classes, find_similar_pairs
from seqledger.llm.shingle_sets import HASH_BITS, compute_signatures
from seqledger.llm.tasks import map_groups
from seqledger.llm.workspace import workspace
from tests.llm.corpora import (
    get_texts_by_id,
    apply_random_edits,
    frame,
    random_words,
    collect_by_doc_id,
    make_rows_with_edge_cases,
)


def shingle_sets(texts: dict[int, str], width: int) -> dict[int, frozenset]:
    def build_shingles(words: list[bytes]) -> frozenset:
        starts = range(max(len(words) - width, 0) + 1) if words else ()
        return frozenset(tuple(words[start : start + width]) for start in starts)

    return {
        doc_id: build_shingles(text.encode().lower().split())
        for doc_id, text in texts.items()
    }


def reference_similar_pairs(
    shingles_by_id: dict[int, frozenset], threshold: str
) -> set[tuple[int, int]]:
    min_similarity = Fraction(threshold)
    return {
        (a, b)
        for (a, x), (b, y) in itertools.combinations(shingles_by_id.items(), 2)
        if (overlap := len(x & y))
        and overlap >= min_similarity * (len(x) + len(y) - overlap)
    }


def reference_clusters(
    shingles_by_id: dict[int, frozenset], threshold: str
) -> dict[int, tuple]:
    clusters = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for a, b in reference_similar_pairs(shingles_by_id, threshold):
        merged = clusters[a] | clusters[b]
        clusters |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingles_by_id[doc_id]), min(clusters[doc_id]))
        for doc_id in shingles_by_id
    }


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build near-threshold clusters, a transitive chain and small-vocabulary texts with equal prefixes."""
    rng = random.Random(3)
    texts = []
    for length in (12, 40, 150, 400):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(length // 20 + 2))
            for _ in range(30)
        ]
        texts += [original[:-n_trimmed] for n_trimmed in range(1, 8)]
    chain_words = random_words(rng, 160)
    texts += [chain_words[start : start + 100] for start in range(0, 60, 4)]
    texts += [
        random_words(rng, rng.randrange(20, 90), vocabulary=rng.choice([2, 3]))
        for _ in range(100)
    ]
    return make_rows_with_edge_cases(" ".join(words) for words in texts)


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_clusters_match_connected_components_of_similar_pairs(
    spark, rows, width, threshold
):
    result_df = near_duplicate_classes(frame(spark, rows), width, float(threshold))
    expected = reference_clusters(shingle_sets(get_texts_by_id(rows), width), threshold)
    assert collect_by_doc_id(result_df, "n_shingles", "component_id") == expected


def test_clusters_isolated_group_members_that_do_not_match_first_member(spark):
    rng = random.Random(5)
    rare_words, intro, body_a, body_b = (
        random_words(rng, length) for length in (40, 4, 56, 56)
    )
    passages = [intro + body_a, intro + body_b, [*intro, *body_b[:-1], "changed"]]
    # The passages are frequent, so the first three texts share a prefix that no other text has.
    texts = [rare_words + passage for passage in passages] + passages * 5
    rows = list(enumerate(map(" ".join, texts)))
    expected = reference_clusters(shingle_sets(get_texts_by_id(rows), 5), "0.8")
    assert [expected[doc_id] for doc_id in range(3)] == [(96, 0), (96, 1), (96, 1)]
    result_df = near_duplicate_classes(frame(spark, rows))
    assert collect_by_doc_id(result_df, "n_shingles", "component_id") == expected


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_SIZE", 8)
    shingles_by_id = shingle_sets(get_texts_by_id(rows), 3)
    canonical_ids = {}
    set_ids = {
        doc_id: canonical_ids.setdefault(shingles or doc_id, doc_id)
        for doc_id, shingles in shingles_by_id.items()
    }
    expected = reference_similar_pairs(
        {doc_id: shingles_by_id[doc_id] for doc_id in canonical_ids.values()}, "0.9"
    )
    edges_df, membership_df = pairs = find_similar_pairs(frame(spark, rows), 3, 0.9)
    assert sorted(map(tuple, edges_df.collect())) == sorted(expected)
    assert dict(membership_df.collect()) == set_ids
    degrees = Counter(
        itertools.chain.from_iterable(reference_similar_pairs(shingles_by_id, "0.9"))
    )
    assert dict(pairs.link_counts().collect()) == {
        doc_id: degrees[doc_id] for doc_id in shingles_by_id
    }
    assert any(
        10 * len(shingles_by_id[a] & shingles_by_id[b])
        == 9 * len(shingles_by_id[a] | shingles_by_id[b])
        for a, b in expected
    )


def test_finds_isolated_near_duplicate_pairs_of_equal_size(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_SIZE", 1)
    rng = random.Random(6)
    shared_suffix = random_words(rng, 4)
    originals = [random_words(rng, 100) + shared_suffix for _ in range(30)]
    rows = list(
        enumerate(
            " ".join([*words, last_word])
            for words in originals
            for last_word in ("one", "two")
        )
    )
    expected = reference_similar_pairs(shingle_sets(get_texts_by_id(rows), 5), "0.8")
    assert len(expected) == len(originals)
    # Both final shingles are frequent, so the two documents in each pair share the same prefix.
    pairs = find_similar_pairs(frame(spark, rows))
    assert sorted(map(tuple, pairs.links.collect())) == sorted(expected)
    assert dict(pairs.link_counts().collect()) == dict.fromkeys(
        get_texts_by_id(rows), 1
    )


def test_large_cluster_needs_about_one_comparison_per_member(spark, monkeypatch):
    rng = random.Random(4)
    pair_counts = []
    verify_pairs = jaccard.verified
    original = random_words(rng, 200)
    cluster_rows = [
        (n, " ".join([*original[: n % 200], f"edit{n}", *original[n % 200 :]]))
        for n in range(1500)
    ]

    def count_and_verify_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(jaccard, "verified", count_and_verify_pairs)
    result_df = near_duplicate_classes(frame(spark, cluster_rows))
    assert set(collect_by_doc_id(result_df, "component_id").values()) == {(0,)}
    assert sum(pair_counts) < 2 * len(cluster_rows)


@pytest.mark.parametrize("fan_out", [4, routing.MAX_FAN_OUT])
def test_prefixes_are_ordered_by_exact_document_frequency(
    spark, rows, monkeypatch, fan_out
):
    monkeypatch.setattr(routing, "MAX_FAN_OUT", fan_out)
    shingles_by_id = shingle_sets(get_texts_by_id(rows), 3)
    doc_freqs = Counter(itertools.chain.from_iterable(shingles_by_id.values()))
    with workspace(spark, "test") as materialize:
        signatures = compute_signatures(
            select_texts(frame(spark, rows)), 3, Fraction(1, 2), materialize
        ).collect()
    actual = {
        row.doc_id: [token % 2**64 >> HASH_BITS for token in row.prefix]
        for row in signatures
    }
    assert actual == {
        doc_id: sorted(map(doc_freqs.get, shingles))[: len(shingles) // 2 + 1]
        for doc_id, shingles in shingles_by_id.items()
    }


def test_candidates_are_shingled_once_per_block_not_per_pair(spark, monkeypatch):
    rng = random.Random(7)
    shingled_count = spark.sparkContext.accumulator(0)
    original = random_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, 3)))
        for doc_id in range(150)
    ]
    pairs_df = frame(
        spark, list(itertools.combinations(range(150), 2)), "a long, b long"
    )

    def map_groups_with_count(df, key, func, schema):
        def count_and_apply(block, texts):
            texts = list(texts)
            shingled_count.add(len(texts))
            return func(block, iter(texts))

        return map_groups(df, key, count_and_apply, schema)

    monkeypatch.setattr("seqledger.llm.shingle_sets.map_groups", map_groups_with_count)
    edges = jaccard.verified(
        pairs_df, select_texts(frame(spark, rows)), 5, Fraction("0.8")
    ).collect()
    assert sorted(map(tuple, edges)) == sorted(
        reference_similar_pairs(shingle_sets(get_texts_by_id(rows), 5), "0.8")
    )
    assert len(rows) <= shingled_count.value <= 5 * len(rows)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_classes(frame(spark, []), threshold=0)
