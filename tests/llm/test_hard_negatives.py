"""Tests for hard negative mining, checked against a brute-force ranking."""

import math
import random

import numpy as np
import pytest

from seqledger.llm.hard_negatives import MAX_SCORE, mine_hard_negatives
from seqledger.llm.vertical_scan import ColumnBlock
from tests.llm.corpora import frame

EMBEDDINGS_SCHEMA = (
    "vec_id long, embedding array<double>, label string, windows string, is_anchor int"
)


def reference_triplets(rows: list[tuple], is_anchor, limit: int = 5) -> list[tuple]:
    valid_rows = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in sorted(
            row
            for row in rows
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[1])
        )
    }
    triplets = []
    for anchor in filter(is_anchor, valid_rows):
        vector, label = valid_rows[anchor]
        scores = {
            key: math.sumprod(*zip((0, 0), *zip(vector, valid_rows[key][0])))
            for key in valid_rows
        }
        ranked = sorted(
            valid_rows.keys() - {anchor}, key=lambda key: (-scores[key], key)
        )
        for positive in [key for key in ranked if valid_rows[key][1] == label][:limit]:
            hard_negatives = [
                key
                for key in ranked
                if valid_rows[key][1] != label
                and 80 * scores[positive] <= 100 * scores[key] <= 100 * scores[positive]
            ]
            triplets += [
                (anchor, positive, rank, key, scores[positive], scores[key])
                for rank, key in enumerate(hard_negatives[:limit], start=1)
            ]
    return sorted(triplets)


def collect_mined_triplets(spark, rows: list[tuple], **kwargs) -> list[tuple]:
    triplets_df = mine_hard_negatives(frame(spark, rows, EMBEDDINGS_SCHEMA), **kwargs)
    return sorted(map(tuple, triplets_df.collect()))


@pytest.mark.parametrize("block_size", [8192, 23])
def test_mining_matches_brute_force_regardless_of_block_size(spark, block_size):
    rng = random.Random(2)
    shared_vector = [rng.gauss(0, 0.2) for _ in range(20)]
    vectors = [
        shared_vector if n % 3 else [rng.gauss(0, 0.2) for _ in shared_vector]
        for n in range(-30, 330)
    ]
    rows = [
        (n, vector, rng.choice("aaabc")) for n, vector in enumerate(vectors, start=-30)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 20,
        shared_vector[:5],
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [*shared_vector, 9.0],
    ]
    rows += [(400 + 5 * n, vector, "a") for n, vector in enumerate(edge_cases)]
    rows += [
        rows[0],
        (0, [5.0], "b"),
        (None, shared_vector, "a"),
        (500, shared_vector, None),
        (505, shared_vector, "z"),
    ]
    expected = reference_triplets(rows, lambda vec_id: vec_id % 5 == 0)
    assert (
        collect_mined_triplets(
            spark, rows, is_anchor="vec_id % 5 = 0", block_size=block_size
        )
        == expected
    )
    assert len(expected) > 1000


def test_score_window_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    scores = {1: (100, "a"), 2: (-10, "a"), 3: (101, "b"), 4: (100, "b"), 5: (80, "b")}
    scores |= {6: (79, "b"), 7: (-9, "b"), 0: (1, "a")}
    rows = [(vec_id, [score / 256], label) for vec_id, (score, label) in scores.items()]
    actual = collect_mined_triplets(spark, rows, is_anchor="vec_id = 0")
    assert actual == [(0, 1, 1, 4, 100, 100), (0, 1, 2, 5, 100, 80)]


@pytest.mark.parametrize("rows", [[], [(1, None, "a")], [(1, [1.0], "a")]])
def test_returns_no_triplets_for_too_few_rows(spark, rows):
    assert collect_mined_triplets(spark, rows) == []


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(Exception, match="could overflow"):
        collect_mined_triplets(spark, [(1, [1e30], "a"), (2, [1.0], "a")])


@pytest.mark.parametrize(("decay", "most_read"), [(1.0, 1.0), (0.8, 0.4)])
def test_scan_is_exact_and_prunes_reads_when_few_dimensions_dominate(decay, most_read):
    rng = np.random.default_rng(3)
    vectors = np.rint(
        rng.normal(0, 200, (2000, 64)) * decay ** np.arange(64) + 3
    ).astype(np.int64)
    vectors = vectors[:, rng.permutation(64)]
    ids = rng.permutation(2000)
    block = ColumnBlock(ids, vectors)
    for anchor in vectors[:30]:
        scores = vectors @ anchor
        eligible = rng.random(2000) < 0.9
        tenth_best_score = np.sort(scores)[-10]
        windows = np.array(
            [[-MAX_SCORE, MAX_SCORE], [tenth_best_score * 4 // 5, tenth_best_score]]
        )
        ranked = sorted(zip(-scores[eligible], ids[eligible]))
        expected = [
            hit
            for window_index, (low, high) in enumerate(windows)
            for hit in [
                (window_index, key, -negated_score)
                for negated_score, key in ranked
                if low <= -negated_score <= high
            ][:5]
        ]
        assert list(block.search(anchor, eligible, windows, 5)) == expected
    assert block.values_read <= most_read * 30 * vectors.size
