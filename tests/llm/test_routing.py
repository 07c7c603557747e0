"""Tests for shuffle routing of record blocks, checked against modulo partitioning by key."""

from collections import defaultdict

import numpy as np
import pytest

from seqledger.llm import routing
from seqledger.llm.routing import MAX_FAN_OUT, ShuffleRouter, unpack_records


def random_keys(rng: np.random.Generator, size: int) -> np.ndarray:
    return rng.integers(-(2**63), 2**63, size)


@pytest.mark.parametrize(("n_buckets", "levels"), [(1, 1), (4, 1), (5, 2), (60, 3)])
def test_routes_each_record_to_its_bucket_exactly_once_without_skew(
    monkeypatch, n_buckets, levels
):
    monkeypatch.setattr(routing, "MAX_FAN_OUT", 4)
    rng = np.random.default_rng(1)
    router = ShuffleRouter.of(n_buckets)
    assert router.levels == levels and router.n_buckets >= n_buckets
    batches = [
        random_keys(rng, 600).reshape(2, -1) for _ in range(2 * router.n_buckets)
    ]
    batches.append(np.empty((2, 0), np.int64))
    blocks = [
        block
        for origin, batch in enumerate(batches)
        for block in router.deal(batch, origin)
    ]
    for level in range(1, levels + 1):
        groups = defaultdict(list)
        for bucket, block in blocks:
            groups[bucket].append(block)
        records_by_bucket = {
            bucket: unpack_records(group, 2) for bucket, group in groups.items()
        }
        assert max(records.shape[1] for records in records_by_bucket.values()) < 750
        blocks = [
            relayed
            for bucket_id, group in groups.items()
            for relayed in router.relay(level, bucket_id, zip(group))
        ]
    assert all(
        (keys % router.n_buckets == bucket).all()
        for bucket, (keys, _) in records_by_bucket.items()
    )
    actual = np.hstack(list(records_by_bucket.values()))
    assert sorted(actual.T.tolist()) == sorted(np.hstack(batches).T.tolist())


@pytest.mark.parametrize("n_buckets", [256, 4096, 131_072, 13_000_000])
def test_bytes_per_window_stay_bounded_as_bucket_count_grows(n_buckets):
    rng = np.random.default_rng(2)
    router = ShuffleRouter.of(n_buckets)
    n_windows = 400_000
    positions = np.arange(n_windows)
    windows = np.stack(
        [
            random_keys(rng, n_windows),
            10**9 + positions // 400,
            positions % 400 // 256 * 256,
        ]
    )
    for level in range(router.levels):
        blocks = [block for _, block in router.deal(windows, 7, level)]
        assert len(blocks) <= MAX_FAN_OUT
        assert sum(map(len, blocks)) / n_windows < 11
