"""Bloom filters over byte strings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_128_digest

from seqledger.llm.hashing import mix64


class BloomFilterSpec(NamedTuple):
    """Bloom filter size and hash parameters. The bits are a separate array of ``n_bytes`` bytes."""

    n_bytes: int
    n_probes: int
    seed: int

    @classmethod
    def sized(
        cls, n_keys: int, error_rate: float, max_bytes: int, seed: int = 0
    ) -> BloomFilterSpec:
        """Return the smallest filter spec that meets the target false positive rate.

        If that would exceed ``max_bytes``, return the most accurate spec of that size instead.
        """
        target_probes = math.ceil(-math.log2(error_rate))
        n_keys = max(n_keys, 1)
        n_bytes = min(math.ceil(n_keys * target_probes / math.log(2) / 8), max_bytes)
        optimal_probes = round(8 * n_bytes / n_keys * math.log(2))
        return cls(n_bytes, max(1, min(target_probes, optimal_probes)), seed)

    def positions(self, keys: Sequence[bytes]) -> np.ndarray:
        """Hash each key to a row of ``n_probes`` bit positions."""
        digests = b"".join(xxh3_128_digest(key, self.seed) for key in keys)
        hash_pairs = np.frombuffer(digests, "<u8").reshape(-1, 2)
        probes = hash_pairs[:, :1] + hash_pairs[:, 1:] * np.arange(
            self.n_probes, dtype=np.uint64
        )
        return (mix64(probes) % np.uint64(8 * self.n_bytes)).astype(np.int64)

    def holds(self, bits: np.ndarray, keys: Sequence[bytes]) -> np.ndarray:
        """Test each key for membership: False if definitely absent, True if possibly present."""
        return are_bits_set(bits, self.positions(keys)).all(axis=1)


def set_bits(bits: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(bits, positions >> 3, (1 << (positions & 7)).astype(np.uint8))


def are_bits_set(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bits[positions >> 3] >> (positions & 7)) & 1 == 1
