"""Exact set membership using a Bloom filter cascade.

The first level contains the member keys. The second contains the first level's false positives
from the universe, the third contains the member keys that are false positives of the second, and
so on until a level has no false positives. A key in the universe is a member if it matches an odd
number of consecutive levels, starting from the first. See Larisch et al., "CRLite" (2017).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqledger.llm.bloom import BloomFilterSpec, set_bits
from seqledger.llm.tasks import Rows, map_rows, aggregate_array
from seqledger.llm.workspace import stored, workspace

CascadeLevel = tuple[BloomFilterSpec, Broadcast]

_MAX_ERROR_RATE = 1 / 64
_KEY_BATCH_SIZE = 20_000


class CascadeTooLarge(ValueError):
    """Raised when the member keys do not fit in a single cascade within the size limit."""


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact only for keys in the universe it was built from."""

    levels: tuple[CascadeLevel, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, max_bytes: int
    ) -> BloomCascade:
        """Build a cascade from the ``key`` columns of ``members`` and ``universe``.

        Duplicate keys are allowed. The first level is sized for about one false positive per
        member, so the cascade grows linearly with the members and only logarithmically with the
        universe. The levels are broadcast, and ``CascadeTooLarge`` is raised if they need more
        than ``max_bytes``. Use ``covering`` for member sets of any size.
        """
        levels: list[CascadeLevel] = []
        with workspace(members.sparkSession, "cascade") as materialize:
            included, excluded = materialize(_keys(members).distinct()), _keys(universe)
            error_rate = min(
                _MAX_ERROR_RATE, included.count() / max(excluded.count(), 1)
            )
            while n_keys := included.count():
                remaining_bytes = max_bytes - sum(spec.n_bytes for spec, _ in levels)
                spec = BloomFilterSpec.sized(
                    n_keys, error_rate, remaining_bytes + 1, seed=len(levels)
                )
                if spec.n_bytes > remaining_bytes:
                    cls(tuple(levels)).release()
                    raise CascadeTooLarge(
                        f"the cascade needs more than {max_bytes} bytes"
                    )
                bits = aggregate_array(
                    included, partial(_build_filter_bits, spec), np.bitwise_or
                )
                levels.append((spec, members.sparkSession.sparkContext.broadcast(bits)))
                matches = map_rows(
                    excluded, partial(_filter_matching_keys, levels[-1]), "key binary"
                )
                false_positives = materialize(
                    matches.distinct().join(included, "key", "left_anti")
                )
                included, excluded, error_rate = (
                    false_positives,
                    included,
                    _MAX_ERROR_RATE,
                )
        return cls(tuple(levels))

    @classmethod
    def covering(
        cls, members: DataFrame, universe: DataFrame, max_bytes: int
    ) -> Iterator[BloomCascade]:
        """Yield cascades of at most ``max_bytes`` each, with every member key in exactly one.

        A shard that is too large for one cascade is split in two on the next bit of the key hash.
        """
        shards = [(members, 0)]
        while shards:
            shard, n_bits = shards.pop()
            try:
                cascade = cls.build(shard, universe, max_bytes)
            except CascadeTooLarge:
                if shard.select(F.xxhash64("key")).distinct().count() < 2:
                    raise
                split_bit = F.getbit(F.xxhash64("key"), F.lit(n_bits))
                shards += [
                    (shard.where(split_bit == value), n_bits + 1) for value in (0, 1)
                ]
            else:
                yield cascade

    def release(self) -> None:
        """Destroy the broadcast levels. The cascade cannot be used afterwards."""
        for _, bits in self.levels:
            bits.destroy()

    def first_listed(self, keys: Column) -> Column:
        """Return the first member in an array of non-null keys, or null if there is none."""
        levels = self.levels

        @F.arrow_udf("string")
        def first_listed_key(key_arrays: pa.Array) -> pa.Array:
            flat_keys = key_arrays.flatten()
            offsets = key_arrays.offsets.to_numpy()
            offsets = offsets - offsets[0]
            member_indices = np.flatnonzero(
                _check_membership(levels, flat_keys.cast(pa.binary()).to_pylist())
            )
            first_indices = np.append(member_indices, len(flat_keys))[
                np.searchsorted(member_indices, offsets[:-1])
            ]
            return flat_keys.take(
                pa.array(first_indices, mask=first_indices >= offsets[1:])
            )

        # Mark the UDF nondeterministic so the optimizer does not inline it at each use of its result.
        return first_listed_key.asNondeterministic()(keys)


def apply_cascades(
    df: DataFrame,
    cascades: Iterable[BloomCascade],
    transform: Callable[[DataFrame, BloomCascade], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with each cascade in turn.

    Every cascade except the last is released once its output has been materialized.
    """
    previous_cascade = None
    for cascade in cascades:
        if previous_cascade is not None:
            df = stored(df, "cascade-pass")
            previous_cascade.release()
        df = transform(df, cascade)
        previous_cascade = cascade
    return df


def _keys(df: DataFrame) -> DataFrame:
    return df.select(F.col("key").cast("binary"))


def _build_filter_bits(shape: BloomFilterSpec, keys: Rows) -> np.ndarray:
    bits = np.zeros(shape.n_bytes, np.uint8)
    for batch in batched(keys, _KEY_BATCH_SIZE):
        set_bits(bits, shape.positions([key for (key,) in batch]))
    return bits


def _filter_matching_keys(level: CascadeLevel, keys: Rows) -> Rows:
    spec, bits = level
    for batch in batched(keys, _KEY_BATCH_SIZE):
        yield from compress(batch, spec.holds(bits.value, [key for (key,) in batch]))


def _check_membership(levels: Sequence[CascadeLevel], keys: list[bytes]) -> np.ndarray:
    is_member, candidates = np.zeros(len(keys), bool), np.arange(len(keys))
    for spec, bits in levels:
        candidates = candidates[
            spec.holds(bits.value, [keys[index] for index in candidates])
        ]
        is_member[candidates] ^= True
    return is_member
