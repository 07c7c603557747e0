"""Shuffling narrow records in compressed blocks, at a cost per record that no scale changes.

A record is a few 64-bit numbers, held as a column of an array, and the first is its key. As rows of
their own, such records would take several times their size.

A task that cut its records into one block per bucket would make ever smaller blocks as the buckets
multiply. So a bucket's number is read as digits, and each shuffle settles one of them: a task never
makes more than ``MAX_FAN_OUT`` blocks, and no group on the way is larger than a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from seqledger.llm.tasks import Rows, compress, decompress, map_groups

BLOCK_SCHEMA = "bucket long, block binary"
MAX_FAN_OUT = 1024


class ShuffleRouter(NamedTuple):
    """Brings each record to the bucket ``key % n_buckets`` in ``levels`` shuffles."""

    fan_out: int
    levels: int

    @classmethod
    def of(cls, n_buckets: int) -> ShuffleRouter:
        """The router with the fewest shuffles that has at least so many buckets."""
        levels = next(number for number in count(1) if MAX_FAN_OUT**number >= n_buckets)
        return cls(next(size for size in count(1) if size**levels >= n_buckets), levels)

    @classmethod
    def for_texts(
        cls, texts: DataFrame, bytes_per_bucket: int, min_buckets: int
    ) -> ShuffleRouter:
        """A router whose buckets grow in number with the ``text`` column."""
        (n_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
        return cls.of(max(min_buckets, math.ceil(n_bytes / bytes_per_bucket)))

    @property
    def n_buckets(self) -> int:
        return self.fan_out**self.levels

    def deal(self, records: np.ndarray, origin: int, level: int = 0) -> Rows:
        """The records as ``BLOCKS``. Senders name evenly spread origins, which spread the way."""
        step = self.fan_out**level
        origin = origin % self.n_buckets
        unsettled = origin - origin // step % self.fan_out * step
        digits = (records[0] // step % self.fan_out).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        found, bounds = np.unique(digits[order], return_index=True)
        for digit, block in zip(
            found, np.split(records.take(order, axis=1), bounds[1:], axis=1)
        ):
            yield unsettled + int(digit) * step, _pack_records(block)

    def relayed(self, blocks: DataFrame) -> DataFrame:
        """Dealt blocks, passed on until grouping them by ``bucket`` is the only shuffle left."""
        for level in range(1, self.levels):
            blocks = map_groups(
                blocks, "bucket", partial(self.relay, level), BLOCK_SCHEMA
            )
        return blocks

    def relay(self, level: int, bucket: int, rows: Rows) -> Rows:
        """Unite the blocks that have come the same way, and deal them by the next digit."""
        blocks = [block for (block,) in rows]
        for height in {block[0] for block in blocks}:
            records = unpack_records(blocks, height)
            yield from self.deal(
                records[:, np.argsort(records[1], kind="stable")], bucket, level
            )


def unpack_records(blocks: Iterable[bytes], height: int) -> np.ndarray:
    """Those records of the blocks that have ``height`` numbers."""
    parts = (
        np.frombuffer(decompress(block[1:]), np.int64)
        .reshape(height, -1)
        .cumsum(axis=1)
        for block in blocks
        if block[0] == height
    )
    return np.hstack([np.empty((height, 0), np.int64), *parts])


def _pack_records(records: np.ndarray) -> bytes:
    """Neighbouring ids are close, so their differences compress to almost nothing."""
    return bytes([len(records)]) + compress(np.diff(records, prepend=0).tobytes())
