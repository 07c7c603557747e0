"""Multiway number partitioning by the largest differencing method of Karmarkar and Karp (1982)."""

import heapq
import math
from collections.abc import Sequence

# A window's load (total length) and the indices of its items.
Window = tuple[int, tuple[int, ...]]


def pack_windows(lengths: Sequence[int], capacity: int) -> list[Window]:
    """Pack items into balanced windows, each with a load of at most ``capacity``.

    Lengths must be between 1 and ``capacity``. Starts with the fewest windows that could fit the
    total length. While any window overflows, adds enough windows for the excess and repartitions.
    """
    n_windows, excess, windows = 0, sum(lengths), []
    while excess:
        n_windows += math.ceil(excess / capacity)
        windows = balance_windows(lengths, n_windows)
        excess = sum(max(load - capacity, 0) for load, _ in windows)
    return windows


def balance_windows(lengths: Sequence[int], n_windows: int) -> list[Window]:
    """Partition non-empty ``lengths`` into at most ``n_windows`` windows of nearly equal load.

    Each item starts as its own partial partition. The two partitions with the largest difference
    between maximum and minimum load are merged so that their imbalances cancel, until only one
    remains. Each partition is a min-heap of windows; empty windows are implicit.
    """
    partitions = [
        (-size, index, size, [(size, (index,))]) for index, size in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, index, first_max_load, first = heapq.heappop(partitions)
        _, _, second_max_load, second = heapq.heappop(partitions)
        smaller, merged = sorted((first, second), key=len)
        max_load = max(
            first_max_load,
            second_max_load,
            _merge_partitions(merged, smaller, n_windows),
        )
        min_load = merged[0][0] if len(merged) == n_windows else 0
        heapq.heappush(partitions, (min_load - max_load, index, max_load, merged))
    return partitions[0][-1]


def _merge_partitions(
    larger: list[Window], smaller: list[Window], n_windows: int
) -> int:
    """Merge ``smaller`` into ``larger`` in place, pairing the highest loads with the lowest.

    Returns the maximum load among the combined windows, or 0 if none were combined.
    """
    n_pairs = max(len(larger) + len(smaller) - n_windows, 0)
    smaller.sort()
    least_loaded = [heapq.heappop(larger) for _ in range(n_pairs)]
    combined = [
        (load + other_load, items + other_items)
        for (load, items), (other_load, other_items) in zip(
            reversed(least_loaded), smaller
        )
    ]
    for window in combined + smaller[n_pairs:]:
        heapq.heappush(larger, window)
    return max((load for load, _ in combined), default=0)
