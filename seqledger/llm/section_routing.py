"""Mapping of each corpus section to the sections with earlier occurrences of its word windows.

A *section* is a chunk of one document covering ``section_size`` window start positions. Sections
are keyed and ordered by ``doc_id`` and ``start``, the offset of their first word.

Every window has a 64-bit fingerprint. Each task deduplicates its own windows map-side and emits
each fingerprint once, so a passage shared by a third of all documents costs no more to shuffle than
any other. Fingerprints are shuffled in blocks, at about ten bytes per fingerprint; see ``routing``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seqledger.llm.corpus import encode_texts
from seqledger.llm.hashing import window_hashes
from seqledger.llm.routing import BLOCK_SCHEMA, ShuffleRouter, unpack_records
from seqledger.llm.tasks import Rows, map_rows

_ROUTE_COLUMNS = ("doc_id", "start", "earlier_id", "earlier_start")
_WINDOW_BATCH_SIZE = 400_000
# A word and its separator take at least two bytes, so a bucket holds at most four million windows.
_TEXT_BYTES_PER_BUCKET = 8 * 1024**2
_MIN_BUCKETS = 256


def find_earlier_sections(texts: DataFrame, width: int, section_size: int) -> DataFrame:
    """Return distinct ``(doc_id, start, earlier_id, earlier_start)`` routes.

    Each route pairs a section containing a duplicate window with a section containing an earlier
    occurrence of that window. A section may be paired with itself.
    """
    router = ShuffleRouter.for_texts(texts, _TEXT_BYTES_PER_BUCKET, _MIN_BUCKETS)
    partition_fn = partial(_partition_fingerprints, width, section_size, router)
    blocks = router.relayed(map_rows(encode_texts(texts), partition_fn, BLOCK_SCHEMA))
    schema = ", ".join(f"{name} long" for name in _ROUTE_COLUMNS)
    return (
        blocks.groupBy("bucket").applyInArrow(_collect_bucket_routes, schema).distinct()
    )


def _fingerprint_windows(
    texts: Rows, width: int, section_size: int
) -> Iterator[np.ndarray]:
    """Yield batches with one array column per window: fingerprint, ``doc_id``, section start."""
    batch, n_windows = [], 0
    for doc_id, text in texts:
        fingerprints = window_hashes(text.split(), width).view(np.int64)
        starts = np.arange(len(fingerprints)) // section_size * section_size
        batch.append(np.stack([fingerprints, np.full(len(starts), doc_id), starts]))
        n_windows += len(starts)
        if n_windows >= _WINDOW_BATCH_SIZE:
            yield np.hstack(batch)
            batch, n_windows = [], 0
    if n_windows:
        yield np.hstack(batch)


def _partition_fingerprints(
    width: int, section_size: int, router: ShuffleRouter, texts: Rows
) -> Rows:
    """Yield blocks of deduplicated fingerprints, and of map-side routes under sequential keys."""
    for windows in _fingerprint_windows(texts, width, section_size):
        duplicate_indices, routes = _resolve_duplicate_windows(windows)
        unique_windows = np.delete(windows, duplicate_indices, axis=1)
        source_bucket = int(unique_windows.sum()) % router.n_buckets
        yield from router.deal(unique_windows, source_bucket)
        yield from router.deal(
            np.vstack([source_bucket + np.arange(routes.shape[1]), routes]),
            source_bucket,
        )


def _collect_bucket_routes(group: pa.Table) -> pa.Table:
    blocks = group["block"].to_pylist()
    _, reduce_side_routes = _resolve_duplicate_windows(unpack_records(blocks, 3))
    map_side_routes = unpack_records(blocks, 1 + len(_ROUTE_COLUMNS))[1:]
    return pa.table(
        list(np.hstack([reduce_side_routes, map_side_routes])), names=_ROUTE_COLUMNS
    )


def _resolve_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return duplicate window indices, and routes from their sections to the first occurrences."""
    by_fingerprint = np.argsort(windows[0])
    is_group_start = _differs_from_previous(windows[:1, by_fingerprint])
    shared_indices = by_fingerprint[
        ~(is_group_start & np.append(is_group_start[1:], True))
    ]
    shared_indices = shared_indices[np.lexsort(windows[::-1, shared_indices])]
    is_first = _differs_from_previous(windows[:1, shared_indices])
    first_indices = shared_indices[is_first][is_first.cumsum() - 1]
    order = np.argsort(shared_indices[~is_first])
    duplicate_indices = shared_indices[~is_first][order]
    first_indices = first_indices[~is_first][order]
    routes = np.vstack([windows[1:, duplicate_indices], windows[1:, first_indices]])
    return duplicate_indices, routes[:, _differs_from_previous(routes)]


def _differs_from_previous(columns: np.ndarray) -> np.ndarray:
    differs = np.ones(columns.shape[1], bool)
    differs[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
    return differs
