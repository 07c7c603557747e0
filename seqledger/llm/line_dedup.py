"""Deduplicate lines across documents, shuffling only candidate duplicates.

The first pass builds two Bloom filters: one for bits set at least once and one for bits set at
least twice. The second pass keeps only lines whose bits are all in the second filter. Candidates
are shuffled with their full key, so a false positive adds shuffle bytes but never drops a line.
"""

from functools import partial
from itertools import batched, compress

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.llm.bloom import BloomFilterSpec, are_bits_set, set_bits
from seqledger.llm.corpus import encode_texts, select_texts
from seqledger.llm.tasks import Rows, map_rows, aggregate_array
from seqledger.llm.workspace import broadcast_if_small, stored, workspace
from seqledger.operators.joins import prepare_for_skew_join

_ONCE, _TWICE = 0, 1
_KEY_BATCH_SIZE = 20_000


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 10,
    error_rate: float = 0.01,
    max_filter_bytes: int = 64 * 1024**2,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``dropped_lines`` per document.

    Text is split on line feeds. A line's deduplication key is the line with surrounding whitespace
    stripped and A-Z lowercased. For keys of at least ``min_length`` code points, all occurrences in
    the document with the smallest ``doc_id`` are kept and the rest are dropped. ``dropped_lines``
    lists zero-based line numbers.

    Each Bloom filter is sized for ``error_rate`` but capped at ``max_filter_bytes`` to limit the
    broadcast size. A more saturated filter shuffles more lines but produces the same result.

    Null or empty text counts as one empty line, and text with all lines dropped becomes empty. Line
    and text lengths are unlimited. IDs follow the rules of ``seqledger.llm.corpus``.
    """
    texts = select_texts(docs)
    with workspace(docs.sparkSession, "lines") as materialize:
        candidates_df = materialize(
            find_candidate_duplicate_lines(
                texts, min_length, error_rate, max_filter_bytes
            )
        )
        first_ids_df = candidates_df.groupBy("key").agg(
            F.min("doc_id").alias("first_id")
        )
        dropped_df = stored(
            candidates_df.join(prepare_for_skew_join(first_ids_df), "key")
            .where("doc_id > first_id")
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list("line_number")).alias("dropped_lines")),
            "dropped-lines",
        )
    retained_indices_expr = "array_except(sequence(0, size(lines) - 1), dropped_lines)"
    return (
        texts.join(
            broadcast_if_small(dropped_df, "1 + size(dropped_lines) DIV 8"),
            "doc_id",
            "left",
        )
        .selectExpr(
            "doc_id",
            r"split(text, '\n') AS lines",
            "coalesce(dropped_lines, array()) AS dropped_lines",
        )
        .selectExpr(
            "doc_id",
            rf"array_join(transform({retained_indices_expr}, number -> lines[number]), '\n') AS text",
            "bigint(size(lines)) AS n_lines",
            "dropped_lines",
        )
    )


def find_candidate_duplicate_lines(
    texts: DataFrame, min_length: int, error_rate: float, max_filter_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``line_number`` and ``key`` of all duplicate lines, plus false positives."""
    (n_lines,) = texts.selectExpr(r"coalesce(sum(size(split(text, '\n'))), 0)").first()
    shape = BloomFilterSpec.sized(n_lines, error_rate, max_filter_bytes)
    filters = aggregate_array(
        encode_texts(texts),
        partial(_build_bloom_filters, shape, min_length),
        _merge_bloom_filters,
    )
    seen_twice = texts.sparkSession.sparkContext.broadcast(filters[:, _TWICE].copy())
    partition_fn = partial(_filter_lines_seen_twice, shape, seen_twice, min_length)
    return map_rows(
        encode_texts(texts), partition_fn, "doc_id long, line_number int, key binary"
    )


def _iter_keyed_lines(texts: Rows, min_length: int) -> Rows:
    for doc_id, text in texts:
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if len(key.decode(errors="replace")) >= min_length:
                yield doc_id, line_number, key


def _build_bloom_filters(
    shape: BloomFilterSpec, min_length: int, texts: Rows
) -> np.ndarray:
    filters = np.zeros((shape.n_bytes, 2), np.uint8)
    seen_once = filters[:, _ONCE]
    seen_twice = filters[:, _TWICE]
    for batch in batched(_iter_keyed_lines(texts, min_length), _KEY_BATCH_SIZE):
        hash_positions = shape.positions([key for _, _, key in batch])
        positions, counts = np.unique(hash_positions, return_counts=True)
        set_bits(
            seen_twice, positions[(counts > 1) | are_bits_set(seen_once, positions)]
        )
        set_bits(seen_once, positions)
    return filters


def _merge_bloom_filters(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the filters of two tasks, marking bits set by both as seen twice."""
    merged = left | right
    merged[:, _TWICE] |= left[:, _ONCE] & right[:, _ONCE]
    return merged


def _filter_lines_seen_twice(
    shape: BloomFilterSpec, twice: Broadcast, min_length: int, texts: Rows
) -> Rows:
    for batch in batched(_iter_keyed_lines(texts, min_length), _KEY_BATCH_SIZE):
        yield from compress(
            batch, shape.holds(twice.value, [key for _, _, key in batch])
        )
