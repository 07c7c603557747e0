"""Word shingle sets and their compact signatures for a prefix-filtered similarity join.

Signatures require the document frequency of each shingle. Texts are hash-partitioned into shards
of a few megabytes, keyed by the ``lot`` column. Each shard pre-aggregates its counts and emits each
shingle once, regardless of how many of its texts contain it. Global counts are sent back only for
the minority of shingles that also occur in another shard.
"""

from collections.abc import Iterable
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from seqledger.llm.corpus import encode_texts
from seqledger.llm.hashing import window_hashes
from seqledger.llm.routing import BLOCK_SCHEMA, ShuffleRouter, unpack_records
from seqledger.llm.tasks import Rows, map_groups
from seqledger.llm.workspace import Materializer
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.picking import aggregate

BITMAP_WORDS = 8

# A token packs a shingle's document frequency into 12 bits, followed by HASH_BITS bits of its hash.
HASH_BITS = 52
_EXACT_UP_TO, _STEPS_PER_DOUBLING = 2048, 64

_TEXT_BYTES_PER_SHARD = 4 * 1024**2
_MIN_SHARDS = 32
_TEXTS_PER_SIDE = 64
_SIGNATURE_SCHEMA = (
    "doc_id long, size long, set_key binary, group_key binary,"
    " prefix array<long>, bitmap array<long>"
)


def build_shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``width``-word shingles.

    If the text has fewer than ``width`` words, they form a single shingle.
    """
    words = text.lower().split()
    hashes = np.sort(window_hashes(words, min(width, len(words))).view(np.int64))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def compute_signatures(
    texts: DataFrame, width: int, threshold: Fraction, materialize: Materializer
) -> DataFrame:
    """Return the shingle set's ``size``, ``prefix``, ``bitmap`` and two digests per ``doc_id``.

    The prefix holds the tokens of the set's rarest shingles, and is long enough that any two sets
    meeting the threshold share a prefix token. Frequencies are counted per token across all texts.
    Each shingle flips one bit of the bitmap, so the Hamming distance between two bitmaps is a lower
    bound on the number of differing shingles. ``set_key`` is a digest of the whole set, and
    ``group_key`` is a digest of its size and prefix.
    """
    router = ShuffleRouter.for_texts(texts, _TEXT_BYTES_PER_SHARD, _MIN_SHARDS)
    shard_expr = f"pmod(xxhash64(doc_id), {router.n_buckets}) AS lot"
    sharded_texts = encode_texts(texts).selectExpr(shard_expr, "doc_id", "text")
    counts = router.relayed(
        map_groups(
            sharded_texts,
            "lot",
            partial(_emit_shingle_counts, width, router),
            BLOCK_SCHEMA,
        )
    )
    totals = materialize(
        map_groups(counts, "bucket", partial(_sum_shingle_counts, router), BLOCK_SCHEMA)
    )
    frequency_blocks = router.relayed(totals).selectExpr(
        "bucket", "bigint(NULL)", "block"
    )
    return map_groups(
        sharded_texts.union(frequency_blocks),
        "lot",
        partial(_build_shard_signatures, width, threshold),
        _SIGNATURE_SCHEMA,
    )


def verified(
    pairs: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Filter materialized pairs ``(a, b)`` to those whose Jaccard similarity meets the threshold.

    Pairs centred on the same document are grouped under one ``family`` key. Each group's documents
    are hashed into buckets of bounded size. Each pair of buckets forms a block, which receives and
    shingles each of its texts only once.
    """
    endpoints = pairs.selectExpr("explode(array(a, b)) AS doc_id", "least(a, b) AS low")
    group_ids = aggregate(endpoints, ["doc_id"], "min(low) AS family").toDF(
        "b", "family"
    )
    pairs = pairs.join(prepare_for_skew_join(group_ids), "b")
    members = pairs.selectExpr("family", "explode(array(a, b)) AS doc_id")
    n_buckets_expr = f"ceil(count(DISTINCT doc_id) / {_TEXTS_PER_SIDE}) AS n_sides"
    block_assignments = pairs.join(
        prepare_for_skew_join(aggregate(members, ["family"], n_buckets_expr)), "family"
    ).selectExpr(
        "xxhash64(family, pmod(xxhash64(a), n_sides), pmod(xxhash64(b), n_sides)) AS block",
        "stack(2, a, b, b, NULL) AS (doc_id, partner)",
    )
    blocks = aggregate(
        block_assignments, ["block", "doc_id"], "collect_list(partner) AS partners"
    )
    block_texts = prepare_for_skew_join(blocks).join(encode_texts(texts), "doc_id")
    return map_groups(
        block_texts, "block", partial(_verify, width, threshold), "a long, b long"
    )


def _concat_shingle_sets(shingle_sets: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate shingle sets, masked to ``HASH_BITS`` so only bits used by tokens are shuffled."""
    return np.concatenate([np.empty(0, np.int64), *shingle_sets]) & (2**HASH_BITS - 1)


def _emit_shingle_counts(
    width: int, router: ShuffleRouter, lot: int, texts: Rows
) -> Rows:
    """Emit each distinct shingle in a shard with the shard id and its local document frequency."""
    all_shingles = _concat_shingle_sets(
        build_shingle_set(text, width) for _, text in texts
    )
    shingles, counts = np.unique(all_shingles, return_counts=True)
    return router.deal(np.stack([shingles, np.full(len(counts), lot), counts]), lot)


def _sum_shingle_counts(router: ShuffleRouter, bucket: int, blocks: Rows) -> Rows:
    """Sum the counts per shingle and send each shard the totals that exceed its local counts."""
    shingles, shard_ids, counts = unpack_records((block for (block,) in blocks), 3)
    _, inverse = np.unique(shingles, return_inverse=True)
    totals = np.bincount(inverse, counts).astype(np.int64)[inverse]
    is_shared = totals > counts
    return router.deal(
        np.stack([shard_ids[is_shared], shingles[is_shared], totals[is_shared]]), bucket
    )


def _build_shard_signatures(
    width: int, threshold: Fraction, _lot: int, rows: Rows
) -> Rows:
    shingle_sets, frequency_blocks = {}, []
    for doc_id, payload in rows:
        if doc_id is None:
            frequency_blocks.append(payload)
        else:
            shingle_sets[doc_id] = build_shingle_set(payload, width)
    all_tokens = _compute_shingle_tokens(
        _concat_shingle_sets(shingle_sets.values()), frequency_blocks
    )
    start = 0
    for doc_id, shingles in shingle_sets.items():
        size = len(shingles)
        tokens = np.sort(all_tokens[start : start + size])
        start = start + size
        max_unmatched = (
            size
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        prefix = tokens[: max_unmatched + 1].astype(np.int64)
        bit_positions = shingles % (64 * BITMAP_WORDS)
        bitmap = np.packbits(
            np.bincount(bit_positions, minlength=64 * BITMAP_WORDS) & 1
        ).view(np.int64)
        keys = xxh3_128_digest(shingles.tobytes()), xxh3_128_digest(
            prefix.tobytes(), size
        )
        yield doc_id, size, *keys, prefix, bitmap


def _compute_shingle_tokens(
    shingles: np.ndarray, frequency_blocks: list[bytes]
) -> np.ndarray:
    """Return the token for each shingle in a shard. Large counts are quantized in ~1% steps."""
    unique_shingles, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    _, shared_shingles, totals = unpack_records(frequency_blocks, 3)
    counts[np.searchsorted(unique_shingles, shared_shingles)] = totals
    is_frequent = counts > _EXACT_UP_TO
    counts[is_frequent] = _EXACT_UP_TO + _STEPS_PER_DOUBLING * np.log2(
        counts[is_frequent] / _EXACT_UP_TO
    )
    return (counts << HASH_BITS | unique_shingles).view(np.uint64)[inverse]


def _verify(width: int, threshold: Fraction, _block: int, texts: Rows) -> Rows:
    shingle_sets, pairs = {}, []
    for doc_id, candidate_ids, text in texts:
        shingle_sets[doc_id] = build_shingle_set(text, width)
        pairs += [(doc_id, candidate_id) for candidate_id in candidate_ids]
    for a, b in pairs:
        overlap = len(
            np.intersect1d(shingle_sets[a], shingle_sets[b], assume_unique=True)
        )
        if overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            yield a, b
