"""Pack tokenized documents into training sequences of nearly equal length.

``chunk_documents`` splits documents into chunks, ``place_pieces`` assigns each chunk a sequence and
offset, and ``assemble_sequences`` concatenates the token IDs of each sequence. ``pack_documents``
runs all three steps.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.llm.corpus import encode_texts, select_texts
from seqledger.llm.differencing import pack_windows
from seqledger.llm.tasks import Rows, map_groups, map_rows
from seqledger.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, broadcast_tokenizer
from seqledger.llm.workspace import stored

# A sequence ID is the pool number times this value, plus the sequence's index within the pool.
_SEQUENCE_IDS_PER_POOL = 2**24
# Larger batches contain more repeated words. Encoding uses ten times the batch size in memory.
_BYTES_AT_ONCE, _BYTES_PER_ROW = 12 * 1024**2, 32


def pack_documents(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Pack documents into rows of ``sequence_id``, ``ids``, ``n_tokens`` and ``piece_offsets``."""
    return assemble_sequences(
        place_pieces(chunk_documents(docs, capacity), capacity), capacity
    )


def chunk_documents(
    docs: DataFrame,
    capacity: int = 1024,
    max_tail: int | None = None,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length``, ``doc_tokens`` and token ``ids`` for each chunk.

    Each document is tokenized and terminated with ``end_id``; ``ids`` stores the token IDs as
    little-endian unsigned 32-bit integers. Documents are split into full chunks of ``capacity``
    tokens, and the remainder into chunks of at most ``max_tail``. The default, half the capacity,
    needs almost no padding. Using the full capacity keeps every short document in one chunk, at the
    cost of a few percent of padding.

    Null or empty text yields the single token ``end_id``, and text length is unlimited. Document
    IDs follow the rules of ``seqledger.llm.corpus``.
    """
    max_tail = math.ceil(capacity / 2) if max_tail is None else max_tail
    if not 1 <= max_tail <= capacity:
        raise ValueError(f"max_tail must be from 1 to the capacity, not {max_tail}")
    texts = encode_texts(
        select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    partition_fn = partial(_tokenize_and_chunk, tokenizer, capacity, max_tail, end_id)
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_rows(texts, partition_fn, schema)


def place_pieces(
    chunks_df: DataFrame, capacity: int = 1024, pool_size: int = 4096
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Chunks are keyed by ``doc_id`` and ``start``, and their ``length`` must not exceed ``capacity``.
    They are hash-partitioned into pools of about ``pool_size``, which avoids skew from any one
    document or source and makes reruns deterministic. Within a pool, each full chunk gets its own
    sequence and the rest are balanced by multiway differencing, with ties broken by ID. Sequence
    IDs are not consecutive.
    """
    chunks_df = stored(chunks_df.drop("sequence_id", "offset"), "pieces")
    n_chunks, min_length, max_length = chunks_df.agg(
        F.count("*"), F.min("length"), F.max("length")
    ).first()
    if n_chunks and not 1 <= min_length <= max_length <= capacity:
        raise ValueError(
            f"pieces must hold 1 to {capacity} tokens, not {min_length} to {max_length}"
        )
    n_pools = max(1, math.ceil(n_chunks / pool_size))
    pool = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_pools)).alias("pool")
    assignments_df = map_groups(
        chunks_df.select(pool, "doc_id", "start", "length"),
        "pool",
        partial(_pack_pool, capacity),
        "doc_id long, start long, sequence_id long, offset long",
    )
    return chunks_df.join(assignments_df, ["doc_id", "start"])


def assemble_sequences(
    assigned_chunks_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return ``ids`` padded to ``capacity``, ``n_tokens`` and ``piece_offsets`` per ``sequence_id``."""
    padding = F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        assigned_chunks_df.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            "n_tokens",
            F.col("pieces.offset").alias("piece_offsets"),
        )
    )


def _tokenize_and_chunk(
    tokenizer: Broadcast, capacity: int, max_tail: int, end_id: int, texts: Rows
) -> Rows:
    encoder = Encoder.of(tokenizer)
    itemsize = TOKEN_ID_DTYPE.itemsize
    end_token = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    for batch in _batches(texts):
        for doc_id, token_bytes in zip(batch, encoder.encode(list(batch.values()))):
            ids = token_bytes + end_token
            n_tokens = len(token_bytes) // itemsize + 1
            for start, stop in _piece_bounds(n_tokens, capacity, max_tail):
                yield doc_id, start, stop - start, n_tokens, ids[
                    start * itemsize : stop * itemsize
                ]


def _batches(texts: Rows) -> Iterator[dict[int, bytes]]:
    batch, n_bytes = {}, 0
    for doc_id, text in texts:
        batch[doc_id], n_bytes = text, n_bytes + len(text) + _BYTES_PER_ROW
        if n_bytes >= _BYTES_AT_ONCE:
            yield batch
            batch, n_bytes = {}, 0
    if batch:
        yield batch


def _piece_bounds(
    n_tokens: int, capacity: int, max_tail: int
) -> Iterator[tuple[int, int]]:
    tail_start = n_tokens - n_tokens % capacity
    starts = [*range(0, tail_start, capacity), *range(tail_start, n_tokens, max_tail)]
    return zip(starts, [*starts[1:], n_tokens])


def _pack_pool(capacity: int, pool: int, members: Rows) -> Rows:
    chunks = sorted(members)
    partial_chunks = [chunk for chunk in chunks if chunk[-1] < capacity]
    windows = pack_windows([length for _, _, length in partial_chunks], capacity)
    sequences = [[chunk] for chunk in chunks if chunk[-1] == capacity]
    sequences += [
        [partial_chunks[index] for index in sorted(indices)] for _, indices in windows
    ]
    for sequence_index, sequence in enumerate(sequences):
        offset = 0
        for doc_id, start, length in sequence:
            yield doc_id, start, pool * _SEQUENCE_IDS_PER_POOL + sequence_index, offset
            offset += length
