"""Tests for tokenization, multiway differencing and the sequence packing round trip."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seqledger.llm.differencing import balance_windows, pack_windows
from seqledger.llm.packing import assemble_sequences, chunk_documents, place_pieces
from seqledger.llm.tokenizing import (
    DEFAULT_TOKENIZER,
    TOKEN_ID_DTYPE,
    Encoder,
    extract_merge_ranks,
)
from tests.llm.corpora import (
    get_texts_by_id,
    frame,
    random_words,
    make_rows_with_edge_cases,
)

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\x85\x1c.,!'ab1é字😀",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def ids_in(content: bytes) -> list[int]:
    return np.frombuffer(content, TOKEN_ID_DTYPE).tolist()


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer.to_str(), extract_merge_ranks(tokenizer.to_str()))


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        list(map(ids_in, encoder.encode([text.encode() for text in texts]))) == expected
    )


def test_encoder_matches_tokenizer_on_fast_path_characters_and_tokens(
    tokenizer, encoder
):
    character_text = " ".join(
        "a{0}{0}1{0}.{0} {0}\n{0}b".format(chr(code_point))
        for code_point in range(0x900)
    )
    token_text = tokenizer.decode(random.Random(0).choices(range(50_000), k=50_000))
    for text in (character_text, token_text):
        (encoded,) = encoder.encode([text.encode()])
        assert ids_in(encoded) == tokenizer.encode(text, add_special_tokens=False).ids


def test_extracts_merge_ranks_only_for_byte_level_tokenizer(tokenizer):
    word_tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    text = "Two  Words"
    assert len(extract_merge_ranks(tokenizer.to_str())) == 50_256
    assert extract_merge_ranks(word_tokenizer.to_str()) is None
    (encoded,) = Encoder(word_tokenizer.to_str(), None).encode([text.encode()])
    assert ids_in(encoded) == word_tokenizer.encode(text, add_special_tokens=False).ids


def test_differencing_matches_known_partitions():
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_adds_windows_until_none_exceeds_capacity():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3
    assert len(pack_windows([6] * 50, 10)) == 50


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_assigns_each_item_to_one_window_within_capacity(lengths):
    windows = pack_windows(lengths, 20)
    assert sorted(index for _, items in windows for index in items) == list(
        range(len(lengths))
    )
    assert all(
        load == sum(lengths[index] for index in items) <= 20 for load, items in windows
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng, capacity = random.Random(6), 128
    texts = [" ".join(random_words(rng, rng.randrange(1, 90))) for _ in range(600)]
    rows = make_rows_with_edge_cases([*texts, " the" * 127, " the" * 128])
    placements_df = place_pieces(
        chunk_documents(frame(spark, rows), capacity), capacity, pool_size=1500
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(placements_df, capacity, 9).collect()
    }
    restored_tokens = defaultdict(list)
    offsets = defaultdict(list)
    for chunk in sorted(placements_df.collect(), key=lambda chunk: chunk.start):
        assert chunk.start == len(restored_tokens[chunk.doc_id])
        token_ids = ids_in(sequences[chunk.sequence_id].ids)
        restored_tokens[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ]
        offsets[chunk.sequence_id].append(chunk.offset)
    assert restored_tokens == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in get_texts_by_id(rows).items()
    }
    for sequence_id, row in sequences.items():
        assert row.piece_offsets == sorted(offsets[sequence_id])
        assert ids_in(row.ids)[row.n_tokens :] == [9] * (capacity - row.n_tokens)
    multi_chunk_lengths = [
        row.n_tokens for row in sequences.values() if len(row.piece_offsets) > 1
    ]
    assert sum(multi_chunk_lengths) > 0.97 * capacity * len(multi_chunk_lengths)


def test_rejects_chunks_exceeding_capacity(spark):
    chunks_df = spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length")
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        place_pieces(chunks_df, capacity=8)
