"""Tokenization from a ``tokenizers`` file, with a fast path for byte-level BPE.

Byte-level BPE never merges across words, so each distinct word in a batch is encoded once. The
merges are applied by ``tiktoken``, which tracks no offsets and takes a quarter of the time. Other
tokenizers, and any word on which the two libraries could differ, fall back to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# The byte-level pre-tokenizer's split pattern, and the bytes that it maps to themselves.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Matching words can be concatenated and encoded in one call. Characters of more than two bytes are
# excluded, because whether they count as letters depends on each library's Unicode version.
_COMMON_WORD_PATTERN = r"^ [\x21-\x7F\xC0-\x{7FF}][\x00-\x{7FF}]*$"

# Lookup table of the bytes that may start a UTF-8 whitespace character.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Defaults to the one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text(encoding="utf-8")
    ranks = extract_merge_ranks(definition)
    return spark.sparkContext.broadcast({"definition": definition, "ranks": ranks})


def extract_merge_ranks(definition: str) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return ``None`` if the ids cannot serve as merge ranks.

    The ids reproduce the merges of a plain byte-level BPE if they increase in merge order and the
    bytes of every merged token encode to that token.
    """
    config = json.loads(definition)
    if not _is_plain_byte_level(config):
        return None
    vocab = config["model"]["vocab"]
    model = Tokenizer.from_str(definition).model
    remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES}
    char_to_byte |= {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }
    merged_tokens = [
        "".join(pair).replace(" ", "") for pair in config["model"]["merges"]
    ]
    if (
        not char_to_byte.keys() <= vocab.keys()
        or merged_tokens != sorted(set(merged_tokens), key=vocab.get)
        or any(len(model.tokenize(token)) > 1 for token in merged_tokens)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in (*char_to_byte, *merged_tokens)
    }


class Encoder:
    """Encodes text to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str, ranks: dict[bytes, int] | None):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._replayer = None
        if ranks:
            self._replayer = tiktoken.Encoding(
                "replayed",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    @staticmethod
    def of(broadcast: Broadcast) -> Encoder:
        """Return the worker's encoder, cached in the broadcast value for reuse by later tasks."""
        payload = broadcast.value
        if "encoder" not in payload:
            payload["encoder"] = Encoder(payload["definition"], payload["ranks"])
        return payload["encoder"]

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode one or more valid UTF-8 texts, each as a buffer of ``TOKEN_ID_DTYPE`` values."""
        if not self._replayer:
            return [
                np.array(self._ids(text.decode()), TOKEN_ID_DTYPE).tobytes()
                for text in texts
            ]
        words, first_word_indices = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        flat_ids = ids.values.to_numpy()
        text_offsets = ids.offsets.to_numpy()[first_word_indices[1:]]
        return [
            part.tobytes()
            for part in np.split(
                flat_ids.astype(TOKEN_ID_DTYPE, copy=False), text_offsets
            )
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        use_fast_path = pc.match_substring_regex(words, _COMMON_WORD_PATTERN)
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            use_fast_path = pc.and_not(
                use_fast_path, pc.match_substring(words, added_token.content)
            )
        fast_words = words.filter(use_fast_path)
        fallback_words = words.filter(pc.invert(use_fast_path))
        joined = "".join(fast_words.to_numpy(zero_copy_only=False))
        ids = self._replayer.encode_to_numpy(joined, disallowed_special=())
        word_ends = pc.binary_length(fast_words).to_numpy().cumsum()
        end_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), word_ends, side="right"
        )
        fast_ids = pa.LargeListArray.from_arrays(np.append(0, end_offsets), ids)
        fallback_ids = pa.array(
            list(map(self._ids, fallback_words.to_pylist())), fast_ids.type
        )
        original_indices = np.argsort(
            ~use_fast_path.to_numpy(zero_copy_only=False), kind="stable"
        )
        return pa.concat_arrays([fast_ids, fallback_ids]).take(
            np.argsort(original_indices, kind="stable")
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _split_words(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts and the index of each text's first word.

    A word starts at a space followed by a visible character, where ``_SPLIT_PATTERN`` also splits.
    """
    content = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[text_offsets] = is_boundary[
        spaces[~_MAY_START_WHITESPACE[content[spaces + 1]]]
    ] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(word_offsets), pa.py_buffer(content)
    words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
    return words, np.searchsorted(word_offsets, text_offsets[:-1])


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    return (
        config.get("normalizer") is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(" " in token["content"] for token in added_tokens)
    )
