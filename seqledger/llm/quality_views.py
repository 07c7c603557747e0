"""Feature extraction for the two co-training views: document text and page metadata."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import partial
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from seqledger.llm.corpus import deduplicate_by_id
from seqledger.llm.tasks import Rows, map_rows
from seqledger.llm.view_model import NUM_TOKEN_BUCKETS

VIEW_COLUMNS = ("text_numbers", "text_tokens", "page_numbers", "page_tokens")

_VIEWS_SCHEMA = (
    "doc_id long, blank boolean, text_numbers array<float>, text_tokens binary,"
    " page_numbers array<float>, page_tokens binary"
)
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_PROSE_PUNCTUATION = ".,'\"-():;?"
_CHARACTER_CLASSES = [
    list(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.digits,
        _PROSE_PUNCTUATION,
        "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
        "\n",
    )
]


def build_feature_views(
    docs: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``blank`` text flag and the ``VIEW_COLUMNS``."""
    inputs = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit(""))
        .cast("binary")
        .alias("text"),
        F.array(*(F.col(name).cast("string") for name in categorical_cols)).cast(
            "array<string>"
        ),
        F.array(*(F.col(name).try_cast("double") for name in numeric_cols)).cast(
            "array<double>"
        ),
    ).toDF("doc_id", "text", "categories", "measures")
    return map_rows(
        deduplicate_by_id(inputs),
        partial(_extract_features, [*categorical_cols, *numeric_cols]),
        _VIEWS_SCHEMA,
    )


def _extract_features(names: list[str], rows: Rows) -> Rows:
    for doc_id, text, categories, measures in rows:
        yield doc_id, not text.strip(), *_extract_text_features(
            text
        ), *_extract_page_features(names, categories, measures)


def _extract_text_features(text: bytes) -> tuple[list[float], bytes]:
    """Return character-class, repetition and length features, and the hashed distinct words."""
    lowered = text.decode(errors="replace").lower()
    words = lowered.split()
    lines = lowered.splitlines()
    word_counts = Counter(words)
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    # Smooth the denominators to avoid extreme ratios for very short texts.
    n_bytes, n_words = len(text) + 30, len(words) + 5
    ratios = [
        *(histogram[char_class].sum() / n_bytes for char_class in _CHARACTER_CLASSES),
        sum(map(eq, words, words[1:])) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (len(words) - len(word_counts)) / n_words,
        sum(word_counts[char] for char in string.punctuation if char in word_counts)
        / n_words,
        (len(lines) - len(set(lines))) / (len(lines) + 1),
    ]
    numeric_features = [
        *map(math.sqrt, ratios),
        math.log(n_words),
        math.log(n_bytes / n_words),
    ]
    return numeric_features, _hash_tokens(
        _LETTERS_PATTERN.findall(" ".join(word_counts))
    )


def _extract_page_features(
    names: list[str], categories: list[str | None], measures: list[float | None]
) -> tuple[list[float], bytes]:
    """Return log-scaled measures, and a hashed token for each category and measure magnitude."""
    scaled_measures = [
        math.asinh(value) if value and math.isfinite(value) else 0.0
        for value in measures
    ]
    values = [*categories, *map(round, scaled_measures)]
    return scaled_measures, _hash_tokens(
        f"{name}={value!r}" for name, value in zip(names, values)
    )


def _hash_tokens(tokens: Iterable[str]) -> bytes:
    hashes = np.fromiter(map(xxh3_64_intdigest, map(str.encode, tokens)), np.uint64)
    buckets = np.sort((hashes % NUM_TOKEN_BUCKETS).astype(np.int32))
    return buckets[np.diff(buckets, prepend=-1) > 0].tobytes()
