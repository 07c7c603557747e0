"""64-bit hashing of word n-grams, computed on the executors."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def window_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` words, in order."""
    n_windows = max(len(words) - width + 1, 0) if words else 0
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes += word_hashes[offset : offset + n_windows]
    return mix64(ngram_hashes)
