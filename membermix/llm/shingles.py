"""64-bit hashing of words and word shingles.

Words are split on ASCII whitespace, and only ASCII letters are lowercased.
"""

from collections.abc import Callable

import numpy as np
from xxhash import xxh3_64_intdigest

from membermix.llm.arrays import sorted_unique

# Odd constants from the SplitMix64 generator, used as multipliers.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(text: bytes) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a signed hash for each sliding window of `window_size` word hashes."""
    return sliding_reduce(hashes, window_size, _combine_hashes).view(np.int64)


def build_shingle_set(hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes for a sequence of word hashes.

    Input shorter than `shingle_size` produces a single shingle, and empty input produces none.
    """
    return sorted_unique(hash_windows(hashes, max(1, min(shingle_size, len(hashes)))))


def sliding_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of `window_size` values by recursively combining its two halves."""
    if window_size == 1:
        return values
    half_results = sliding_reduce(values, (window_size + 1) // 2, combine)
    shift = window_size // 2
    return combine(half_results[:-shift], half_results[shift:])


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _GOLDEN + second
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIXER
    return mixed ^ (mixed >> np.uint64(27))
