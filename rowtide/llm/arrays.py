"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

CACHE_BYTES = 24 * 1024 * 1024

_WORDS_PER_BATCH = 32_768


def hash_uint64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective hash to uint64 values. Each seed selects an independent hash function."""
    hashes = values + np.uint64((seed + 1) * _INCREMENT % 2**64)
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(_FIRST)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(_SECOND)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().cast(pa.string())
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


class WordCache:
    """Memoizes an expensive per-word function.

    Results are cached up to `max_bytes` with no eviction, as frequent words tend to appear first.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        codes = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(codes >= 0)
        result_indices = np.full(len(encoded.dictionary), -1, np.int32)
        result_indices[codes[cache_hits]] = cache_hits
        is_new = result_indices < 0
        new_words = encoded.dictionary.filter(is_new)
        result_indices[is_new] = len(self._words) + np.arange(len(new_words))
        starts = range(0, len(new_words), _WORDS_PER_BATCH)
        computed = (
            self._compute(new_words.slice(start, _WORDS_PER_BATCH)) for start in starts
        )
        results = pa.concat_arrays([self._results, *computed])
        if self._words.nbytes + new_words.nbytes + results.nbytes <= self._max_bytes:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(result_indices[encoded.indices.to_numpy()])
