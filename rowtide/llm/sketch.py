"""Fast similarity sketches of word shingles (Dahlgaard, Knudsen and Thorup, FOCS 2017).

A sketch has `t` bins. Each round hashes every shingle to a bin and a value, and each bin keeps the
minimum value from the first round that filled it. From round `t` on, round `t + j` assigns all
shingles to bin `j`, so no bin stays empty. Two sketches match in a bin with probability equal to
the Jaccard similarity of their sets, the number of matching bins obeys Chernoff bounds, and a set
costs O(t log t + size) hashes instead of t per shingle.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowtide.llm.arrays import hash_uint64, split_words

EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingle set as sorted 64-bit hashes that are stable across processes.

    A shingle is `width` consecutive words, ASCII-lowercased. A shorter text is a single shingle.
    """
    words, offsets = _dictionary_encode_words(texts)
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

    def extend_ngrams(ngrams: np.ndarray, next_words: np.ndarray) -> np.ndarray:
        return hash_uint64(ngrams[:-1]) + next_words

    return _build_shingle_sets(
        hashes[words.indices.to_numpy()], offsets, width, extend_ngrams
    )


def shingle_numbers(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Like `shingle_hashes`, but return collision-free shingle ids local to this batch of texts."""
    words, offsets = _dictionary_encode_words(texts)

    def extend_ngrams(ngrams: np.ndarray, next_words: np.ndarray) -> np.ndarray:
        pairs = ngrams[:-1].astype(np.int64) << 32 | next_words
        next_id = ngrams.max(initial=0) + 1
        return next_id + pa.array(pairs).dictionary_encode().indices.to_numpy()

    return _build_shingle_sets(words.indices.to_numpy(), offsets, width, extend_ngrams)


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    return words.cast(pa.binary()).dictionary_encode(), offsets


def _build_shingle_sets(
    words: np.ndarray,
    offsets: np.ndarray,
    width: int,
    extend_ngrams: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    # ngrams[k][i] identifies the (k + 1)-gram that starts at word i.
    ngrams = [words]
    for k in range(1, width):
        ngrams.append(extend_ngrams(ngrams[-1], words[k:]))
    sets = []
    for start, end in pairwise(offsets.tolist()):
        k = max(0, min(width, end - start) - 1)
        shingles = np.sort(ngrams[k][start : end - k])
        sets.append(
            np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))
        )
    return sets


def compute_fast_sketches(sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Compute one sketch of `n_bins` values per set. Only empty sets have empty bins."""
    sketches = np.full((len(sets), n_bins), EMPTY_BIN)
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    unfilled = np.flatnonzero(sizes)
    for round_no in range(2 * n_bins):
        if not len(unfilled):
            break
        hashes = hash_uint64(shingles, round_no)
        hashed_bins = (hashes & np.uint64(0xFFFF)).view(np.int64) * n_bins >> 16
        bins = hashed_bins if round_no < n_bins else round_no - n_bins
        values = hashes >> np.uint64(16) | np.uint64(round_no << 48)
        row_offsets = np.repeat(unfilled * n_bins, sizes[unfilled])
        np.minimum.at(sketches.reshape(-1), row_offsets + bins, values)
        has_empty = sketches[unfilled].max(axis=1) == EMPTY_BIN
        shingles, unfilled = (
            shingles[np.repeat(has_empty, sizes[unfilled])],
            unfilled[has_empty],
        )
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive bins to a signed 64-bit key. Bands do not share keys."""
    bands = sketches.reshape(len(sketches), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for position in range(bands.shape[2]):
        keys = hash_uint64(keys) ^ bands[:, :, position]
    return keys.view(np.int64)
