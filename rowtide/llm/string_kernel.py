"""A support vector machine (SVM) with a subsequence string kernel and Nystrom approximation.

Two words are similar if they share character subsequences, each weighted by `decay` per skipped
character (Lodhi et al., JMLR 2002). A word with inserted characters therefore stays close to the
original. Words are compared only with a small set of landmarks (Williams and Seeger, NIPS 2000),
which reduces the SVM to a linear model whose cost does not grow with the training set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np

from rowtide.llm.arrays import lengths_to_offsets, concat_ranges, hash_uint64

MAX_LANDMARKS = 4096

_WORDS_PER_BLOCK = 768
_NEWTON_STEPS = 15


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences of `length` characters with up to `max_skips` skips (at most 15).

    Start- and end-of-word markers count as characters. The kernel is normalised so that
    self-similarity is 1, then squared to separate close spellings from loosely related ones.
    """

    length: int = 4
    max_skips: int = 2
    decay: float = 0.6

    def blocks(
        self, words: Sequence[str], landmarks: Sequence[str]
    ) -> Iterator[np.ndarray]:
        """Yield the kernel matrix of `words` and up to `MAX_LANDMARKS` landmarks in row blocks."""
        if len(landmarks) > MAX_LANDMARKS:
            raise ValueError(f"at most {MAX_LANDMARKS} landmarks are supported")
        landmark_features, columns, landmark_weights = self._features(landmarks)
        for block in batched(words, _WORDS_PER_BLOCK):
            features, rows, weights = self._features(block)
            starts = np.searchsorted(features, landmark_features)
            counts = np.searchsorted(features, landmark_features, "right") - starts
            matches = concat_ranges(starts, counts)
            flat_indices = rows[matches] * len(landmarks) + np.repeat(columns, counts)
            products = weights[matches] * np.repeat(landmark_weights, counts)
            matrix = np.bincount(flat_indices, products, len(block) * len(landmarks))
            yield np.square(matrix, out=matrix).reshape(len(block), len(landmarks))

    def _features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors as (subsequence hash, word index, weight), sorted by hash."""
        delimited = "".join(f"\x02{word}\x03" for word in words)
        code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        word_bits = np.repeat(
            np.arange(len(words), dtype=np.uint64) << np.uint64(4), lengths
        )
        remaining = np.repeat(lengths_to_offsets(lengths)[1:], lengths) - np.arange(
            len(code_points)
        )
        # Pack each occurrence as a 48-bit hash, a 12-bit word index and a 4-bit skip count.
        terms = [
            hash_uint64(code_points, pos) << np.uint64(16) for pos in range(self.length)
        ]
        occurrences = []
        for offsets in combinations(
            range(1, self.length + self.max_skips), self.length - 1
        ):
            n_starts = max(0, len(code_points) - offsets[-1])
            packed = (terms[0] + word_bits)[:n_starts] + np.uint64(
                offsets[-1] + 1 - self.length
            )
            for term, offset in zip(terms[1:], offsets, strict=True):
                packed += term[offset : offset + n_starts]
            occurrences.append(packed[remaining[:n_starts] > offsets[-1]])
        packed = np.sort(np.concatenate(occurrences).view(np.int64))
        group_starts = np.flatnonzero(np.diff(packed >> 4, prepend=2**62))
        weights = np.add.reduceat(
            (self.decay ** np.arange(16))[packed & 15], group_starts
        )
        rows = packed[group_starts] >> 4 & 4095
        norms = np.sqrt(np.bincount(rows, weights**2, len(words)))
        return packed[group_starts] >> 16, rows, weights / norms[rows]


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM with decision function `kernel(word, landmarks) @ coefficients - 1`.

    The intercept is fixed, so a word unlike any landmark is confidently classified as negative.
    """

    kernel: SubsequenceKernel
    landmarks: Sequence[str]
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        words: Sequence[str],
        costs: np.ndarray,
    ) -> KernelMachine:
        """Minimise the squared hinge loss. The sign of each word's cost is its class label."""
        eigvals, eigvecs = np.linalg.eigh(
            np.vstack(list(kernel.blocks(landmarks, landmarks)))
        )
        whitening = eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6])
        blocks = kernel.blocks(words, landmarks)
        features = np.vstack(
            [(block @ whitening).astype(np.float32) for block in blocks]
        )
        weights = _fit_squared_hinge(features, np.sign(costs), np.abs(costs))
        return cls(kernel, landmarks, whitening @ weights)

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's margin. A positive margin predicts the positive class."""
        blocks = self.kernel.blocks(words, self.landmarks)
        return (
            np.concatenate([[], *(block @ self.coefficients for block in blocks)]) - 1
        )


def _fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the primal with Newton's method: iterated ridge regression on margin violators."""
    active = np.ones(len(features), bool)
    for _ in range(_NEWTON_STEPS):
        sqrt_costs = np.sqrt(costs[active]).astype(np.float32)
        scaled = features[active] * sqrt_costs[:, None]
        targets = sqrt_costs * (labels[active] + 1)
        hessian = np.eye(features.shape[1]) + scaled.T @ scaled
        weights = np.linalg.solve(hessian, targets.astype(np.float32) @ scaled)
        prev_active = active
        active = labels * (features @ weights.astype(np.float32) - 1) < 1
        if (prev_active == active).all():
            break
    return weights
