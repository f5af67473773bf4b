"""Gap-weighted subsequence kernel (Lodhi et al.) for short strings, and its Nyström approximation.

Two strings are similar if they share character subsequences. Each occurrence of a subsequence is down-weighted
for every character it skips, so ``stuupid`` stays close to ``stupid``. Boundary markers at both ends of a string
capture prefixes and suffixes. Because skips are bounded, the feature vectors are sparse and can be computed
explicitly, which makes a model's scoring cost independent of the number of landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from runlens.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    from_binary,
    concat_ranges,
    run_offsets,
    mix64,
)

# The low bits of an occurrence's code store the number of skipped characters.
_SKIP_BITS = np.uint64(4)
_OCCURRENCES_PER_BATCH = 1 << 15


class SparseFeatures(NamedTuple):
    """Sparse unit vectors: ``weights[i]`` is the weight of ``subsequences[i]`` in ``strings[rows[i]]``."""

    strings: np.ndarray
    rows: np.ndarray
    subsequences: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Normalized kernel over subsequences of the given ``lengths`` that skip at most ``max_skips`` characters."""

    lengths: tuple[int, ...] = (3, 4)
    max_skips: int = 2
    decay: float = 0.7

    def features(self, strings: pa.Array) -> Iterator[SparseFeatures]:
        """Yield the feature vectors of ``strings``, batched by string length. Skip strings that are too short."""
        sizes = pc.utf8_length(strings).to_numpy()
        text = from_binary(strings, np.uint8)[0].tobytes().decode()
        char_hashes = mix64(np.frombuffer(text.encode("utf-32-le"), "<u4") + 1)
        starts = sizes_to_offsets(sizes)[:-1]
        for size in np.unique(sizes).tolist():
            position_sets = [
                self._picks(size + 2, length)
                for length in self.lengths
                if length <= size + 2
            ]
            if not position_sets:
                continue
            string_indices = np.flatnonzero(sizes == size)
            n_batches = -(
                -len(string_indices)
                * sum(map(len, position_sets))
                // _OCCURRENCES_PER_BATCH
            )
            for batch in np.array_split(
                string_indices, min(n_batches, len(string_indices))
            ):
                padded = np.full((size + 2, len(batch)), GOLDEN_GAMMA)
                padded[1:-1] = char_hashes[starts[batch] + np.arange(size)[:, None]]
                yield self._vectors(
                    batch,
                    np.vstack(
                        [_codes(padded, positions) for positions in position_sets]
                    ).T.copy(),
                )

    def _picks(self, size: int, length: int) -> np.ndarray:
        """Return all combinations of ``length`` out of ``size`` positions with at most ``max_skips`` skips."""
        return np.array(
            [
                (first, *rest)
                for first in range(size)
                for rest in combinations(
                    range(first + 1, min(first + length + self.max_skips, size)),
                    length - 1,
                )
            ]
        )

    def _vectors(self, string_indices: np.ndarray, codes: np.ndarray) -> SparseFeatures:
        """Sum the occurrence weights of each subsequence in each row of ``codes``, then L2-normalize the rows."""
        codes.sort(axis=1)
        subsequences = (codes >> _SKIP_BITS).ravel()
        skips = (codes.ravel() - (subsequences << _SKIP_BITS)).view(np.int64)
        rows = np.repeat(np.arange(len(codes)), codes.shape[1])
        starts = run_offsets(subsequences, rows)[:-1]
        weights = np.add.reduceat(
            (self.decay ** np.arange(self.max_skips + 1))[skips], starts
        )
        rows = rows[starts]
        return SparseFeatures(
            string_indices,
            rows,
            subsequences[starts],
            weights / np.sqrt(np.bincount(rows, weights**2))[rows],
        )


def _codes(padded: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack each subsequence hash with its skip count, with a row per position combination and a column per string."""
    codes = padded[positions[:, 0]]
    for next_positions in positions.T[1:]:
        codes *= GOLDEN_GAMMA
        codes += padded[next_positions]
    codes <<= _SKIP_BITS
    codes += (positions[:, -1] - positions[:, 0] + 1 - positions.shape[1]).astype(
        np.uint64
    )[:, None]
    return codes


@dataclass(frozen=True)
class KernelSum:
    """A weighted sum of kernel values against landmarks, precomputed as one weight per subsequence."""

    kernel: SubsequenceKernel
    subsequences: pd.Index
    weights: np.ndarray

    def __call__(self, strings: pa.Array) -> np.ndarray:
        values = np.zeros(len(strings))
        weights = np.append(self.weights, 0.0)
        for batch in self.kernel.features(strings):
            products = (
                batch.weights
                * weights[self.subsequences.get_indexer(batch.subsequences)]
            )
            values[batch.strings] = np.bincount(batch.rows, products)
        return values


class Landmarks:
    """A small set of strings that form the basis of the kernel approximation."""

    def __init__(self, kernel: SubsequenceKernel, strings: pa.Array):
        batches = list(kernel.features(strings))
        subsequences = np.concatenate([batch.subsequences for batch in batches])
        order = np.argsort(subsequences)
        self._kernel, self._count = kernel, len(strings)
        self._bounds = run_offsets(subsequences[order])
        self._subsequences = pd.Index(subsequences[order[self._bounds[:-1]]])
        self._holders = np.concatenate(
            [batch.strings[batch.rows] for batch in batches]
        )[order]
        self._weights = np.concatenate([batch.weights for batch in batches])[order]
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel_values(strings))
        above_cutoff = eigenvalues > 1e-6 * eigenvalues[-1]
        self._whitening = eigenvectors[:, above_cutoff] / np.sqrt(
            eigenvalues[above_cutoff]
        )

    def kernel_values(self, strings: pa.Array) -> np.ndarray:
        """Return the kernel matrix between ``strings`` and the landmarks."""
        values = np.zeros((len(strings), self._count))
        for batch in self._kernel.features(strings):
            feature_ids = self._subsequences.get_indexer(batch.subsequences)
            matched = np.flatnonzero(feature_ids >= 0)
            counts = np.diff(self._bounds)[feature_ids[matched]]
            batch_entries = np.repeat(matched, counts)
            landmark_entries = concat_ranges(self._bounds[feature_ids[matched]], counts)
            cells = (
                batch.rows[batch_entries] * self._count
                + self._holders[landmark_entries]
            )
            size = len(batch.strings) * self._count
            sums = np.bincount(
                cells,
                batch.weights[batch_entries] * self._weights[landmark_entries],
                size,
            )
            values[batch.strings] = sums.reshape(-1, self._count)
        return values

    def embed(self, strings: pa.Array) -> np.ndarray:
        """Return Nyström features, whose inner products approximate the kernel and are exact for landmarks."""
        return self.kernel_values(strings) @ self._whitening

    def linear_function(self, coefficients: np.ndarray) -> KernelSum:
        """Return a callable equivalent to ``embed(strings) @ coefficients``."""
        contributions = (self._whitening @ coefficients)[self._holders] * self._weights
        return KernelSum(
            self._kernel,
            self._subsequences,
            np.add.reduceat(contributions, self._bounds[:-1]),
        )
