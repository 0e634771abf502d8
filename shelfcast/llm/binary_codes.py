"""64-bit binary codes for vectors, with exact Hamming radius search."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from shelfcast.llm import arrays

BITS = 64


class Rotation(NamedTuple):
    """The mean vector (``centre``) and the projection (``axes``) for sign-based binary encoding."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, num_iterations: int = 30) -> Self:
        """Fit a rotation of the principal components that minimizes binary quantization error.

        Implements iterative quantization (ITQ; Gong and Lazebnik, 2011).
        """
        mean = sample.sum(axis=0) / max(len(sample), 1)
        centred = sample - mean
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -BITS:]
        projected = centred @ components
        rotation = np.random.default_rng(0).normal(size=(components.shape[1], BITS))
        for _ in range(num_iterations if centred.any() else 0):
            signs = np.where(projected @ rotation > 0, 1.0, -1.0)
            u, _, vh = np.linalg.svd(projected.T @ signs, full_matrices=False)
            rotation = u @ vh
        return cls(mean, components @ rotation)

    def row_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean from ``vectors`` and encode them for indexing."""
        return self.query_codes(vectors - self.centre)

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode queries uncentred, since shifting all rows preserves inner product rankings."""
        return np.packbits(vectors @ self.axes > 0, axis=1).view(np.uint64).ravel()


class MultiIndex:
    """Multi-index hashing over m substrings of each code (Norouzi, Punjani and Fleet, 2012).

    Two codes within a radius of m * r + a differ in at most r bits in one of the first a + 1
    substrings, or in at most r - 1 bits in one of the others. Probing those radii finds all matches.
    """

    def __init__(self, codes: np.ndarray):
        num_substrings = int(np.ceil(BITS / np.log2(max(len(codes), 256))))
        bounds = np.linspace(0, BITS, num_substrings + 1).astype(int).tolist()
        self._tables = [
            _SubstringIndex(codes, low, high - low) for low, high in pairwise(bounds)
        ]

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the sorted indices of rows within Hamming distance ``radius`` of ``code``."""
        substring_radius, remainder = divmod(radius, len(self._tables))
        matches = [
            table.probe(code, substring_radius - (i > remainder), radius)
            for i, table in enumerate(self._tables)
        ]
        rows = np.sort(np.concatenate(matches))
        return rows[arrays.run_start_mask(rows)]


class _SubstringIndex:
    """An index of rows bucketed by one substring of their codes."""

    def __init__(self, codes: np.ndarray, shift: int, num_bits: int):
        self._shift = shift
        self._mask = (1 << num_bits) - 1
        keys = ((codes >> shift) & self._mask).astype(np.int64)
        self._rows = np.argsort(keys).astype(np.int32)
        self._codes = codes[self._rows]
        self._sizes = np.bincount(keys, minlength=1 << num_bits)
        self._starts = arrays.lengths_to_offsets(self._sizes)
        popcounts = np.bitwise_count(np.arange(1 << num_bits))
        self._flips = np.argsort(popcounts, kind="stable")
        self._flips_below = arrays.lengths_to_offsets(
            np.bincount(popcounts, minlength=BITS + 1)
        )

    def probe(self, code: np.uint64, substring_radius: int, radius: int) -> np.ndarray:
        """Find rows within ``substring_radius`` of ``code`` on this substring and ``radius`` overall."""
        key = int(code >> self._shift) & self._mask
        buckets = key ^ self._flips[: self._flips_below[substring_radius + 1]]
        slots = arrays.concat_ranges(self._starts[buckets], self._sizes[buckets])
        return self._rows[slots[np.bitwise_count(self._codes[slots] ^ code) <= radius]]
