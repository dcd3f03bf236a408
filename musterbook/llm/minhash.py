"""Word shingles, their circulant MinHash signatures (Li and Li, 2022), and exact comparison of shingle sets."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from musterbook.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    is_run_start,
)
from musterbook.llm.words import RangeHasher, mix64, split_words

# Odd multipliers from the MurmurHash3 and xxHash finalizers that define the two permutations of the 32-bit integers.
INITIAL_PERMUTATION = (0x85EBCA6B, 0xC2B2AE35)
SHIFTED_PERMUTATION = (0x9E3779B1, 0x85EBCA77)
CACHED_SHINGLES = 1 << 16


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `shingle_size`-word shingles, and per-text offsets.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shorter text with at least one word yields one shingle.
    """
    words = split_words(texts, lower=True)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    offsets = lengths_to_offsets(n_shingles)
    shingles = RangeHasher(words.hashes())(
        starts, starts + np.repeat(np.minimum(n_words, shingle_size), n_shingles)
    )
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][n_shingles > 0]] = True
    return shingles[is_first], lengths_to_offsets(row_sums(is_first, offsets))


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures of length `bands * rows`, computed from only two permutations.

    The first is applied to the shingles once. Value k is their minimum under the second, circularly shifted by k.
    Sets with similarity s share no band with probability (1 - s^rows)^bands: by default, 2 in a million at 0.75.
    """

    bands: int = 48
    rows: int = 5

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the signature matrix, one column per set. Columns of empty sets hold the maximum uint32 value."""
        signatures = np.full(
            (self.bands * self.rows, len(offsets) - 1),
            np.iinfo(np.uint32).max,
            np.uint32,
        )
        permuted = _permute_in_place(shingles.astype(np.uint32), INITIAL_PERMUTATION)
        for chunk_start in range(0, len(permuted), CACHED_SHINGLES):
            chunk = permuted[chunk_start : chunk_start + CACHED_SHINGLES]
            chunk_offsets = np.clip(offsets - chunk_start, 0, len(chunk))
            set_indices = np.flatnonzero(np.diff(chunk_offsets))
            min_hashes = [
                np.minimum.reduceat(
                    _permute_in_place(chunk - np.uint32(shift), SHIFTED_PERMUTATION),
                    chunk_offsets[set_indices],
                )
                for shift in range(1, len(signatures) + 1)
            ]
            signatures[:, set_indices] = np.minimum(
                signatures[:, set_indices], min_hashes
            )
        return signatures

    def band_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys, one row per set. Each key hashes a band's index and signature values."""
        banded = self.signatures(shingles, offsets).reshape(
            self.bands, self.rows, len(offsets) - 1
        )
        keys = mix64(np.arange(self.bands))[:, None]
        for row in range(self.rows):
            keys = mix64(keys + banded[:, row])
        return np.ascontiguousarray(keys.T).view(np.int64)


def merge_similar(
    shingles: np.ndarray, offsets: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return new labels, merging those of any two sets that meet the Jaccard `threshold` into the smallest label.

    Two sets are intersected only if their labels still differ and each has enough shared shingles (those that also
    occur in some other set) to meet the threshold.
    """

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    sizes = np.diff(offsets)
    n_shared = row_sums(is_shared, offsets)
    shared_ids = shingle_ids[is_shared]
    shared_offsets = lengths_to_offsets(n_shared)

    labels = labels.copy()
    candidates = np.flatnonzero(meets_threshold(n_shared, sizes + n_shared))
    for next_index, row in enumerate(candidates[:-1], 1):
        others = candidates[next_index:]
        max_overlap = np.minimum(n_shared[others], n_shared[row])
        others = others[
            (labels[others] != labels[row])
            & meets_threshold(max_overlap, sizes[others] + sizes[row])
        ]
        if len(others):
            in_current_set = np.zeros(len(counts), bool)
            in_current_set[
                shared_ids[shared_offsets[row] : shared_offsets[row + 1]]
            ] = True
            other_shingle_ids = shared_ids[
                concat_ranges(shared_offsets[others], n_shared[others])
            ]
            overlap = row_sums(
                in_current_set[other_shingle_ids], lengths_to_offsets(n_shared[others])
            )
            labels_to_merge = labels[
                np.append(
                    others[meets_threshold(overlap, sizes[others] + sizes[row])], row
                )
            ]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _permute_in_place(values: np.ndarray, multipliers: tuple[int, int]) -> np.ndarray:
    """Apply a bijective hash to 32-bit integers, in place."""
    values *= np.uint32(multipliers[0])
    values ^= values >> np.uint32(15)
    values *= np.uint32(multipliers[1])
    return values
