"""Split batches of texts into words and hash word ranges without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from musterbook.llm.batches import to_binary_array, flat

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The words in a batch: their `values`, each text's `bounds` in `values`, and word byte offsets (`starts`)."""

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's id and the dictionary of distinct words."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_ids, distinct_words = self.numbered()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words.to_numpy(False)),
            np.uint64,
            len(distinct_words),
        )[word_ids]


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts into words on the bytes in `separators`. If `lower` is set, lowercase ASCII letters only."""
    data, text_bounds = flat(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[text_bounds] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]

    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    starts = np.flatnonzero(is_word_start)
    values = to_binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return Words(values, np.searchsorted(starts, text_bounds), starts)


def slice_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a signed 64-bit hash of each slice separately. Use `RangeHasher` for heavily overlapping slices."""
    view = memoryview(values)
    hashes = (
        xxhash.xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit permutation in which each output bit depends on every input bit."""
    values = values.astype(np.uint64) + np.uint64(GOLDEN_RATIO)
    for shift, factor in zip((30, 27), MIX_FACTORS):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


class RangeHasher:
    """Polynomial hash that uses prefix sums to hash any range of a sequence of 64-bit hashes in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._powers = np.full(len(hashes) + 1, GOLDEN_RATIO, np.uint64).cumprod()
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self._powers[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a signed hash of each range that depends only on its contents."""
        inverse_scale = np.uint64(pow(int(self._powers[-1]), -1, 1 << 64))
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * inverse_scale
        ).view(np.int64)
