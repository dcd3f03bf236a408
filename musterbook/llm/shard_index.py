"""Word-level suffix array over one shard of training texts, with vectorized lookup of test suffixes."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from musterbook.llm.batches import offsets_to_row_indices, is_run_start
from musterbook.llm.words import Words

# Words are compared `STRIDE` at a time. The two terminators differ so that no match extends past the end of a text.
STRIDE = 4
END_OF_DOCUMENT, END_OF_ITEM = 0, -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative `symbols` by prefix doubling (Manber and Myers).

    The first pass sorts by as many symbols as fit in one int64 key. Later passes re-sort only the tied suffixes.
    """
    size = len(symbols)
    bits_per_symbol = int(symbols.max(initial=0) + 1).bit_length()
    prefix_length = 63 // bits_per_symbol
    padded = np.append(symbols + 1, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + size]

    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[order]]
        is_new_key = is_run_start(keys[order])
        ranks[suffix_array[tied]] = np.maximum.accumulate(tied * is_new_key) + 1
        tied = tied[~(is_new_key & np.roll(is_new_key, -1))]
        keys = (
            ranks[suffix_array[tied]] * (size + 1)
            + ranks[np.minimum(suffix_array[tied] + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


class ShardIndex:
    """Index for finding suffixes of test `items` in `documents`. A word, and the suffix starting at it, is
    identified by its index in the corresponding `Words`."""

    def __init__(self, documents: Words, items: Words) -> None:
        word_ids, vocabulary = documents.numbered()
        self._text, _ = _add_terminators(
            word_ids + 1, documents.bounds, END_OF_DOCUMENT
        )
        self._suffixes = build_suffix_array(self._text[:-STRIDE])
        self._word_at = np.cumsum(self._text != END_OF_DOCUMENT) - 1

        item_word_ids, item_vocabulary = items.numbered()
        id_mapping = np.full(len(item_vocabulary) + 1, len(vocabulary) + 1)
        id_mapping[
            pc.index_in(vocabulary, item_vocabulary).fill_null(-1).to_numpy()
        ] = (np.arange(len(vocabulary)) + 1)
        self._items, self._item_places = _add_terminators(
            id_mapping[item_word_ids], items.bounds, END_OF_ITEM
        )

    def longest_matches(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the length, in words, of each test suffix's longest prefix that occurs in the shard."""
        item_starts = self._item_places[suffixes]
        max_lengths = np.full(len(suffixes), len(self._items))
        insertion_points = self._bisect(item_starts, max_lengths, past_equal=False)
        neighbors = (
            self._suffixes.take(insertion_points + offset, mode="clip")
            for offset in (-1, 0)
        )
        return np.maximum(
            *(
                self._common_words(text_starts, item_starts, max_lengths)
                for text_starts in neighbors
            )
        )

    def slots(
        self, suffixes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array index and match count for the leading `lengths` words of each test suffix."""
        item_starts = self._item_places[suffixes]
        lower_bounds = self._bisect(item_starts, lengths, past_equal=False)
        return (
            lower_bounds,
            self._bisect(item_starts, lengths, past_equal=True) - lower_bounds,
        )

    def words_at(self, indices: np.ndarray) -> np.ndarray:
        """Map suffix array indices to the indices of the document words where those suffixes start."""
        return self._word_at[self._suffixes[indices]]

    def _bisect(
        self, item_starts: np.ndarray, lengths: np.ndarray, past_equal: bool
    ) -> np.ndarray:
        low = np.zeros(len(item_starts), np.int64)
        high = np.full(len(item_starts), len(self._suffixes))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            text_start = self._suffixes[middle]
            item_start = item_starts[active]
            length = lengths[active]
            match_lengths = self._common_words(text_start, item_start, length)
            is_smaller = (
                self._text[text_start + match_lengths]
                < self._items[item_start + match_lengths]
            )
            is_before = np.where(match_lengths == length, past_equal, is_smaller)
            low[active[is_before]] = middle[is_before] + 1
            high[active[~is_before]] = middle[~is_before]
        return low

    def _common_words(
        self, text_starts: np.ndarray, item_starts: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        text = sliding_window_view(self._text, STRIDE)
        items = sliding_window_view(self._items, STRIDE)
        lengths = np.zeros(len(item_starts), np.int64)
        active = np.flatnonzero(self._text[text_starts] == self._items[item_starts])
        while len(active):
            is_equal = (
                text[text_starts[active] + lengths[active]]
                == items[item_starts[active] + lengths[active]]
            )
            all_equal = is_equal.all(axis=1)
            lengths[active] += np.where(all_equal, STRIDE, is_equal.argmin(axis=1))
            active = active[all_equal & (lengths[active] < max_lengths[active])]
        return np.minimum(lengths, max_lengths)


def _add_terminators(
    symbols: np.ndarray, offsets: np.ndarray, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a terminator after each text and pad the end with a stride of terminators.

    Returns the padded array and the positions of the original symbols in it.
    """
    positions = np.arange(len(symbols)) + offsets_to_row_indices(offsets)
    padded = np.full(len(symbols) + len(offsets) + STRIDE, terminator, np.int64)
    padded[positions] = symbols
    return padded, positions
