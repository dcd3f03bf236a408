"""Line-level text features that apply to any language with whitespace-delimited words."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from musterbook.llm.batches import flat, row_sums, offsets_to_row_indices, is_run_start
from musterbook.llm.words import RangeHasher, mix64, split_words

# Upper bin edges used to discretize the features. Each bin has its own weight.
RATIO_BIN_EDGES = (0, 0.01, 0.03, 0.06, 0.12, 0.25, 0.4, 0.6, 0.8)
BOOLEAN_BIN_EDGES = (0,)
FEATURE_BINS = {
    "words": (1, 2, 4, 8, 16, 32, 64, 128, 256),
    "word_length": (2, 3, 4, 5, 6, 7, 8, 10, 14),
    "capitals": RATIO_BIN_EDGES,
    "digits": RATIO_BIN_EDGES,
    "punctuation": RATIO_BIN_EDGES,
    "symbols": RATIO_BIN_EDGES,
    "short_words": RATIO_BIN_EDGES,
    "repeated_words": RATIO_BIN_EDGES,
    "stuttered_words": RATIO_BIN_EDGES,
    "ends_sentence": BOOLEAN_BIN_EDGES,
    "starts_small": BOOLEAN_BIN_EDGES,
    "repeats_line": BOOLEAN_BIN_EDGES,
}
NUM_BINS = 1 + max(map(len, FEATURE_BINS.values()))

PUNCTUATION = ".,;:?'\"()-"
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": PUNCTUATION,
    "symbols": "".join(sorted(set(string.punctuation) - set(PUNCTUATION))),
}


@dataclass(frozen=True)
class LineFeatures:
    """Features of the non-blank lines in a batch of texts.

    Attributes:
        bounds: Offsets of each text into the line arrays.
        numbers: Zero-based line numbers within each text, counting blank lines.
        lengths: Number of non-whitespace characters per line.
        bins: Bin index of each feature, per line.
    """

    bounds: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    bins: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    data, text_offsets = flat(texts)
    words = split_words(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    word_text_indices = offsets_to_row_indices(words.bounds)
    newlines_before = np.searchsorted(newlines, words.starts)
    first_word_indices = np.flatnonzero(
        is_run_start(word_text_indices, newlines_before)
    )
    line_text_indices = word_text_indices[first_word_indices]
    line_word_offsets = np.append(first_word_indices, len(words.starts))

    word_bytes, word_byte_offsets = flat(words.values)
    line_byte_offsets = word_byte_offsets[line_word_offsets]
    lengths = np.maximum(_count_flags(word_bytes & 0xC0 != 0x80, line_byte_offsets), 1)
    n_words = np.diff(line_word_offsets)
    features = {
        "words": n_words,
        "word_length": lengths / n_words,
        **{
            name: _count_flags(_character_mask(word_bytes, chars), line_byte_offsets)
            / lengths
            for name, chars in CHARACTER_CLASSES.items()
        },
        "short_words": row_sums(np.diff(word_byte_offsets) <= 3, line_word_offsets)
        / n_words,
        "ends_sentence": _character_mask(word_bytes[line_byte_offsets[1:] - 1], '.?!"'),
        "starts_small": _character_mask(
            word_bytes[line_byte_offsets[:-1]], string.ascii_lowercase
        ),
        **_compute_repetition_features(
            words.numbered()[0], line_word_offsets, line_text_indices
        ),
    }
    return LineFeatures(
        bounds=np.searchsorted(first_word_indices, words.bounds),
        numbers=newlines_before[first_word_indices]
        - np.searchsorted(newlines, text_offsets[line_text_indices]),
        lengths=lengths,
        bins=np.stack(
            [
                np.searchsorted(edges, features[name])
                for name, edges in FEATURE_BINS.items()
            ],
            1,
        ).astype("u1"),
    )


def _compute_repetition_features(
    word_ids: np.ndarray, line_word_offsets: np.ndarray, line_text_indices: np.ndarray
) -> dict[str, np.ndarray]:
    n_words = np.diff(line_word_offsets)
    line_word_keys = (
        offsets_to_row_indices(line_word_offsets) * len(word_ids) + word_ids
    )
    text_line_keys = (
        RangeHasher(mix64(word_ids))(line_word_offsets[:-1], line_word_offsets[1:])
        + line_text_indices
    )
    is_duplicate_line = np.ones(len(n_words), bool)
    is_duplicate_line[np.unique(text_line_keys, return_index=True)[1]] = False
    return {
        "repeated_words": row_sums(
            ~is_run_start(np.sort(line_word_keys)), line_word_offsets
        )
        / n_words,
        "stuttered_words": row_sums(~is_run_start(line_word_keys), line_word_offsets)
        / n_words,
        "repeats_line": is_duplicate_line,
    }


def _character_mask(byte_values: np.ndarray, characters: str) -> np.ndarray:
    return np.frombuffer(
        byte_values.tobytes().translate(
            bytes(chr(code) in characters for code in range(256))
        ),
        bool,
    )


def _count_flags(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
