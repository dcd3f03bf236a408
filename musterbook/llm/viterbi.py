"""Batched Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np

from musterbook.llm.batches import iter_ranges_in_lockstep, chunk_offsets

CHUNK_WORDS = 128


def decode_best_spans(
    scores: np.ndarray,
    word_ids: np.ndarray,
    bounds: np.ndarray,
    penalty: int,
    piece_words: int = CHUNK_WORDS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-scoring labelling of each sequence, as span bounds in `word_ids` and span labels.

    `scores[word_id, label]` are 16-bit integers. Ties favor keeping the current label, then the lowest label.
    """
    path_scores = _compute_relative_path_scores(
        scores, word_ids, bounds, penalty, piece_words
    )
    best_labels = path_scores.argmax(axis=1)
    is_nonempty = np.diff(bounds) > 0
    first = bounds[:-1][is_nonempty]
    last = bounds[1:][is_nonempty] - 1
    # Backtrack each span until its label trails the best path by more than the switch penalty.
    is_dominated = path_scores < -penalty
    dominated_run_ends = np.append(
        -1, np.flatnonzero((is_dominated & ~np.roll(is_dominated, -1, axis=0)).T)
    )

    label_at_start = np.full(len(word_ids), -1)
    while len(last):
        label = best_labels[last]
        label_offset = label * len(word_ids)
        start = np.maximum(
            dominated_run_ends[
                np.searchsorted(dominated_run_ends, label_offset + last) - 1
            ]
            + 1
            - label_offset,
            first,
        )
        label_at_start[start] = label
        first, last = first[start > first], start[start > first] - 1
    starts = np.flatnonzero(label_at_start >= 0)
    return np.append(starts, len(word_ids)), label_at_start[starts]


def _compute_relative_path_scores(
    scores: np.ndarray,
    word_ids: np.ndarray,
    bounds: np.ndarray,
    penalty: int,
    piece_words: int,
) -> np.ndarray:
    """Score the best path ending at each word and label, relative to that word's best and clipped at `-penalty - 1`.

    Long sequences are split into chunks that run in parallel from speculative initial scores. Chunks whose initial
    scores were wrong are recomputed. This is exact and converges quickly, because relative scores soon become
    independent of the initial state (Maleki et al., 2014).
    """
    chunk_bounds = chunk_offsets(bounds, piece_words)
    starts = chunk_bounds[:-1]
    lengths = np.diff(chunk_bounds)
    continuation_chunks = np.flatnonzero(~np.isin(starts, bounds))
    path_scores = np.zeros((len(word_ids), scores.shape[1]), np.int16)
    initial_scores = np.zeros((len(starts), scores.shape[1]), np.int16)

    def forward_step(positions: np.ndarray, previous_scores: np.ndarray) -> None:
        totals = np.maximum(previous_scores, -penalty) + scores.take(
            word_ids[positions], axis=0
        )
        path_scores[positions] = np.maximum(
            totals - totals.max(axis=1, keepdims=True), -penalty - 1
        )

    pending = np.arange(len(starts))
    while len(pending):
        forward_step(starts[pending], initial_scores[pending])
        for positions in iter_ranges_in_lockstep(starts[pending], lengths[pending] - 1):
            forward_step(positions + 1, path_scores.take(positions, axis=0))
        pending = continuation_chunks[
            (
                initial_scores[continuation_chunks]
                != path_scores[starts[continuation_chunks] - 1]
            ).any(axis=1)
        ]
        initial_scores[pending] = path_scores[starts[pending] - 1]
    return path_scores
