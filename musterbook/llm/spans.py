"""Merge and remove half-open word or byte ranges in a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from musterbook.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flat,
    to_list_array,
    row_sums,
    offsets_to_row_indices,
    to_struct_array,
)

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Spans:
    """Sorted, non-overlapping, non-adjacent ranges, each relative to the start of its own text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def merged(
        cls, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray
    ) -> Spans:
        """Merge overlapping or adjacent ranges in texts of the given `sizes`. `rows` holds each range's text index."""
        text_offsets = lengths_to_offsets(sizes + 1)
        starts = text_offsets[rows] + np.maximum(starts, 0)
        ends = text_offsets[rows] + np.minimum(ends, sizes[rows])
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_new_span = starts > np.append(-1, max_ends)[:-1]
        span_offsets = np.searchsorted(starts[is_new_span], text_offsets)
        base_offsets = text_offsets[offsets_to_row_indices(span_offsets)]
        return cls(
            starts[is_new_span] - base_offsets,
            max_ends[np.roll(is_new_span, -1)] - base_offsets,
            span_offsets,
        )

    @classmethod
    def from_lists(cls, ranges: pa.Array, sizes: np.ndarray) -> Spans:
        """Build merged spans from one list of (`start`, `end`) structs per text. Null lists are treated as empty."""
        rows = np.repeat(
            np.arange(len(ranges)), pc.list_value_length(ranges).fill_null(0).to_numpy()
        )
        starts, ends = (
            ranges.flatten().field(name).to_numpy() for name in ("start", "end")
        )
        return cls.merged(rows, starts, ends, sizes)

    def covered(self) -> np.ndarray:
        """Return the total span length for each text."""
        return row_sums(self.ends - self.starts, self.bounds)

    def to_lists(self) -> pa.Array:
        return to_list_array(
            to_struct_array(start=self.starts, end=self.ends), self.bounds
        )

    def cut_from(self, texts: pa.Array) -> pa.Array:
        """Return the texts with the bytes covered by the spans removed."""
        data, text_offsets = flat(texts)
        base_offsets = text_offsets[offsets_to_row_indices(self.bounds)]
        boundaries = np.concatenate(
            [
                [0],
                np.column_stack(
                    [base_offsets + self.starts, base_offsets + self.ends]
                ).ravel(),
                [len(data)],
            ]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        return to_binary_array(
            data[keep_mask], lengths_to_offsets(np.diff(text_offsets) - self.covered())
        )
