"""NumPy helpers for processing Arrow batches of text on executors.

Ragged arrays are stored as flat values plus offsets (also called *bounds*): row `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MAX_SLICE_BYTES = 2 << 20


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies `kernel` to size-bounded slices of a binary text column and any extra columns."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _compute_slices(columns[0]):
                yield kernel(*(column[row_slice] for column in columns))

    # Mark as nondeterministic so that the optimizer doesn't duplicate the call in every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `MAX_SLICE_BYTES` of `text`, not counting its last row."""
    for batch in batches:
        for row_slice in _compute_slices(batch["text"]):
            yield batch[row_slice]


def _compute_slices(texts: pa.Array) -> list[slice]:
    starts = np.flatnonzero(
        is_run_start(flat(texts)[1][:-1] // MAX_SLICE_BYTES)
    ).tolist() or [0]
    return [slice(*endpoints) for endpoints in pairwise([*starts, len(texts)])]


def flat(rows: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's flat values, viewed as `dtype`, and its row offsets."""
    if not len(rows):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    rows = rows.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = rows.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and row offsets. This is the inverse of `flat`."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decoded(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range `i` begins at `starts[i]` and has `lengths[i]` values spaced `step` apart."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + step * np.arange(
        offsets[-1]
    )


def chunk_offsets(offsets: np.ndarray, chunk_size: int) -> np.ndarray:
    """Return offsets that split each row into chunks of at most `chunk_size` values. Empty rows have no chunks."""
    return np.append(
        concat_ranges(offsets[:-1], -(-np.diff(offsets) // chunk_size), chunk_size),
        offsets[-1],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first position and every position that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def iter_ranges_in_lockstep(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Iterate over ranges in lockstep: step `i` yields `start + i` for every range longer than `i`."""
    order = np.argsort(-lengths)
    starts = starts[order]
    negated_lengths = -lengths[order]
    for step, num_active in enumerate(
        np.searchsorted(negated_lengths, -np.arange(lengths.max(initial=0)))
    ):
        yield starts[:num_active] + step
