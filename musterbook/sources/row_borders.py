"""Find row boundaries at which a large snapshot can be split for parallel parsing.

The file is scanned once, block by block, tracking only strings and brackets. The boundaries therefore match those a
JSON parser would find, regardless of the row contents or any other fields in the wrapper object.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

SCAN_BYTES = 4 << 20
ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
STRUCTURAL_BYTE_MASK = bytes(code in b'"[]{},' for code in range(256))

# Serialize this module with each task so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_split_offsets(
    file: pa.NativeFile, split_bytes: int, scan_bytes: int = SCAN_BYTES
) -> list[int]:
    """Return the offsets of the rows array's `[`, a row-separating comma roughly every `split_bytes`, and its `]`.

    Return an empty list if the file has no rows array or the array does not need splitting.
    """
    split_offsets: list[int] = []
    pending_offsets: list[int] = []
    array_depth = member_start = None
    for offsets, characters, depths in _scan_structural_chars(file, scan_bytes):
        if array_depth is None:
            array_depth = 1 if characters[0] == ord("[") else 2
            member_start = int(offsets[0])
        is_relevant = depths <= array_depth
        comma_indices = np.flatnonzero(
            (characters == ord(",")) & (depths == array_depth)
        )
        is_relevant[comma_indices[1:]] = (
            np.diff(offsets[comma_indices] // split_bytes) > 0
        )

        for offset, character, depth in np.column_stack([offsets, characters, depths])[
            is_relevant
        ].tolist():
            if depth < array_depth:
                member_start = offset
            elif character == ord("["):
                pending_offsets = (
                    [offset]
                    if array_depth == 1 or _is_rows_key(file, member_start + 1, offset)
                    else []
                )
            elif pending_offsets and character != ord(","):
                split_offsets = [*pending_offsets, offset]
                pending_offsets = []
            elif (
                pending_offsets
                and offset // split_bytes > pending_offsets[-1] // split_bytes
            ):
                pending_offsets.append(offset)
    return split_offsets if len(split_offsets) > 2 else []


def read_split(
    file: pa.NativeFile, array_start: int, start: int, end: int, array_end: int
) -> bytes:
    """Return the file content with its rows array limited to the rows between offsets `start` and `end`.

    The file is valid JSON if and only if all its splits are. A blank range indicates an extra comma, which an empty
    array would mask, so it returns empty bytes that fail to parse.
    """
    row_bytes = file.read_at(end - start - 1, start + 1)
    return (
        file.read_at(array_start + 1, 0)
        + row_bytes
        + file.read_at(file.size() - array_end, array_end)
        if row_bytes.strip()
        else b""
    )


def _scan_structural_chars(
    file: pa.NativeFile, scan_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the offsets, characters and depths of brackets and commas outside strings. Brackets get the inner depth."""
    quote_count = depth = 0
    is_escaped = False
    for start in range(0, file.size(), scan_bytes):
        block = file.read_at(scan_bytes, start)
        block = ESCAPE_PATTERN.sub(b"__", b"_" + block[1:] if is_escaped else block)
        is_escaped = block.endswith(b"\\")

        positions = np.flatnonzero(
            np.frombuffer(block.translate(STRUCTURAL_BYTE_MASK), bool)
        )
        characters = np.frombuffer(block, np.uint8)[positions]
        is_quote = characters == ord('"')
        is_outside_string = ~is_quote & ((quote_count + np.cumsum(is_quote)) % 2 == 0)
        quote_count += np.count_nonzero(is_quote)
        if is_outside_string.any():
            characters = characters[is_outside_string]
            opens, closes = (
                np.isin(characters, list(brackets)).astype(int)
                for brackets in (b"[{", b"]}")
            )
            depths = depth + np.cumsum(opens - closes)
            depth = depths[-1]
            yield start + positions[is_outside_string], characters, depths + closes


def _is_rows_key(file: pa.NativeFile, start: int, end: int) -> bool:
    """Return whether the text before a value is the key `rows`, allowing for JSON escapes and whitespace."""
    try:
        return "rows" in json.loads(b"{" + file.read_at(end - start, start) + b"0}")
    except ValueError:
        return False
