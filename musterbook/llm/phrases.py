"""Content-defined chunking of bytes into phrases, so identical byte ranges yield identical phrases at any offset.

Uses winnowing (Schleimer, Wilkerson and Aiken, 2003): out of every `stretch` consecutive n-grams, the one with the
smallest hash (the minimizer) is selected, and each phrase runs from one minimizer to the next. A window's first and
last minimizers depend only on its own bytes, so identical windows share the phrases in between, called their *core*.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from musterbook.llm.batches import flat, to_list_array, is_run_start, to_struct_array
from musterbook.llm.words import GOLDEN_RATIO, slice_hashes

# Each field has one element per phrase. Windows whose core starts with the phrase fall within the `size` bytes
# starting `lead` bytes before its `offset`; `lead_hash` is the hash of those leading bytes. `core` is the minimum
# number of phrases in those cores (0 if there is no such window), and `reach` is the number of phrases needed to
# cover a full window length starting at this phrase.
PHRASE_FIELD_TYPES = {
    "symbols": "long",
    "offset": "int",
    "lead": "int",
    "size": "int",
    "lead_hash": "long",
    "core": "int",
    "reach": "int",
}


@dataclass(frozen=True)
class Winnowing:
    window: int

    @property
    def gram(self) -> int:
        return min(8, max(1, self.window // 4))

    @property
    def stretch(self) -> int:
        return max(1, (self.window - self.gram) * 2 // 5)

    @property
    def core_bytes(self) -> int:
        """Minimum size of a window's core, in bytes."""
        return self.window - self.gram - 2 * self.stretch + 2

    def phrases(self, texts: pa.Array) -> pa.Array:
        """Split texts into phrases and return a struct with one list per field in `PHRASE_FIELD_TYPES`.

        Each text must be at least one window long. `symbols` holds the phrase hashes.
        """
        data, text_offsets = flat(texts)
        minimizers = self._choices(data)
        is_new_minimizer = is_run_start(minimizers)
        is_new_minimizer[text_offsets[:-1]] = True
        run_starts = np.flatnonzero(is_new_minimizer)
        rows = np.searchsorted(text_offsets, run_starts, side="right") - 1
        in_bounds = run_starts + self.stretch + self.gram - 1 <= text_offsets[rows + 1]
        run_starts = run_starts[in_bounds]
        rows = rows[in_bounds]

        starts = minimizers[run_starts]
        text_ends = text_offsets[rows + 1]
        indices = np.arange(len(starts))
        phrase_offsets = np.searchsorted(starts, text_offsets)
        window_ends = np.minimum(
            np.append(run_starts[1:], len(data)) - 1 + self.window, text_ends
        )
        last_stretch_starts = run_starts + self.window - self.gram - self.stretch + 1
        core_lengths = (
            np.searchsorted(run_starts, last_stretch_starts, side="right") - 1 - indices
        )
        fields = {
            "symbols": slice_hashes(
                data, starts, np.minimum(np.append(starts[1:], len(data)), text_ends)
            ),
            "offset": starts - text_offsets[rows],
            "lead": starts - run_starts,
            "size": window_ends - run_starts,
            "lead_hash": slice_hashes(data, run_starts, starts),
            "core": core_lengths * (run_starts + self.window <= text_ends),
            "reach": np.minimum(
                np.searchsorted(starts, starts + self.window), phrase_offsets[rows + 1]
            )
            - indices,
        }
        return to_struct_array(
            **{
                name: to_list_array(fields[name], phrase_offsets)
                for name in PHRASE_FIELD_TYPES
            }
        )

    def _choices(self, data: np.ndarray) -> np.ndarray:
        """Return the minimizer position for the `stretch` n-grams starting at each offset. Ties go to the leftmost."""
        padded = np.append(data, np.zeros(8, np.uint8))
        keys = np.ndarray(len(data), "<u8", padded, strides=1) << np.uint64(
            64 - 8 * self.gram
        )
        keys ^= keys >> np.uint64(29)
        keys *= np.uint64(GOLDEN_RATIO)
        keys.view("<u4")[::2] = np.arange(len(data))
        width = 1
        while width < self.stretch:
            step = min(width, self.stretch - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        return keys.view("<u4")[::2].astype(np.int64)
