"""Unicode script detection and tokenization of texts into single-script words."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from musterbook.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    decoded,
    is_run_start,
)
from musterbook.llm.words import Words

# Unicode blocks of the most common scripts, as inclusive code point ranges. Other letters map to `OTHER_SCRIPT`.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
NUM_SCRIPTS = OTHER_SCRIPT + 1
COMBINING_MARK_FLAG = 0x80


@dataclass(frozen=True)
class ScriptWords(Words):
    """Lowercase UTF-32 words with their script ids (`scripts`) and letter counts (`letters`). `starts` and `ends`
    are character offsets within each word's source text."""

    ends: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id.

    Letters map to their script id, combining marks to that id plus `COMBINING_MARK_FLAG`, and everything else to 0.
    """
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    table = np.char.isalpha(characters) * np.uint8(OTHER_SCRIPT)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        code_points = np.concatenate(
            [np.arange(first, last + 1) for first, last in blocks]
        )
        is_letter = table[code_points] > 0
        table[code_points[is_letter]] = script_id
        table[
            [
                code
                for code in code_points[~is_letter]
                if unicodedata.category(chr(code))[0] == "M"
            ]
        ] = (script_id + COMBINING_MARK_FLAG)
    return table


def split_by_script(texts: pa.Array, script_table: np.ndarray) -> ScriptWords:
    """Split texts into words, each a run of letters and combining marks from a single script."""
    # The dotted capital I is the only letter that lowercases to two characters.
    lowercased = [text.replace("İ", "i").lower() for text in decoded(texts)]
    text_offsets = lengths_to_offsets([len(text) for text in lowercased])
    code_points = np.frombuffer(
        "".join([*lowercased, " "]).encode("utf-32-le"), np.uint32
    )
    char_classes = script_table.take(code_points)
    script_ids = char_classes & (COMBINING_MARK_FLAG - 1)
    is_boundary = is_run_start(script_ids)
    is_boundary[text_offsets] = True

    run_starts = np.flatnonzero(is_boundary)
    is_word = script_ids[run_starts[:-1]] > 0
    starts = run_starts[:-1][is_word]
    ends = run_starts[1:][is_word]
    mark_positions = np.flatnonzero(char_classes >= COMBINING_MARK_FLAG)
    word_offsets = np.searchsorted(starts, text_offsets)
    base_offsets = np.repeat(text_offsets[:-1], np.diff(word_offsets))
    return ScriptWords(
        values=to_binary_array(
            code_points[char_classes > 0], lengths_to_offsets(ends - starts)
        ),
        bounds=word_offsets,
        starts=starts - base_offsets,
        ends=ends - base_offsets,
        scripts=script_ids[starts],
        letters=ends
        - starts
        - (
            np.searchsorted(mark_positions, ends)
            - np.searchsorted(mark_positions, starts)
        ),
    )
