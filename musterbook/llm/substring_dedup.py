"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences include every value modulo the period. For any two
start positions, some shift within one period therefore aligns both with a cover position. Hashing an *anchor* of
`window - period + 1` words at only those positions (6 out of every 31) is enough to find every shared window.
Matching anchors are then extended to the exact match boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from musterbook.llm.batches import (
    flat,
    concat_ranges,
    offsets_to_row_indices,
    is_run_start,
    split_batches,
    to_struct_array,
    make_text_udf,
)
from musterbook.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_bytes,
    join_document_results,
)
from musterbook.llm.extension import MatchRule, repeated_spans
from musterbook.llm.ordering import range_sort
from musterbook.llm.spans import SPANS_SCHEMA, Spans
from musterbook.llm.words import RangeHasher, split_words
from musterbook.workspace import stored

WINDOW_WORDS = 50

# Perfect difference sets (Singer, 1938), keyed by period. These are the smallest possible difference covers.
DIFFERENCE_SETS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}


@dataclass(frozen=True)
class AnchorConfig:
    window: int

    @property
    def period(self) -> int:
        """The largest period for which the anchor is longer than a third of the window."""
        return max(
            period for period in DIFFERENCE_SETS if 3 * (period - 1) < 2 * self.window
        )

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate passages, adding `n_words`, `n_removed`, `removed_spans` (word offsets) and `kept_text`.

    Words are split on ASCII whitespace. A word and its trailing whitespace are removed if it is part of `window`
    consecutive words that also occur in the original text of a document with a smaller `doc_id`. The rest of the
    text is unchanged. Words are compared by their 64-bit hashes.

    Null text stays null and has no words. Rows with the same id are not deduplicated against each other, so duplicate
    rows get identical results. Null ids sort last. Texts are searched in full, regardless of length.
    Empty input returns no rows, and input columns with the same name as an output are overwritten.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    remove_spans_udf = make_text_udf(
        _remove_word_spans,
        f"n_words long, n_removed long, removed_spans {SPANS_SCHEMA}, kept_text binary",
    )

    def build_result(matches: Column) -> Column:
        return remove_spans_udf(text_bytes(), matches["spans"])

    deduplicated = join_document_results(
        documents,
        _find_repeats(select_keyed_texts(documents), AnchorConfig(window)),
        build_result,
    )
    return deduplicated.withColumn(
        "kept_text", when(col("text").isNotNull(), col("kept_text").cast("string"))
    )


@stored
def _find_repeats(texts: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    rule = MatchRule(
        anchoring.window,
        anchoring.anchor,
        earlier_only=True,
        symbols=_word_hashes,
        dtype=np.uint64,
    )
    return repeated_spans(_find_candidate_sites(texts, anchoring), texts, rule)


@stored
def _find_candidate_sites(texts: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    """Find the sites whose anchor may also occur in another document.

    Range partitioning avoids skew by spreading even the most frequent anchor across partitions.
    """
    site_schema = "doc long, variant long, position long"
    anchors = texts.mapInArrow(
        partial(_hash_anchors, anchoring), f"anchor long, context long, {site_schema}"
    )
    candidates = range_sort(anchors, "anchor", "context", "doc").mapInArrow(
        _classify_sites, f"{site_schema}, settled boolean"
    )
    position = col("position")
    return candidates.withColumns(
        {"start": position - anchoring.period + 1, "end": position + anchoring.window}
    )


def _hash_anchors(
    anchoring: AnchorConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash the anchor and its `context` (all words in the windows that contain it) at each cover position."""
    for batch in split_batches(batches):
        hashes, offsets = _word_hashes(batch["text"])
        n_words = np.diff(offsets)
        n_positions = np.where(
            n_words >= anchoring.window, n_words - anchoring.anchor + 1, 0
        )
        positions = concat_ranges(np.zeros_like(n_positions), n_positions)
        in_cover = np.isin(
            np.arange(anchoring.period), DIFFERENCE_SETS[anchoring.period]
        )[positions % anchoring.period]
        rows, positions = (
            np.repeat(np.arange(len(batch)), n_positions)[in_cover],
            positions[in_cover],
        )

        hasher = RangeHasher(hashes)
        starts = offsets[rows] + positions
        context_starts = np.maximum(starts - anchoring.period + 1, offsets[rows])
        yield pa.record_batch(
            {
                "anchor": hasher(starts, starts + anchoring.anchor),
                "context": hasher(
                    context_starts,
                    np.minimum(starts + anchoring.window, offsets[rows + 1]),
                ),
                **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
                "position": positions,
            }
        )


def _classify_sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the sites that are confirmed duplicates (`settled`) or need match extension.

    A site is confirmed if an earlier document has the same full context. Other sites need extension only if their
    anchor occurs in multiple contexts and multiple documents, or might do so across a batch boundary.
    """
    for batch in batches:
        anchors, contexts, docs = (
            batch[name].to_numpy() for name in ("anchor", "context", "doc")
        )
        is_new_anchor = is_run_start(anchors)
        is_new_context = is_run_start(anchors, contexts)
        is_confirmed = docs > docs[is_new_context][np.cumsum(is_new_context) - 1]

        run_starts = np.flatnonzero(is_new_anchor)
        has_multiple_docs = np.minimum.reduceat(docs, run_starts) < np.maximum.reduceat(
            docs, run_starts
        )
        needs_extension = has_multiple_docs & (
            np.add.reduceat(is_new_context, run_starts, dtype=np.int64) > 1
        )
        needs_extension[[0, -1]] = True
        sites = batch.select([*DOCUMENT_KEY, "position"]).append_column(
            "settled", pa.array(is_confirmed)
        )
        yield sites.filter(is_confirmed | needs_extension[np.cumsum(is_new_anchor) - 1])


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes(), words.bounds


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words, (data, text_offsets) = split_words(texts), flat(texts)
    removed = Spans.from_lists(spans, np.diff(words.bounds))
    rows = offsets_to_row_indices(removed.bounds)
    word_starts = np.append(words.starts, len(data))

    def to_byte_offsets(word_indices: np.ndarray) -> np.ndarray:
        return (
            np.minimum(
                word_starts[words.bounds[rows] + word_indices], text_offsets[rows + 1]
            )
            - text_offsets[rows]
        )

    return to_struct_array(
        n_words=np.diff(words.bounds),
        n_removed=removed.covered(),
        removed_spans=removed.to_lists(),
        kept_text=Spans(
            to_byte_offsets(removed.starts),
            to_byte_offsets(removed.ends),
            removed.bounds,
        ).cut_from(texts),
    )
