"""Extend shared anchors left and right to find exactly the windows that occur more than once.

A *site* is a span `start..end` of a document around the anchor at `position`. It represents all windows in that
span, each of which contains the anchor. A site is `settled` if the whole span is already a known duplicate. The others
are compared with every site that has the same anchor, by sorting their contexts instead of comparing them pairwise.

Sites are compared one batch at a time, so there is no limit on anchor frequency. Once they are sorted by anchor and
left context, a window can match in another batch only if its left part matches the batch's first or last site.
Those windows are sorted and compared again by right context, and the few that remain are resolved with a group-by.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    explode,
    size,
    struct,
    substring,
    xxhash64,
)

from musterbook.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flat,
    to_list_array,
    concat_ranges,
    is_run_start,
    split_batches,
)
from musterbook.llm.documents import DOCUMENT_KEY
from musterbook.llm.ordering import range_sort
from musterbook.llm.words import slice_hashes
from musterbook.operators.frames import union_by_name
from musterbook.operators.skew import allow_skew_split
from musterbook.workspace import stored

SITES_PER_BATCH = 10_000
CONTEXT_SCHEMA = (
    "anchor long, doc long, variant long, position long, left binary, right binary"
)


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching duplicate windows.

    A sequence of `window` symbols is a duplicate if it occurs anywhere else or, with `earlier_only`, in a document
    with a smaller id. `anchor` is the anchor length in symbols. `symbols` converts a batch of texts to a flat symbol
    array of `dtype` and its offsets.
    """

    window: int
    anchor: int
    earlier_only: bool
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    dtype: type

    @property
    def slack(self) -> int:
        """Number of symbols in a window outside its anchor. A *split* is how many of them lie left of the anchor."""
        return self.window - self.anchor

    def nearest(self, side: str, length: Column) -> Column:
        return substring(side, 1, length * np.dtype(self.dtype).itemsize).alias(side)


@stored
def repeated_spans(sites: DataFrame, texts: DataFrame, rule: MatchRule) -> DataFrame:
    """Return `spans` covering the duplicate windows of each document key that has any. Spans may overlap."""
    left_pass = _compare_sites(
        _with_contexts(sites.filter(~col("settled")), texts, rule), "left", rule
    )
    contexts = rule.nearest("left", array_max("splits")), rule.nearest(
        "right", rule.slack - array_min("splits")
    )
    right_pass = _compare_sites(
        left_pass.filter(size("splits") > 0).select(
            "anchor", *DOCUMENT_KEY, "position", *contexts
        ),
        "right",
        rule,
    )
    matches = union_by_name(
        sites.filter("settled"),
        left_pass,
        right_pass,
        _find_matching_windows(right_pass, rule),
    )
    return (
        matches.dropna(subset="start")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )


def _with_contexts(sites: DataFrame, texts: DataFrame, rule: MatchRule) -> DataFrame:
    sites_by_doc = sites.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "position", "end")).alias("sites")
    )
    return texts.join(allow_skew_split(sites_by_doc), list(DOCUMENT_KEY)).mapInArrow(
        partial(_extract_contexts, rule), CONTEXT_SCHEMA
    )


@stored
def _compare_sites(flanked: DataFrame, side: str, rule: MatchRule) -> DataFrame:
    """Add each site's span `start..end` duplicated within its batch, and the `splits` that may match in another batch.

    Sites with neither are dropped.
    """
    return range_sort(flanked, "anchor", side).mapInArrow(
        lambda batches: (_compare_batch(rule, side, batch) for batch in batches),
        f"{CONTEXT_SCHEMA}, start long, end long, splits array<int>",
    )


def _find_matching_windows(compared_sites: DataFrame, rule: MatchRule) -> DataFrame:
    """Find duplicates among the unresolved windows in `splits` by grouping on their hash."""
    split = col("split")
    window_hash = xxhash64(
        "anchor",
        split,
        rule.nearest("left", split),
        rule.nearest("right", rule.slack - split),
    )
    windows = compared_sites.withColumn("split", explode("splits"))
    windows = windows.select(
        *DOCUMENT_KEY,
        (col("position") - split).alias("start"),
        window_hash.alias("window"),
    )
    duplicate_hashes = (
        windows.groupBy("window")
        .agg(F.min("doc").alias("earliest"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = windows.join(allow_skew_split(duplicate_hashes), "window").withColumn(
        "end", col("start") + rule.window
    )
    return (
        duplicates.filter(col("doc") > col("earliest"))
        if rule.earlier_only
        else duplicates
    )


def _extract_contexts(
    rule: MatchRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each site's anchor hash and its left and right contexts, both ordered outward from the anchor."""
    for batch in split_batches(batches):
        symbols, offsets = rule.symbols(batch["text"])
        sites = pa.RecordBatch.from_struct_array(batch["sites"].flatten())
        site_rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["sites"])
        )
        for chunk_start in range(0, len(sites), SITES_PER_BATCH):
            chunk, rows = (
                sites[chunk_start : chunk_start + SITES_PER_BATCH],
                site_rows[chunk_start : chunk_start + SITES_PER_BATCH],
            )
            start, anchor_start, end = (
                np.clip(
                    offsets[rows] + column.to_numpy(), offsets[rows], offsets[rows + 1]
                )
                for column in chunk.columns
            )
            anchor_end = anchor_start + rule.anchor
            yield pa.record_batch(
                {
                    "anchor": slice_hashes(symbols, anchor_start, anchor_end),
                    **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
                    "position": chunk["position"],
                    "left": to_binary_array(
                        symbols[
                            concat_ranges(anchor_start - 1, anchor_start - start, -1)
                        ],
                        lengths_to_offsets(anchor_start - start),
                    ),
                    "right": to_binary_array(
                        symbols[concat_ranges(anchor_end, end - anchor_end)],
                        lengths_to_offsets(end - anchor_end),
                    ),
                }
            )


def _compare_batch(rule: MatchRule, side: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    """For each split, group the sites whose windows match. The batch must be sorted by anchor and `side`."""
    order = _sort_indices(batch, "anchor", "doc")
    batch = batch.take(order)
    doc_ids = batch["doc"].to_numpy()
    positions = batch["position"].to_numpy()
    contexts = {name: _SiteContexts(batch, name, rule) for name in ("left", "right")}
    boundary_prefix_lengths = np.maximum(
        *(contexts[side].common_with(site) for site in (order.argmin(), order.argmax()))
    )

    is_duplicate, needs_next_pass = np.zeros((2, len(batch), rule.slack + 1), bool)
    for split in range(rule.slack + 1):
        required_lengths = {"left": split, "right": rule.slack - split}
        sites = np.flatnonzero(
            np.logical_and(
                *(contexts[name].lengths >= required_lengths[name] for name in contexts)
            )
        )
        left_ids, right_ids = (
            contexts[name].classes(sites, required_lengths[name]) for name in contexts
        )
        window_ids = left_ids * (len(batch) + 1) + right_ids
        _, first_indices, inverse, counts = np.unique(
            window_ids, return_index=True, return_inverse=True, return_counts=True
        )
        earliest = sites[first_indices[inverse]]
        has_match = (
            doc_ids[sites] > doc_ids[earliest]
            if rule.earlier_only
            else counts[inverse] > 1
        )
        is_duplicate[sites, split] = has_match
        needs_next_pass[sites, split] = (
            boundary_prefix_lengths[sites] >= required_lengths[side]
        ) & (~has_match | (sites == earliest))

    is_unmatched = ~is_duplicate.any(axis=1)
    n_splits = needs_next_pass.sum(axis=1)
    columns = {
        **{name: batch[name] for name in ("anchor", *DOCUMENT_KEY, "position")},
        **{name: pc.if_else(n_splits > 0, batch[name], None) for name in contexts},
        "start": pa.array(
            positions - rule.slack + is_duplicate[:, ::-1].argmax(axis=1),
            mask=is_unmatched,
        ),
        "end": pa.array(
            positions + rule.window - is_duplicate.argmax(axis=1), mask=is_unmatched
        ),
        "splits": to_list_array(
            needs_next_pass.nonzero()[1].astype(np.int32), lengths_to_offsets(n_splits)
        ),
    }
    return pa.record_batch(columns).filter(~is_unmatched | (n_splits > 0))


class _SiteContexts:
    """Longest common prefix (LCP) index over a batch's left or right contexts.

    Sorting makes sites with the same anchor and a common context prefix adjacent.
    """

    def __init__(self, batch: pa.RecordBatch, side: str, rule: MatchRule) -> None:
        symbols, offsets = flat(batch[side], rule.dtype)
        order = _sort_indices(batch, "anchor", side)
        self.lengths = np.diff(offsets)
        self._places = np.argsort(order)

        padded = np.append(symbols, np.zeros(rule.slack + 1, rule.dtype))
        sorted_contexts = sliding_window_view(padded, rule.slack + 1)[offsets[order]]
        is_equal = sorted_contexts == np.roll(sorted_contexts, 1, axis=0)
        is_equal[:, -1] = False
        prefix_lengths = np.minimum.reduce(
            [
                is_equal.argmin(axis=1),
                self.lengths[order],
                np.roll(self.lengths[order], 1),
            ]
        )
        self._common_with_previous = np.where(
            is_run_start(batch["anchor"].to_numpy()[order]), -1, prefix_lengths
        )

    def classes(self, sites: np.ndarray, length: int) -> np.ndarray:
        """Return group ids that are equal for sites with the same anchor and first `length` context symbols."""
        return np.cumsum(self._common_with_previous < length)[self._places[sites]]

    def common_with(self, site: int) -> np.ndarray:
        """Return each site's common prefix length with `site`, or -1 where the anchors differ."""
        rank = self._places[site]
        before = np.minimum.accumulate(self._common_with_previous[rank:0:-1])[::-1]
        after = np.minimum.accumulate(self._common_with_previous[rank + 1 :])
        return np.concatenate([before, [self.lengths[site]], after])[self._places]


def _sort_indices(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    return pc.sort_indices(batch, [(name, "ascending") for name in columns]).to_numpy()
