"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. Rather than shuffling the corpus for the search, the
benchmark (`item_id`, `text`) is broadcast in blocks of bounded size, with one pass over the corpus per block.

Text is split into words on non-alphanumeric ASCII characters, and A-Z is lowercased.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    nullif,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from musterbook.llm.batches import (
    concat_ranges,
    offsets_to_row_indices,
    is_run_start,
    split_batches,
    to_struct_array,
    make_text_udf,
)
from musterbook.llm.documents import (
    DOCUMENT_KEY,
    MISSING_ID,
    select_keyed_texts,
    nest_original_columns,
    text_bytes,
    with_struct_fields,
    join_document_results,
)
from musterbook.llm.shard_index import ShardIndex
from musterbook.llm.spans import SPANS_SCHEMA, Spans
from musterbook.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from musterbook.operators.frames import union_by_name
from musterbook.workspace import materialize

WINDOW_WORDS = 13
MIN_CONTAMINATION_RATIO = 0.05
BLOCK_BYTES = 8 << 20


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_ratio: float = MIN_CONTAMINATION_RATIO,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` (word offsets), `item_ids` (sorted strings) and `contaminated`.

    A word is a hit if it is part of a verbatim match of `window` consecutive item words, or of an entire shorter item.
    A document of any length is contaminated if it has at least one hit and `n_hit / n_words` is at least `min_ratio`.

    Null or empty texts have no words and are never contaminated. An empty benchmark leaves every document clean.
    Duplicate documents get identical results. `item_ids` is deduplicated; items with a null id match but aren't listed.
    Empty input gives empty output, and output columns overwrite input columns of the same name.
    """
    blocks = _BenchmarkBlocks(benchmark, block_bytes)

    def search_block(block: Broadcast, text: Column, prior_hits: Column) -> Column:
        schema = f"n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, item_ids array<string>"
        return make_text_udf(partial(_find_hits, block, window), schema)(
            text, prior_hits["hit_spans"], prior_hits["item_ids"]
        )

    no_hits = lit(None).cast(
        f"struct<hit_spans: {SPANS_SCHEMA}, item_ids: array<string>>"
    )
    texts = select_keyed_texts(documents)
    block_results = []
    for block in blocks.in_turn(blocks.count - 1):
        hits = with_struct_fields(
            texts, search_block(block, col("text"), no_hits)
        ).filter(col("n_hit") > 0)
        block_results.append(
            materialize(hits.select(*DOCUMENT_KEY, "hit_spans", "item_ids"))
        )

    search_last_block = partial(
        search_block, blocks.broadcast(blocks.count - 1), text_bytes()
    )
    if block_results:
        agg_exprs = (
            flatten(collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
        )
        marked = join_document_results(
            documents,
            union_by_name(*block_results).groupBy(*DOCUMENT_KEY).agg(*agg_exprs),
            search_last_block,
        )
    else:
        marked = with_struct_fields(documents, search_last_block(no_hits))
    threshold = Fraction(min_ratio).limit_denominator()
    n_hit = col("n_hit")
    meets_threshold = (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return marked.withColumn("contaminated", (n_hit > 0) & meets_threshold)


def remove_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows that `mark_contamination` flags with these options, and return the rest unchanged."""
    marked = mark_contamination(nest_original_columns(documents), benchmark, **options)
    return marked.filter(~col("contaminated")).select("original.*")


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest verbatim match in the corpus for each `item_id` (cast to string), with no minimum length.

    Returns `length`, `item_start`, `doc_id` and `doc_start`. Lengths and 0-based offsets are in words.
    Ties are broken by the smallest `item_start`, `doc_id`, then `doc_start`. Items with no matching word are omitted.
    """
    blocks = _BenchmarkBlocks(benchmark, block_bytes)
    texts = select_keyed_texts(documents).select("doc", "text")
    schema = "item_id string, length long, item_start long, doc long, doc_start long"
    sort_key = struct(-col("length"), "item_start", "doc", "doc_start", "length")
    block_results = [
        materialize(
            texts.mapInArrow(partial(_find_longest_matches, block), schema)
            .groupBy("item_id")
            .agg(F.min(sort_key).alias("best"))
        )
        for block in blocks.in_turn(blocks.count)
    ]
    best_matches = (
        union_by_name(*block_results)
        .groupBy("item_id")
        .agg(F.min("best").alias("best"))
    )
    doc_id = nullif(col("best.doc"), lit(MISSING_ID)).alias("doc_id")
    return best_matches.select(
        "item_id", "best.length", "best.item_start", doc_id, "best.doc_start"
    )


class _BenchmarkBlocks:
    """Distinct benchmark items, hash-partitioned into blocks of about `block_bytes` each."""

    def __init__(self, benchmark: DataFrame, block_bytes: int) -> None:
        self._items = (
            benchmark.select(col("item_id").cast("string"), text_bytes())
            .toDF("item_id", "text")
            .distinct()
        )
        total_bytes = self._items.agg(
            F.sum(length("text") + coalesce(octet_length("item_id"), lit(0)))
        ).first()[0]
        self.count = math.ceil((total_bytes or 1) / block_bytes)

    def broadcast(self, block_index: int) -> Broadcast:
        block = self._items.filter(
            pmod(xxhash64("item_id", "text"), self.count) == block_index
        )
        return block.sparkSession.sparkContext.broadcast(block.toArrow())

    def in_turn(self, count: int) -> Iterator[Broadcast]:
        """Broadcast and yield the first `count` blocks, unpersisting each before broadcasting the next."""
        for block_index in range(count):
            yield (block := self.broadcast(block_index))
            block.unpersist()


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _find_hits(
    block: Broadcast, window: int, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> pa.Array:
    """Search one shard for one block's items, and merge the hits with the `spans` and `item_ids` of earlier blocks."""
    documents = _tokenize(texts)
    items = _tokenize(block.value["text"].combine_chunks())
    index = ShardIndex(documents, items)
    item_indices = offsets_to_row_indices(items.bounds)
    min_lengths = np.minimum(np.diff(items.bounds), window)[item_indices]
    match_starts = np.flatnonzero(
        index.longest_matches(np.arange(len(item_indices))) >= min_lengths
    )

    # Identical windows share a suffix array range. Deduplicate them so that each is expanded once across all items.
    match_ranges = np.column_stack(
        [
            *index.slots(match_starts, min_lengths[match_starts]),
            min_lengths[match_starts],
        ]
    )
    windows, window_indices = np.unique(match_ranges, axis=0, return_inverse=True)
    range_starts, occurrences, window_lengths = windows.T
    hit_windows = np.repeat(np.arange(len(windows)), occurrences)
    hit_positions = index.words_at(concat_ranges(range_starts, occurrences))
    hit_rows = np.searchsorted(documents.bounds, hit_positions, side="right") - 1

    item_ids_by_window: dict[int, set[str | None]] = defaultdict(set)
    for window_index, item_id in zip(
        window_indices.ravel().tolist(),
        block.value["item_id"].take(item_indices[match_starts]).to_pylist(),
    ):
        item_ids_by_window[window_index].add(item_id)
    item_ids_by_row = [set(ids or ()) for ids in item_ids.to_pylist()]
    for window_index, row in zip(
        *np.divmod(np.unique(hit_windows * len(texts) + hit_rows), len(texts))
    ):
        item_ids_by_row[row] |= item_ids_by_window[window_index]

    n_words = np.diff(documents.bounds)
    starts = hit_positions - documents.bounds[hit_rows]
    prior_spans = Spans.from_lists(spans, n_words)
    rows = np.append(hit_rows, offsets_to_row_indices(prior_spans.bounds))
    ends = np.append(starts + window_lengths[hit_windows], prior_spans.ends)
    hits = Spans.merged(rows, np.append(starts, prior_spans.starts), ends, n_words)
    sorted_item_ids = pa.array(
        [sorted(ids - {None}) for ids in item_ids_by_row], pa.list_(pa.string())
    )
    return to_struct_array(
        n_words=n_words,
        n_hit=hits.covered(),
        hit_spans=hits.to_lists(),
        item_ids=sorted_item_ids,
    )


def _find_longest_matches(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items = _tokenize(block.value["text"].combine_chunks())
    item_indices = offsets_to_row_indices(items.bounds)
    for shard in split_batches(batches):
        shard = shard.sort_by("doc")
        documents = _tokenize(shard["text"])
        index = ShardIndex(documents, items)
        lengths = index.longest_matches(np.arange(len(item_indices)))
        best_starts = np.lexsort([-lengths, item_indices])[is_run_start(item_indices)]
        best_starts = best_starts[lengths[best_starts] > 0]

        match_ranges = zip(*index.slots(best_starts, lengths[best_starts]))
        first_positions = np.array(
            [
                index.words_at(np.arange(start, start + count)).min()
                for start, count in match_ranges
            ],
            np.int64,
        )
        rows = np.searchsorted(documents.bounds, first_positions, side="right") - 1
        yield pa.record_batch(
            {
                "item_id": block.value["item_id"]
                .combine_chunks()
                .take(item_indices[best_starts]),
                "length": lengths[best_starts],
                "item_start": best_starts - items.bounds[item_indices[best_starts]],
                "doc": shard["doc"].take(rows),
                "doc_start": first_positions - documents.bounds[rows],
            }
        )
