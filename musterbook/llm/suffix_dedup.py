"""Exact substring deduplication at the byte level, using a distributed suffix array.

1. Split texts into content-defined phrases (`phrases`) and encode each phrase as one symbol. This leaves a small
   fraction of the suffixes to sort without missing any duplicates.
2. Split the symbol strings at document boundaries and at unique phrases, which cannot be part of a duplicate.
3. Sort the suffixes of these strings with the difference-cover algorithm (`suffix_sort`).
4. Compare each suffix's prefix with its neighbors in the suffix array. A full match marks the bytes as duplicates.
   A match on the core alone is extended to its exact byte boundaries (`extension`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    substring,
    when,
)

from musterbook.llm.batches import flat, to_struct_array, make_text_udf
from musterbook.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_bytes,
    with_struct_fields,
    join_document_results,
)
from musterbook.llm.extension import MatchRule, repeated_spans
from musterbook.llm.phrases import PHRASE_FIELD_TYPES, Winnowing
from musterbook.llm.spans import SPANS_SCHEMA, Spans
from musterbook.llm.suffix_sort import suffix_ranks
from musterbook.operators.skew import allow_skew_split
from musterbook.workspace import stored

WINDOW_BYTES = 400
SECTION_BYTES = 1 << 18
BLOCK_BITS = 9


def remove_repeated_bytes(
    documents: DataFrame, window: int = WINDOW_BYTES, section_bytes: int = SECTION_BYTES
) -> DataFrame:
    """Remove duplicate substrings, adding `n_bytes`, `n_removed`, `removed_spans` and `kept_bytes`.

    A byte is removed if it lies in a substring of `window` bytes that also occurs elsewhere in the input, including
    in the same text or overlapping itself. All occurrences are removed, and matches never cross documents.
    Phrases are compared by 64-bit hashes. `kept_bytes` may end in the middle of a UTF-8 character.

    Null text is treated as empty. Ids are ignored, so a duplicate row counts as a second occurrence. Texts of any
    length are processed in overlapping sections of `section_bytes` window starts, which does not affect the result.
    Empty input returns no rows. Existing columns with the same names as the output columns are overwritten.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    remove_spans_udf = make_text_udf(
        _remove_byte_spans,
        f"n_bytes long, n_removed long, removed_spans {SPANS_SCHEMA}, kept_bytes binary",
    )
    repeats = _find_repeats(
        select_keyed_texts(documents), Winnowing(window), section_bytes
    )
    return join_document_results(
        documents,
        repeats,
        lambda result: remove_spans_udf(text_bytes(), result["spans"]),
    )


@stored
def _find_repeats(
    texts: DataFrame, winnowing: Winnowing, section_bytes: int
) -> DataFrame:
    rule = MatchRule(
        winnowing.window,
        winnowing.core_bytes,
        earlier_only=False,
        symbols=flat,
        dtype=np.uint8,
    )
    return repeated_spans(
        _find_matching_sites(texts, winnowing, section_bytes), texts, rule
    )


@stored
def _find_matching_sites(
    texts: DataFrame, winnowing: Winnowing, section_bytes: int
) -> DataFrame:
    strings = _build_repeated_phrase_strings(texts, winnowing, section_bytes)
    depth = strings.agg(F.max(array_max("reach"))).first()[0]
    return _compare_adjacent(strings.join(suffix_ranks(strings, depth or 1), "string"))


@stored
def _split_into_sections(
    texts: DataFrame, winnowing: Winnowing, section_bytes: int
) -> DataFrame:
    """Return the phrases of each `section`, starting at byte offset `origin`. Each window is in exactly one section."""
    last_start = length("text") - winnowing.window
    origins = explode(sequence(lit(0), last_start, lit(section_bytes)))
    section_text = substring(
        "text", col("origin") + 1, section_bytes + winnowing.window - 1
    )
    phrases_udf = make_text_udf(
        winnowing.phrases,
        ", ".join(
            f"{name} array<{data_type}>"
            for name, data_type in PHRASE_FIELD_TYPES.items()
        ),
    )
    sections = (
        texts.filter(last_start >= 0)
        .withColumn("origin", origins)
        .withColumn("text", section_text)
    )
    return (
        with_struct_fields(sections, phrases_udf("text"))
        .drop("text")
        .withColumn("section", monotonically_increasing_id())
    )


@stored
def _build_repeated_phrase_strings(
    texts: DataFrame, winnowing: Winnowing, section_bytes: int
) -> DataFrame:
    """Return the runs of phrases that each repeat in the corpus, keeping only runs long enough to contain a core."""
    sections = _split_into_sections(texts, winnowing, section_bytes)
    runs = sections.join(_find_repeated_phrase_runs(sections), "section")
    run_slices = {
        name: F.slice(name, col("first") + 1, "count") for name in PHRASE_FIELD_TYPES
    }
    cores = F.filter(
        run_slices["core"],
        lambda core_length, phrase_index: _core_fits(
            core_length, phrase_index, col("count")
        ),
    )
    strings = (
        runs.filter(size(cores) > 0)
        .withColumns(run_slices)
        .select(*DOCUMENT_KEY, "origin", *PHRASE_FIELD_TYPES)
    )
    return strings.withColumn("string", monotonically_increasing_id())


@stored
def _find_repeated_phrase_runs(sections: DataFrame) -> DataFrame:
    phrases = sections.select("section", posexplode("symbols").alias("place", "symbol"))
    repeated_symbols = allow_skew_split(
        phrases.groupBy("symbol").count().filter("count > 1")
    )
    run_id = col("place") - row_number().over(
        Window.partitionBy("section").orderBy("place")
    )
    repeated_phrases = phrases.join(repeated_symbols, "symbol", "left_semi").withColumn(
        "run", run_id
    )
    return repeated_phrases.groupBy("section", "run").agg(
        F.min("place").alias("first"), count("*").cast("int").alias("count")
    )


def _compare_adjacent(strings: DataFrame) -> DataFrame:
    """Return the match sites of suffixes that share at least a core with a neighbor in the suffix array.

    A site is `settled` if a neighbor is an exact match, meaning all bytes of their windows are equal. A site needs
    extension if a neighbor shares its core but is not an exact match; it then represents all of its exact matches.
    The array is scanned in blocks, and a neighbor in another block is assumed to be such a partial match.
    """
    phrase_index = col("place")
    suffixes = strings.select("*", posexplode("ranks").alias("place", "rank"))
    suffixes = suffixes.filter(
        _core_fits(col("core")[phrase_index], phrase_index, size("symbols"))
    ).select(
        *DOCUMENT_KEY,
        "rank",
        (col("origin").cast("long") + col("offset")[phrase_index]).alias("position"),
        *(
            col(name)[phrase_index].alias(name)
            for name in ("lead", "size", "lead_hash", "core", "reach")
        ),
        F.slice("symbols", phrase_index + 1, col("reach")[phrase_index]).alias(
            "prefix"
        ),
    )
    block_window = Window.partitionBy(shiftright("rank", BLOCK_BITS)).orderBy("rank")
    match_key = struct("lead_hash", "size", "prefix")
    has_exact_match = needs_extension = lit(False)
    for neighbor in (
        lag(match_key).over(block_window),
        lead(match_key).over(block_window),
    ):
        is_exact_match = neighbor.eqNullSafe(match_key) & (
            size("prefix") == col("reach")
        )
        shares_core = F.slice(neighbor["prefix"], 1, "core") == F.slice(
            "prefix", 1, "core"
        )
        has_exact_match |= is_exact_match
        needs_extension |= ~is_exact_match & coalesce(shares_core, lit(True))

    start = col("position") - col("lead")
    settled_flags = array(when(has_exact_match, True), when(needs_extension, False))
    sites = suffixes.withColumns(
        {"start": start, "end": start + col("size"), "verdicts": settled_flags}
    )
    sites = sites.select(
        *DOCUMENT_KEY, "start", "position", "end", explode("verdicts").alias("settled")
    )
    return sites.filter(col("settled").isNotNull())


def _core_fits(
    core_length: Column, phrase_index: Column, num_phrases: Column
) -> Column:
    return (core_length > 0) & (phrase_index + core_length <= num_phrases)


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    sizes = np.diff(flat(texts)[1])
    removed = Spans.from_lists(spans, sizes)
    return to_struct_array(
        n_bytes=sizes,
        n_removed=removed.covered(),
        removed_spans=removed.to_lists(),
        kept_bytes=removed.cut_from(texts),
    )
