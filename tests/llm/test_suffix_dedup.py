from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from musterbook.llm.suffix_dedup import remove_repeated_bytes
from musterbook.llm.suffix_sort import suffix_ranks
from tests.llm.corpora import (
    assert_same_records,
    documents,
    make_edge_case_documents,
    generate_overlapping_documents,
    generate_text,
    collect_checked_rows,
    positions_to_spans,
    table,
)

ADDED_COLUMNS = ("n_bytes", "n_removed", "removed_spans", "kept_bytes")


def brute_force_suffix_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        start_spans = positions_to_spans(
            start
            for start in range(len(text) - window + 1)
            if counts[text[start : start + window]] > 1
        )
        removed_positions = {
            pos for start, end in start_spans for pos in range(start, end - 1 + window)
        }
        kept_bytes = bytes(
            byte for pos, byte in enumerate(text) if pos not in removed_positions
        )
        yield doc_id, len(text), len(removed_positions), positions_to_spans(
            removed_positions
        ), kept_bytes


def assert_matches_brute_force(spark, rows, window, **options):
    actual = collect_checked_rows(
        remove_repeated_bytes(documents(spark, rows), window, **options), *ADDED_COLUMNS
    )
    assert_same_records(
        (
            (
                row.doc_id,
                row.n_bytes,
                row.n_removed,
                tuple(row.removed_spans),
                bytes(row.kept_bytes),
            )
            for row in actual
        ),
        brute_force_suffix_dedup(rows, window),
    )


def collect_sorted_suffixes(spark, strings, depth):
    strings_df = table(
        spark, list(enumerate(strings)), string=pa.int64(), symbols=pa.list_(pa.int64())
    )
    ranked_df = suffix_ranks(strings_df, depth)
    return sorted(
        (rank, strings[r.string][start:], r.string)
        for r in ranked_df.collect()
        for start, rank in enumerate(r.ranks)
    )


def generate_random_strings():
    rng = random.Random(0)
    return [
        *(rng.choices([-7, 0, 5], k=length) for length in range(40)),
        [1] * 60,
        [1] * 60,
        [1, 0] * 29,
    ]


def test_suffix_ranks_match_naive_sort(spark, small_batches):
    strings = generate_random_strings()
    expected = sorted(
        (string[start:], string_id)
        for string_id, string in enumerate(strings)
        for start in range(len(string))
    )
    assert collect_sorted_suffixes(spark, strings, depth=60) == [
        (rank, *suffix) for rank, suffix in enumerate(expected, 1)
    ]


def test_limited_depth_sorts_suffixes_by_prefix(spark):
    prefixes = [
        suffix[:10]
        for _, suffix, _ in collect_sorted_suffixes(
            spark, generate_random_strings(), depth=10
        )
    ]
    assert prefixes == sorted(prefixes) and len(prefixes) == sum(
        map(len, generate_random_strings())
    )


def test_matches_brute_force_for_boundary_lengths_overlaps_and_edge_cases(spark):
    rng = random.Random(1)
    at_threshold = generate_text(rng, 99)[:400]
    below_threshold = generate_text(rng, 99)[:399]
    long_text = generate_text(rng, 130)[:600]
    boundary_cases = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        long_text,
        long_text[:300],
        long_text[300:],
    ]
    overlap_cases = [
        "y" * 400,
        "z" * 401,
        "é" * 700,
        f"é{below_threshold}è ê{below_threshold}ë",
    ]
    rows = [
        *generate_overlapping_documents(
            rng, 150, generate_text(rng, 50).split(), 150, " "
        ),
        *enumerate(boundary_cases + overlap_cases, 3000),
    ]
    assert_matches_brute_force(spark, [*rows, *make_edge_case_documents()], 400)


def test_removes_duplicates_across_section_block_and_batch_boundaries(
    spark, small_batches
):
    rng = random.Random(2)
    passage = generate_text(rng, 8)
    rows_with_passage = [
        (1000 + i, f"{generate_text(rng, 2)}{passage}{generate_text(rng, 2)}")
        for i in range(150)
    ]
    assert_matches_brute_force(
        spark,
        [*generate_overlapping_documents(rng, 100, "abé", 60, ""), *rows_with_passage],
        24,
        section_bytes=50,
    )


def test_handles_empty_input(spark):
    assert (
        collect_checked_rows(
            remove_repeated_bytes(documents(spark, [])), *ADDED_COLUMNS
        )
        == []
    )
