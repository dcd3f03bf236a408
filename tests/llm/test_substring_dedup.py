from __future__ import annotations

import math
import random

import pytest

from musterbook.llm.substring_dedup import (
    DIFFERENCE_SETS,
    AnchorConfig,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    assert_same_records,
    documents,
    make_edge_case_documents,
    generate_overlapping_documents,
    generate_text,
    collect_checked_rows,
    positions_to_spans,
    split_words,
)

ADDED_COLUMNS = ("n_words", "n_removed", "removed_spans", "kept_text")


def brute_force_substring_dedup(rows, window):
    tokenized_docs = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, words in sorted(tokenized_docs):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(tuple(words[start : start + window]), sort_key)
    for (doc_id, _), (sort_key, words) in zip(rows, tokenized_docs):
        starts = [
            pos
            for pos in range(len(words) - window + 1)
            if first_seen[tuple(words[pos : pos + window])] < sort_key
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        kept_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), positions_to_spans(
            removed_positions
        ), kept_words


def assert_matches_brute_force(spark, rows, window):
    actual = collect_checked_rows(
        remove_repeated_passages(documents(spark, rows), window), *ADDED_COLUMNS
    )
    assert_same_records(
        (
            (
                r.doc_id,
                r.n_words,
                r.n_removed,
                tuple(r.removed_spans),
                tuple(split_words(r.kept_text)),
            )
            for r in actual
        ),
        brute_force_substring_dedup(rows, window),
    )
    assert all(row.kept_text == row.text for row in actual if row.n_removed == 0)


def test_difference_sets_cover_all_residues():
    for period, cover in DIFFERENCE_SETS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert (AnchorConfig(50).period, AnchorConfig(50).anchor) == (31, 20)


def test_matches_brute_force_for_all_alignments_and_edge_cases(spark):
    rng = random.Random(1)
    at_threshold = generate_text(rng, 50)
    below_threshold = generate_text(rng, 49)
    shifted_rows = [
        (
            2000 + shift,
            f"{generate_text(rng, shift)} {at_threshold} x{shift} {below_threshold} y{shift}",
        )
        for shift in range(40)
    ]
    assert_matches_brute_force(
        spark,
        [
            *generate_overlapping_documents(rng, 150, "abc", 130, " "),
            *shifted_rows,
            *make_edge_case_documents(),
        ],
        50,
    )


@pytest.mark.parametrize("window", [1, 11, 50])
def test_matches_anchors_across_batch_boundaries(spark, small_batches, window):
    rng = random.Random(window)
    passage = generate_text(rng, 60)
    rows_with_passage = [
        (1000 + i, f"{generate_text(rng, i % 7)} {passage} {generate_text(rng, 3)}")
        for i in range(150)
    ]
    assert_matches_brute_force(
        spark,
        [
            *generate_overlapping_documents(rng, 80, "ab", 2 * window + 9, " "),
            *rows_with_passage,
        ],
        window,
    )


def test_preserves_whitespace_outside_removed_passages(spark):
    rows = [(1, "b c d"), (2, "\ta  b\nc d\n\ne  f\n"), (3, "g b c d "), (4, "b c d")]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), window=3
    ).orderBy("doc_id")
    assert [row.kept_text for row in deduplicated_df.collect()] == [
        "b c d",
        "\ta  e  f\n",
        "g ",
        "",
    ]


def test_handles_empty_input(spark):
    assert (
        collect_checked_rows(
            remove_repeated_passages(documents(spark, [])), *ADDED_COLUMNS
        )
        == []
    )
