from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np

from musterbook.llm.batches import lengths_to_offsets
from musterbook.llm.minhash import CirculantMinHash
from musterbook.llm.near_dedup import (
    NearDedupConfig,
    mark_near_duplicates,
    remove_near_duplicates,
)
from tests.llm.corpora import (
    ascii_lower,
    assert_same_records,
    documents,
    make_edge_case_documents,
    generate_text,
    collect_checked_rows,
    split_words,
)

ADDED_COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force_near_dedup(rows):
    word_lists = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in word_lists
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, text), shingles, doc_label in zip(rows, shingle_sets, labels):
        member_ids = [
            member_id
            for (member_id, _), label in zip(rows, labels)
            if label == doc_label
        ]
        component_id = min(
            member_ids,
            key=lambda member_id: math.inf if member_id is None else member_id,
        )
        yield doc_id, text, len(shingles), component_id, doc_id == component_id


def assert_matches_brute_force(spark, rows, config=NearDedupConfig()):
    actual = collect_checked_rows(
        mark_near_duplicates(documents(spark, rows), config), *ADDED_COLUMNS
    )
    assert_same_records(
        ((r.doc_id, r.text, r.n_shingles, r.component_id, r.kept) for r in actual),
        brute_force_near_dedup(rows),
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def numbered(rng, texts):
    return list(zip(rng.sample(range(5000), len(texts)), texts))


def test_matches_brute_force_on_threshold_chains_short_texts_and_edge_cases(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    chain_words = generate_text(rng, 400).split()
    threshold_texts = [
        " ".join(words[:104]),
        " ".join(words[:79]),
        " ".join(words[150:254]),
        " ".join(words[150:228]),
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)
    ]
    short_texts = ["One two", "one  TWO\n", "one two three", "É a", "é a", "", "", None]
    variants = [
        apply_random_edits(rng, base, rng.randint(0, 4))
        for base in [generate_text(rng, 90) for _ in range(25)]
        for _ in range(4)
    ]
    assert_matches_brute_force(
        spark,
        [
            *numbered(rng, threshold_texts + chain_texts + short_texts + variants),
            *make_edge_case_documents(),
        ],
    )


def test_finds_duplicates_across_tiles_of_large_buckets(spark, small_batches):
    rng = random.Random(2)
    base = generate_text(rng, 80)
    boilerplate = generate_text(rng, 60)
    variants = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(120)]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(rng, rng.randint(12, 30))}" for _ in range(100)
    ]
    extended_texts = [
        f"{text} {generate_text(rng, 18)}" for text in boilerplate_texts[:40]
    ]
    assert_matches_brute_force(
        spark,
        numbered(rng, variants + boilerplate_texts + extended_texts),
        NearDedupConfig(tile_places=4),
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = generate_text(random.Random(3), 60)
    rows = [
        (4, text),
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (5, "alone"),
        (6, None),
        (7, ""),
        (None, "no id"),
    ]
    deduplicated_rows = collect_checked_rows(
        remove_near_duplicates(documents(spark, rows))
    )
    assert_same_records(
        ((row.doc_id, row.text) for row in deduplicated_rows), [(2, text), *rows[4:]]
    )


def test_signatures_estimate_similarity_as_well_as_independent_permutations():
    shingle_hashes = np.random.default_rng(0).integers(-(2**63), 2**63, (2000, 80))
    minhash = CirculantMinHash()
    offsets = lengths_to_offsets([70] * len(shingle_hashes))
    paired_hashes = shingle_hashes[:, :70].ravel(), shingle_hashes[:, 10:].ravel()
    estimates = np.equal(
        *(minhash.signatures(hashes, offsets) for hashes in paired_hashes)
    ).mean(axis=0)
    assert (
        abs(estimates.mean() - 0.75) < 0.003
        and estimates.var() < 1.1 * 0.75 * 0.25 / 240
    )
    shared_bands = np.equal(
        *(minhash.band_keys(hashes, offsets) for hashes in paired_hashes)
    ).sum(axis=1)
    assert shared_bands.min() > 0 and abs(shared_bands.mean() - 48 * 0.75**5) < 0.3


def test_handles_empty_input(spark):
    assert (
        collect_checked_rows(mark_near_duplicates(documents(spark, [])), *ADDED_COLUMNS)
        == []
    )
