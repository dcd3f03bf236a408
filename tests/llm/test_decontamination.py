from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from musterbook.llm.decontamination import (
    BLOCK_BYTES,
    longest_matches,
    mark_contamination,
    remove_contaminated_documents,
)
from musterbook.llm.shard_index import build_suffix_array
from tests.llm.corpora import (
    ascii_lower,
    assert_same_records,
    documents,
    make_edge_case_documents,
    generate_overlapping_documents,
    generate_text,
    collect_checked_rows,
    positions_to_spans,
    table,
)

ADDED_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")


def benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_decontaminate(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if matched_ids := ngram_index.get(words[start : start + ngram_size]):
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids |= matched_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), positions_to_spans(
            hit_positions
        ), tuple(sorted(map(str, item_ids))), contaminated


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2**40]), max_size=200))
def test_suffix_array_is_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 1000])
def test_hits_match_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(1)
    overlapping_docs = generate_overlapping_documents(
        rng, 150, ["a", "B,", "é", "É", "7"], 30, " "
    )
    question = generate_text(rng, 13)
    edge_case_items = [
        (None, "x"),
        (2, "日本語 \U0001f600"),
        *[(10, question)] * 2,
        (9, question),
        (3, None),
        (4, "?!"),
    ]
    threshold_docs = [
        (2000, f"{question.upper()} {'z ' * 247}"),
        (2001, f"{question.replace(' ', '-')} {'z ' * 248}"),
    ]
    split_question_docs = [
        (2002, " ".join(question.split()[:6])),
        (2003, " ".join(question.split()[6:])),
    ]
    rows = [
        *overlapping_docs[20:],
        *threshold_docs,
        *split_question_docs,
        *make_edge_case_documents(),
    ]
    items = [*overlapping_docs[:20], *edge_case_items]

    marked = mark_contamination(
        documents(spark, rows), benchmark(spark, items), block_bytes=block_bytes
    )
    actual = collect_checked_rows(marked, *ADDED_COLUMNS)
    assert_same_records(
        (
            (
                r.doc_id,
                r.n_words,
                r.n_hit,
                tuple(r.hit_spans),
                tuple(r.item_ids),
                r.contaminated,
            )
            for r in actual
        ),
        brute_force_decontaminate(rows, items),
    )
    assert {row.doc_id for row in actual if row.contaminated} & {
        2000,
        2001,
        2002,
        2003,
    } == {2000}


def test_longest_matches_returns_length_and_first_occurrence(spark):
    overlapping_docs = generate_overlapping_documents(
        random.Random(2), 40, "abcd", 20, " "
    )
    rows = [*overlapping_docs[10:], (500, None)]
    items = [*overlapping_docs[:10], (900, "unheard of"), (901, None)]

    def iter_matches(item_words):
        for doc_id, text in rows:
            doc_words = tokenize(text)
            for item_start, doc_start in np.ndindex(len(item_words), len(doc_words)):
                pairs = zip([*item_words[item_start:], 1], [*doc_words[doc_start:], 2])
                yield -next(
                    length for length, (a, b) in enumerate(pairs) if a != b
                ), item_start, doc_id, doc_start

    best_matches = {
        str(item_id): min(iter_matches(tokenize(text))) for item_id, text in items[:10]
    }
    actual = longest_matches(
        documents(spark, rows), benchmark(spark, items), block_bytes=300
    )
    assert_same_records(
        map(tuple, actual.collect()),
        [(item_id, -match[0], *match[1:]) for item_id, match in best_matches.items()],
    )


def test_removes_contaminated_documents_and_preserves_others(spark):
    rows = [(1, "What is the answer?"), (2, "what is it"), (3, None)]
    clean_rows = collect_checked_rows(
        remove_contaminated_documents(
            documents(spark, rows), benchmark(spark, [(1, "the answer")])
        )
    )
    assert_same_records(((row.doc_id, row.text) for row in clean_rows), rows[1:])


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_checked_rows(
            mark_contamination(documents(spark, []), benchmark(spark, [(1, "a")])),
            *ADDED_COLUMNS,
        )
        == []
    )
    [row] = collect_checked_rows(
        mark_contamination(documents(spark, [(1, "a b")]), benchmark(spark, [])),
        *ADDED_COLUMNS,
    )
    assert [row[name] for name in ADDED_COLUMNS] == [2, 0, [], [], False]
