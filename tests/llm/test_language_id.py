from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from musterbook.llm.batches import lengths_to_offsets
from musterbook.llm.language_id import fit_language_model, identify_languages
from musterbook.llm.viterbi import decode_best_spans
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    collect_checked_rows,
    table,
)

ADDED_COLUMNS = ("spans", "lang_pred", "score")

# Syllables for four synthetic languages in two scripts.
LANGUAGE_SYLLABLES = {
    "aa": "ka lo mi ren sut",
    "bb": "sch ü ber ung mi",
    "cc": "да ло ми рен",
    "dd": "жу ще ло вы",
}


def make_training_df(spark, rows):
    return table(spark, rows, text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 50, LANGUAGE_SYLLABLES[lang]), lang)
        for lang in [*LANGUAGE_SYLLABLES] * 20 + ["bb"] * 5
    ]
    return fit_language_model(
        make_training_df(spark, [*rows, (None, "aa"), ("", "cc"), ("unlabelled", None)])
    )


@pytest.mark.parametrize("penalty", [0, 3, 40])
def test_chunked_viterbi_finds_optimal_path(penalty):
    rng = np.random.default_rng(penalty)
    doc_offsets = lengths_to_offsets([0, 1, 300, 0, 7, 8, 150, 0])
    scores = rng.integers(-6, 1, (30, 4), np.int16)
    words = rng.integers(0, 30, doc_offsets[-1])
    span_offsets, labels = decode_best_spans(
        scores, words, doc_offsets, penalty, piece_words=7
    )
    path = np.repeat(labels, np.diff(span_offsets))
    assert set(doc_offsets) <= set(span_offsets)
    for start, end in zip(doc_offsets, doc_offsets[1:]):
        best_scores = np.zeros(4)
        for word in words[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + scores[word]
            )
        doc_path = path[start:end]
        assert (
            scores[words[start:end], doc_path].sum()
            - penalty * np.count_nonzero(np.diff(doc_path))
            == best_scores.max()
        )


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    expected_langs = [*LANGUAGE_SYLLABLES] * 25
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randint(4, 60), LANGUAGE_SYLLABLES[lang]).title(),
        )
        for doc_id, lang in enumerate(expected_langs)
    ]
    actual = collect_checked_rows(
        identify_languages(documents(spark, rows), model), *ADDED_COLUMNS
    )
    assert all(
        row.lang_pred == expected_langs[row.doc_id] and row.score == 1 for row in actual
    )


def test_splits_mixed_language_text_into_spans_ignoring_single_loan_word(spark, model):
    rng = random.Random(3)
    with_loan_word = f"İka {generate_text(rng, 200, LANGUAGE_SYLLABLES['aa'])} schüberung {generate_text(rng, 9, LANGUAGE_SYLLABLES['aa'])} kalosut"
    parts = [
        ("aa", with_loan_word),
        ("bb", f"schübersch {generate_text(rng, 30, LANGUAGE_SYLLABLES['bb'])}"),
        ("cc", "дамирен"),
    ]
    text = ". ".join(part for _, part in parts)
    row = identify_languages(documents(spark, [(1, text)]), model).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert (row.lang_pred, row.score) == (
        "aa",
        sum(map(str.isalpha, with_loan_word)) / sum(map(str.isalpha, text)),
    )


def test_handles_edge_cases_and_unknown_scripts(spark, model):
    rows = [*make_edge_case_documents(), (1, "12 ́ ²"), (2, "Ελληνικά")]
    actual = collect_checked_rows(
        identify_languages(documents(spark, rows), model), *ADDED_COLUMNS
    )
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert all(
        row.lang_pred
        in (LANGUAGE_SYLLABLES if any(map(str.isalpha, row.text or "")) else ["und"])
        for row in actual
    )
    assert [(row.lang_pred, row.score) for row in actual if row.doc_id in (1, 2)] == [
        ("und", 0),
        ("bb", 0),
    ]


def test_handles_empty_input_and_rejects_too_many_languages(spark):
    empty_model = fit_language_model(make_training_df(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "word")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        collect_checked_rows(
            identify_languages(documents(spark, []), empty_model), *ADDED_COLUMNS
        )
        == []
    )
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            make_training_df(spark, [("a", "aa"), ("b", "bb")]), max_languages=1
        )
