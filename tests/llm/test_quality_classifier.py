from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from musterbook.llm.batches import lengths_to_offsets
from musterbook.llm.chain_crf import line_marginals, negative_log_likelihood
from musterbook.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    collect_checked_rows,
    table,
    split_words,
)

ADDED_COLUMNS = ("lines", "score", "predicted")


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def good_text(rng, lines):
    return "\n".join(
        f"{generate_text(rng, rng.randint(5, 40)).capitalize()}." for _ in range(lines)
    )


def junk_text(rng, lines):
    """Generate deliberately corrupted text to use as a low-quality example."""
    corrupt = rng.choice(
        [
            lambda line: line.upper().replace(" ", "!! "),
            lambda line: line.replace(" ", " | "),
        ]
    )
    return "\n".join(
        corrupt(generate_text(rng, rng.randint(5, 40))) for _ in range(lines)
    )


def generate_labelled_texts(seed):
    rng = random.Random(seed)
    return [
        (doc_id, (good_text if doc_id % 3 else junk_text)(rng, rng.randint(1, 6)))
        for doc_id in range(150)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_texts(seed=1)
    edge_case_labels = [
        (None, 1),
        (0, None),
        (1, 1),
        (2, 0),
        (777, 0),
        *((doc_id, 1) for doc_id, _ in make_edge_case_documents()),
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in rows]
    return fit_quality_model(
        documents(spark, rows + make_edge_case_documents()),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_forward_backward_matches_brute_force_enumeration():
    unary_scores = np.random.default_rng(0).normal(0, 2, 10)
    pairwise_weight = 1.3
    offsets = lengths_to_offsets([0, 6, 1, 0, 3])
    same_chain = np.array([1, 1, 1, 1, 1, 0, 0, 1, 1])
    labellings = np.array(list(product([False, True], repeat=10)))
    weights = np.exp(
        labellings @ unary_scores
        + pairwise_weight * ((labellings[:, 1:] == labellings[:, :-1]) @ same_chain)
    )
    assert np.allclose(
        line_marginals(unary_scores, pairwise_weight, offsets),
        weights @ labellings / weights.sum(),
    )

    loss, unary_grad, pairwise_grad = negative_log_likelihood(
        unary_scores, pairwise_weight, offsets, labellings[345]
    )
    assert loss == pytest.approx(-np.log(weights[345] / weights.sum()))
    perturbed_loss = negative_log_likelihood(
        unary_scores + 1e-7 * np.arange(10),
        pairwise_weight + 1e-7,
        offsets,
        labellings[345],
    )[0]
    assert (perturbed_loss - loss) / 1e-7 == pytest.approx(
        unary_grad @ np.arange(10) + pairwise_grad, rel=1e-4
    )


def test_classifies_unseen_documents(spark, model):
    actual = collect_checked_rows(
        score_quality(documents(spark, generate_labelled_texts(seed=2)), model),
        *ADDED_COLUMNS,
    )
    assert all(row.predicted == (row.doc_id % 3 > 0) for row in actual)


def test_lines_are_labelled_and_weighted_by_length(spark, model):
    rng = random.Random(3)
    text = f"{good_text(rng, 8)}\n \n{junk_text(rng, 8)}"
    row = score_quality(documents(spark, [(1, text)]), model).first()
    assert [line.number for line in row.lines] == [*range(8), *range(9, 17)]
    assert [line.length for line in row.lines] == [
        len(line) for line in text.replace(" ", "").split()
    ]
    assert all(line.p_good > 0.9 for line in row.lines[:6]) and all(
        line.p_good < 0.1 for line in row.lines[10:]
    )
    assert row.score == pytest.approx(
        np.average([x.p_good for x in row.lines], weights=[x.length for x in row.lines])
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [*make_edge_case_documents(), (1, "A line.\n" * 20_000)]
    actual = collect_checked_rows(
        score_quality(documents(spark, rows), model), *ADDED_COLUMNS
    )
    assert len(actual) == len(rows) and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    assert all(row.score == 0 for row in actual if not split_words(row.text))
    assert len({(row.text, row.score) for row in actual}) == len(
        {text for _, text in rows}
    )


def test_handles_empty_training_and_scoring_input(spark):
    untrained_model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert score_quality(
        documents(spark, [(1, "Some text.")]), untrained_model
    ).first().score == pytest.approx(0.5)
    assert (
        collect_checked_rows(
            score_quality(documents(spark, []), untrained_model), *ADDED_COLUMNS
        )
        == []
    )
