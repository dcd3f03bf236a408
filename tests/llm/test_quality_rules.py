from __future__ import annotations

import random
from collections import Counter

from musterbook.llm.quality_rules import STOP_WORDS, QualityRule, apply_rules
from tests.llm.corpora import (
    assert_same_records,
    documents,
    make_edge_case_documents,
    generate_overlapping_documents,
    generate_text,
    collect_checked_rows,
    split_words,
)

BASE_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
ADDED_COLUMNS = (
    *BASE_MEASURES,
    "n_bullet_lines",
    "n_ellipsis_lines",
    "failed_rules",
    "kept",
)


def compute_expected_measures(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_stop_words = sum(word.lower() in STOP_WORDS for word in words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_stop_words,
        len(repeated_positions),
        len(lines),
        n_dup_lines,
    )


def test_measures_match_brute_force(spark):
    fragments = ["a ", "The ", "b\n", "<é>\r\n", " \n", "#\U0001f600\t"]
    rows = [
        *generate_overlapping_documents(random.Random(1), 200, fragments, 25, ""),
        (1, "a " * 8),
        (2, "a " * 9),
        *make_edge_case_documents(),
    ]
    actual = collect_checked_rows(apply_rules(documents(spark, rows)), *ADDED_COLUMNS)
    assert_same_records(
        ((r.doc_id, *(r[name] for name in BASE_MEASURES)) for r in actual),
        (compute_expected_measures(*row) for row in rows),
    )


def test_each_default_rule_detects_its_violation(spark):
    rng = random.Random(2)

    def make_sentence(n_words):
        return f"the {generate_text(rng, n_words - 2)} of"

    cases = {
        "": make_sentence(20),
        "too_short": make_sentence(19),
        "repeated_phrases": " ".join([make_sentence(10)] * 2),
        "word_length": "the " + " ".join(f"{number:030}" for number in range(20)),
        "symbols": f"{make_sentence(20)}###",
        "few_stop_words": " ".join(f"word{number}" for number in range(30)),
        "duplicate_lines": "\n".join([make_sentence(30), *["menu"] * 4]),
        "bullet_lines": "\n".join(f"- {make_sentence(12)}" for _ in range(3)),
        "ellipsis_lines": "\n".join(f"{make_sentence(12)}... " for _ in range(3)),
    }
    actual = (
        apply_rules(documents(spark, [*enumerate(cases.values()), (99, None)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [",".join(row.failed_rules) for row in actual] == [*cases, "too_short"]
    assert [row.kept for row in actual] == [True] + [False] * len(cases)


def test_ratio_thresholds_are_inclusive(spark):
    rule = QualityRule("symbols", "n_symbols", per="n_words", low=0.3, high=0.7)
    rows = [(n_symbols, "a " * 9 + "b" + "#" * n_symbols) for n_symbols in (2, 3, 7, 8)]
    actual = apply_rules(documents(spark, rows), [rule]).orderBy("doc_id").collect()
    assert [row.kept for row in actual] == [False, True, True, False]


def test_physical_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = (
        apply_rules(spark.read.parquet(f"{sample_dir}/documents.parquet"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        node in plan.toString() for node in ("Exchange", "Python", "Arrow", "Generate")
    )


def test_handles_empty_input_and_empty_rule_list(spark):
    assert collect_checked_rows(apply_rules(documents(spark, [])), *ADDED_COLUMNS) == []
    assert apply_rules(documents(spark, [(1, None)]), rules=[]).first().kept
