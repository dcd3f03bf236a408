"""Heuristic quality rules: a table of thresholds compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from musterbook.llm.documents import WORD_PATTERN, text_words, with_struct_fields

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this have from are or not an
    der die das und in zu den von mit ist des sich nicht ein eine auf für im dem als auch es
    le la les de des du et un une en est que qui dans pour pas par sur au ne il ce
    el la los las de del y que en un una es por con para no se su al lo como
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Require the metric `measure`, divided by the metric `per` if set, to be between `low` and `high` inclusive."""

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def fails(self, metrics: Column) -> Column:
        """Return a boolean column that is true when the metrics violate this rule.

        Uses integer cross-multiplication so that a ratio exactly at a threshold passes, as does 0/0.
        """
        numerator = metrics[self.measure]
        denominator = metrics[self.per] if self.per else lit(1)
        out_of_range = lit(False)
        for threshold, sign in ((self.low, -1), (self.high, 1)):
            if threshold is not None:
                fraction = Fraction(threshold).limit_denominator()
                out_of_range |= (
                    sign
                    * (
                        numerator * fraction.denominator
                        - denominator * fraction.numerator
                    )
                    > 0
                )
        return out_of_range


BASE_RULES = (
    QualityRule("too_short", "n_words", low=20),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", high=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", low=3, high=12),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", low=0.03),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", high=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality metrics for the full `text`, `failed_rules` (rule names) and `kept` (true if no rule failed).

    Words are delimited by ASCII whitespace, and lines without a word are ignored. The metrics are `n_words`,
    `word_chars`, `n_symbols`, `n_stop_words`, `n_repeat_words` (words in any 8-word window that occurs more than
    once), `n_lines`, `n_dup_lines` (duplicates of an earlier line), `n_bullet_lines` and `n_ellipsis_lines`.
    All metrics are 0 for null or empty text, so by default it fails `too_short`.
    Duplicate rows get identical results, and empty input produces empty output. Input columns with the same name
    as an output column are overwritten.
    """

    def add_failed_rules(metrics: Column) -> Column:
        rule_names = array(
            *(when(rule.fails(metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        return metrics.withField("failed_rules", array_compact(rule_names))

    lines = F.filter(
        split(coalesce("text", lit("")), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    text_metrics = _evaluate_once(
        text_words(),
        lambda words: _evaluate_once(
            lines, lambda lines: _compute_metrics(words, lines, stop_words)
        ),
    )
    return with_struct_fields(
        documents, _evaluate_once(text_metrics, add_failed_rules)
    ).withColumn("kept", size("failed_rules") == 0)


def _compute_metrics(
    words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = rtrim(line, lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": coalesce(regexp_count("text", lit(SYMBOL_PATTERN)), lit(0)),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
        ),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW,
            _evaluate_once(_hash_windows(words), _count_repeated_words),
        ).otherwise(0),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _hash_windows(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of `REPEAT_WINDOW` words."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    return transform(
        starts,
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows whose hash occurs more than once.

    Sorting makes duplicate hashes adjacent. The sort is skipped when there are no duplicates, the common case.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    covered_word_count = _evaluate_once(
        _evaluate_once(sort_array(indexed_windows), find_duplicate_starts),
        count_covered_words,
    )
    return when(
        size(array_distinct(windows)) < size(windows), covered_word_count
    ).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Referencing the expression directly inside a lambda would re-evaluate it for every array element.
    """
    return transform(array(value), func)[0]
