"""Arithmetic helpers that follow the report's null-handling conventions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, lit, try_divide, when

from musterbook.columns import PRESENT_METRICS


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def totals(column_names: Iterable[str]) -> list[Column]:
    """Return the `sum_or_zero` of each column, aliased to the column's name."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in column_names]


def positive_difference(value: Column, baseline: Column) -> Column:
    """Return `value - baseline`, floored at 0."""
    return greatest(value - baseline, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null unless the denominator is positive."""
    return when(denominator > 0, try_divide(numerator, denominator))


def total_present() -> Column:
    """Sum the three presence metrics of a report row."""
    return expr(" + ".join(PRESENT_METRICS))
