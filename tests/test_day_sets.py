"""Property-based tests that compare day-set operations with Python sets of dates."""

from __future__ import annotations

from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from musterbook.operators import day_sets
from musterbook.operators.frames import union_by_name
from tests.builders import make_df
from tests.compare import collect_sorted_rows

# Use dates around the Unix epoch (1970-01-01) to cover both negative and positive day numbers.
DATE_STRATEGY = st.dates(date(1969, 9, 1), date(1970, 5, 1))
DATE_RANGES_STRATEGY = st.lists(
    st.tuples(DATE_STRATEGY, DATE_STRATEGY).map(sorted), min_size=1, max_size=30
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def days_between(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]


def packed(spark, days):
    return day_sets.pack_days(make_df(spark, "fecha", [(day,) for day in days]))


def unpacked(packed_df) -> set[date]:
    return {row.fecha for row in day_sets.unpack_days(packed_df).collect()}


@HYPOTHESIS_SETTINGS
@given(DATE_RANGES_STRATEGY)
def test_packed_ranges_unpack_to_their_days(spark, ranges):
    ranges_df = make_df(
        spark, "id from_date to_date", [(n, *bounds) for n, bounds in enumerate(ranges)]
    )
    expected = [
        (n, day) for n, bounds in enumerate(ranges) for day in days_between(*bounds)
    ]
    assert (
        collect_sorted_rows(
            day_sets.unpack_days(day_sets.pack_ranges(ranges_df)), "id", "fecha"
        )
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(DATE_STRATEGY, min_size=1, max_size=80))
def test_size_first_day_and_week_start_mask(spark, days):
    packed_df = packed(spark, days)
    size, first_day = packed_df.agg(
        F.sum(day_sets.size("days")), F.min(day_sets.first_day("days"))
    ).first()
    assert (size, first_day) == (len(set(days)), min(days))
    week_starts_df = packed_df.withColumn("days", day_sets.week_start_mask("days"))
    assert unpacked(week_starts_df) == {
        day - timedelta(days=day.weekday()) for day in days
    }


@HYPOTHESIS_SETTINGS
@given(
    st.lists(DATE_STRATEGY, min_size=1, max_size=6),
    st.sampled_from([1, 2, 28, day_sets.BLOCK_DAYS, 90, 127]),
)
def test_stretch_extends_across_block_boundaries(spark, days, span):
    block_dfs = [
        packed(spark, days).select(
            (col("block") + block_offset * day_sets.BLOCK_DAYS).alias("block"),
            day_sets.stretch("days", span, blocks_ahead=block_offset).alias("days"),
        )
        for block_offset in range(3)
    ]
    assert unpacked(union_by_name(*block_dfs)) == {
        day + timedelta(days=n) for day in days for n in range(span)
    }
