"""Workforce analytics jobs: labor sourcing, working time and movement between facilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators import bookings, punches, sharing, workforce
from musterbook.operators.presence import build_present_day_sets
from musterbook.settings import DEFAULT_RUN, Run
from musterbook.sources.stored_tables import store
from musterbook.sources.tables import Tables
from musterbook.workspace import resolve_output_folder


def provider_share(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute each provider's share of agency labor per facility and month."""
    return workforce.compute_provider_shares(
        _load_present_day_sets(spark, data_dir, run)
    )


def roster_spells(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Merge each person's overlapping and adjacent bookings into continuous intervals."""
    return bookings.find_booking_streaks(
        Tables.from_folder(spark, data_dir).roster, run
    )


def consecutive_work_days(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find each employee's longest streak of consecutive days worked."""
    return workforce.compute_work_streaks(_load_present_day_sets(spark, data_dir, run))


def rolling_active_workers(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    spans: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Count distinct workers per facility over rolling windows of `spans` days; daily headcounts are not additive."""
    return workforce.count_rolling_active_workers(
        _load_present_day_sets(spark, data_dir, run), run.period, spans
    )


def workforce_retention(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute weekly worker retention by start-week cohort and contract type."""
    return workforce.compute_cohort_retention(
        _load_present_day_sets(spark, data_dir, run), run.period
    )


def facility_transfers(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find worker transfers between facilities from one worked day to the next."""
    return workforce.find_facility_transfers(
        _load_present_day_sets(spark, data_dir, run)
    )


def worked_hours(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute hours worked per facility and day from badge punches, as a cross-check on the headcount."""
    return punches.aggregate_hours_worked(
        punches.pair_punches(Tables.from_folder(spark, data_dir).timecard, run.period)
    )


def peak_on_site(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute the peak number of people clocked in at the same time per facility and calendar day."""
    paired_punches = punches.pair_punches(
        Tables.from_folder(spark, data_dir).timecard, run.period
    )
    return punches.compute_daily_peak_occupancy(paired_punches, run.period)


def approx_distinct_workers(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct workers per facility, per month and overall.

    Sketches are written to `<output_dir>/sketches`, by default in a new directory under `spark.checkpoint.dir`.
    """
    path = f"{resolve_output_folder(spark, output_dir, 'approx_distinct_workers')}/sketches"
    return workforce.estimate_distinct_workers(
        store(
            workforce.build_worker_sketches(
                _load_present_day_sets(spark, data_dir, run)
            ),
            path,
        )
    )


def approx_shared_workforce(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find facility code pairs with nearly identical workforces, which suggests one site with a missing rename."""
    return sharing.find_similar_workforces(_load_present_day_sets(spark, data_dir, run))


def labor_pools(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Group facilities that share workers, directly or transitively, into pools that can be planned together."""
    return sharing.find_labor_pools(_load_present_day_sets(spark, data_dir, run))


def _load_present_day_sets(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    return build_present_day_sets(Tables.from_folder(spark, data_dir), run)
