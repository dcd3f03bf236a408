"""Jobs for the coverage report, its variants and its intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterbook.columns import REPORT_COLUMNS, REPORT_KEY
from musterbook.operators import coverage, demand, placeholders, roster, schedules
from musterbook.operators import presence as cards
from musterbook.operators.facilities import (
    Facilities,
    Renames,
    filter_facilities,
    get_requesting_facilities,
)
from musterbook.settings import DEFAULT_RUN, Run
from musterbook.sources.tables import Tables


def coverage_report(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    facilities: Facilities | None = None,
) -> DataFrame:
    """Return requested, rostered and present headcounts per day, facility and contract type.

    `facilities` defaults to all those listed on any dashboard. Sorted by day, facility and type, null type first.
    """
    return coverage.compute_listed_coverage(
        Tables.from_folder(spark, data_dir), run, facilities
    ).orderBy(*REPORT_KEY)


def coverage_report_active(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    renames: Renames | None = None,
    facilities: Facilities | None = None,
) -> DataFrame:
    """Return the report for facilities that ever filed a request, remapping legacy codes before the facility filter.

    Rows that map to the same new code are not merged. Sorted by day, original code and type, null type first.
    """
    report = coverage.compute_active_coverage(
        Tables.from_folder(spark, data_dir), run, renames, facilities
    )
    return report.orderBy("fecha", "source_code", "tipo_contratacion").select(
        *REPORT_COLUMNS
    )


def facility_recode_merged(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    renames: Renames | None = None,
    facilities: Facilities | None = None,
) -> DataFrame:
    """Return the report with legacy facility codes remapped before aggregation to avoid double-counting people."""
    return coverage.compute_merged_code_coverage(
        Tables.from_folder(spark, data_dir), run, renames, facilities
    )


def coverage_report_placeholder(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    facilities: Facilities | None = None,
) -> DataFrame:
    """Return the report using 'N/A' as the join key for null contract types, for reconciliation during a migration.

    Matches `coverage_report` except on days when a facility has both a null type and a literal 'N/A'.
    """
    return placeholders.build_placeholder_coverage(
        Tables.from_folder(spark, data_dir), run, facilities
    )


def requirement_days(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Explode approved staffing requests into one row per detail and day, without deduplicating requests."""
    return demand.explode_requirement_days(
        Tables.from_folder(spark, data_dir).staff_requirement, run
    )


def schedule_calendar(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count workable shifts per cyclic schedule and day."""
    return schedules.build_shift_calendar(
        Tables.from_folder(spark, data_dir).shift_schedule, run.period
    )


def requested_headcount(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the requested headcount per day, facility and contract type, for workable shifts and in total."""
    return coverage.requested_headcount(Tables.from_folder(spark, data_dir), run)


def roster_days(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return bookings by person, approved request detail and day, flagging whether the day is workable."""
    return roster.explode_roster_days(
        roster.build_booked_day_sets(Tables.from_folder(spark, data_dir), run)
    )


def rostered_headcount(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count distinct people booked per day, facility and contract type, on workable days and in total."""
    return coverage.rostered_headcount(Tables.from_folder(spark, data_dir), run)


def present_cards(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the distinct timecards that count as presence, with facility, contract type, provider and class."""
    return cards.present_cards(Tables.from_folder(spark, data_dir), run)


def presence(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Count distinct employees present per day, facility and contract type, broken down by shift and provider."""
    return coverage.present_headcount(Tables.from_folder(spark, data_dir), run)


def timecards_resolved(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return all timecard rows in the period, flattened and with facilities resolved, before business-rule filters."""
    return cards.get_period_timecards(
        Tables.from_folder(spark, data_dir).timecard, run.period
    ).drop("punches")


def presence_active_facilities(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return presence counts for facilities that ever filed a request, including those not listed on a dashboard."""
    tables = Tables.from_folder(spark, data_dir)
    return filter_facilities(
        coverage.present_headcount(tables, run),
        get_requesting_facilities(tables.staff_requirement),
    )
