"""Jobs that measure rostering and attendance shortfalls against staffing requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators import attendance, bookings, staffing
from musterbook.operators.coverage import compute_listed_coverage
from musterbook.operators.presence import build_present_day_sets
from musterbook.operators.roster import build_booked_day_sets
from musterbook.settings import DEFAULT_RUN, Run
from musterbook.sources.tables import Tables


def coverage_gaps(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute rostering and attendance shortfalls against the requested headcount per listed facility and day."""
    return staffing.compute_daily_gaps(
        compute_listed_coverage(Tables.from_folder(spark, data_dir), run)
    )


def shortfall_causes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Break down the requested vs. present gap by cause: never booked, elsewhere, excused, no-show or unplanned."""
    return attendance.compute_gap_breakdown(Tables.from_folder(spark, data_dir), run)


def coverage_rollup(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute all report subtotals by week, facility and contract type, in person-days, for dashboard filters."""
    return staffing.compute_subtotals(
        compute_listed_coverage(Tables.from_folder(spark, data_dir), run)
    )


def coverage_trend(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build a dense daily series per listed facility, with rolling seven-day coverage and week-over-week change."""
    listed_facilities = Tables.from_folder(spark, data_dir).dashboard_facility
    return staffing.compute_rolling_trend(
        coverage_gaps(spark, data_dir, run), listed_facilities, run.period
    )


def understaffed_streaks(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find streaks of consecutive days when a facility had fewer people present than requested."""
    return staffing.find_shortfall_streaks(coverage_gaps(spark, data_dir, run))


def worst_covered_facilities(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, places: int = 10
) -> DataFrame:
    """Return the facilities with the largest staffing shortfall in each week."""
    return staffing.rank_weekly_shortfalls(coverage_gaps(spark, data_dir, run), places)


def presence_anomalies(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    threshold: float = 3.0,
    min_days: int = 5,
) -> DataFrame:
    """Find days when a facility's presence is an outlier for that weekday, e.g. due to outages or lost timecards."""
    return staffing.find_presence_outliers(
        coverage_gaps(spark, data_dir, run), threshold, min_days
    )


def unfilled_requirements(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute requested, booked, unfilled and overbooked workable person-days per approved request detail."""
    return bookings.compute_detail_fulfillment(Tables.from_folder(spark, data_dir), run)


def roster_as_of(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    lead_days: Sequence[int] = (14, 7, 0),
) -> DataFrame:
    """Count people rostered as of each of the `lead_days` before a work day, to show how early rosters are filled."""
    tables = Tables.from_folder(spark, data_dir)
    return bookings.count_rostered_by_lead_time(
        tables.roster, tables.staff_requirement, run, lead_days
    )


def roster_attendance(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Classify each person-day as attended, present elsewhere, excused, no-show or unplanned."""
    return attendance.classify_attendance(Tables.from_folder(spark, data_dir), run)


def contract_type_mismatch(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare people's rostered contract type with the type their presence is counted under, to explain false gaps."""
    tables = Tables.from_folder(spark, data_dir)
    return attendance.count_contract_type_mismatches(
        build_booked_day_sets(tables, run), build_present_day_sets(tables, run)
    )


def absence_rates(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute the weekly absence rate per facility, as a share of employee-days with a timecard."""
    return attendance.count_weekly_absences(
        Tables.from_folder(spark, data_dir).timecard, run.period
    )
