"""Planning jobs that find open slots, match workers to them and forecast attendance."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from musterbook.models import facility_lines, no_shows, week_shapes
from musterbook.operators import bookings, compliance, matching, rota
from musterbook.plans.staffing.jobs import coverage_gaps, roster_attendance
from musterbook.settings import DEFAULT_RUN, PLANNING_DAYS, Run
from musterbook.sources.tables import Tables


def forward_coverage(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    days: int = PLANNING_DAYS,
) -> DataFrame:
    """Compare requested and rostered headcount over the planning horizon and count the open slots."""
    return bookings.compute_open_slots(
        Tables.from_folder(spark, data_dir), run.ahead(days)
    )


def open_slot_matching(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    days: int = PLANNING_DAYS,
) -> DataFrame:
    """Match upcoming open slots to the available workers most experienced with the facility and contract type."""
    return matching.greedy_offers(
        matching.find_slot_candidates(
            Tables.from_folder(spark, data_dir), run, run.ahead(days)
        )
    )


def roster_proposal(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    days: int = PLANNING_DAYS,
    rules: rota.RosterRules | None = None,
) -> DataFrame:
    """Propose an upcoming roster that respects working-time limits, leave and contract types and balances workloads.

    Every requested slot is either assigned to a worker or reported as unfilled.
    """
    return rota.propose_roster(
        Tables.from_folder(spark, data_dir),
        run.ahead(days),
        rules or rota.RosterRules(),
    )


def roster_compliance(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    days: int = PLANNING_DAYS,
) -> DataFrame:
    """Find upcoming booked person-days that conflict with approved leave or violate a working-time limit."""
    return compliance.find_violations(
        Tables.from_folder(spark, data_dir), run, run.ahead(days)
    )


def presence_forecast(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    days: int = 14,
    unsettled_days: int = 7,
) -> DataFrame:
    """Forecast attendance per facility from its history and roster, and return predictions alongside actuals.

    The period's last `unsettled_days` are excluded because late timecards may still arrive. The preceding `days` days
    form the holdout set, and all earlier days are used for training.
    """
    settled_run = run.over(
        run.period.start, run.period.end - timedelta(days=unsettled_days)
    )
    last_training_day = settled_run.period.end - timedelta(days=days)
    return facility_lines.forecast_presence(
        coverage_gaps(spark, data_dir, settled_run), last_training_day
    )


def no_show_model(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    since: date | None = None,
) -> DataFrame:
    """Predict the no-show probability of each rostered person-day, by default for the period's last month."""
    return no_shows.predict_no_shows(
        roster_attendance(spark, data_dir, run), since or run.period.end.replace(day=1)
    )


def facility_week_clusters(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, clusters: int = 4
) -> DataFrame:
    """Cluster facilities by their weekly attendance profile for peer comparison."""
    return week_shapes.cluster_profiles(
        week_shapes.build_weekly_profiles(coverage_gaps(spark, data_dir, run)), clusters
    )


def attendance_yield_fit(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Fit a regression per facility to estimate the attendance gained for each additional person rostered."""
    return facility_lines.fit_attendance_regression(coverage_gaps(spark, data_dir, run))
