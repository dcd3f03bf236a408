"""Compliance checks for bookings that overlap granted leave or exceed working-time limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, row_number, some

from musterbook.functions.dates import week_start
from musterbook.operators import day_sets
from musterbook.operators.frames import union_by_name
from musterbook.operators.intervals import clip_to_period, with_streak_id
from musterbook.operators.presence import build_present_day_sets
from musterbook.operators.roster import build_booked_day_sets, get_workable_day_sets
from musterbook.settings import Period, Run
from musterbook.sources.tables import Tables

GRANTED = "GRANTED"

# Defaults for contract types that have no row in `work_time_limit`.
DEFAULT_LIMITS = {"max_days_per_week": 5, "max_consecutive_days": 6}


def build_leave_day_sets(planned_leave: DataFrame, period: Period) -> DataFrame:
    """Build each person's day sets of granted leave within the period."""
    granted_df = planned_leave.filter(
        (col("status") == GRANTED) & col("person_id").isNotNull()
    )
    return day_sets.union_day_sets(
        day_sets.pack_ranges(clip_to_period(granted_df, period)), "person_id"
    )


def with_limits(
    df: DataFrame, work_time_limit: DataFrame, contract_type: Column
) -> DataFrame:
    """Add the working-time limit columns for each row's `contract_type`, falling back to `DEFAULT_LIMITS`."""
    joined_df = df.join(work_time_limit, contract_type == col("contract_type"), "left")
    return joined_df.drop("contract_type").fillna(DEFAULT_LIMITS)


def find_violations(tables: Tables, past_run: Run, upcoming_run: Run) -> DataFrame:
    """Find scheduled person-days in `upcoming_run` that overlap leave or exceed a limit of that day's contract types.

    Workdays include all scheduled days, even those on leave, and the days with presence in `past_run`. The window
    functions see one row per person and day, regardless of the number of underlying bookings and timecards.
    """
    scheduled_df = with_limits(
        get_workable_day_sets(build_booked_day_sets(tables, upcoming_run)),
        tables.work_time_limit,
        col("tipo_contratacion"),
    )
    present_df = (
        build_present_day_sets(tables, past_run)
        .withColumnRenamed("employee_id", "person_id")
        .filter("person_id IS NOT NULL")
    )
    combined_df = union_by_name(
        day_sets.union_day_sets(scheduled_df, "person_id", *DEFAULT_LIMITS),
        day_sets.union_day_sets(present_df, "person_id"),
        build_leave_day_sets(tables.planned_leave, upcoming_run.period).withColumn(
            "on_leave", lit(True)
        ),
    )
    workdays_df = (
        day_sets.unpack_days(
            combined_df.fillna({"on_leave": False}).repartition("person_id")
        )
        .groupBy("person_id", "fecha")
        .agg(
            some("on_leave").alias("on_leave"),
            every("on_leave").alias("only_leave"),
            *(F.min(name).alias(name) for name in DEFAULT_LIMITS),
        )
        .filter(~col("only_leave"))
    )
    week_window, streak_window = (
        Window.partitionBy("person_id", key).orderBy("fecha")
        for key in (week_start("fecha"), "run_id")
    )
    running_counts_df = with_streak_id(workdays_df, "person_id").select(
        "person_id",
        "fecha",
        "on_leave",
        row_number().over(week_window).alias("week_days"),
        "max_days_per_week",
        row_number().over(streak_window).alias("run_days"),
        "max_consecutive_days",
    )
    scheduled_days_df = running_counts_df.filter("max_days_per_week IS NOT NULL")
    return scheduled_days_df.filter(
        "on_leave OR week_days > max_days_per_week OR run_days > max_consecutive_days"
    )
