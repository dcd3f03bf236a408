"""Staffing demand derived from facility requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from musterbook.columns import REQUESTED_TOTAL, REQUESTED_WORKABLE
from musterbook.functions.dates import explode_date_range
from musterbook.functions.rules import is_approved
from musterbook.operators import day_sets
from musterbook.operators.intervals import clip_to_period
from musterbook.operators.schedules import build_shift_calendar
from musterbook.settings import Run
from musterbook.sources.tables import Tables


def explode_request_details(staff_requirement: DataFrame) -> DataFrame:
    """Flatten requests into one row per detail, without filtering by status or date."""
    exploded_df = staff_requirement.selectExpr(
        "*", "posexplode(staff_requirement_details) AS (detail_index, detail)"
    )
    return exploded_df.selectExpr(
        "requirement_id",
        "facility AS facility_id",
        "detail_index",
        "detail.id AS detail_id",
        "detail.relationship_type AS tipo_contratacion",
        "detail.schedule_id",
        "detail.request_quantity",
        "detail.from_date",
        "detail.to_date",
        "detail.status",
    )


def get_approved_details(staff_requirement: DataFrame, run: Run) -> DataFrame:
    """Return approved details that overlap the period, with their date ranges clipped to it. Duplicates are kept."""
    return clip_to_period(
        explode_request_details(staff_requirement).filter(
            is_approved(run.approved_statuses)
        ),
        run.period,
    )


def explode_requirement_days(staff_requirement: DataFrame, run: Run) -> DataFrame:
    """Explode each approved detail into one row per day it covers within the period."""
    return (
        get_approved_details(staff_requirement, run)
        .withColumn("fecha", explode_date_range(col("from_date"), col("to_date")))
        .drop("detail_index", "status", "from_date", "to_date")
    )


def build_requested_day_sets(tables: Tables, run: Run) -> DataFrame:
    """Build day sets for each approved detail, split by the number of `workable_shifts` per day.

    Each day of a detail appears in exactly one row. A null or unknown schedule has no workable shifts.
    """
    calendar_df = build_shift_calendar(tables.shift_schedule, run.period)
    shift_days_df = day_sets.pack_days(
        calendar_df, "schedule_id", "workable_shifts", name="shift_days"
    )
    return (
        day_sets.pack_ranges(get_approved_details(tables.staff_requirement, run))
        .join(shift_days_df, ["schedule_id", "block"], "left")
        .selectExpr(
            "detail_id",
            "facility_id",
            "tipo_contratacion",
            "schedule_id",
            "request_quantity",
            "coalesce(workable_shifts, 0) AS workable_shifts",
            "block",
            "coalesce(days & shift_days, days) AS days",
        )
        .filter("days != 0")
    )


def requested_counts(requested_df: DataFrame) -> DataFrame:
    """Add each row's daily contribution to the two requested metrics, given `build_requested_day_sets` output."""
    return requested_df.selectExpr(
        "*",
        f"request_quantity * workable_shifts AS {REQUESTED_WORKABLE}",
        f"request_quantity AS {REQUESTED_TOTAL}",
    )
