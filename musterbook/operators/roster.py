"""Join roster bookings to approved request details and derive the booked days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from musterbook.columns import ROSTERED_TOTAL, ROSTERED_WORKABLE
from musterbook.functions.rules import detail_join_key, is_not_deleted_at
from musterbook.operators import day_sets
from musterbook.operators.demand import get_approved_details
from musterbook.operators.intervals import clip_date_ranges, clip_to_period
from musterbook.operators.schedules import build_shift_calendar
from musterbook.settings import Run
from musterbook.sources.tables import Tables


def get_active_bookings(roster: DataFrame, run: Run) -> DataFrame:
    """Return bookings that have a `person_id` and are not deleted as of the run time."""
    return roster.filter(col("person_id").isNotNull() & is_not_deleted_at(run.time))


def join_approved_details(
    bookings: DataFrame, staff_requirement: DataFrame, run: Run
) -> DataFrame:
    """Join bookings to their approved details and return the overlap within the period as day sets.

    Date ranges are joined and intersected without exploding them into days. Details are deduplicated first to
    avoid join fan-out.
    """
    details = (
        get_approved_details(staff_requirement, run)
        .selectExpr(
            "detail_id",
            "facility_id",
            "tipo_contratacion",
            "schedule_id",
            "from_date AS detail_from",
            "to_date AS detail_to",
        )
        .distinct()
        .select("*", detail_join_key())
    )
    matched_bookings = clip_to_period(bookings, run.period).join(
        details, "staff_requirement_detail_id"
    )
    return day_sets.pack_ranges(
        clip_date_ranges(matched_bookings, "detail_from", "detail_to")
    )


def build_booked_day_sets(tables: Tables, run: Run) -> DataFrame:
    """Build the `days` set and its `workable_days` subset for each active booking on an approved detail.

    Facility and contract type come from the request. Rows may overlap or be duplicated. The roster may be a
    streaming DataFrame.
    """
    calendar = build_shift_calendar(tables.shift_schedule, run.period).filter(
        "workable_shifts > 0"
    )
    shift_days = day_sets.pack_days(calendar, "schedule_id", name="shift_days")
    return (
        join_approved_details(
            get_active_bookings(tables.roster, run), tables.staff_requirement, run
        )
        .join(shift_days, ["schedule_id", "block"], "left")
        .selectExpr(
            "person_id",
            "detail_id",
            "facility_id",
            "tipo_contratacion",
            "block",
            "days",
            "days & coalesce(shift_days, 0) AS workable_days",
        )
    )


def merge_booked_day_sets(booked: DataFrame, *keys: str) -> DataFrame:
    """Merge the output of `build_booked_day_sets` into one row per key and block, deduplicating booked days."""
    return day_sets.union_day_sets(booked, *keys, sets=["days", "workable_days"])


def get_workable_day_sets(booked: DataFrame) -> DataFrame:
    """Restrict `days` in the output of `build_booked_day_sets` to workable days, when attendance is expected."""
    return booked.selectExpr(
        "* EXCEPT (days, workable_days)", "workable_days AS days"
    ).filter("days != 0")


def explode_roster_days(booked: DataFrame) -> DataFrame:
    """Return one row per person, detail, day, facility and contract type, with a `workable` flag."""
    merged = merge_booked_day_sets(
        booked, "person_id", "detail_id", "facility_id", "tipo_contratacion"
    )
    return day_sets.unpack_days(merged).select(
        "person_id",
        "detail_id",
        "fecha",
        "facility_id",
        "tipo_contratacion",
        day_sets.contains_day("workable_days").alias("workable"),
    )


def compute_rostered_counts(booked: DataFrame) -> DataFrame:
    """Return each person's contribution to both rostered metrics, split into workable and non-workable rows."""
    person_day_sets = merge_booked_day_sets(
        booked, "facility_id", "tipo_contratacion", "person_id"
    )
    return person_day_sets.selectExpr(
        "facility_id",
        "tipo_contratacion",
        "block",
        f"posexplode(array(days & ~workable_days, workable_days)) AS ({ROSTERED_WORKABLE}, days)",
        f"1 AS {ROSTERED_TOTAL}",
    ).filter("days != 0")
