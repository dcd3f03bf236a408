"""Data quality checks for issues in requests, bookings and schedules that the report would silently ignore."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lit, when

from musterbook.functions.numbers import positive_difference, sum_or_zero
from musterbook.functions.rules import (
    detail_join_key,
    is_approved,
    is_deleted,
    is_not_deleted_at,
)
from musterbook.operators import day_sets
from musterbook.operators.demand import explode_request_details
from musterbook.operators.intervals import overlaps
from musterbook.operators.roster import merge_booked_day_sets
from musterbook.operators.skew import self_join_within_groups, allow_skew_split
from musterbook.settings import Run


def validate_details(
    staff_requirement: DataFrame, shift_schedule: DataFrame, run: Run
) -> DataFrame:
    """Return all approved details, regardless of date, with the first failed check as `reason` (null if valid)."""
    details = explode_request_details(staff_requirement).filter(
        is_approved(run.approved_statuses)
    )
    duplicate_ids = (
        details.groupBy("detail_id")
        .agg(count("detail_id").alias("uses"))
        .filter(col("uses") > 1)
    )
    schedules = shift_schedule.select(
        col("id").alias("schedule_id"), lit(True).alias("has_schedule")
    ).distinct()
    reason = (
        when(col("facility_id").isNull(), "no_facility")
        .when(col("detail_id").isNull(), "no_id")
        .when(_has_invalid_range(), "bad_range")
        .when(
            col("request_quantity").isNull() | (col("request_quantity") < 0),
            "bad_quantity",
        )
        .when(col("has_schedule").isNull(), "unknown_schedule")
        .when(col("uses").isNotNull(), "repeated_id")
    )
    return (
        details.join(allow_skew_split(schedules), "schedule_id", "left")
        .join(allow_skew_split(duplicate_ids), "detail_id", "left")
        .select(*details.columns, reason.alias("reason"))
    )


def find_invalid_bookings(
    roster: DataFrame, staff_requirement: DataFrame, run: Run
) -> DataFrame:
    """Return non-deleted bookings that can't count as rostered on any day, with the first failed check as `reason`."""
    details = explode_request_details(staff_requirement).select(
        detail_join_key(),
        "from_date",
        "to_date",
        is_approved(run.approved_statuses).alias("approved"),
    )
    approved_details = (
        details.filter("approved")
        .drop("approved")
        .toDF("link", "detail_from", "detail_to")
        .distinct()
    )
    join_condition = (
        (col("staff_requirement_detail_id") == col("link"))
        & col("person_id").isNotNull()
        & overlaps("detail_from", "detail_to")
    )
    approved_counts = details.groupBy("staff_requirement_detail_id").agg(
        count_if("approved").alias("approved_details")
    )
    reason = (
        when(col("person_id").isNull(), "no_person")
        .when(_has_invalid_range(), "bad_range")
        .when(col("approved_details").isNull(), "unknown_detail")
        .when(col("approved_details") == 0, "not_approved")
        .otherwise("no_overlap")
    )
    invalid_bookings = roster.filter(is_not_deleted_at(run.time)).join(
        approved_details, join_condition, "left_anti"
    )
    return (
        allow_skew_split(invalid_bookings)
        .join(allow_skew_split(approved_counts), "staff_requirement_detail_id", "left")
        .select(*roster.columns, reason.alias("reason"))
    )


def audit_schedules(requested: DataFrame, shift_schedule: DataFrame) -> DataFrame:
    """Summarize requested, unworkable and double-counted person-days per schedule, with a `verdict`.

    `requested` is the output of `build_requested_day_sets`.
    """
    day_count = day_sets.size("days")
    shift_count = col("workable_shifts")
    person_days = day_count * col("request_quantity")
    usage = requested.groupBy("schedule_id").agg(
        F.sum(day_count).alias("detail_days"),
        sum_or_zero(person_days).alias("requested_days"),
        sum_or_zero(when(shift_count == 0, person_days)).alias("unworkable_days"),
        sum_or_zero(person_days * positive_difference(shift_count, lit(1))).alias(
            "doubled_days"
        ),
        F.max(shift_count).alias("most_shifts"),
    )
    deleted_flags = shift_schedule.groupBy(col("id").alias("schedule_id")).agg(
        every(is_deleted()).alias("all_deleted")
    )
    verdict = (
        when(col("all_deleted").isNull(), "unknown")
        .when(col("all_deleted"), "deleted")
        .when(col("most_shifts") == 0, "never_workable")
        .when(col("most_shifts") > 1, "doubled")
        .otherwise("ok")
    )
    return (
        usage.join(deleted_flags, "schedule_id", "left")
        .withColumn("verdict", verdict)
        .drop("most_shifts", "all_deleted")
    )


def find_double_bookings(booked: DataFrame) -> DataFrame:
    """Return one row per person and pair of details with overlapping days in the output of `build_booked_day_sets`."""
    pairs = self_join_within_groups(
        merge_booked_day_sets(booked, "person_id", "detail_id"),
        ["person_id", "block"],
        "detail_id",
    )
    overlapping_pairs = pairs.select(
        "person_id",
        col("a.detail_id").alias("detail_a"),
        col("b.detail_id").alias("detail_b"),
        "block",
        *(
            col("a")[name].bitwiseAND(col("b")[name]).alias(name)
            for name in ("days", "workable_days")
        ),
    ).filter(col("days") != 0)
    return (
        day_sets.unpack_days(overlapping_pairs)
        .groupBy("person_id", "detail_a", "detail_b")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            count("*").alias("overlap_days"),
            count_if(day_sets.contains_day("workable_days")).alias("workable_days"),
        )
    )


def _has_invalid_range() -> Column:
    return ~(col("from_date") <= col("to_date")).eqNullSafe(True)
