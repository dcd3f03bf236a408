"""Reconcile the roster with timecards for each person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count_distinct, count_if, some, when

from musterbook.columns import REQUESTED_WORKABLE
from musterbook.functions.dates import week_start
from musterbook.functions.numbers import total_present
from musterbook.operators import day_sets
from musterbook.operators.demand import requested_counts, build_requested_day_sets
from musterbook.operators.facilities import filter_listed_facilities
from musterbook.operators.frames import union_by_name
from musterbook.operators.presence import (
    filter_attributable,
    build_timecard_day_sets,
    compute_present_counts,
    get_active_timecards,
)
from musterbook.operators.roster import build_booked_day_sets, get_workable_day_sets
from musterbook.operators.skew import allow_skew_split
from musterbook.settings import Period, Run
from musterbook.sources.tables import Tables
from musterbook.workspace import materialize


def classify_attendance(tables: Tables, run: Run) -> DataFrame:
    """Return one row per rostered or present person-day, with its `outcome` and the facilities involved."""
    attendance = _places(
        build_booked_day_sets(tables, run), build_timecard_day_sets(tables, run)
    )
    is_rostered = day_sets.contains_day("due")
    is_present = day_sets.contains_day("came")
    facility = col("facility_id")
    outcome = (
        when(~some(is_rostered), when(some(is_present), "unplanned"))
        .when(some(is_rostered & is_present & facility.isNotNull()), "attended")
        .when(some(is_present), "elsewhere")
        .when(some(day_sets.contains_day("excused")), "excused")
        .otherwise("no_show")
    )
    return (
        day_sets.unpack_days(attendance)
        .groupBy("person_id", "fecha")
        .agg(
            outcome.alias("outcome"),
            F.min(when(is_rostered, facility)).alias("rostered_facility"),
            F.min(when(is_present, facility)).alias("present_facility"),
        )
        .filter(col("outcome").isNotNull())
    )


def compute_gap_breakdown(tables: Tables, run: Run) -> DataFrame:
    """Break down the gap between `requested` and `present` headcount per listed facility and day.

    Shortfalls are `unbooked` requests and rostered people who were `elsewhere`, `excused` or a `no_show`.
    Additions are `unplanned` attendance and people `overcounted` because they appear under several types or classes.
    """
    timecards = materialize(build_timecard_day_sets(tables, run))
    attendance = materialize(_places(build_booked_day_sets(tables, run), timecards))
    attendance_by_person = day_sets.union_day_sets(
        attendance, "person_id", sets=["came", "excused"]
    ).toDF("person_id", "block", "seen", "away")
    cause_exprs = {
        "attended": "due & came",
        "elsewhere": "due & ~came & seen",
        "excused": "due & ~seen & away",
        "no_show": "due & ~seen & ~away",
        "unplanned": "came & ~due",
    }
    cause_day_sets = (
        attendance.join(allow_skew_split(attendance_by_person), ["person_id", "block"])
        .selectExpr(
            "facility_id",
            "block",
            f"posexplode(array({', '.join(cause_exprs.values())})) AS (cause, days)",
        )
        .filter("days != 0")
        .withColumns(
            {
                name: (col("cause") == index).cast("int")
                for index, name in enumerate(cause_exprs)
            }
        )
    )
    requested = requested_counts(
        build_requested_day_sets(tables, run)
    ).withColumnRenamed(REQUESTED_WORKABLE, "requested")
    present = compute_present_counts(timecards.filter("NOT is_absence")).withColumn(
        "present", total_present()
    )
    daily_totals = day_sets.sum_by_day(
        union_by_name(requested, present, cause_day_sets),
        ["facility_id"],
        ["requested", "present", *cause_exprs],
    )
    return filter_listed_facilities(daily_totals, tables).selectExpr(
        "fecha",
        "facility_id",
        "requested",
        "requested - attended - elsewhere - excused - no_show AS unbooked",
        "elsewhere",
        "excused",
        "no_show",
        "unplanned",
        "present - attended - unplanned AS overcounted",
        "present",
    )


def count_contract_type_mismatches(booked: DataFrame, present: DataFrame) -> DataFrame:
    """Count person-days per facility for each pair of rostered and present contract types.

    Takes the outputs of `build_booked_day_sets` and `build_present_day_sets`. Matching types are included as a baseline.
    """
    group_keys = ("person_id", "facility_id", "tipo_contratacion")
    rostered_days = day_sets.union_day_sets(booked, *group_keys).withColumnsRenamed(
        {"tipo_contratacion": "rostered_type", "days": "due"}
    )
    present_days = day_sets.union_day_sets(
        present.withColumnRenamed("employee_id", "person_id"), *group_keys
    )
    num_common_days = day_sets.size(col("days").bitwiseAND(col("due")))
    return (
        rostered_days.join(present_days, ["person_id", "facility_id", "block"])
        .filter(num_common_days > 0)
        .groupBy(
            "facility_id",
            "rostered_type",
            col("tipo_contratacion").alias("present_type"),
        )
        .agg(
            F.sum(num_common_days).alias("person_days"),
            count_distinct("person_id").alias("people"),
        )
        .withColumn("same_type", col("rostered_type").eqNullSafe(col("present_type")))
    )


def count_weekly_absences(timecards: DataFrame, period: Period) -> DataFrame:
    """Count employee-days with a timecard, and those with any absence timecard, per facility and week."""
    day_mask = day_sets.day_mask("fecha")
    employee_weeks = (
        filter_attributable(get_active_timecards(timecards, period))
        .groupBy("facility_id", week_start("fecha").alias("week_start"), "employee_id")
        .agg(
            day_sets.size(bit_or(day_mask)).alias("carded"),
            day_sets.size(
                bit_or(when(col("absence_id").isNotNull(), day_mask).otherwise(0))
            ).alias("absent"),
        )
    )
    return employee_weeks.groupBy("facility_id", "week_start").agg(
        F.sum("carded").alias("employee_days"),
        F.sum("absent").alias("absent_days"),
        count_if(col("absent") > 0).alias("absent_employees"),
        (F.sum("absent") / F.sum("carded")).alias("absence_rate"),
    )


def _places(booked: DataFrame, timecards: DataFrame) -> DataFrame:
    """Build day sets per person, facility and block: rostered (`due`), present (`came`), `excused`, and all `days`."""
    combined = union_by_name(
        get_workable_day_sets(booked).withColumn("due", col("days")),
        timecards.selectExpr(
            "*",
            "employee_id AS person_id",
            "if(is_absence, 0, days) AS came",
            "days ^ came AS excused",
        ),
    )
    day_set_cols = ["days", "due", "came", "excused"]
    return day_sets.union_day_sets(
        combined.filter("person_id IS NOT NULL"),
        "person_id",
        "facility_id",
        sets=day_set_cols,
    )
