"""Roster analysis: request fulfillment, booking lead times and booking streaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_distinct,
    date_diff,
    inline,
    lit,
    struct,
    when,
)

from musterbook.columns import REPORT_KEY, REQUESTED_WORKABLE, ROSTERED_WORKABLE
from musterbook.functions.numbers import positive_difference
from musterbook.operators import day_sets
from musterbook.operators.coverage import aggregate_daily_metrics
from musterbook.operators.demand import requested_counts, build_requested_day_sets
from musterbook.operators.facilities import filter_listed_facilities
from musterbook.operators.frames import union_by_name
from musterbook.operators.intervals import with_merged_range_start
from musterbook.operators.roster import (
    build_booked_day_sets,
    get_workable_day_sets,
    get_active_bookings,
    join_approved_details,
    compute_rostered_counts,
)
from musterbook.settings import Run
from musterbook.sources.tables import Tables


def compute_detail_fulfillment(tables: Tables, run: Run) -> DataFrame:
    """Compute the requested, rostered, open and overbooked workable person-days for each approved detail."""
    demand, supply = col("demand"), col("supply")
    demand_df = build_requested_day_sets(tables, run).select(
        "detail_id",
        "block",
        "days",
        (col("request_quantity") * col("workable_shifts")).alias("demand"),
    )
    supply_df = day_sets.union_day_sets(
        get_workable_day_sets(build_booked_day_sets(tables, run)),
        "detail_id",
        "person_id",
    )
    combined_df = union_by_name(
        demand_df.filter(col("detail_id").isNotNull()),
        supply_df.withColumn("supply", lit(1)),
    )
    return (
        day_sets.sum_by_day(combined_df, ["detail_id"], ["demand", "supply"])
        .groupBy("detail_id")
        .agg(
            F.sum(demand).alias("requested_days"),
            F.sum(supply).alias("rostered_days"),
            F.sum(positive_difference(demand, supply)).alias("open_days"),
            F.sum(positive_difference(supply, demand)).alias("surplus_days"),
            F.min(when(demand > supply, col("fecha"))).alias("first_open_day"),
        )
    )


def compute_open_slots(tables: Tables, run: Run) -> DataFrame:
    """Compute requested, rostered and unfilled workable headcount per day, listed facility and contract type."""
    counts_df = aggregate_daily_metrics(
        requested_counts(build_requested_day_sets(tables, run)),
        compute_rostered_counts(build_booked_day_sets(tables, run)),
    )
    requested = col(REQUESTED_WORKABLE)
    rostered = col(ROSTERED_WORKABLE)
    return filter_listed_facilities(counts_df, tables).select(
        *REPORT_KEY,
        requested.alias("requested"),
        rostered.alias("rostered"),
        positive_difference(requested, rostered).alias("open_slots"),
    )


def count_rostered_by_lead_time(
    roster: DataFrame, staff_requirement: DataFrame, run: Run, lead_times: Sequence[int]
) -> DataFrame:
    """Count people per day, facility and `lead_days` whose booking was active at midnight that many days earlier."""
    bookings_df = roster.filter(col("person_id").isNotNull())
    matched_df = join_approved_details(bookings_df, staff_requirement, run).filter(
        col("facility_id").isNotNull()
    )
    lead_cols = {
        lead_days: f"standing_{index}" for index, lead_days in enumerate(lead_times)
    }
    person_days_df = matched_df.groupBy("facility_id", "person_id", "block").agg(
        bit_or("days").alias("days"),
        *(
            bit_or(_active_days_at_lead_time(lead_days)).alias(name)
            for lead_days, name in lead_cols.items()
        ),
    )
    lead_structs = [
        struct(lit(lead_days).alias("lead_days"), col(name).alias("rostered"))
        for lead_days, name in lead_cols.items()
    ]
    daily_df = day_sets.count_by_day(
        person_days_df, ["facility_id"], list(lead_cols.values())
    )
    return daily_df.select("fecha", "facility_id", inline(array(*lead_structs)))


def find_booking_streaks(roster: DataFrame, run: Run) -> DataFrame:
    """Return one row per person and streak of consecutive days with active bookings, regardless of the run period."""
    ranges_df = get_active_bookings(roster, run).filter(
        col("from_date") <= col("to_date")
    )
    return (
        with_merged_range_start(ranges_df, "person_id")
        .groupBy("person_id", "spell_start")
        .agg(
            F.max("to_date").alias("spell_end"),
            (date_diff(F.max("to_date"), "spell_start") + 1).alias("spell_days"),
            count_distinct("roster_id").alias("bookings"),
        )
    )


def _active_days_at_lead_time(lead_days: int) -> Column:
    """Return the `days` for which the booking was created and not yet deleted at midnight `lead_days` days earlier."""
    # A change takes effect at the first midnight at or after it, which is the cutoff for the day `lead_days` later.
    active_from, inactive_from = (
        f"date({timestamp_col} - INTERVAL 1 MICROSECOND) + {1 + lead_days}"
        for timestamp_col in ("created_at", "deleted_at")
    )
    days = col("days").bitwiseAND(day_sets.since(active_from))
    return when(col("deleted_at").isNull(), days).otherwise(
        days.bitwiseAND(day_sets.days_before_mask(inactive_from))
    )
