"""The coverage report: requested, rostered and present headcount per day, facility and contract type.

Requests, bookings and timecards are each reduced to day sets with their metric contributions. These are unioned and
summed in one aggregation, which avoids joins between metrics and treats a null contract type as a regular group.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from musterbook.columns import METRICS, REPORT_KEY
from musterbook.functions.rules import card_day, card_facility
from musterbook.operators import day_sets
from musterbook.operators.demand import (
    get_approved_details,
    requested_counts,
    build_requested_day_sets,
)
from musterbook.operators.facilities import (
    Facilities,
    Renames,
    expand_with_former_codes,
    filter_facilities,
    filter_listed_facilities,
    rename_facilities,
    get_requesting_facilities,
)
from musterbook.operators.frames import union_by_name
from musterbook.operators.presence import (
    compute_present_counts,
    build_present_day_sets,
    get_worked_timecards,
)
from musterbook.operators.roster import build_booked_day_sets, compute_rostered_counts
from musterbook.operators.skew import prepare_lookup_table, allow_skew_split
from musterbook.settings import Run
from musterbook.sources.tables import Tables


def aggregate_daily_metrics(*count_dfs: DataFrame) -> DataFrame:
    """Aggregate day sets to one row per day, facility and contract type, summing every metric found in the inputs."""
    combined_df = union_by_name(*count_dfs)
    metric_cols = [name for name in METRICS if name in combined_df.columns]
    return day_sets.sum_by_day(
        combined_df, ["facility_id", "tipo_contratacion"], metric_cols
    )


def requested_headcount(tables: Tables, run: Run) -> DataFrame:
    """Sum the daily approved quantity, both weighted by the number of workable shifts and unweighted."""
    return aggregate_daily_metrics(
        requested_counts(build_requested_day_sets(tables, run))
    )


def rostered_headcount(tables: Tables, run: Run) -> DataFrame:
    """Count distinct people with an active booking on an approved detail, on workable days and on all days."""
    return aggregate_daily_metrics(
        compute_rostered_counts(build_booked_day_sets(tables, run))
    )


def present_headcount(tables: Tables, run: Run) -> DataFrame:
    """Count distinct employees present with a shift and provider, with a shift but no provider, and without a shift."""
    return aggregate_daily_metrics(
        compute_present_counts(build_present_day_sets(tables, run))
    )


def compute_coverage(tables: Tables, run: Run) -> DataFrame:
    """Compute all seven metrics for every facility code. The result is unordered."""
    return _build_report(
        build_requested_day_sets(tables, run),
        build_booked_day_sets(tables, run),
        build_present_day_sets(tables, run),
    )


def compute_listed_coverage(
    tables: Tables, run: Run, facilities: Facilities | None = None
) -> DataFrame:
    """Compute coverage for the given facilities, defaulting to those listed on any dashboard."""
    return filter_listed_facilities(compute_coverage(tables, run), tables, facilities)


def compute_active_coverage(
    tables: Tables,
    run: Run,
    renames: Renames | None = None,
    facilities: Facilities | None = None,
) -> DataFrame:
    """Compute coverage for facilities that ever filed a request, then rename codes and filter to listed facilities.

    Rows are not re-aggregated after renaming, so a key appears once for each `source_code` that maps to it.
    """
    tables = _filter_source_tables(tables, facilities, renames)
    active_df = filter_facilities(
        compute_coverage(tables, run),
        get_requesting_facilities(tables.staff_requirement),
    )
    return filter_listed_facilities(
        _apply_renames(active_df, tables, renames), tables, facilities
    )


def compute_merged_code_coverage(
    tables: Tables,
    run: Run,
    renames: Renames | None = None,
    facilities: Facilities | None = None,
) -> DataFrame:
    """Like `compute_listed_coverage`, but rename codes before aggregating to deduplicate people across merged codes."""
    tables = _filter_source_tables(tables, facilities, renames)
    day_set_dfs = (
        build_requested_day_sets(tables, run),
        build_booked_day_sets(tables, run),
        build_present_day_sets(tables, run),
    )
    return filter_listed_facilities(
        _build_report(*(_apply_renames(df, tables, renames) for df in day_set_dfs)),
        tables,
        facilities,
    )


def compute_coverage_since(
    tables: Tables, run: Run, first_days_df: DataFrame
) -> DataFrame:
    """Compute coverage for each facility in `first_days_df` (one row per `facility_id`), starting at its `first_day`.

    Earlier timecards are filtered out right after the scan, so one facility that is months behind does not force
    months of data to be aggregated for all the others.
    """
    lookup_df = prepare_lookup_table(first_days_df.select("facility_id", "first_day"))
    join_condition = (card_facility() == col("facility_id")) & (
        card_day() >= col("first_day")
    )
    filtered_tables = tables.replace(
        timecard=tables.timecard.join(lookup_df, join_condition, "left_semi")
    )

    def clip_to_first_day(df: DataFrame) -> DataFrame:
        days = col("days").bitwiseAND(day_sets.since("first_day"))
        return allow_skew_split(
            df.join(lookup_df, "facility_id")
            .withColumn("days", days)
            .filter("days != 0")
        )

    return _build_report(
        clip_to_first_day(build_requested_day_sets(tables, run)),
        clip_to_first_day(build_booked_day_sets(tables, run)),
        build_present_day_sets(filtered_tables, run),
    )


def build_backfill_run(tables: Tables, run: Run, first_day: date) -> Run:
    """Build a run starting at `first_day`.

    If `first_day` precedes the run's period, the start is clamped to the earliest request or timecard.
    """
    backfill_run = run.over(first_day, run.period.end)
    if first_day >= run.period.start:
        return backfill_run
    request_dates_df = get_approved_details(
        tables.staff_requirement, backfill_run
    ).select("from_date")
    min_date_df = request_dates_df.union(
        get_worked_timecards(tables.timecard, backfill_run.period).select("fecha")
    ).agg(F.min("from_date"))
    return backfill_run.since(min_date_df.first()[0] or run.period.start)


def to_report_schema(counts_df: DataFrame) -> DataFrame:
    """Select the report columns in their published order and cast the metrics to double."""
    return counts_df.selectExpr(
        *REPORT_KEY, *(f"double({name}) AS {name}" for name in METRICS)
    )


def _build_report(
    requested_df: DataFrame, booked_df: DataFrame, present_df: DataFrame
) -> DataFrame:
    return to_report_schema(
        aggregate_daily_metrics(
            requested_counts(requested_df),
            compute_rostered_counts(booked_df),
            compute_present_counts(present_df),
        )
    )


def _filter_source_tables(
    tables: Tables, facilities: Facilities | None, renames: Renames | None
) -> Tables:
    """Filter requests and timecards to `facilities` and their former codes. No-op if `facilities` is None."""
    if facilities is None:
        return tables
    codes = expand_with_former_codes(
        tables.spark, facilities, tables.facility_alias if renames is None else renames
    )
    facility_cols = {"staff_requirement": col("facility"), "timecard": card_facility()}
    if not isinstance(codes, DataFrame):
        return tables.replace(
            **{
                name: tables.table(name).filter(facility_col.isin(codes))
                for name, facility_col in facility_cols.items()
            }
        )
    lookup_df = prepare_lookup_table(codes)
    lookup_key = col("facility_id")
    return tables.replace(
        **{
            name: tables.table(name).join(
                lookup_df, facility_col == lookup_key, "left_semi"
            )
            for name, facility_col in facility_cols.items()
        }
    )


def _apply_renames(df: DataFrame, tables: Tables, renames: Renames | None) -> DataFrame:
    return rename_facilities(df, tables.facility_alias if renames is None else renames)
