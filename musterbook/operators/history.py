"""Validation, merging and comparison of published snapshots.

`published` is always the result of `snapshot_json.read_rows` for dated files, and `current` that for latest copies.
Windows over a key's files or days contain at most one row per calendar day, regardless of dashboard size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    rank,
    row_number,
    struct,
    when,
)

from musterbook.columns import (
    METRICS,
    REPORT_COLUMNS,
    REPORT_KEY,
    REQUESTED_TOTAL,
    ROSTERED_TOTAL,
)
from musterbook.functions.numbers import total_present, sum_or_zero, totals
from musterbook.operators.coverage import compute_coverage_since, build_backfill_run
from musterbook.operators.facilities import get_dashboard_facility_pairs
from musterbook.operators.skew import prepare_lookup_table
from musterbook.settings import Run
from musterbook.sources.tables import Tables

HISTORY_KEY = ("dashboard_id", *REPORT_KEY)
MERGED_COLUMNS = ("dashboard_id", "file_day", "row_index", *REPORT_COLUMNS)


def validate_files(elements: DataFrame) -> DataFrame:
    """Return data quality counts and a `sound` flag for each file in `snapshot_json.parse_file_elements` output."""
    has_valid_date = col("fecha").isNotNull()
    lacks_totals = coalesce(
        f"element.{REQUESTED_TOTAL}", f"element.{ROSTERED_TOTAL}"
    ).isNull()
    file_columns = ("dashboard_id", "file_name", "shape", "data_end")
    key_counts = elements.groupBy(
        *file_columns, "fecha", "element.facility_id", "element.tipo_contratacion"
    ).agg(
        count("row_index").alias("copies"),
        count_if(has_valid_date & lacks_totals).alias("old_copies"),
    )
    file_stats = key_counts.groupBy(*file_columns).agg(
        F.sum("copies").alias("row_count"),
        sum_or_zero(when(~has_valid_date, col("copies"))).alias("bad_date_rows"),
        sum_or_zero(when(has_valid_date, col("copies") - 1)).alias("repeated_rows"),
        F.sum("old_copies").alias("old_layout_rows"),
        F.max("fecha").alias("max_fecha"),
    )
    is_valid = (col("bad_date_rows") + col("repeated_rows") == 0) & (
        col("data_end") == col("max_fecha")
    )
    return file_stats.select(
        *file_stats.drop("data_end").columns,
        "data_end",
        is_valid.eqNullSafe(True).alias("sound"),
    )


def replace_dates(published: DataFrame) -> DataFrame:
    """Merge snapshots by keeping the rows from the latest file for each dashboard and date.

    Spark also applies the rank limit before the shuffle, so most superseded rows are never shuffled.
    """
    latest_first = Window.partitionBy("dashboard_id", "fecha").orderBy(desc("file_day"))
    return (
        published.withColumn("age", rank().over(latest_first))
        .filter(col("age") == 1)
        .select(*MERGED_COLUMNS)
    )


def truncate_append(published: DataFrame) -> DataFrame:
    """Merge snapshots by truncating the history from each file's first date onward and appending that file's rows."""
    latest_first = Window.partitionBy("dashboard_id").orderBy(desc("file_day"))
    later_files = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    cutoffs = _get_file_date_ranges(published).select(
        "dashboard_id", "file_day", F.min("first_day").over(later_files).alias("cut")
    )
    return (
        published.join(prepare_lookup_table(cutoffs), ["dashboard_id", "file_day"])
        .filter(col("cut").isNull() | (col("fecha") < col("cut")))
        .select(*MERGED_COLUMNS)
    )


def build_version_history(published: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's metrics, using file dates for `valid_from` and `valid_to`."""
    key_window = Window.partitionBy(*HISTORY_KEY).orderBy("file_day")
    metric_values = struct(*METRICS)
    return (
        _aggregate_metrics_by_file(published)
        .withColumn(
            "is_repeat", metric_values.eqNullSafe(lag(metric_values).over(key_window))
        )
        .filter(~col("is_repeat"))
        .select(
            *HISTORY_KEY,
            row_number().over(key_window).alias("version_no"),
            col("file_day").alias("valid_from"),
            lead("file_day").over(key_window).alias("valid_to"),
            *METRICS,
        )
    )


def get_latest_metrics(published: DataFrame) -> DataFrame:
    """Return each date's metrics from the latest file containing that date. Keys absent from it are excluded."""
    return _aggregate_metrics_by_file(replace_dates(published))


def find_restatements(published: DataFrame) -> DataFrame:
    """Find the keys added, removed or changed between consecutive files, within their overlapping date range.

    The metric columns hold the later value minus the earlier.
    """
    file_window = Window.partitionBy("dashboard_id").orderBy("file_day")
    file_pairs = _get_file_date_ranges(published).select(
        "dashboard_id",
        col("file_day").alias("later_day"),
        lag("file_day").over(file_window).alias("previous_day"),
        greatest("first_day", lag("first_day").over(file_window)).alias("first_day"),
        least("last_day", lag("last_day").over(file_window)).alias("last_day"),
    )
    exploded_pairs = file_pairs.filter(col("previous_day").isNotNull()).withColumn(
        "file_day", explode(array("previous_day", "later_day"))
    )
    overlapping_rows = published.join(
        prepare_lookup_table(exploded_pairs), ["dashboard_id", "file_day"]
    ).filter(col("fecha").between(col("first_day"), col("last_day")))
    keys = ["dashboard_id", "later_day", "previous_day", *REPORT_KEY]
    return (
        _diff_report_rows(
            overlapping_rows, keys, is_later=col("file_day") == col("later_day")
        )
        .filter(col("change_kind") != "equal")
        .withColumnRenamed("later_day", "file_day")
    )


def reconcile(current: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare published metrics with `recomputed` rows for the same dashboards, per dashboard and published date."""
    columns = ("dashboard_id", *REPORT_COLUMNS)
    combined = current.select(*columns, lit(False).alias("is_fresh")).union(
        recomputed.select(*columns, lit(True))
    )
    change_kind = col("change_kind")
    return (
        _diff_report_rows(combined, list(HISTORY_KEY), is_later=col("is_fresh"))
        .groupBy("dashboard_id", "fecha")
        .agg(
            count_if(change_kind == "removed").alias("only_published"),
            count_if(change_kind == "added").alias("only_fresh"),
            count_if(change_kind == "equal").alias("equal_keys"),
            count_if(change_kind == "changed").alias("changed_keys"),
            F.sum(total_present()).alias("present_drift"),
        )
        .filter(col("only_published") + col("equal_keys") + col("changed_keys") > 0)
    )


def find_date_gaps(snapshot_days: DataFrame) -> DataFrame:
    """Find the date ranges missing between the first and last date of each dashboard's current history.

    `snapshot_days` has `dashboard_id`, `fecha` and `is_current`, which is false for dates from older files.
    """
    days = snapshot_days.groupBy("dashboard_id", "fecha").agg(
        F.max("is_current").alias("is_current")
    )
    date_window = Window.partitionBy("dashboard_id").orderBy("fecha")
    # Number the dates from all files before filtering, so skipped numbers count the days recoverable from older files.
    current_days = days.withColumn("number", row_number().over(date_window)).filter(
        "is_current"
    )
    previous_day = lag("fecha").over(date_window)
    return current_days.select(
        "dashboard_id",
        date_add(previous_day, 1).alias("gap_start"),
        date_sub("fecha", 1).alias("gap_end"),
        (date_diff("fecha", previous_day) - 1).alias("gap_days"),
        (col("number") - lag("number").over(date_window) - 1).alias("recoverable_days"),
    ).filter(col("gap_days") > 0)


def compute_gap_rows(gaps: DataFrame, tables: Tables, run: Run) -> DataFrame:
    """Compute report rows to backfill the gaps from `find_date_gaps`. Facilities without a gap are skipped.

    Gaps before the period's start are filled too. Days after its end are not, because they are still incomplete.
    """
    run = build_backfill_run(
        tables, run, gaps.agg(F.min("gap_start")).first()[0] or run.period.end
    )
    facility_gaps = gaps.join(
        get_dashboard_facility_pairs(tables.dashboard_facility), "dashboard_id"
    )
    first_days = facility_gaps.groupBy("facility_id").agg(
        F.min("gap_start").alias("first_day")
    )
    return (
        compute_coverage_since(tables, run, first_days)
        .join(facility_gaps, "facility_id")
        .filter(col("fecha").between(col("gap_start"), col("gap_end")))
        .select("dashboard_id", *REPORT_COLUMNS)
    )


def aggregate_facility_totals(current: DataFrame) -> DataFrame:
    """Return the metric totals, row count and date range for each dashboard and facility."""
    return current.groupBy("dashboard_id", "facility_id").agg(
        count("*").alias("row_count"),
        F.min("fecha").alias("first_day"),
        F.max("fecha").alias("last_day"),
        *totals(METRICS),
    )


def _aggregate_metrics_by_file(published: DataFrame) -> DataFrame:
    return published.groupBy(*HISTORY_KEY, "file_day").agg(*totals(METRICS))


def _get_file_date_ranges(published: DataFrame) -> DataFrame:
    by_file = published.groupBy("dashboard_id", "file_day")
    return by_file.agg(
        F.min("fecha").alias("first_day"), F.max("fecha").alias("last_day")
    )


def _diff_report_rows(df: DataFrame, keys: list[str], is_later: Column) -> DataFrame:
    """Diff two unioned sets of report rows by key, in a single aggregation that also sums duplicate keys.

    Returns the `change_kind` and, for each metric, the later sum minus the earlier.
    """
    deltas = [
        (
            sum_or_zero(when(is_later, col(name)))
            - sum_or_zero(when(~is_later, col(name)))
        ).alias(name)
        for name in METRICS
    ]
    change_kind = (
        when(col("only_later"), "added")
        .when(~col("any_later"), "removed")
        .when(greatest(*(F.abs(name) for name in METRICS)) > 0, "changed")
        .otherwise("equal")
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.min(is_later).alias("only_later"),
            F.max(is_later).alias("any_later"),
            *deltas,
        )
        .select(*keys, change_kind.alias("change_kind"), *METRICS)
    )
