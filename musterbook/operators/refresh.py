"""Daily incremental refresh of all dashboards in one batch.

A refresh selects each dashboard's history file, reads its watermark (`mark`, the last day already published), computes
the days after the watermark and merges them into the history. Each dashboard is a row, so a failure is recorded in a
column and doesn't block the others. The two modes differ only in their `RefreshMode` implementation.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    greatest,
    lit,
    struct,
    when,
)

from musterbook.columns import REPORT_COLUMNS
from musterbook.functions.numbers import coalesce_zero
from musterbook.operators.coverage import compute_coverage_since, build_backfill_run
from musterbook.operators.facilities import (
    get_dashboard_ids,
    get_dashboard_facility_pairs,
    rename_facilities,
    get_requesting_facilities,
)
from musterbook.operators.skew import allow_skew_split
from musterbook.settings import REPORTING_START, Run
from musterbook.sources import snapshot_json
from musterbook.sources.snapshot_json import FILE_KEY, LATEST_FILE, dated_file_name
from musterbook.sources.tables import Tables
from musterbook.workspace import materialize

# Number of days to look back for a dated history file.
HISTORY_SEARCH_DAYS = 7

# Without any history, `truncate_append` sets the watermark this many days before the run.
COLD_START_DAYS = 30

# Sort key used for a null contract type in a sorted snapshot.
NULL_TYPE_SORT_VALUE = "None"


def snapshot_sort_order() -> list[Column]:
    """Return the columns that sort a snapshot by day, facility and contract type."""
    contract_type = col("tipo_contratacion")
    return [
        col("fecha"),
        col("facility_id"),
        coalesce(contract_type, lit(NULL_TYPE_SORT_VALUE)),
        contract_type,
    ]


class RefreshMode(ABC):
    name: str
    publishes_unchanged: bool
    skips_empty_files: bool

    def history_files(self, run: Run) -> list[str]:
        """Return the candidate history file names. The run day's own file is excluded so that reruns are safe."""
        return [
            dated_file_name(run.day - timedelta(days=age))
            for age in range(1, HISTORY_SEARCH_DAYS + 1)
        ]

    @abstractmethod
    def choose_history(self, summaries: DataFrame) -> DataFrame:
        """Select at most one file summary per dashboard, with its `mark` and a failure `cause` if it is unusable."""

    @abstractmethod
    def first_mark(self, run: Run) -> date:
        """Return the initial watermark for a dashboard without history."""

    @abstractmethod
    def earliest_day(self, run: Run) -> date:
        """Return the earliest date to backfill, regardless of how old the watermark is."""

    @abstractmethod
    def source_codes(self, tables: Tables) -> DataFrame:
        """Map each dashboard's `facility_id` values to the `source_code` used in the source tables."""

    @abstractmethod
    def surviving_history(self, history: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Return the history rows to publish alongside the new rows. Each history row has its dashboard's `mark`."""

    @abstractmethod
    def row_order(self) -> list[Column]:
        """Return the sort order for snapshot rows."""


class ReplaceDates(RefreshMode):
    """Overwrite matching dates in the history. Publish a sorted snapshot for every dashboard that doesn't fail."""

    name = "replace_dates"
    publishes_unchanged = True
    skips_empty_files = True

    def history_files(self, run: Run) -> list[str]:
        return [*super().history_files(run), LATEST_FILE]

    def choose_history(self, summaries: DataFrame) -> DataFrame:
        is_unreadable = col("shape") == "unreadable"
        candidates = summaries.filter(is_unreadable | (col("good_rows") > 0))
        return _select_preferred_file(
            candidates,
            coalesce("data_end", "max_fecha"),
            when(is_unreadable, "unreadable"),
        )

    def first_mark(self, run: Run) -> date:
        return run.period.start

    def earliest_day(self, run: Run) -> date:
        return date.min

    def source_codes(self, tables: Tables) -> DataFrame:
        return get_dashboard_facility_pairs(tables.dashboard_facility).withColumn(
            "source_code", col("facility_id")
        )

    def surviving_history(self, history: DataFrame, new_rows: DataFrame) -> DataFrame:
        new_days = allow_skew_split(new_rows.select("dashboard_id", "fecha").distinct())
        return history.join(new_days, ["dashboard_id", "fecha"], "left_anti")

    def row_order(self) -> list[Column]:
        return [*snapshot_sort_order(), col("part"), col("row_index")]


class TruncateAppend(RefreshMode):
    """Truncate history at the watermark and append rows with aliased facility codes. Publish only if rows are added."""

    name = "truncate_append"
    publishes_unchanged = False
    skips_empty_files = False

    def choose_history(self, summaries: DataFrame) -> DataFrame:
        cause = (
            when(col("shape") == "unreadable", "unreadable")
            .when(col("shape") == "bare", "bare_list")
            .when(col("data_end").isNull(), "no_valid_data_end")
        )
        return _select_preferred_file(summaries, col("data_end"), cause)

    def first_mark(self, run: Run) -> date:
        return run.day - timedelta(days=COLD_START_DAYS)

    def earliest_day(self, run: Run) -> date:
        return min(run.period.start, REPORTING_START)

    def source_codes(self, tables: Tables) -> DataFrame:
        facility_codes = rename_facilities(
            get_requesting_facilities(tables.staff_requirement), tables.facility_alias
        )
        return get_dashboard_facility_pairs(tables.dashboard_facility).join(
            facility_codes, "facility_id"
        )

    def surviving_history(self, history: DataFrame, new_rows: DataFrame) -> DataFrame:
        truncated_history = history.filter(col("fecha") <= col("mark"))
        return truncated_history.join(
            allow_skew_split(get_dashboard_ids(new_rows)), "dashboard_id", "left_semi"
        )

    def row_order(self) -> list[Column]:
        return [
            col(name)
            for name in (
                "is_new",
                "part",
                "row_index",
                "fecha",
                "source_code",
                "tipo_contratacion",
            )
        ]


REPLACE_DATES = ReplaceDates()
TRUNCATE_APPEND = TruncateAppend()
MODES = {mode.name: mode for mode in (REPLACE_DATES, TRUNCATE_APPEND)}


def read_history(
    files: DataFrame,
    run: Run,
    mode: RefreshMode,
    fetch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return materialized `parse_file_elements` output for each dashboard's history files. No file is parsed twice.

    The preferred file is read first, and the others only for dashboards that need a fallback. `fetch` adds the
    `content` to rows of `files`, if they don't have it yet.
    """
    candidates = _filter_candidate_files(files, run, mode)
    preferred = candidates.groupBy("dashboard_id").agg(
        F.max("file_name").alias("file_name")
    )
    history = materialize(
        snapshot_json.parse_file_elements(
            fetch(candidates.join(preferred, list(FILE_KEY), "left_semi"))
        )
    )
    if not mode.skips_empty_files:
        return history
    empty_files = snapshot_json.summarize_elements(history).filter(
        "shape != 'unreadable' AND good_rows = 0"
    )
    fallback_candidates = candidates.join(
        empty_files.select("dashboard_id", col("file_name").alias("tried")),
        "dashboard_id",
    )
    fallback_files = fallback_candidates.filter(col("file_name") < col("tried")).drop(
        "tried"
    )
    return history.union(
        materialize(snapshot_json.parse_file_elements(fetch(fallback_files)))
    )


def plan_refresh(
    tables: Tables, run: Run, mode: RefreshMode, history: DataFrame | None = None
) -> DataFrame:
    """Return one row per dashboard with its `source_file`, `mark` and `decision` (`fail`, `skip` or `compute`).

    If the result of `read_history` isn't provided, only the dates are parsed from the `snapshot_file` table.
    """
    if history is None:
        history = snapshot_json.parse_file_elements(
            _filter_candidate_files(tables.snapshot_file, run, mode),
            snapshot_json.DAY_FIELDS,
        )
    # Use a sort-merge join: both sides are already grouped by dashboard, and Spark underestimates parsed file sizes.
    selected_files = mode.choose_history(
        snapshot_json.summarize_elements(history)
    ).hint("merge")
    is_usable = col("cause").isNull()
    watermark = when(is_usable, coalesce("mark", lit(mode.first_mark(run))))
    last_day = lit(run.period.end)
    is_stale = watermark < last_day
    return (
        get_dashboard_ids(tables.dashboard_facility)
        .join(selected_files, "dashboard_id", "left")
        .select(
            "dashboard_id",
            col("file_name").alias("source_file"),
            when(~is_usable, "fail")
            .when(is_stale, "compute")
            .otherwise("skip")
            .alias("decision"),
            watermark.alias("mark"),
            when(is_stale, date_add(watermark, 1)).alias("dt_start"),
            when(is_stale, last_day).alias("dt_end"),
            when(is_usable, greatest(date_diff(last_day, watermark), lit(0))).alias(
                "missing_days"
            ),
            when(is_usable, coalesce_zero("good_rows")).alias("history_rows"),
            "cause",
        )
    )


def compute_missing_rows(
    tables: Tables, run: Run, mode: RefreshMode, plan: DataFrame
) -> DataFrame:
    """Compute report rows for each dashboard's missing days. Facilities shared by dashboards are computed once."""
    stale_dashboards = plan.filter(col("decision") == "compute").select(
        "dashboard_id", "dt_start"
    )
    # Collect the first missing day as a literal so the filter can be pushed down to the scans.
    first_missing_day = (
        stale_dashboards.agg(F.min("dt_start")).first()[0] or run.period.end
    )
    run = build_backfill_run(
        tables, run, max(first_missing_day, mode.earliest_day(run))
    )
    stale_facilities = mode.source_codes(tables).join(stale_dashboards, "dashboard_id")
    first_days = stale_facilities.groupBy(col("source_code").alias("facility_id")).agg(
        F.min("dt_start").alias("first_day")
    )
    return (
        compute_coverage_since(tables, run, first_days)
        .withColumnRenamed("facility_id", "source_code")
        .join(stale_facilities, "source_code")
        .filter(col("fecha") >= col("dt_start"))
        .select("dashboard_id", *REPORT_COLUMNS, "source_code")
    )


def merge_history(
    history: DataFrame, mode: RefreshMode, plan: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Merge `read_history` output and new rows into the snapshots to publish. `is_new` flags the computed rows."""
    source_files = plan.filter(col("history_rows") > 0).selectExpr(
        "dashboard_id", "source_file AS file_name", "mark"
    )
    existing_rows = snapshot_json.extract_valid_rows(history).join(
        source_files, list(FILE_KEY)
    )
    retained_rows = mode.surviving_history(existing_rows, new_rows).select(
        "dashboard_id", *REPORT_COLUMNS, "part", "row_index"
    )
    return retained_rows.unionByName(new_rows, allowMissingColumns=True).withColumn(
        "is_new", col("row_index").isNull()
    )


def outcomes(
    run: Run, mode: RefreshMode, plan: DataFrame, merged: DataFrame
) -> DataFrame:
    """Return one row per dashboard with its refresh `status`, row counts, `published` flag and last published day."""
    counts = merged.groupBy("dashboard_id").agg(
        count_if("is_new").alias("new_rows"),
        count("*").alias("merged_rows"),
        F.max("fecha").alias("last_day"),
    )
    failed = col("decision") == "fail"
    up_to_date = col("decision") == "skip"
    refreshed = coalesce_zero("new_rows") > 0
    published = ~failed if mode.publishes_unchanged else refreshed
    status = (
        when(failed, "failed")
        .when(up_to_date, "up_to_date")
        .when(refreshed, "refreshed")
    )
    data_end = when(up_to_date, col("mark")).otherwise(
        coalesce("last_day", lit(run.period.end))
    )
    return plan.join(counts, "dashboard_id", "left").select(
        "dashboard_id",
        lit(mode.name).alias("mode"),
        status.otherwise("no_new_rows").alias("status"),
        "history_rows",
        when(~failed, coalesce_zero("new_rows")).alias("new_rows"),
        published.alias("published"),
        when(published, coalesce_zero("merged_rows")).alias("merged_rows"),
        when(published, data_end).alias("data_end"),
        "source_file",
        "cause",
    )


def _filter_candidate_files(files: DataFrame, run: Run, mode: RefreshMode) -> DataFrame:
    return files.filter(col("file_name").isin(*mode.history_files(run)))


def _select_preferred_file(
    summaries: DataFrame, watermark: Column, cause: Column
) -> DataFrame:
    """Select each dashboard's file with the greatest name. Dated names sort by day and after the latest copy's name."""
    candidate = struct(
        "file_name", "good_rows", watermark.alias("mark"), cause.alias("cause")
    )
    return (
        summaries.groupBy("dashboard_id")
        .agg(F.max(candidate).alias("choice"))
        .select("dashboard_id", "choice.*")
    )
