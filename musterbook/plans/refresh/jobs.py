"""Jobs that keep the dashboards and the report table up to date.

Output is written under `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from musterbook.columns import REPORT_COLUMNS
from musterbook.operators.facilities import get_dashboard_ids
from musterbook.operators.frames import union_by_name
from musterbook.operators.refresh import (
    MODES,
    REPLACE_DATES,
    TRUNCATE_APPEND,
    plan_refresh,
)
from musterbook.plans.refresh.card_table import TimecardTable
from musterbook.plans.refresh.daily import PreparedRefresh, refresh_dashboards
from musterbook.plans.refresh.publication import PAYLOAD_ROWS_FILE, Publication
from musterbook.plans.refresh.report_tables import CoverageTable, SnapshotSeries
from musterbook.settings import DEFAULT_RUN, Run
from musterbook.sources.dashboard_folders import open_dashboard_store
from musterbook.sources.snapshot_json import (
    FILE_KEY,
    LATEST_FILE,
    dated_file_name,
    summarize_files,
    read_rows,
)
from musterbook.sources.tables import Tables
from musterbook.workspace import resolve_output_folder

SATURDAY = 5


def refresh_plan(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    mode: str = REPLACE_DATES.name,
) -> DataFrame:
    """Dry-run the daily refresh and return each dashboard's history file, watermark and missing days."""
    return plan_refresh(Tables.from_folder(spark, data_dir), run, MODES[mode]).drop(
        "history_rows", "cause"
    )


def refresh_replace_dates(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the daily refresh: compute each dashboard's missing days, overwrite them in its history and publish.

    Returns the published rows. See `refresh_dashboards` for the directory layout.
    """
    job_dir = resolve_output_folder(spark, output_dir, "refresh_replace_dates")
    return refresh_dashboards(
        Tables.from_folder(spark, data_dir), run, REPLACE_DATES, job_dir, store_dir
    ).rows


def refresh_truncate_append(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the daily refresh: truncate each history at its watermark, append new days and publish only if any exist.

    New rows use renamed facility codes. Returns the published rows. See `refresh_dashboards` for the directory layout.
    """
    job_dir = resolve_output_folder(spark, output_dir, "refresh_truncate_append")
    return refresh_dashboards(
        Tables.from_folder(spark, data_dir), run, TRUNCATE_APPEND, job_dir, store_dir
    ).rows


def refresh_run_log(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    mode: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the daily refresh in the given mode (both by default) and return each dashboard's outcome and row counts.

    Each mode starts from the same history and publishes to `<output_dir>/<mode>`. Failed dashboards are logged as a
    warning. If `strict` is set, failures also raise `DashboardRefreshError` after all other dashboards finish.
    """
    tables = Tables.from_folder(spark, data_dir)
    job_dir = resolve_output_folder(spark, output_dir, "refresh_run_log")
    results = [
        refresh_dashboards(tables, run, MODES[name], f"{job_dir}/{name}")
        for name in ([mode] if mode else MODES)
    ]
    if strict:
        for result in results:
            result.raise_for_failures()
    return union_by_name(*(result.log for result in results))


def refresh_restart(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Test failure recovery by interrupting a refresh mid-publish, rerunning it and listing the resulting files.

    Runs on a copy of the snapshots. The first attempt stops after writing the dated files, before any latest snapshot
    is replaced. The retry recovers using only the files in storage.
    """
    tables = Tables.from_folder(spark, data_dir)
    job_dir = resolve_output_folder(spark, output_dir, "refresh_restart")
    store_dir = f"{job_dir}/snapshots"
    store = open_dashboard_store(spark, store_dir)
    store.write(tables.snapshot_file)

    partial_publication = PreparedRefresh.prepare(
        tables, run, REPLACE_DATES, job_dir, store_dir
    ).publication
    partial_publication.write_payloads()
    partial_publication.write_dated(store)

    log_df = refresh_dashboards(tables, run, REPLACE_DATES, job_dir, store_dir).log

    dashboards_df = get_dashboard_ids(
        tables.snapshot_file.select("dashboard_id").union(log_df.select("dashboard_id"))
    )
    is_published = col("published").eqNullSafe(True) & col("file_name").isin(
        dated_file_name(run.day), LATEST_FILE
    )
    return (
        summarize_files(store.read(dashboards_df))
        .join(log_df.select("dashboard_id", "published"), "dashboard_id", "left")
        .select(
            *FILE_KEY,
            is_published.alias("published"),
            col("good_rows").alias("row_count"),
            "data_end",
        )
    )


def refresh_weekday_runs(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    days: int = 7,
) -> DataFrame:
    """Backfill the weekday refreshes of the last `days` days, each using only the timecards loaded by its run time.

    Returns a single history covering all listed facilities, with the `run_day` that first published each row.
    """
    tables = Tables.from_folder(spark, data_dir)
    series = SnapshotSeries(
        spark, resolve_output_folder(spark, output_dir, "refresh_weekday_runs")
    )
    for scheduled_run in (run.earlier(days_ago) for days_ago in reversed(range(days))):
        if scheduled_run.day.weekday() < SATURDAY:
            series.refresh(tables.loaded_by(scheduled_run.time), scheduled_run)
    return series.latest()


def coverage_table_lookback(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    lookback_days: int = 7,
    loaded_days_ago: int = 7,
) -> DataFrame:
    """Load the report table as of `loaded_days_ago` days ago, then refresh it with a lookback for late timecards.

    Only the timecards differ between the two steps: both apply soft deletes as of the run time.
    """
    tables = Tables.from_folder(spark, data_dir)
    table = CoverageTable(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'coverage_table_lookback')}/coverage",
    )
    load_offset = timedelta(days=loaded_days_ago)
    table.load(
        tables.loaded_by(run.time - load_offset),
        run.over(run.period.start, run.period.end - load_offset),
    )
    table.refresh(tables, run, lookback_days)
    return table.read()


def snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild and publish every dashboard's snapshot from the source tables, and return the latest snapshot rows."""
    job_dir = resolve_output_folder(spark, output_dir, "snapshot_publish")
    payloads, snapshots = (
        open_dashboard_store(spark, f"{job_dir}/{name}")
        for name in ("payloads", "snapshots")
    )
    publication = Publication.from_sources(
        Tables.from_folder(spark, data_dir), run, payloads
    )
    publication.publish(snapshots)
    files_df = snapshots.read(
        publication.documents.select("dashboard_id"), [LATEST_FILE]
    )
    return read_rows(files_df).select("dashboard_id", *REPORT_COLUMNS, "data_end")


def dashboard_payload(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the compact JSON array and end date embedded in each dashboard's page."""
    payloads = open_dashboard_store(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'dashboard_payload')}/payloads",
    )
    publication = Publication.from_sources(
        Tables.from_folder(spark, data_dir), run, payloads
    )
    publication.write_payloads()
    files_df = payloads.read(
        publication.documents, [PAYLOAD_ROWS_FILE], part_bytes=None
    )
    return files_df.drop("file_name", "part").withColumnRenamed("content", "payload")


def timecard_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert timecards into a current-state table, deduplicating records and applying corrections.

    Updates are applied in monthly batches. Rerunning with the same `output_dir` resumes after the last completed month.
    """
    table = TimecardTable(
        spark, f"{resolve_output_folder(spark, output_dir, 'timecard_upsert')}/cards"
    )
    table.catch_up(Tables.from_folder(spark, data_dir).timecard)
    return table.current()
