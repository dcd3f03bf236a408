"""Jobs that read, validate, merge and compare published snapshots.

Output tables are written under `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from musterbook.operators import history
from musterbook.operators.coverage import compute_coverage
from musterbook.operators.facilities import expand_per_dashboard
from musterbook.settings import DEFAULT_RUN, Run
from musterbook.sources import snapshot_json
from musterbook.sources.stored_tables import DAY_PARTITION_COLUMNS, store
from musterbook.sources.tables import Tables
from musterbook.workspace import materialize, resolve_output_folder, scratch_scope


def snapshot_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all snapshots into a typed table partitioned by day, quarantining unreadable files and invalid dates."""
    files_df = Tables.from_folder(spark, data_dir).snapshot_file
    job_dir = resolve_output_folder(spark, output_dir, "snapshot_rows")
    store(snapshot_json.get_rejected_records(files_df), f"{job_dir}/quarantine")
    return store(
        snapshot_json.read_rows(files_df).drop("data_end", "part"),
        f"{job_dir}/rows",
        DAY_PARTITION_COLUMNS,
    )


def snapshot_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check snapshots for malformed structure, invalid dates, duplicate keys, the legacy layout and wrong end dates."""
    return history.validate_files(
        snapshot_json.parse_file_elements(
            Tables.from_folder(spark, data_dir).snapshot_file
        )
    )


def merge_replace_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each dashboard's dated snapshots into a table partitioned by day; later files overwrite whole days."""
    merged_df = history.replace_dates(_read_published_rows(spark, data_dir))
    return store(
        merged_df,
        f"{resolve_output_folder(spark, output_dir, 'merge_replace_dates')}/history",
        DAY_PARTITION_COLUMNS,
    )


def merge_truncate_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge dated snapshots into a table partitioned by day; each file replaces history from its first date onward."""
    with scratch_scope():
        merged_df = history.truncate_append(
            materialize(_read_published_rows(spark, data_dir))
        )
        return store(
            merged_df,
            f"{resolve_output_folder(spark, output_dir, 'merge_truncate_append')}/history",
            DAY_PARTITION_COLUMNS,
        )


def history_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every published version of each metric with its validity interval, for point-in-time queries."""
    versions_df = history.build_version_history(_read_published_rows(spark, data_dir))
    return store(
        versions_df,
        f"{resolve_output_folder(spark, output_dir, 'history_versions')}/versions",
    )


def history_as_of(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, days_ago: int = 3
) -> DataFrame:
    """Return the latest published metrics for each date, as of `days_ago` days before the run."""
    return history.get_latest_metrics(
        _read_published_rows(spark, data_dir, until=run.earlier(days_ago).day)
    )


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes to previously published days between consecutive snapshots."""
    return history.find_restatements(materialize(_read_published_rows(spark, data_dir)))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps within each dashboard's current history that no refresh would backfill."""
    is_current = col("file_name") == snapshot_json.LATEST_FILE
    df = Tables.from_folder(spark, data_dir).snapshot_file.filter(
        is_current | snapshot_json.file_day().isNotNull()
    )
    days_df = snapshot_json.parse_file_elements(df, snapshot_json.DAY_FIELDS).filter(
        col("fecha").isNotNull()
    )
    return history.find_date_gaps(days_df.withColumn("is_current", is_current))


def history_gap_fill(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute backfill rows from the source tables for the gaps in each dashboard's current history."""
    return history.compute_gap_rows(
        materialize(history_gaps(spark, data_dir)),
        Tables.from_folder(spark, data_dir),
        run,
    )


def history_reconciliation(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Reconcile each dashboard's published rows with recomputed values to find the days that need republishing."""
    tables = Tables.from_folder(spark, data_dir)
    latest_df = _read_latest_rows(spark, data_dir).filter(
        col("fecha").between(run.period.start, run.period.end)
    )
    return history.reconcile(
        latest_df,
        expand_per_dashboard(compute_coverage(tables, run), tables.dashboard_facility),
    )


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dashboard's displayed totals per facility, whether its snapshot stores strings or numbers."""
    return history.aggregate_facility_totals(_read_latest_rows(spark, data_dir))


def _read_published_rows(
    spark: SparkSession, data_dir: str, until: date | None = None
) -> DataFrame:
    files_df = snapshot_json.filter_dated_files(
        Tables.from_folder(spark, data_dir).snapshot_file
    )
    return snapshot_json.read_rows(
        files_df.filter(snapshot_json.file_day() <= until) if until else files_df
    )


def _read_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_json.read_rows(
        snapshot_json.filter_latest_files(
            Tables.from_folder(spark, data_dir).snapshot_file
        )
    )
