"""Streaming jobs, backfilled from the stored tables.

Each job replays its source tables through the stream in `deliveries` batches, stopping and resuming between them,
and returns its stored output. The output tables and checkpoint remain in `output_dir` (by default a new directory
under `spark.checkpoint.dir`), so `StreamJob.start` can resume from there with live files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterbook.settings import DEFAULT_RUN, Run
from musterbook.sources.tables import Tables
from musterbook.streaming.backfill import backfill
from musterbook.streaming.headcounts import CoverageStreamJob, PresenceStreamJob
from musterbook.streaming.ingest import TimecardIngestStreamJob
from musterbook.streaming.missing_cards import MissingTimecardsStreamJob
from musterbook.streaming.sessions import PunchSessionsStreamJob
from musterbook.streaming.snapshot_totals import SnapshotTotalsStreamJob
from musterbook.workspace import resolve_output_folder


def stream_timecard_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Ingest timecards exactly once into a flat table partitioned by day, quarantine invalid ones, and count both."""
    job = TimecardIngestStreamJob(
        spark, resolve_output_folder(spark, output_dir, "stream_timecard_ingest")
    )
    return backfill(job, Tables.from_folder(spark, data_dir), deliveries)


def stream_presence(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Update presence counts as timecards arrive, handling late and duplicate records."""
    job = PresenceStreamJob(
        spark, resolve_output_folder(spark, output_dir, "stream_presence"), run
    )
    return backfill(job, Tables.from_folder(spark, data_dir), deliveries)


def stream_coverage_upsert(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Upsert the stored coverage report from booking and timecard streams, rather than refreshing only once a day."""
    job = CoverageStreamJob(
        spark, resolve_output_folder(spark, output_dir, "stream_coverage_upsert"), run
    )
    return backfill(job, Tables.from_folder(spark, data_dir), deliveries)


def stream_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Process snapshot files as they arrive, keeping the latest published daily totals for each dashboard."""
    job = SnapshotTotalsStreamJob(
        spark, resolve_output_folder(spark, output_dir, "stream_snapshot_history")
    )
    return backfill(job, Tables.from_folder(spark, data_dir), deliveries)


def stream_missing_cards(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Track people who were scheduled to work but have no timecard yet, clearing entries as late timecards arrive."""
    job = MissingTimecardsStreamJob(
        spark, resolve_output_folder(spark, output_dir, "stream_missing_cards"), run
    )
    return backfill(job, Tables.from_folder(spark, data_dir), deliveries)


def stream_punch_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
    gap_hours: int = 11,
) -> DataFrame:
    """Sessionize incoming badge punches per employee. Sessions can span timecards and cross midnight."""
    job = PunchSessionsStreamJob(
        spark,
        resolve_output_folder(spark, output_dir, "stream_punch_sessions"),
        gap_hours,
    )
    return backfill(job, Tables.from_folder(spark, data_dir), deliveries)
