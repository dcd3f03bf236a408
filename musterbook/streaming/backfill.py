"""Replay stored tables through a streaming job to bootstrap its state before it processes live files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from musterbook.functions.dates import timestamp_ntz_literal, seconds_between
from musterbook.sources.paths import ScratchFolder
from musterbook.sources.tables import Tables
from musterbook.streaming.job import StreamJob

ARRIVAL_TIME_COLUMNS = {"timecard": "loaded_at", "roster": "created_at"}


def backfill(job: StreamJob, tables: Tables, num_batches: int = 3) -> DataFrame:
    """Replay all rows of the job's streamed tables, unchanged and in arrival order, and return the job's result.

    Rows are written to `<job.path>/landing` in `num_batches` batches of roughly equal size. The job restarts from its
    checkpoint for each batch, exactly as it does when run on a schedule.
    """
    staging_folders = {
        name: ScratchFolder(job.spark, f"{job.path}/_backfill") for name in job.streams
    }
    for name, folder in staging_folders.items():
        df = tables.table(name)
        batch_index_expr = _part(df, name, num_batches)
        # A single partitioned write would sort each input split in full.
        for batch_index in range(num_batches):
            df.filter(batch_index_expr == batch_index).write.parquet(
                f"{folder.path}/part={batch_index}"
            )

    job.prepare(tables)
    landing_dir = f"{job.path}/landing"
    for batch_index in range(num_batches):
        for name, folder in staging_folders.items():
            folder.hand_over(f"part={batch_index}", f"{landing_dir}/{name}")
        job.start(tables, landing_dir).awaitTermination()

    for folder in staging_folders.values():
        folder.remove()
    return job.result()


def _part(rows: DataFrame, table_name: str, num_batches: int) -> Column:
    """Return each row's batch index. Snapshot files have no arrival time, so they are assigned by hash."""
    if table_name not in ARRIVAL_TIME_COLUMNS:
        return pmod(xxhash64("dashboard_id", "file_name"), lit(num_batches))
    arrival_seconds = seconds_between(
        timestamp_ntz_literal(datetime(1970, 1, 1)),
        col(ARRIVAL_TIME_COLUMNS[table_name]),
    ).cast("double")
    boundaries = rows.select(arrival_seconds.alias("arrival")).approxQuantile(
        "arrival", [n / num_batches for n in range(1, num_batches)], 0.01
    )
    return sum(
        (when(arrival_seconds > boundary, 1).otherwise(0) for boundary in boundaries),
        lit(0),
    )
