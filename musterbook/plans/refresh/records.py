"""Audit tables for the daily refresh, stored under its output directory.

* `run_log`: each dashboard's status and row counts from the last completed attempt per run day and mode.
* `attempts`: every attempt, with one job-level row (null `dashboard_id`) and one row per dashboard.
* `last_errors`: only the crash or the failed dashboards from each mode's latest attempt.
"""

from __future__ import annotations

import logging
import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from musterbook.operators.frames import union_by_name
from musterbook.sources import paths
from musterbook.sources.stored_tables import ParquetTable

logger = logging.getLogger(__name__)

RUN_LOG_SCHEMA = """
    dashboard_id bigint, status string, history_rows bigint, new_rows bigint, published boolean, merged_rows bigint,
    data_end date, run_day date, mode string"""
ATTEMPTS_SCHEMA = "dashboard_id bigint, status string, cause string, run_day date, mode string, attempt int"
ERRORS_SCHEMA = "dashboard_id bigint, file_name string, cause string, trace string, run_day date, mode string"


class RunLogStore:
    def __init__(
        self, spark: SparkSession, output_dir: str, run_day: date, mode: str
    ) -> None:
        def open_table(name: str, schema: str, *partition_by: str) -> ParquetTable:
            return ParquetTable(
                spark,
                f"{output_dir}/{name}",
                schema,
                partition_by,
                shuffle_writes=False,
            )

        self.run_log = open_table("run_log", RUN_LOG_SCHEMA, "run_day", "mode")
        self.attempts = open_table(
            "attempts", ATTEMPTS_SCHEMA, "run_day", "mode", "attempt"
        )
        self.last_errors = open_table("last_errors", ERRORS_SCHEMA, "mode")
        self._spark = spark
        self._run_day = run_day
        self._mode = mode

    def finished(self, outcomes: DataFrame, any_failed: bool) -> None:
        """Record a completed attempt from `refresh.outcomes`."""
        errors = outcomes.filter(col("status") == "failed").withColumnRenamed(
            "source_file", "file_name"
        )
        dashboard_rows = outcomes.withColumn(
            "cause", concat("source_file", lit(": "), "cause")
        )
        job_row = self._job_row("some_failed" if any_failed else "finished")
        self.run_log.replace_partition(outcomes, self._run_day, self._mode)
        self._record_attempt(
            union_by_name(job_row, dashboard_rows),
            errors.withColumn("trace", lit(None).cast("string")),
        )

    @contextmanager
    def watching(self) -> Iterator[None]:
        """Record any unhandled exception in the block as a crash and re-raise it, even if recording fails."""
        try:
            yield
        except Exception as error:
            cause = f"{type(error).__name__}: {error}"
            trace = traceback.format_exc()
            try:
                job_row = self._job_row("crashed", cause)
                error_columns = {
                    "file_name": lit(None).cast("string"),
                    "trace": lit(trace),
                }
                self._record_attempt(job_row, job_row.withColumns(error_columns))
            except Exception:
                logger.exception("the refresh crashed, and that could not be recorded")
            raise

    def _job_row(self, status: str, cause: str | None = None) -> DataFrame:
        return self._spark.range(1, numPartitions=1).select(
            lit(None).cast("long").alias("dashboard_id"),
            lit(status).alias("status"),
            lit(cause).cast("string").alias("cause"),
        )

    def _record_attempt(self, attempt_rows: DataFrame, errors: DataFrame) -> None:
        self.last_errors.replace_partition(
            errors.withColumn("run_day", lit(self._run_day)), self._mode
        )
        partition_names = paths.list_folder(
            self._spark, self.attempts.partition_path(self._run_day, self._mode)
        )
        attempt_numbers = [
            int(name.removeprefix("attempt="))
            for name in partition_names
            if name.startswith("attempt=")
        ]
        self.attempts.replace_partition(
            attempt_rows, self._run_day, self._mode, max(attempt_numbers, default=0) + 1
        )
