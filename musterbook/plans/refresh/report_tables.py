"""Incrementally loaded Parquet tables of the coverage report for all listed facilities.

This is the daily refresh for a single audience with access to all data, which is too large for one JSON document.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from musterbook.operators.coverage import compute_listed_coverage, build_backfill_run
from musterbook.settings import Run
from musterbook.sources.schemas import REPORT_SCHEMA
from musterbook.sources.stored_tables import ParquetTable
from musterbook.sources.tables import Tables


def get_high_water_mark(history: DataFrame, run: Run) -> date:
    """Return the latest date in `history`, or the period start if `history` is empty."""
    return history.agg(F.max("fecha")).first()[0] or run.period.start


class CoverageTable:
    """The report partitioned by day. `refreshed` distinguishes rows written by a refresh from the initial load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = ParquetTable(spark, path, f"{REPORT_SCHEMA}, refreshed boolean")

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, tables: Tables, run: Run) -> None:
        """Create the table with an initial load of the full period."""
        self._table.create(
            compute_listed_coverage(tables, run).withColumn("refreshed", lit(False))
        )

    def refresh(self, tables: Tables, run: Run, lookback_days: int = 0) -> None:
        """Load days after the high-water mark and recompute the last `lookback_days` stored days for late timecards."""
        if lookback_days < 0:
            raise ValueError("a negative look-back would leave days out")

        def compute_increment(history: DataFrame) -> DataFrame:
            first_missing = get_high_water_mark(history, run) + timedelta(days=1)
            lookback_start = max(
                first_missing - timedelta(days=lookback_days), run.period.start
            )
            backfill_run = build_backfill_run(
                tables, run, min(first_missing, lookback_start)
            )
            return compute_listed_coverage(tables, backfill_run).withColumn(
                "refreshed", lit(True)
            )

        self._table.rewrite(compute_increment)


class SnapshotSeries:
    """The report as first published, with the `run_day` that added each row. Published days are never restated.

    `<path>/dated/snapshot_day=<day>` holds the full history as of each run. `<path>/latest` matches the most recent
    snapshot but is partitioned by `run_day`, so each run writes only its own rows to it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{REPORT_SCHEMA}, run_day date"
        dated_schema = f"{schema}, snapshot_day date"
        self._dated = ParquetTable(
            spark,
            f"{path}/dated",
            dated_schema,
            ("snapshot_day",),
            shuffle_writes=False,
        )
        self._latest = ParquetTable(
            spark, f"{path}/latest", schema, ("run_day",), shuffle_writes=False
        )

    def latest(self) -> DataFrame:
        return self._latest.read()

    def snapshot(self, day: date) -> DataFrame:
        return (
            self._dated.read().filter(col("snapshot_day") == day).drop("snapshot_day")
        )

    def refresh(self, tables: Tables, run: Run) -> None:
        """Publish the missing days. A rerun ignores and overwrites its own previous output."""
        history = self.latest().filter(col("run_day") < run.day)
        backfill_run = build_backfill_run(
            tables, run, get_high_water_mark(history, run) + timedelta(days=1)
        )
        new_rows = compute_listed_coverage(tables, backfill_run).withColumn(
            "run_day", lit(run.day)
        )
        self._dated.replace_partition(history.unionByName(new_rows), run.day)
        self._latest.replace_partition(
            self.snapshot(run.day).filter(col("run_day") == run.day), run.day
        )
