"""Access to source tables stored as Parquet files or registered in a catalog."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from musterbook.functions.dates import timestamp_ntz_literal
from musterbook.sources.schemas import SCHEMAS


class Tables:
    """Lazily loaded source tables. Only the tables that a job reads need to exist."""

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self.table = cache(load_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Tables:
        """Load tables from `<data_dir>/<name>.parquet`, which may be a file or a folder of files."""

        def load_table(name: str) -> DataFrame:
            df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
            return _ensure_min_parallelism(df) if name == "snapshot_file" else df

        return cls(spark, load_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Tables:
        """Load tables or views registered as `<database>.<name>`."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given batch or streaming DataFrames."""
        unknown_tables = overrides.keys() - SCHEMAS.keys()
        if unknown_tables:
            raise ValueError(f"not source tables: {sorted(unknown_tables)}")
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.table(name),
        )

    def loaded_by(self, as_of: datetime) -> Tables:
        """Return a copy with a point-in-time view of timecards, excluding those loaded after `as_of`."""
        return self.replace(
            timecard=self.timecard.filter(
                col("loaded_at") <= timestamp_ntz_literal(as_of)
            )
        )

    @property
    def timecard(self) -> DataFrame:
        """One row per delivery of an employee's timecard for a work day. Corrections arrive as additional rows."""
        return self.table("timecard")

    @property
    def employee_schedule(self) -> DataFrame:
        """Assignments of people to shifts, with their contract type and staffing agency."""
        return self.table("employee_schedule")

    @property
    def staff_requirement(self) -> DataFrame:
        """Staffing requests. Each detail specifies the headcount needed on every day of its date range."""
        return self.table("staff_requirement")

    @property
    def roster(self) -> DataFrame:
        """Bookings of a person against a request detail for a date range."""
        return self.table("roster")

    @property
    def shift_schedule(self) -> DataFrame:
        """Repeating cycles of work and rest days."""
        return self.table("shift_schedule")

    @property
    def dashboard_facility(self) -> DataFrame:
        """Dashboard-to-facility mapping. A facility is *listed* if it appears in any row."""
        return self.table("dashboard_facility")

    @property
    def snapshot_file(self) -> DataFrame:
        """Raw, unparsed files from each dashboard's folder."""
        return self.table("snapshot_file")

    @property
    def facility_alias(self) -> DataFrame:
        """Renamed facility codes, one row per former code."""
        return self.table("facility_alias")

    @property
    def planned_leave(self) -> DataFrame:
        """Leave requests for a date range, regardless of approval status."""
        return self.table("planned_leave")

    @property
    def work_time_limit(self) -> DataFrame:
        """Maximum weekly and consecutive work days for each contract type."""
        return self.table("work_time_limit")


def _ensure_min_parallelism(files_df: DataFrame) -> DataFrame:
    """Repartition if the scan has too few splits to parse on all cores, as can happen because snapshots compress well."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(parallelism, "dashboard_id", "file_name")
        if files_df.rdd.getNumPartitions() * 2 <= parallelism
        else files_df
    )
