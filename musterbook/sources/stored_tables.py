"""Parquet tables written by jobs, usually partitioned by day."""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from musterbook.session import session_settings, create_concurrent_writer_session
from musterbook.sources import paths
from musterbook.workspace import cached

DAY_PARTITION_COLUMNS = ("fecha",)
JOURNAL = "_journal"
COMPLETE = "_COMPLETE"
APPLIED = "_APPLIED"
MAX_OPEN_FILES = 64


@dataclass(frozen=True)
class ParquetTable:
    """A folder of Parquet files with an explicit schema. Supports only one writer at a time.

    By default, rows are shuffled by partition columns before a write so that each task doesn't open a file in every
    partition. Disable `shuffle_writes` if each task already holds rows for only a few partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: tuple[str, ...] = DAY_PARTITION_COLUMNS
    shuffle_writes: bool = True

    @cached_property
    def columns(self) -> list[str]:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        ).names

    def read(self) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it has not been written yet."""
        if not paths.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).limit(0)
        with self._settings(self.spark):
            return (
                self.spark.read.schema(self.schema)
                .parquet(self.path)
                .select(*self.columns)
            )

    def create(self, df: DataFrame) -> None:
        """Create the table from `df`, failing if the path already exists."""
        self._write(df, "errorifexists")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others untouched.

        `df` must not depend on the partitions it overwrites; use `rewrite` in that case.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        self._write(df, "overwrite")

    def replace_partition(self, df: DataFrame, *values: object) -> None:
        """Overwrite the partition identified by `values`, even if `df` is empty. The values are not path-escaped."""
        if not values or len(values) != len(self.partition_by):
            raise ValueError(
                f"a partition of {self.path} has one value for each of {self.partition_by}"
            )
        data_df = df.select(
            *(name for name in self.columns if name not in self.partition_by)
        )
        data_df.write.mode("overwrite").parquet(self.partition_path(*values))

    def partition_path(self, *values: object) -> str:
        """Return the path for the given values of the leading partition columns."""
        return "/".join(
            [
                self.path,
                *(f"{name}={value}" for name, value in zip(self.partition_by, values)),
            ]
        )

    def rewrite(self, transform_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite partitions with the result of applying `transform_fn` to the existing rows.

        Spark replaces partitions one at a time, so a failure mid-commit would lose rows that can't be recomputed. New
        rows are therefore staged in a write-ahead journal, and the next rewrite completes any interrupted one.
        """
        if not paths.exists(self.spark, self.path):
            self.replace_partitions(transform_fn(self.read()))
            return
        self._finish_journal()
        journal_entry = paths.ScratchFolder(self.spark, f"{self.path}/{JOURNAL}")
        transform_fn(self.read()).select(*self.columns).write.parquet(
            journal_entry.path
        )
        journal_entry.mark(COMPLETE)
        self._apply(journal_entry.path)
        journal_entry.remove()

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the days present in `changes_df` as `merge_fn(existing rows for those days, changes_df)`.

        `merge_fn` must be idempotent because changes are replayed after an interruption.
        """
        day_column = self.partition_by[0]
        with cached(changes_df):
            days = collect_distinct_days(changes_df, day_column)
            if days:
                self.rewrite(
                    lambda stored_df: merge_fn(
                        filter_by_days(stored_df, days, day_column), changes_df
                    )
                )

    def _finish_journal(self) -> None:
        for name in paths.list_folder(self.spark, f"{self.path}/{JOURNAL}"):
            entry_path = f"{self.path}/{JOURNAL}/{name}"
            if paths.exists(
                self.spark, f"{entry_path}/{COMPLETE}"
            ) and not paths.exists(self.spark, f"{entry_path}/{APPLIED}"):
                self._apply(entry_path)
                paths.touch(self.spark, f"{entry_path}/{APPLIED}")

    def _apply(self, entry_path: str) -> None:
        session = (
            self.spark
            if self.shuffle_writes
            else create_concurrent_writer_session(self.spark, MAX_OPEN_FILES)
        )
        self.replace_partitions(session.read.schema(self.schema).parquet(entry_path))

    def _write(self, df: DataFrame, mode: str) -> None:
        df = df.select(*self.columns)
        if self.partition_by and self.shuffle_writes:
            # Write one file per partition, or several of the advisory size for large partitions.
            df = df.hint("rebalance", *self.partition_by)
        with self._settings(df.sparkSession):
            writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*self.partition_by).parquet(self.path)

    def _settings(self, session: SparkSession) -> AbstractContextManager[None]:
        settings = {
            # By default, Spark launches one task per partition folder just to list its files.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                session.sparkContext.defaultParallelism
            ),
            # Opening a file has a fixed cost regardless of size, so keep writing small partitions in parallel.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        }
        return session_settings(session, settings)


def store(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` as a new table and return a DataFrame that reads from it."""
    table = ParquetTable(df.sparkSession, path, df.schema, partition_by)
    table.create(df)
    return table.read()


def collect_distinct_days(df: DataFrame, column: str = "fecha") -> list[date]:
    """Collect the distinct days in `df` for partition pruning. The result is small: one value per calendar day."""
    return [row[0] for row in df.select(column).distinct().collect()]


def filter_by_days(
    df: DataFrame, days: Collection[date], column: str = "fecha"
) -> DataFrame:
    """Filter `df` to the given days. Uses SQL literals because `lit` fails on outlier dates such as year 1."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return df.filter(f"{column} IN ({literals})" if days else "false")
