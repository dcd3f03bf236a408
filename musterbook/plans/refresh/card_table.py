"""A table of the current state of each timecard, maintained by incremental batch upserts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc_nulls_last, lit, row_number

from musterbook.functions.dates import month_start
from musterbook.operators.presence import flat_cards
from musterbook.sources import paths
from musterbook.sources.stored_tables import (
    ParquetTable,
    collect_distinct_days,
    filter_by_days,
)
from musterbook.workspace import materialize, scratch_scope

TIMECARD_TABLE_SCHEMA = """
    timecard_id bigint, employee_id bigint, applied_for timestamp_ntz, facility_id string, absence_id bigint,
    assignment_id bigint, loaded_at timestamp_ntz, is_deleted boolean, is_superseded boolean, load_day date"""

# Deduplication keeps the timecard version that sorts highest on these columns. Nulls sort lowest.
PRECEDENCE_COLUMNS = (
    "loaded_at",
    "is_deleted",
    "absence_id",
    "assignment_id",
    "employee_id",
    "applied_for",
    "facility_id",
)


class TimecardTable:
    """Timecards partitioned by load date, so a correction rewrites only the partition holding the previous version.

    Deleted and superseded timecards are kept as flagged rows so that replaying a batch cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = ParquetTable(spark, path, TIMECARD_TABLE_SCHEMA, ("load_day",))
        self._finished = f"{path}/_finished_months"

    def current(self) -> DataFrame:
        """Return the latest version of each timecard, excluding deleted timecards."""
        is_current = ~col("is_superseded") & ~col("is_deleted")
        return (
            self._table.read()
            .filter(is_current)
            .drop("is_deleted", "is_superseded", "load_day")
        )

    def catch_up(self, timecard_df: DataFrame) -> list[date]:
        """Apply all pending months, oldest first, and return them.

        The source is read once into a staging table partitioned by month. The latest month may still receive
        timecards, so it is only marked complete once a later month has data.
        """
        spark = self._table.spark
        updates_df = _prepare_timecards(timecard_df)
        pending_df = updates_df.filter(
            ~col("load_month")
            .cast("string")
            .isin(paths.list_folder(spark, self._finished))
        )
        with scratch_scope():
            staged_df = materialize(pending_df, partition_by=["load_month"])
            pending_months = sorted(collect_distinct_days(staged_df, "load_month"))
            for month in pending_months:
                self._apply(staged_df, month)
                if month != pending_months[-1]:
                    paths.touch(spark, f"{self._finished}/{month.isoformat()}")
        return pending_months

    def apply_month(self, timecard_df: DataFrame, month: date) -> None:
        """Apply the inserts, updates and deletes loaded in one month. Months can be applied in any order."""
        self._apply(_prepare_timecards(timecard_df), month)

    def _apply(self, updates_df: DataFrame, month: date) -> None:
        """Upsert one month's batch. If a timecard is also current in another partition, the later load date wins.

        Earlier partitions are flagged before the month's own are written. Rerunning recovers from a failure in between.
        """
        with scratch_scope():
            batch_df = materialize(
                _get_latest_versions(filter_by_days(updates_df, [month], "load_month"))
            )
            is_later = month_start("load_day") > month
            self._table.rewrite(
                lambda target_df: _update_superseded_partitions(
                    target_df.filter(~is_later), batch_df
                )
            )
            later_df = self._table.read().filter(is_later)
            self._table.replace_partitions(
                _flag_superseded(
                    batch_df.withColumn("is_superseded", lit(False)), later_df
                )
            )


def _prepare_timecards(timecard_df: DataFrame) -> DataFrame:
    load_day = col("loaded_at").cast("date")
    flattened_df = flat_cards(timecard_df).select("timecard_id", *PRECEDENCE_COLUMNS)
    return flattened_df.withColumns(
        {"load_day": load_day, "load_month": month_start(load_day)}
    )


def _get_latest_versions(updates_df: DataFrame) -> DataFrame:
    """Return the latest version of each timecard. Each task deduplicates locally before the shuffle."""
    precedence_window = Window.partitionBy("timecard_id").orderBy(
        *map(desc_nulls_last, PRECEDENCE_COLUMNS)
    )
    ranked_df = updates_df.withColumn("place", row_number().over(precedence_window))
    return ranked_df.filter("place = 1").drop("place")


def _update_superseded_partitions(df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the partitions of `df` that contain timecards superseded by the batch, with their flags updated."""
    current_df = df.filter("NOT is_superseded").select("timecard_id", "load_day")
    incoming_df = batch_df.selectExpr("timecard_id", "load_day AS winning_day")
    stale_df = materialize(
        current_df.join(incoming_df, "timecard_id").filter("load_day < winning_day")
    )
    return _flag_superseded(
        filter_by_days(df, collect_distinct_days(stale_df, "load_day"), "load_day"),
        stale_df,
    )


def _flag_superseded(df: DataFrame, superseded_df: DataFrame) -> DataFrame:
    flags_df = superseded_df.select(
        "timecard_id", lit(True).alias("has_lost")
    ).distinct()
    return df.join(flags_df, "timecard_id", "left").withColumn(
        "is_superseded", coalesce("has_lost", "is_superseded")
    )
