"""Maintain each dashboard's latest published daily totals from snapshot files that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    collect_set,
    count,
    flatten,
    lit,
    struct,
)

from musterbook.columns import METRICS
from musterbook.functions.numbers import totals
from musterbook.operators.frames import union_by_name
from musterbook.sources import snapshot_json
from musterbook.sources.schemas import build_columns_ddl
from musterbook.sources.stored_tables import ParquetTable
from musterbook.sources.tables import Tables
from musterbook.streaming.job import StreamJob

TOTALS_SCHEMA = f"""
    dashboard_id bigint, fecha date, file_day date, file_days array<date>, row_count bigint,
    {build_columns_ddl("double", METRICS)}"""
QUARANTINE_SCHEMA = """
    dashboard_id bigint, file_name string, row_index int, fecha_text string, reason string, batch_id bigint"""


class SnapshotTotalsStreamJob(StreamJob):
    """Upsert one row per dashboard and day into `totals`, and write unreadable files and invalid dates to `quarantine`.

    Each row stores the distinct dates of its source files rather than a count, so a reprocessed file is counted once.
    """

    streams = ("snapshot_file",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.totals = ParquetTable(spark, f"{path}/totals", TOTALS_SCHEMA)
        self.quarantine = ParquetTable(
            spark, f"{path}/quarantine", QUARANTINE_SCHEMA, ("batch_id",)
        )

    def changes(self, tables: Tables) -> DataFrame:
        return snapshot_json.filter_dated_files(tables.snapshot_file)

    def apply(self, batch: DataFrame, batch_id: int, tables: Tables) -> None:
        self.quarantine.replace_partitions(
            snapshot_json.get_rejected_records(batch).withColumn(
                "batch_id", lit(batch_id)
            )
        )
        publications = (
            snapshot_json.read_rows(batch)
            .groupBy("dashboard_id", "fecha", "file_day")
            .agg(
                array("file_day").alias("file_days"),
                count("*").alias("row_count"),
                *totals(METRICS),
            )
        )
        self.totals.merge(publications, _merge_latest_publications)

    def result(self) -> DataFrame:
        publication_count = array_size("file_days").cast("long").alias("publications")
        return self.totals.read().select(
            "dashboard_id",
            "fecha",
            "file_day",
            publication_count,
            "row_count",
            *METRICS,
        )


def _merge_latest_publications(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Keep the latest file's totals per dashboard and day. On a tie, prefer the incoming file, as it is a rewrite."""
    combined = union_by_name(stored, arrived.withColumn("just_arrived", lit(True)))
    return (
        combined.groupBy("dashboard_id", "fecha")
        .agg(
            F.max(struct("file_day", "just_arrived", "row_count", *METRICS)).alias(
                "newest"
            ),
            array_distinct(flatten(collect_set("file_days"))).alias("file_days"),
        )
        .select("dashboard_id", "fecha", "file_days", "newest.*")
    )
