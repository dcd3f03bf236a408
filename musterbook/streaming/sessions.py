"""Sessionize streaming badge punches into work sessions that can span timecards and midnight."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lag, lit

from musterbook.functions.rules import is_deleted
from musterbook.operators.frames import union_by_name
from musterbook.operators.skew import repartition_by_key_range, compute_partition_count
from musterbook.sources.stored_tables import (
    ParquetTable,
    collect_distinct_days,
    filter_by_days,
)
from musterbook.sources.tables import Tables
from musterbook.streaming.job import StreamJob
from musterbook.workspace import cached

PUNCH_SCHEMA = (
    "employee_id bigint, punched_at timestamp_ntz, fecha date, batch_id bigint"
)
PUNCH_KEY = ("fecha", "employee_id", "punched_at")


class PunchSessionsStreamJob(StreamJob):
    """Group each employee's punches into sessions, splitting on gaps longer than `gap_hours`.

    Spark's session windows require a watermark, but a late punch can merge two sessions of any age. Instead,
    deduplicated punches are stored in `punches`, partitioned by day and batch. Each batch writes only new punches and
    overwrites its own partitions on retry. `result` first sessionizes within each day, which reduces the data to a
    few rows per employee and day.
    """

    streams = ("timecard",)

    def __init__(self, spark: SparkSession, path: str, gap_hours: int = 11) -> None:
        super().__init__(spark, path)
        self.gap_hours = gap_hours
        self.punches = ParquetTable(
            spark,
            f"{path}/punches",
            PUNCH_SCHEMA,
            ("fecha", "batch_id"),
            shuffle_writes=False,
        )

    def changes(self, tables: Tables) -> DataFrame:
        timecards = tables.timecard.filter(~is_deleted())
        punches = timecards.select(
            "employee_id", explode("punches.punched_at").alias("punched_at")
        ).dropna()
        return punches.withColumn("fecha", col("punched_at").cast("date"))

    def apply(self, batch: DataFrame, batch_id: int, tables: Tables) -> None:
        with cached(batch) as incoming:
            days = collect_distinct_days(incoming)
            if not days:
                return
            existing = filter_by_days(self.punches.read(), days).filter(
                col("batch_id") != batch_id
            )
            grouped = repartition_by_key_range(
                union_by_name(existing, incoming), *PUNCH_KEY
            ).groupBy(*PUNCH_KEY)
            new_punches = grouped.agg(count("batch_id").alias("times_stored")).filter(
                "times_stored = 0"
            )
            self.punches.replace_partitions(
                new_punches.withColumn("batch_id", lit(batch_id))
            )

    def result(self) -> DataFrame:
        """Return one row per employee and session, including open sessions."""
        punches = self.punches.read()
        gap = timedelta(hours=self.gap_hours)
        num_partitions = compute_partition_count(punches)
        punch_spans = punches.repartition(
            num_partitions, "employee_id", "fecha"
        ).selectExpr(
            "employee_id",
            "fecha",
            "punched_at AS first_punch",
            "punched_at AS last_punch",
            "1 AS punches",
        )
        daily_sessions = _sessionize_spans(
            punch_spans, gap, "employee_id", "fecha"
        ).drop("fecha")
        return _sessionize_spans(
            daily_sessions.repartition(num_partitions, "employee_id"),
            gap,
            "employee_id",
        )


def _sessionize_spans(spans: DataFrame, gap: timedelta, *keys: str) -> DataFrame:
    """Merge each key's `first_punch..last_punch` spans that are at most `gap` apart. Spans must not overlap."""
    window = Window.partitionBy(*keys).orderBy("first_punch")
    time_since_previous = col("first_punch") - lag("last_punch").over(window)
    return (
        spans.withColumn("is_after_break", time_since_previous > gap)
        .withColumn("session", count_if("is_after_break").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_punch").alias("first_punch"),
            F.max("last_punch").alias("last_punch"),
            F.sum("punches").alias("punches"),
        )
        .drop("session")
    )
