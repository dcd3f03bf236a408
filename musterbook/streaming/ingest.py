"""Exactly-once ingestion of incoming timecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    when,
)

from musterbook.functions.dates import timestamp_ntz_literal
from musterbook.operators.frames import union_by_name
from musterbook.operators.presence import flat_cards
from musterbook.operators.skew import spread
from musterbook.sources.stored_tables import ParquetTable, filter_by_days
from musterbook.sources.tables import Tables
from musterbook.streaming.job import StreamJob
from musterbook.workspace import cached

FLAT_TIMECARD_SCHEMA = """
    timecard_id bigint, employee_id bigint, applied_for timestamp_ntz, is_deleted boolean, absence_id bigint,
    assignment_id bigint, facility_id string, loaded_at timestamp_ntz, fecha date, batch_id bigint"""


class TimecardIngestStreamJob(StreamJob):
    """Deduplicates flattened timecards into `landed`, partitioned by day, or `quarantine` with a rejection reason.

    Rows are deduplicated against the output tables, so duplicates are detected however late they arrive and the stream
    is stateless. Each micro-batch writes its own partitions and overwrites them on retry.
    """

    streams = ("timecard",)

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.landed = ParquetTable(
            spark, f"{path}/landed", FLAT_TIMECARD_SCHEMA, ("fecha", "batch_id")
        )
        self.quarantine = ParquetTable(
            spark,
            f"{path}/quarantine",
            f"{FLAT_TIMECARD_SCHEMA}, reason string",
            ("batch_id",),
        )

    def changes(self, tables: Tables) -> DataFrame:
        return flat_cards(tables.timecard).drop("punches")

    def apply(self, batch_df: DataFrame, batch_id: int, tables: Tables) -> None:
        min_loaded_at, max_loaded_at, days = batch_df.agg(
            F.min("loaded_at"), F.max("loaded_at"), collect_set("fecha")
        ).first()
        if min_loaded_at is None:
            return
        # A duplicate has the same day and load time as the original, so no other rows need to be read.
        existing_df = union_by_name(
            filter_by_days(self.landed.read(), days), self.quarantine.read()
        ).filter(
            (col("batch_id") != batch_id)
            & col("loaded_at").between(
                timestamp_ntz_literal(min_loaded_at),
                timestamp_ntz_literal(max_loaded_at),
            )
        )
        rejection_reason = (
            when(col("applied_for").isNull(), "no_day")
            .when(col("employee_id").isNull(), "no_employee")
            .when(col("facility_id").isNull(), "no_facility")
        )
        grouped_records = spread(
            union_by_name(existing_df, batch_df), *batch_df.columns
        ).groupBy(*batch_df.columns)
        new_records_df = grouped_records.agg(
            count("batch_id").alias("times_stored")
        ).filter("times_stored = 0")
        with cached(
            new_records_df.withColumns(
                {"reason": rejection_reason, "batch_id": lit(batch_id)}
            )
        ) as output_df:
            self.landed.replace_partitions(output_df.filter(col("reason").isNull()))
            self.quarantine.replace_partitions(
                output_df.filter(col("reason").isNotNull())
            )

    def result(self) -> DataFrame:
        """Return counts of stored deliveries and distinct timecards per `destination` and day."""
        return (
            spread(
                union_by_name(self.landed.read(), self.quarantine.read()),
                "fecha",
                "timecard_id",
            )
            .groupBy(coalesce("reason", lit("landed")).alias("destination"), "fecha")
            .agg(
                count("*").alias("deliveries"),
                count_distinct("timecard_id").alias("cards"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )
