"""Incrementally maintain presence counts and the full coverage report from incoming timecards and bookings.

The streaming queries only filter. Each micro-batch is joined and packed into day sets as a static DataFrame, so
adaptive execution can split skewed keys. The day sets are unioned into a state table of who was counted on which days,
and the days affected by the batch are recounted from that table. Both steps are idempotent.

Each merge shuffles once, range-partitioning by the table's key, and writes rows in key order. This clusters similar
rows, which keeps both the files and the next batch's shuffles small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, struct, when

from musterbook.columns import (
    METRIC_BY_CLASS,
    PRESENT_METRICS,
    REPORT_KEY,
    REQUESTED_METRICS,
    ROSTERED_METRICS,
    ROSTERED_TOTAL,
    ROSTERED_WORKABLE,
)
from musterbook.functions.numbers import coalesce_zero
from musterbook.operators import day_sets
from musterbook.operators.coverage import (
    to_report_schema,
    requested_headcount,
    aggregate_daily_metrics,
)
from musterbook.operators.facilities import filter_listed_facilities
from musterbook.operators.frames import union_by_name
from musterbook.operators.presence import pack_and_classify, get_worked_timecards
from musterbook.operators.roster import build_booked_day_sets
from musterbook.operators.skew import repartition_by_key_range
from musterbook.settings import Run
from musterbook.sources.schemas import (
    REPORT_KEY_SCHEMA,
    REPORT_SCHEMA,
    build_columns_ddl,
)
from musterbook.sources.stored_tables import ParquetTable, filter_by_days
from musterbook.sources.tables import Tables
from musterbook.streaming.job import StreamJob
from musterbook.workspace import materialize, scratch_scope

PRESENCE_SCHEMA = f"{REPORT_KEY_SCHEMA}, {build_columns_ddl('bigint', PRESENT_METRICS)}"

PERSON_KEY = ("week", "facility_id", "tipo_contratacion", "metric", "person_id")
PERSON_DAY_SET_SCHEMA = """
    facility_id string, tipo_contratacion string, metric string, person_id bigint, block int, days bigint, week date"""


class PersonDaySetTable:
    """State table of the days each person is counted per facility, contract type and metric, partitioned by week."""

    def __init__(self, spark: SparkSession, path: str, metrics: Sequence[str]) -> None:
        self.table = ParquetTable(
            spark, path, PERSON_DAY_SET_SCHEMA, ("week",), shuffle_writes=False
        )
        self._metrics = metrics

    def add(self, day_sets_df: DataFrame) -> DataFrame:
        """Merge new day sets and return the full counts for all affected days. Only affected weeks are read."""
        incoming_df = materialize(
            day_sets.explode_weeks(day_sets_df).select(*self.table.columns)
        )
        day_masks_by_week = dict(
            incoming_df.groupBy("week").agg(bit_or("days")).collect()
        )
        if day_masks_by_week:
            self.table.rewrite(
                lambda stored_df: _merge_day_sets(
                    filter_by_days(stored_df, day_masks_by_week, "week"), incoming_df
                )
            )

        affected_days_mask = coalesce(
            *(
                when(col("week") == week, mask)
                for week, mask in day_masks_by_week.items()
            ),
            lit(0),
        )
        metric_indicators = {
            name: expr(f"int(metric = '{name}' AND person_id IS NOT NULL)")
            for name in self._metrics
        }
        affected_weeks_df = filter_by_days(self.table.read(), day_masks_by_week, "week")
        return aggregate_daily_metrics(
            affected_weeks_df.withColumns(
                {
                    "days": col("days").bitwiseAND(affected_days_mask),
                    **metric_indicators,
                }
            ).filter("days != 0")
        )


class PresenceStreamJob(StreamJob):
    """Maintains `counts`, partitioned by day, to match `coverage.present_headcount` over all timecards received."""

    streams = ("timecard",)

    def __init__(self, spark: SparkSession, path: str, run: Run) -> None:
        super().__init__(spark, path)
        self.run = run
        self.people = PersonDaySetTable(spark, f"{path}/people", PRESENT_METRICS)
        self.counts = ParquetTable(
            spark, f"{path}/presence", PRESENCE_SCHEMA, shuffle_writes=False
        )

    def changes(self, tables: Tables) -> DataFrame:
        return get_worked_timecards(tables.timecard, self.run.period).select(
            _timecard_struct()
        )

    def apply(self, batch_df: DataFrame, batch_id: int, tables: Tables) -> None:
        with scratch_scope():
            self.counts.merge(
                self.people.add(extract_present_day_sets(batch_df, tables, self.run)),
                _merge_max_metrics,
            )

    def result(self) -> DataFrame:
        return self.counts.read()


class CoverageStreamJob(StreamJob):
    """Maintains `report`, partitioned by day, to match the coverage report over all bookings and timecards received."""

    streams = ("roster", "timecard")

    def __init__(self, spark: SparkSession, path: str, run: Run) -> None:
        super().__init__(spark, path)
        self.run = run
        self.people = PersonDaySetTable(
            spark, f"{path}/people", ROSTERED_METRICS + PRESENT_METRICS
        )
        self.report = ParquetTable(
            spark, f"{path}/coverage", REPORT_SCHEMA, shuffle_writes=False
        )

    def prepare(self, tables: Tables) -> None:
        """Refresh the requested headcount metrics in the stored report, preserving the other metrics."""
        with scratch_scope():
            requested_df = materialize(
                filter_listed_facilities(requested_headcount(tables, self.run), tables)
            )
            self.report.rewrite(
                lambda stored: to_report_schema(
                    _merge_max_metrics(stored.drop(*REQUESTED_METRICS), requested_df)
                )
            )

    def changes(self, tables: Tables) -> DataFrame:
        booking_struct = struct(
            "person_id",
            "staff_requirement_detail_id",
            "from_date",
            "to_date",
            "deleted_at",
        )
        timecards_df = get_worked_timecards(tables.timecard, self.run.period)
        return union_by_name(
            tables.roster.select(booking_struct.alias("booking")),
            timecards_df.select(_timecard_struct()),
        )

    def apply(self, batch_df: DataFrame, batch_id: int, tables: Tables) -> None:
        day_sets_df = union_by_name(
            extract_rostered_day_sets(batch_df, tables, self.run),
            extract_present_day_sets(batch_df, tables, self.run),
        )
        with scratch_scope():
            listed_counts_df = filter_listed_facilities(
                self.people.add(day_sets_df), tables
            )
            self.report.merge(
                listed_counts_df,
                lambda stored, counts_df: to_report_schema(
                    _merge_max_metrics(stored, counts_df)
                ),
            )

    def result(self) -> DataFrame:
        return self.report.read()


def extract_present_day_sets(
    batch_df: DataFrame, tables: Tables, run: Run
) -> DataFrame:
    """Build day sets, with `person_id` and `metric`, from the `card` structs in a micro-batch."""
    timecards_df = batch_df.filter("card.facility_id IS NOT NULL").select("card.*")
    metric_expr = coalesce(
        *(
            when(col("presence_class") == presence_class, metric)
            for presence_class, metric in METRIC_BY_CLASS.items()
        )
    )
    present_df = pack_and_classify(timecards_df, tables.employee_schedule, run)
    return present_df.withColumns(
        {"person_id": col("employee_id"), "metric": metric_expr}
    )


def extract_rostered_day_sets(
    batch_df: DataFrame, tables: Tables, run: Run
) -> DataFrame:
    """Build day sets, with `person_id` and `metric`, from the `booking` structs in a micro-batch."""
    booked_df = build_booked_day_sets(
        tables.replace(roster=batch_df.select("booking.*")), run
    )
    unpivot_sql = f"stack(2, '{ROSTERED_TOTAL}', days, '{ROSTERED_WORKABLE}', workable_days) AS (metric, days)"
    return booked_df.selectExpr("* EXCEPT (days, workable_days)", unpivot_sql)


def _timecard_struct() -> Column:
    return struct("employee_id", "facility_id", "assignment_id", "fecha").alias("card")


def _merge_day_sets(stored: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union the stored and incoming day sets into one row per person key."""
    return day_sets.union_day_sets(
        repartition_by_key_range(union_by_name(stored, incoming_df), *PERSON_KEY),
        *PERSON_KEY,
    ).sortWithinPartitions(*PERSON_KEY)


def _merge_max_metrics(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the maximum of each metric per report key across both inputs, defaulting to 0. Counts never decrease."""
    combined_df = repartition_by_key_range(union_by_name(stored, changes), *REPORT_KEY)
    max_exprs = [
        coalesce_zero(F.max(name)).alias(name)
        for name in combined_df.drop(*REPORT_KEY).columns
    ]
    return (
        combined_df.groupBy(*REPORT_KEY)
        .agg(*max_exprs)
        .sortWithinPartitions(*REPORT_KEY)
    )
