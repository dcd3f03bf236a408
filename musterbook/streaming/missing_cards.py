"""Continuously track people who were scheduled to work but have no timecard yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, some

from musterbook.operators import day_sets
from musterbook.operators.frames import union_by_name
from musterbook.operators.presence import get_active_timecards
from musterbook.operators.roster import build_booked_day_sets, get_workable_day_sets
from musterbook.operators.skew import allow_skew_split, spread
from musterbook.settings import Run
from musterbook.sources.stored_tables import ParquetTable, filter_by_days
from musterbook.sources.tables import Tables
from musterbook.streaming.job import StreamJob
from musterbook.workspace import cached

PERSON_DAY_KEY = ["person_id", "fecha"]
ENTRY_KEY = [*PERSON_DAY_KEY, "facility_id", "detail_id"]

TIMECARD_DAYS_SCHEMA = "person_id bigint, fecha date, batch_id bigint"
ENTRY_SCHEMA = "person_id bigint, fecha date, facility_id string, detail_id bigint, is_open boolean"


class MissingTimecardsStreamJob(StreamJob):
    """Opens an entry for each workable booked day and closes it when any timecard arrives for that person and day.

    `carded` records the person-days that have a timecard, because the booking may arrive later. A closed entry stays
    in `entries` as a tombstone (`is_open` false) until its day is next rewritten; otherwise dynamic partition
    overwrite could never clear a day's last open entries.
    """

    streams = ("roster", "timecard")

    def __init__(self, spark: SparkSession, path: str, run: Run) -> None:
        super().__init__(spark, path)
        self.run = run
        self.carded = ParquetTable(
            spark, f"{path}/carded", TIMECARD_DAYS_SCHEMA, ("fecha", "batch_id")
        )
        self.entries = ParquetTable(spark, f"{path}/entries", ENTRY_SCHEMA)

    def changes(self, tables: Tables) -> DataFrame:
        scheduled_df = day_sets.unpack_days(
            get_workable_day_sets(build_booked_day_sets(tables, self.run))
        )
        timecards_df = get_active_timecards(tables.timecard, self.run.period).filter(
            col("employee_id").isNotNull()
        )
        return union_by_name(
            scheduled_df.select(*ENTRY_KEY, lit(True).alias("is_due")),
            timecards_df.select(
                col("employee_id").alias("person_id"),
                "fecha",
                lit(False).alias("is_due"),
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int, tables: Tables) -> None:
        with cached(batch_df) as events_df:
            has_bookings_by_day = dict(
                events_df.groupBy("fecha").agg(some("is_due")).collect()
            )
            if not has_bookings_by_day:
                return
            timecards_df = events_df.filter(~col("is_due")).select(*PERSON_DAY_KEY)
            timecard_days_df = spread(timecards_df, *PERSON_DAY_KEY).distinct()
            self.carded.replace_partitions(
                timecard_days_df.withColumn("batch_id", lit(batch_id))
            )
            # Open entries were already checked against all earlier timecards, so reread only days with new bookings.
            stored_timecards_df = filter_by_days(
                self.carded.read(),
                [
                    day
                    for day, has_bookings in has_bookings_by_day.items()
                    if has_bookings
                ],
            )
            scheduled_df = events_df.filter("is_due")
            all_timecards_df = union_by_name(timecards_df, stored_timecards_df)
            self.entries.rewrite(
                lambda stored_df: _reconcile_entries(
                    filter_by_days(stored_df, has_bookings_by_day),
                    scheduled_df,
                    all_timecards_df,
                )
            )

    def result(self) -> DataFrame:
        """Return the number of open entries, as `details`, per person, day and facility."""
        open_entries_df = self.entries.read().filter("is_open")
        return open_entries_df.groupBy(*PERSON_DAY_KEY, "facility_id").agg(
            count("*").alias("details")
        )


def _reconcile_entries(
    stored_df: DataFrame, scheduled_df: DataFrame, timecards_df: DataFrame
) -> DataFrame:
    candidates_df = spread(
        union_by_name(stored_df.filter("is_open"), scheduled_df), *ENTRY_KEY
    )
    entries_df = candidates_df.groupBy(*ENTRY_KEY).agg(
        (count("is_open") > 0).alias("was_open")
    )
    timecard_days_df = allow_skew_split(
        spread(timecards_df, *PERSON_DAY_KEY)
        .select(*PERSON_DAY_KEY, lit(True).alias("has_card"))
        .distinct()
    )
    return (
        entries_df.join(timecard_days_df, PERSON_DAY_KEY, "left")
        .withColumn("is_open", col("has_card").isNull())
        .filter(col("is_open") | col("was_open"))
    )
