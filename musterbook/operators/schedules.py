"""Expand cyclic shift schedules into calendar days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, array_size, col, expr, when

from musterbook.functions.dates import cycle_day, explode_period
from musterbook.functions.numbers import sum_or_zero
from musterbook.functions.rules import is_deleted
from musterbook.settings import Period


def build_shift_calendar(shift_schedule: DataFrame, period: Period) -> DataFrame:
    """Return one row per `schedule_id` and `fecha` with its `workable_shifts` count.

    All workable shifts of non-deleted rows are counted, so duplicate rows or shifts give a count above 1.
    Deleted schedules and those with an invalid cycle have 0 on all days.
    """
    workable_days = expr(
        "filter(schedule.schedule_shifts, shift -> shift.workable).cycle_day"
    )
    # The schedule table is small. Repartition before exploding so that later groupings by schedule need no shuffle.
    cycles = shift_schedule.select(
        col("id").alias("schedule_id"),
        "start_date",
        "schedule.cycle_days",
        when(~is_deleted(), workable_days).alias("workable_cycle_days"),
    ).repartition("schedule_id")
    day_in_cycle = cycle_day("fecha", "start_date", "cycle_days")
    shift_count = array_size("workable_cycle_days") - array_size(
        array_remove("workable_cycle_days", day_in_cycle)
    )
    return (
        cycles.withColumn("fecha", explode_period(period))
        .groupBy("schedule_id", "fecha")
        .agg(sum_or_zero(shift_count).alias("workable_shifts"))
    )
