"""Facility staffing metrics derived from the coverage report.

`daily_gaps` is always the output of `compute_daily_gaps`. It has one row per facility and day, so windows
partitioned by facility are not skewed by large facilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    grouping_id,
    lag,
    lit,
    median,
    min_by,
    row_number,
    struct,
    weekday,
)

from musterbook.columns import METRICS, REQUESTED_WORKABLE, ROSTERED_WORKABLE
from musterbook.functions.dates import DAYS_PER_WEEK, explode_period, week_start
from musterbook.functions.numbers import (
    positive_difference,
    total_present,
    safe_divide,
    totals,
)
from musterbook.operators.frames import union_by_name
from musterbook.operators.intervals import with_streak_id
from musterbook.settings import Period


def compute_daily_gaps(report: DataFrame) -> DataFrame:
    """Compute requested, rostered and present headcounts per day and facility, with the shortfall and rates.

    The requested and rostered counts include workable shifts only.
    """
    requested = col("requested")
    rostered = col("rostered")
    present = col("present")
    return (
        report.groupBy("fecha", "facility_id")
        .agg(
            F.sum(REQUESTED_WORKABLE).cast("long").alias("requested"),
            F.sum(ROSTERED_WORKABLE).cast("long").alias("rostered"),
            F.sum(total_present()).cast("long").alias("present"),
        )
        .withColumns(
            {
                "shortfall": positive_difference(requested, present),
                "fill_rate": safe_divide(rostered, requested),
                "attendance_rate": safe_divide(present, rostered),
                "coverage_rate": safe_divide(present, requested),
            }
        )
    )


def compute_subtotals(report: DataFrame) -> DataFrame:
    """Cube the metrics by week, facility and contract type.

    `summed_over` is the bitmask of rolled-up dimensions: 4 for week, 2 for facility and 1 for contract type.
    """
    dimensions = ("week_start", "facility_id", "tipo_contratacion")
    # Pre-aggregate by week, because the cube expands each input row into eight.
    weekly = (
        report.withColumn("week_start", week_start("fecha"))
        .groupBy(*dimensions)
        .agg(*totals(METRICS))
    )
    cube = weekly.cube(*dimensions).agg(
        grouping_id().cast("int").alias("summed_over"), *totals(METRICS)
    )
    return cube.select("summed_over", *dimensions, *METRICS)


def compute_rolling_trend(
    daily_gaps: DataFrame, facilities: DataFrame, period: Period
) -> DataFrame:
    """Compute rolling seven-day sums and the week-over-week change in presence for each of `facilities` and day."""
    date_spine = (
        facilities.select("facility_id")
        .distinct()
        .withColumn("fecha", explode_period(period))
    )
    daily = (
        union_by_name(daily_gaps, date_spine)
        .groupBy("facility_id", "fecha")
        .agg(*totals(["requested", "present"]))
    )
    facility_window = Window.partitionBy("facility_id").orderBy("fecha")
    rolling_window = facility_window.rowsBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    return daily.withColumns(
        {
            "requested_7d": F.sum("requested").over(rolling_window),
            "present_7d": F.sum("present").over(rolling_window),
            "coverage_7d": safe_divide(
                F.sum("present").over(rolling_window),
                F.sum("requested").over(rolling_window),
            ),
            "present_change": col("present")
            - lag("present", DAYS_PER_WEEK).over(facility_window),
        }
    )


def find_shortfall_streaks(daily_gaps: DataFrame) -> DataFrame:
    """Return one row per facility and streak of consecutive days with a shortfall."""
    return (
        with_streak_id(daily_gaps.filter(col("shortfall") > 0), "facility_id")
        .groupBy("facility_id", "run_id")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            count("*").cast("int").alias("streak_days"),
            F.sum("shortfall").alias("total_shortfall"),
            min_by("fecha", struct(-col("shortfall"), "fecha")).alias("worst_day"),
        )
        .drop("run_id")
    )


def rank_weekly_shortfalls(daily_gaps: DataFrame, top_n: int) -> DataFrame:
    """Return each week's `top_n` facilities by shortfall, with their share of the week's total shortfall.

    Each task keeps only its local `top_n` before the shuffle, and the weekly total is a separate aggregation, so no
    task has to process a whole week.
    """
    weekly = (
        daily_gaps.groupBy(week_start("fecha").alias("week_start"), "facility_id")
        .agg(*totals(["requested", "shortfall"]))
        .filter(col("shortfall") > 0)
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        desc("shortfall"), "facility_id"
    )
    return (
        weekly.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(
            weekly.groupBy("week_start").agg(
                F.sum("shortfall").alias("whole_shortfall")
            ),
            "week_start",
        )
        .select(
            "week_start",
            "place",
            "facility_id",
            "requested",
            "shortfall",
            (col("shortfall") / col("whole_shortfall")).alias("shortfall_share"),
        )
    )


def find_presence_outliers(
    daily_gaps: DataFrame, threshold: float, min_days: int
) -> DataFrame:
    """Find days whose presence is over `threshold` median absolute deviations from the facility's weekday median."""
    weekday_window = Window.partitionBy("facility_id", "weekday")
    deviation = col("present") - col("usual")
    return (
        daily_gaps.withColumn("weekday", weekday("fecha"))
        .withColumns(
            {
                "usual": median("present").over(weekday_window),
                "days": count("*").over(weekday_window),
            }
        )
        .filter(col("days") >= min_days)
        .withColumn("spread", median(F.abs(deviation)).over(weekday_window))
        .withColumn("score", deviation / greatest("spread", lit(1)))
        .filter(F.abs("score") > threshold)
        .select("facility_id", "fecha", "present", "usual", "spread", "score")
    )
