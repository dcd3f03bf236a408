"""Hours worked and facility occupancy derived from badge punches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    date_add,
    greatest,
    hour,
    inline_outer,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    struct,
)

from musterbook.functions.dates import (
    seconds_to_hours,
    explode_date_range,
    start_of_day,
    seconds_between,
)
from musterbook.functions.numbers import sum_or_zero
from musterbook.operators.presence import filter_attributable, get_worked_timecards
from musterbook.settings import Period

EMPLOYEE_DAY_KEY = ("employee_id", "fecha", "facility_id")


def pair_punches(timecard: DataFrame, period: Period) -> DataFrame:
    """Deduplicate and pair the valid punches for each employee, facility and timecard date.

    An IN directly followed by an OUT starts a work interval and gets that OUT's timestamp as `left_at`. OUT sorts
    first on ties, so an interval is never empty. Timecards are deduplicated first, and punches are exploded after
    repartitioning, which reduces the shuffle to a third of the rows.
    """
    readings = arrays_zip("punches.punched_at", "punches.direction").alias("readings")
    punches = (
        filter_attributable(get_worked_timecards(timecard, period))
        .select(*EMPLOYEE_DAY_KEY, readings)
        .distinct()
        .repartition(*EMPLOYEE_DAY_KEY)
        .select(*EMPLOYEE_DAY_KEY, inline_outer("readings"))
        .filter("punched_at IS NOT NULL AND direction IN ('IN', 'OUT')")
        .select(
            *EMPLOYEE_DAY_KEY, "punched_at", (col("direction") == "IN").alias("is_in")
        )
    )
    window = Window.partitionBy(*EMPLOYEE_DAY_KEY).orderBy("punched_at", "is_in")
    next_punch_columns = {
        "next_at": lead("punched_at").over(window),
        "next_is_in": lead("is_in").over(window),
    }
    return (
        punches.withColumns(next_punch_columns)
        .filter("NOT (punched_at <=> next_at AND is_in <=> next_is_in)")
        .selectExpr(
            *EMPLOYEE_DAY_KEY,
            "punched_at",
            "CASE WHEN is_in AND NOT next_is_in THEN next_at END AS left_at",
        )
    )


def aggregate_hours_worked(punches: DataFrame) -> DataFrame:
    """Aggregate `pair_punches` output into work intervals, hours and unpaired punches per facility and timecard date."""
    employee_days = punches.groupBy(*EMPLOYEE_DAY_KEY).agg(
        count("*").alias("punches"),
        count("left_at").alias("stints"),
        F.sum(seconds_between(col("punched_at"), col("left_at"))).alias("seconds"),
    )
    return employee_days.groupBy("facility_id", "fecha").agg(
        count_if(col("stints") > 0).alias("employees"),
        F.sum("stints").alias("stints"),
        F.sum(col("punches") - 2 * col("stints")).alias("unpaired_punches"),
        seconds_to_hours(sum_or_zero("seconds")).alias("worked_hours"),
    )


def compute_daily_peak_occupancy(punches: DataFrame, period: Period) -> DataFrame:
    """Compute the peak occupancy and the time it was first reached, per facility and calendar day.

    Arrivals and departures are netted per timestamp before windowing, and the running total is computed within each
    hour and then across hours. This keeps task size independent of facility size.
    """
    occupancy_changes = (
        _build_daily_intervals(punches, period)
        .select(
            "facility_id",
            "fecha",
            posexplode(array("until", "since")).alias("is_arrival", "instant"),
        )
        .filter(col("instant").cast("date") == col("fecha"))
        .groupBy("facility_id", "fecha", "instant")
        .agg(F.sum(2 * col("is_arrival") - 1).alias("change"))
        .withColumn("hour", hour("instant"))
    )
    hour_key = ("facility_id", "fecha", "hour")
    hourly_stats = (
        occupancy_changes.withColumn(
            "rise",
            F.sum("change").over(Window.partitionBy(*hour_key).orderBy("instant")),
        )
        .groupBy(*hour_key)
        .agg(
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            min_by("instant", struct(-col("rise"), "instant")).alias("instant"),
        )
    )
    hour_start_occupancy = F.sum("change").over(
        Window.partitionBy("facility_id", "fecha").orderBy("hour")
    ) - col("change")
    return (
        hourly_stats.withColumn("on_site", hour_start_occupancy + col("rise"))
        .groupBy("facility_id", "fecha")
        .agg(
            F.max("on_site").alias("peak"),
            min_by("instant", struct(-col("on_site"), "instant")).alias("peak_at"),
        )
    )


def _build_daily_intervals(punches: DataFrame, period: Period) -> DataFrame:
    """Split work intervals at midnight into daily `since..until` ranges, trimming overlaps with earlier intervals."""
    inclusive_end = col("left_at") - timedelta(microseconds=1)
    days = explode_date_range(
        greatest(col("punched_at").cast("date"), lit(period.start)),
        least(inclusive_end.cast("date"), lit(period.end)),
    )
    daily_intervals = (
        punches.filter(col("left_at").isNotNull())
        .withColumn("fecha", days)
        .select(
            *EMPLOYEE_DAY_KEY,
            greatest("punched_at", start_of_day(col("fecha"))).alias("since"),
            least("left_at", start_of_day(date_add("fecha", 1))).alias("until"),
        )
    )
    preceding_window = (
        Window.partitionBy(*EMPLOYEE_DAY_KEY)
        .orderBy("since", "until")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = daily_intervals.withColumn(
        "since", greatest("since", F.max("until").over(preceding_window))
    )
    return trimmed.filter(col("since") < col("until"))
