"""Operations on date ranges and streaks of consecutive days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    date_sub,
    expr,
    lag,
    lead,
    lit,
    unix_date,
    when,
)

from musterbook.functions.dates import explode_date_range
from musterbook.settings import Period


def overlaps(start: str, end: str) -> Column:
    """Check whether `from_date..to_date` overlaps `start..end`. Never true for an inverted range or a null bound."""
    return expr(
        f"from_date <= to_date AND {start} <= {end} AND from_date <= {end} AND {start} <= to_date"
    )


def clip_date_ranges(df: DataFrame, start: str, end: str) -> DataFrame:
    """Clip each row's `from_date..to_date` to the SQL expressions `start..end`, dropping rows that don't overlap.

    Ranges are clipped before they are expanded, so a far-future end date such as 2099 adds no cost.
    """
    return df.filter(overlaps(start, end)).selectExpr(
        "* EXCEPT (from_date, to_date)",
        f"greatest(from_date, {start}) AS from_date",
        f"least(to_date, {end}) AS to_date",
    )


def clip_to_period(df: DataFrame, period: Period) -> DataFrame:
    return clip_date_ranges(df, f"DATE '{period.start}'", f"DATE '{period.end}'")


def with_streak_id(df: DataFrame, key: str) -> DataFrame:
    """Add a `run_id` identifying each streak of consecutive days per key. Requires one row per key and `fecha`."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("fecha"))
    return df.withColumn("run_id", unix_date("fecha") - row_number)


def fill_missing_days(df: DataFrame, key: str, period: Period) -> DataFrame:
    """Densify a daily table to one row per key and day of the period, zero-filling the other columns of new rows."""
    date_window = Window.partitionBy(key).orderBy("fecha")
    ranges = df.withColumns(
        {
            "from_date": when(
                lag("fecha").over(date_window).isNull(), period.start
            ).otherwise(col("fecha")),
            "to_date": coalesce(
                date_sub(lead("fecha").over(date_window), 1), lit(period.end)
            ),
        }
    )
    value_columns = [
        when(col("day") == col("fecha"), col(name)).otherwise(0).alias(name)
        for name in df.drop(key, "fecha").columns
    ]
    days = ranges.withColumn(
        "day", explode_date_range(col("from_date"), col("to_date"))
    )
    return days.select(key, col("day").alias("fecha"), *value_columns)


def with_merged_range_start(ranges: DataFrame, key: str) -> DataFrame:
    """Add `spell_start` to each valid range: its start date after merging the key's overlapping or adjacent ranges.

    The window processes one row per key and start date, regardless of how many ranges the key has.
    """
    date_window = Window.partitionBy(key).orderBy("from_date")
    previous_max_end = F.max("to_date").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_range = previous_max_end.isNull() | (
        date_diff("from_date", previous_max_end) > 1
    )
    merged_starts = (
        ranges.groupBy(key, "from_date")
        .agg(F.max("to_date").alias("to_date"))
        .withColumn("opening", when(starts_new_range, col("from_date")))
        .select(
            key, "from_date", F.max("opening").over(date_window).alias("spell_start")
        )
    )
    return ranges.join(merged_starts, [key, "from_date"])
