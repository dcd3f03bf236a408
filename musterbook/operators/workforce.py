"""Workforce composition over time. `presence_df` is always the output of `presence.build_present_day_sets`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    make_interval,
    map_from_entries,
    min_by,
    posexplode,
    rank,
    sequence,
    struct,
    try_element_at,
)

from musterbook.functions.dates import DAYS_PER_WEEK, month_start, week_start
from musterbook.functions.numbers import coalesce_zero
from musterbook.operators import day_sets
from musterbook.operators.intervals import fill_missing_days, with_streak_id
from musterbook.operators.presence import filter_attributable
from musterbook.operators.skew import rebalance_by_keys
from musterbook.settings import Period

# A sketch has at most 2 ** 12 registers, which gives a standard error of about 1.6%.
SKETCH_PRECISION = 12


def compute_provider_shares(presence_df: DataFrame) -> DataFrame:
    """Compute each staffing agency's headcount, person-days, share and rank (`place`) per month and facility."""
    agency_df = filter_attributable(presence_df).filter(col("provider_id").isNotNull())
    days_df = day_sets.unpack_days(
        day_sets.union_day_sets(agency_df, "facility_id", "provider_id", "employee_id")
    )
    facility_month_window = Window.partitionBy("month_start", "facility_id")
    return (
        days_df.groupBy(
            month_start("fecha").alias("month_start"), "facility_id", "provider_id"
        )
        .agg(
            count_distinct("employee_id").alias("employees"),
            count("*").alias("person_days"),
        )
        .withColumn(
            "provider_share",
            col("person_days") / F.sum("person_days").over(facility_month_window),
        )
        .withColumn(
            "place", rank().over(facility_month_window.orderBy(desc("person_days")))
        )
    )


def compute_work_streaks(presence_df: DataFrame) -> DataFrame:
    """Summarize each employee's days worked and streaks of consecutive days across all facilities."""
    worked_df = day_sets.union_day_sets(
        presence_df.filter(col("employee_id").isNotNull()), "employee_id"
    )
    # Repartition before unpacking so that the window and both aggregations need no further shuffle.
    days_df = day_sets.unpack_days(worked_df.repartition("employee_id"))
    streak_length = col("length")
    return (
        with_streak_id(days_df, "employee_id")
        .groupBy("employee_id", "run_id")
        .agg(count("*").alias("length"), F.min("fecha").alias("start"))
        .groupBy("employee_id")
        .agg(
            F.sum(streak_length).alias("days_worked"),
            count("*").alias("runs"),
            F.max(streak_length).alias("longest_run"),
            min_by("start", struct(-streak_length, "start")).alias("longest_start"),
            count_if(streak_length >= DAYS_PER_WEEK).alias("runs_without_weekly_rest"),
        )
    )


def count_rolling_active_workers(
    presence_df: DataFrame, period: Period, spans: Sequence[int]
) -> DataFrame:
    """Compute exact rolling distinct employee counts per facility and day, as one `active_<span>d` column per span.

    Each worked day is extended forward over the days on which the employee still counts as active. Unioning these
    day sets deduplicates employees, so a daily sum gives the distinct count without collecting IDs in a window.
    """
    if min(spans) < 1:
        raise ValueError("a span has at least one day")
    active_cols = [f"active_{span}d" for span in spans]

    def build_active_block(block_offset: int) -> Column:
        masks = [
            day_sets.stretch("days", span, block_offset).alias(name)
            for span, name in zip(spans, active_cols)
        ]
        return struct(
            (col("block") + block_offset * day_sets.BLOCK_DAYS).alias("block"), *masks
        )

    blocks = array(
        *map(build_active_block, range(2 + (max(spans) - 2) // day_sets.BLOCK_DAYS))
    )
    extended_df = filter_attributable(presence_df).select(
        "facility_id", "employee_id", inline(blocks)
    )
    active_df = day_sets.union_day_sets(
        extended_df, "facility_id", "employee_id", sets=active_cols
    ).withColumn(
        "days",
        col(f"active_{max(spans)}d").bitwiseAND(
            day_sets.days_before_mask(f"DATE '{period.end}' + 1")
        ),
    )
    return fill_missing_days(
        day_sets.count_by_day(active_df, ["facility_id"], active_cols),
        "facility_id",
        period,
    )


def compute_cohort_retention(presence_df: DataFrame, period: Period) -> DataFrame:
    """Compute weekly active employees and retention for each cohort (first week worked and contract type)."""
    contract_type = col("tipo_contratacion")
    first_seen = struct(
        day_sets.first_day("days").alias("day"), contract_type.isNull(), contract_type
    )
    employee_weeks_df = (
        presence_df.filter(col("employee_id").isNotNull())
        .groupBy("employee_id", "block")
        .agg(bit_or("days").alias("days"), F.min(first_seen).alias("debut"))
        .withColumn("debut", F.min("debut").over(Window.partitionBy("employee_id")))
        .withColumn("days", day_sets.week_start_mask("days"))
    )
    cohorts_df = (
        day_sets.unpack_days(employee_weeks_df)
        .groupBy(
            week_start("debut.day").alias("cohort_week"),
            "debut.tipo_contratacion",
            "fecha",
        )
        .count()
        .groupBy("cohort_week", "tipo_contratacion")
        .agg(
            map_from_entries(collect_list(struct("fecha", "count"))).alias(
                "active_by_week"
            )
        )
    )
    weeks = sequence("cohort_week", lit(period.end), make_interval(weeks=lit(1)))
    return (
        cohorts_df.select("*", posexplode(weeks).alias("weeks_since", "week"))
        .withColumn("cohort_size", try_element_at("active_by_week", "cohort_week"))
        .withColumn("active", coalesce_zero(try_element_at("active_by_week", "week")))
        .withColumn("retention", col("active") / col("cohort_size"))
        .drop("active_by_week", "week")
    )


def find_facility_transfers(presence_df: DataFrame) -> DataFrame:
    """Count facility transfers between successive worked days, using the lowest facility code if a day has several."""
    by_employee_day = day_sets.unpack_days(filter_attributable(presence_df)).groupBy(
        "employee_id", "fecha"
    )
    employee_window = Window.partitionBy("employee_id").orderBy("fecha")
    return (
        by_employee_day.agg(F.min("facility_id").alias("to_facility"))
        .withColumns(
            {
                "from_facility": lag("to_facility").over(employee_window),
                "gap_days": date_diff("fecha", lag("fecha").over(employee_window)),
            }
        )
        .filter(col("from_facility") != col("to_facility"))
        .groupBy("from_facility", "to_facility")
        .agg(
            count("*").alias("moves"),
            count_distinct("employee_id").alias("employees"),
            avg("gap_days").alias("mean_gap_days"),
        )
    )


def build_worker_sketches(presence_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of employees per facility and day. Unlike distinct counts, these are mergeable."""
    df = day_sets.unpack_days(
        rebalance_by_keys(filter_attributable(presence_df), "facility_id", "block")
    )
    return df.groupBy("facility_id", "fecha").agg(
        hll_sketch_agg("employee_id", SKETCH_PRECISION).alias("sketch")
    )


def estimate_distinct_workers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct workers per facility and month from `build_worker_sketches`. Null keys mark rollup totals."""
    group_cols = ["facility_id", "month_start"]
    merged_sketch = hll_union_agg("sketch")
    monthly_df = sketches_df.groupBy(
        "facility_id", month_start("fecha").alias("month_start")
    ).agg(
        merged_sketch.alias("sketch"),
        expr("bit_or(shiftleft(1L, day(fecha))) AS days_of_month"),
    )
    # Dates overlap across facilities, so union their bitmasks. Months are disjoint, so sum their day counts.
    return (
        monthly_df.groupingSets([group_cols, ["month_start"]], *group_cols)
        .agg(
            merged_sketch.alias("sketch"),
            bit_count(bit_or("days_of_month")).alias("days_covered"),
        )
        .groupingSets([group_cols, ["facility_id"]], *group_cols)
        .agg(
            F.sum("days_covered").alias("days_covered"),
            hll_sketch_estimate(merged_sketch).alias("workers"),
        )
    )
