"""Data quality audits for dropped, late-arriving, double-counted and misattributed timecards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    product,
    row_number,
    some,
    struct,
    when,
    xxhash64,
)

from musterbook.functions.dates import (
    SECONDS_PER_HOUR,
    DAYS_PER_WEEK,
    seconds_to_hours,
    timestamp_ntz_literal,
    start_of_day,
    month_start,
    seconds_between,
)
from musterbook.functions.numbers import coalesce_zero
from musterbook.functions.rules import is_assignment_active, is_deleted
from musterbook.operators.facilities import rename_facilities
from musterbook.operators.frames import union_by_name
from musterbook.operators.presence import (
    filter_attributable,
    flat_cards,
    join_assignments,
)
from musterbook.operators.skew import allow_skew_split
from musterbook.settings import Run
from musterbook.sources.tables import Tables
from musterbook.workspace import materialize

# The refresh runs at noon, this many hours after the start of the last day that it publishes.
DEADLINE_HOURS = 36

DELAY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
QUANTILE_ACCURACY = 1000


def audit_facility_codes(tables: Tables) -> DataFrame:
    """Return each facility code in use with its row counts and whether the listed and active reports include it."""
    listed_df = tables.dashboard_facility.select("facility_id")
    usage_df = union_by_name(
        flat_cards(tables.timecard).select("facility_id", lit(True).alias("on_card")),
        tables.staff_requirement.select(
            col("facility").alias("facility_id"), lit(True).alias("on_request")
        ),
        listed_df.withColumn("on_list", lit(True)),
    )
    codes_df = (
        usage_df.filter(col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(
            count("on_card").alias("card_rows"),
            count("on_request").alias("request_rows"),
            (count("on_list") > 0).alias("listed"),
        )
    )
    return _with_is_listed(
        rename_facilities(codes_df, tables.facility_alias), tables.dashboard_facility
    ).select(
        col("source_code").alias("facility_id"),
        "card_rows",
        "request_rows",
        col("facility_id").alias("renamed_to"),
        "listed",
        ((col("request_rows") > 0) & col("is_listed")).alias("active_listed"),
    )


def with_card_counts(codes_df: DataFrame, timecard: DataFrame) -> DataFrame:
    """Add a `cards` column with the number of distinct timecards for each `old_code`."""
    cards_by_code = flat_cards(timecard).groupBy(col("facility_id").alias("old_code"))
    counts_df = cards_by_code.agg(count_distinct("timecard_id").alias("cards")).join(
        codes_df, "old_code", "left_semi"
    )
    return codes_df.join(counts_df, "old_code", "left").withColumn(
        "cards", coalesce_zero("cards")
    )


def compute_timecard_funnel(tables: Tables, run: Run) -> DataFrame:
    """Count timecard rows and employees per day and `outcome`: the first rule that drops the row, or `counted`."""
    assignments_df = tables.employee_schedule.groupBy("id").agg(
        some(is_assignment_active(run.time)).alias("any_live")
    )
    cards_df = join_assignments(
        flat_cards(tables.timecard), allow_skew_split(assignments_df), ["timecard_id"]
    )
    outcome = (
        when(col("fecha").isNull(), "no_day")
        .when(col("is_deleted"), "deleted")
        .when(col("absence_id").isNotNull(), "absence")
        .when(~col("any_live"), "assignment_deleted")
        .when(col("facility_id").isNull(), "no_facility")
        .when(~col("is_listed"), "unlisted")
        .when(col("employee_id").isNull(), "no_employee")
        .otherwise("counted")
    )
    return (
        _with_is_listed(cards_df, tables.dashboard_facility)
        .groupBy("fecha", outcome.alias("outcome"))
        .agg(
            count("*").alias("card_rows"),
            count_distinct("employee_id").alias("employees"),
        )
    )


def count_late_arrivals(presence_df: DataFrame) -> DataFrame:
    """Count employees per day and facility whose first timecard was loaded on time, up to a week late, or later.

    `presence_df` is the output of `get_presence_records`. Lateness is relative to the refresh deadline.
    """
    days_late = col("days_late")
    return (
        _get_first_card_arrivals(presence_df)
        .groupBy("fecha", "facility_id")
        .agg(
            count("*").alias("employees"),
            count_if(days_late == 0).alias("on_time"),
            count_if(days_late.between(1, DAYS_PER_WEEK)).alias("within_week"),
            count_if(days_late > DAYS_PER_WEEK).alias("later"),
        )
    )


def compute_min_lookback(
    presence_df: DataFrame, now: datetime, target_share: float
) -> DataFrame:
    """Compute the minimum refresh lookback, in days, that captures `target_share` of each facility's person-days.

    The data is right-truncated because late timecards for recent days have not arrived yet. The loss at each delay
    is therefore measured only on days old enough to observe it, then combined with the product-limit estimator.
    """
    seconds_since_deadline = (
        seconds_between(start_of_day(col("fecha")), timestamp_ntz_literal(now))
        - DEADLINE_HOURS * SECONDS_PER_HOUR
    )
    age_days = floor(seconds_since_deadline.cast("double") / (24 * SECONDS_PER_HOUR))
    arrivals_df = (
        _get_first_card_arrivals(presence_df)
        .withColumn("age", age_days)
        .filter("days_late <= age")
    )
    # A timecard is in the risk set for every delay from its own `days_late` through its day's `age`.
    events_df = arrivals_df.selectExpr(
        "facility_id", "stack(2, days_late, 1, age + 1, -1) AS (days_late, change)"
    )
    histogram_df = events_df.groupBy("facility_id", "days_late").agg(
        count_if(col("change") > 0).alias("count"), F.sum("change").alias("change")
    )
    delay_window = Window.partitionBy("facility_id").orderBy("days_late")
    longer_delays_window = delay_window.rowsBetween(1, Window.unboundedFollowing)
    share = coalesce(
        product(1 - col("count") / col("comparable")).over(longer_delays_window), lit(1)
    )
    meets_target = col("share") >= target_share
    return (
        histogram_df.withColumn("comparable", F.sum("change").over(delay_window))
        .filter("count > 0")
        .withColumn("share", F.round(share, 12))
        .groupBy("facility_id")
        .agg(
            F.sum("count").alias("person_days"),
            coalesce_zero(F.max(when(col("days_late") == 0, col("share")))).alias(
                "share_without_lookback"
            ),
            F.min(when(meets_target, col("days_late"))).alias("lookback_days"),
            F.min(when(meets_target, col("share"))).alias("share_with_lookback"),
        )
    )


def compute_ingestion_delays(timecard: DataFrame) -> DataFrame:
    """Summarize the hours from `applied_for` to `loaded_at` per facility. Quantile rank error is at most 0.1%."""
    delay_hours = seconds_to_hours(
        seconds_between(col("applied_for"), col("loaded_at"))
    )
    delays_df = (
        flat_cards(timecard)
        .filter(col("applied_for").isNotNull())
        .withColumn("hours", delay_hours)
    )
    quantiles = percentile_approx(
        "hours", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return delays_df.groupBy("facility_id").agg(
        count("*").alias("card_rows"),
        F.min("hours").alias("min_hours"),
        *(quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)),
        F.max("hours").alias("max_hours"),
    )


def find_double_counts(presence_df: DataFrame) -> DataFrame:
    """Find employee-days counted in multiple report `cells` (facility, contract type and presence class).

    `presence_df` is the output of `get_presence_records`.
    """
    employee_day_keys = ["employee_id", "fecha"]
    cell_keys = ["facility_id", "tipo_contratacion", "presence_class"]
    cards_df = materialize(
        filter_attributable(presence_df).select(
            *employee_day_keys, *cell_keys, "timecard_id"
        )
    )
    # Five distinct counts expand each row five times, so filter out the many single-timecard days first.
    multi_card_days_df = (
        cards_df.groupBy(*employee_day_keys).count().filter(col("count") > 1)
    )
    return (
        cards_df.join(
            allow_skew_split(multi_card_days_df), employee_day_keys, "left_semi"
        )
        .groupBy(*employee_day_keys)
        .agg(
            count_distinct(struct(*cell_keys)).alias("cells"),
            count_distinct("facility_id").alias("facilities"),
            count_distinct(struct("tipo_contratacion")).alias("contract_types"),
            count_distinct("presence_class").alias("classes"),
            count_distinct("timecard_id").alias("cards"),
        )
        .filter(col("cells") > 1)
    )


def count_punch_facility_mismatches(timecard: DataFrame) -> DataFrame:
    """Count timecards and employees for each mismatched pair of expected and punched facility."""
    punches_df = timecard.filter(~is_deleted() & col("absence.id").isNull()).select(
        "timecard_id",
        "employee_id",
        col("expected_work_day.facility_id").alias("expected_facility"),
        posexplode("punches.facility_id").alias("punch_index", "punched_facility"),
    )
    return (
        punches_df.filter(col("punched_facility") != col("expected_facility"))
        .groupBy("expected_facility", "punched_facility")
        .agg(
            count_distinct("timecard_id").alias("cards"),
            count_distinct("employee_id").alias("employees"),
            count_distinct(when(col("punch_index") == 0, col("timecard_id"))).alias(
                "first_punch_cards"
            ),
        )
    )


def draw_audit_sample(presence_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Draw a stratified sample of up to `size` distinct timecards per facility and month, with a sampling `weight`.

    `presence_df` is the output of `get_presence_records`. Timecards are ranked by a seeded hash, so the sample does
    not depend on row order or partitioning. Each task keeps only its top `size` rows per stratum before the shuffle.
    """
    stratum_keys = ["facility_id", "month_start"]
    with_facility_df = presence_df.filter(col("facility_id").isNotNull())
    population_df = with_facility_df.select(
        "facility_id", month_start("fecha").alias("month_start"), "timecard_id"
    ).distinct()
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        xxhash64(lit(seed), *stratum_keys, "timecard_id"), "timecard_id"
    )
    ranked_df = population_df.select(
        *stratum_keys, row_number().over(sample_window).alias("draw_no"), "timecard_id"
    )
    return (
        ranked_df.filter(col("draw_no") <= size)
        .join(
            population_df.groupBy(*stratum_keys).agg(count("*").alias("stratum_cards")),
            stratum_keys,
        )
        .withColumn("weight", col("stratum_cards") / least("stratum_cards", lit(size)))
    )


def _get_first_card_arrivals(presence_df: DataFrame) -> DataFrame:
    """Return the number of daily refreshes missed by the first timecard of each day, facility and employee."""
    seconds_late = (
        seconds_between(start_of_day(col("fecha")), F.min("loaded_at"))
        - DEADLINE_HOURS * SECONDS_PER_HOUR
    )
    days_late = greatest(
        ceil(seconds_late.cast("double") / (24 * SECONDS_PER_HOUR)), lit(0)
    )
    return (
        filter_attributable(presence_df)
        .groupBy("fecha", "facility_id", "employee_id")
        .agg(days_late.alias("days_late"))
    )


def _with_is_listed(df: DataFrame, dashboard_facility: DataFrame) -> DataFrame:
    listed_df = allow_skew_split(
        dashboard_facility.select(
            "facility_id", lit(True).alias("is_listed")
        ).distinct()
    )
    return df.join(listed_df, "facility_id", "left").withColumn(
        "is_listed", col("is_listed").isNotNull()
    )
