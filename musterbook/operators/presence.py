"""Employee presence derived from timecards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when, xxhash64

from musterbook.columns import METRIC_BY_CLASS
from musterbook.functions.dates import is_in_period
from musterbook.functions.rules import (
    is_assignment_active,
    card_day,
    card_facility,
    is_deleted,
)
from musterbook.operators import day_sets
from musterbook.operators.skew import compute_partition_count
from musterbook.settings import Period, Run
from musterbook.sources.schemas import TIMECARD_PARTITION_COLUMN
from musterbook.sources.tables import Tables


def flat_cards(timecard: DataFrame) -> DataFrame:
    """Extract each timecard's date, facility and nested ids into top-level columns."""
    return timecard.select(
        "timecard_id",
        "employee_id",
        "applied_for",
        card_day().alias("fecha"),
        card_facility().alias("facility_id"),
        col("absence.id").alias("absence_id"),
        col("assignment.id").alias("assignment_id"),
        is_deleted().alias("is_deleted"),
        "loaded_at",
        "punches",
    )


def get_period_timecards(timecard: DataFrame, period: Period) -> DataFrame:
    """Return the flattened timecards in the period, using partition pruning if the table is partitioned by day."""
    if TIMECARD_PARTITION_COLUMN in timecard.columns:
        timecard = timecard.filter(
            col(TIMECARD_PARTITION_COLUMN).between(period.start, period.end)
        )
    return flat_cards(timecard).filter(is_in_period(col("applied_for"), period))


def get_active_timecards(timecard: DataFrame, period: Period) -> DataFrame:
    """Return the period's flattened, non-deleted timecards. Each version of a timecard is evaluated independently."""
    return get_period_timecards(timecard, period).filter("NOT is_deleted")


def get_worked_timecards(timecard: DataFrame, period: Period) -> DataFrame:
    """Return the rows from `get_active_timecards` that aren't absences."""
    return get_active_timecards(timecard, period).filter("absence_id IS NULL")


def filter_attributable(df: DataFrame) -> DataFrame:
    """Keep the rows where both `employee_id` and `facility_id` are non-null."""
    return df.filter("employee_id IS NOT NULL AND facility_id IS NOT NULL")


def join_assignments(
    timecards: DataFrame, assignments: DataFrame, salt_columns: list[str]
) -> DataFrame:
    """Left-join timecards to a table keyed by assignment `id`.

    Null assignment ids would all land in one partition, so they are salted with a hash of `salt_columns` to avoid
    skew. The second join condition prevents the salted keys from matching.
    """
    join_key = coalesce("assignment_id", xxhash64(*salt_columns))
    return timecards.join(
        assignments, (join_key == col("id")) & col("assignment_id").isNotNull(), "left"
    ).drop("id")


def classify_timecards(
    timecards: DataFrame,
    employee_schedule: DataFrame,
    run: Run,
    salt_columns: list[str],
) -> DataFrame:
    """Add `tipo_contratacion`, `provider_id` and `presence_class` from each timecard's assignment.

    A timecard produces one row per distinct active version of its assignment, and none if all versions are deleted.
    Timecards with a null or unknown assignment are kept, with a null type and provider.
    """
    assignments = employee_schedule.select(
        "id",
        col("type").alias("tipo_contratacion"),
        "provider_id",
        is_assignment_active(run.time).alias("is_live"),
    ).distinct()
    presence_class = """
        CASE WHEN assignment_id IS NULL THEN 'no_shift'
             WHEN provider_id IS NULL THEN 'shift_no_provider'
             ELSE 'shift_provider' END"""
    return (
        join_assignments(timecards, assignments, salt_columns)
        .filter("is_live IS NOT FALSE")
        .selectExpr("* EXCEPT (is_live)", f"{presence_class} AS presence_class")
    )


def get_presence_records(tables: Tables, run: Run) -> DataFrame:
    """Return the classified timecards that count as presence, including duplicates. Supports streaming timecards."""
    return classify_timecards(
        get_worked_timecards(tables.timecard, run.period),
        tables.employee_schedule,
        run,
        ["timecard_id"],
    )


def present_cards(tables: Tables, run: Run) -> DataFrame:
    """Return the distinct timecards that count as presence, with facility, contract type, provider and class.

    Duplicates are rare, so rows are shuffled into partitions of bounded size first and only then deduplicated.
    """
    timecards = get_presence_records(tables, run).select(
        "timecard_id",
        "employee_id",
        "fecha",
        "facility_id",
        "tipo_contratacion",
        "provider_id",
        "presence_class",
    )
    return timecards.repartition(
        compute_partition_count(get_period_timecards(tables.timecard, run.period)),
        *timecards.columns,
    ).distinct()


def build_present_day_sets(tables: Tables, run: Run) -> DataFrame:
    """Build the sets of `days` on which each employee was present, per facility and assignment. Rows may overlap."""
    return pack_and_classify(
        get_worked_timecards(tables.timecard, run.period), tables.employee_schedule, run
    )


def build_timecard_day_sets(tables: Tables, run: Run) -> DataFrame:
    """Build the `build_present_day_sets` rows plus absence rows (`is_absence`, null facility) in a single scan."""
    is_absence = col("absence_id").isNotNull()
    null_if_absent = {
        name: when(~is_absence, col(name)) for name in ("facility_id", "assignment_id")
    }
    timecards = get_active_timecards(tables.timecard, run.period).withColumns(
        {"is_absence": is_absence, **null_if_absent}
    )
    return pack_and_classify(timecards, tables.employee_schedule, run, "is_absence")


def pack_and_classify(
    timecards: DataFrame, employee_schedule: DataFrame, run: Run, *extra_keys: str
) -> DataFrame:
    """Pack flattened timecards into day sets before joining assignments, so the largest table is shuffled only once."""
    packed = day_sets.pack_days(
        timecards, "employee_id", "facility_id", "assignment_id", *extra_keys
    )
    return classify_timecards(
        packed, employee_schedule, run, ["employee_id", "facility_id"]
    )


def compute_present_counts(present_days: DataFrame) -> DataFrame:
    """Compute each distinct employee's daily contribution to the three presence metrics from `build_present_day_sets`.

    Timecards without an employee contribute 0, so their facility and day still appear in the report.
    """
    with_facility = present_days.filter("facility_id IS NOT NULL")
    employee_days = day_sets.union_day_sets(
        with_facility,
        "facility_id",
        "tipo_contratacion",
        "presence_class",
        "employee_id",
    )
    count_exprs = [
        f"int(presence_class = '{name}' AND employee_id IS NOT NULL) AS {metric}"
        for name, metric in METRIC_BY_CLASS.items()
    ]
    return employee_days.selectExpr(
        "facility_id", "tipo_contratacion", "block", "days", *count_exprs
    )
