"""Data quality jobs that identify source data issues affecting the report.

Output tables are written under `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators import card_audits, placeholders, validation
from musterbook.operators.coverage import present_headcount, requested_headcount
from musterbook.operators.demand import build_requested_day_sets
from musterbook.operators.graphs import follow_renames
from musterbook.operators.presence import get_presence_records
from musterbook.operators.roster import build_booked_day_sets
from musterbook.settings import DEFAULT_RUN, Run
from musterbook.sources.stored_tables import store
from musterbook.sources.tables import Tables
from musterbook.workspace import cached, resolve_output_folder


def requirement_validate(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write valid approved requirement details to a flat table; quarantine and return invalid ones with a reason."""
    tables = Tables.from_folder(spark, data_dir)
    job_dir = resolve_output_folder(spark, output_dir, "requirement_validate")
    with cached(
        validation.validate_details(
            tables.staff_requirement, tables.shift_schedule, run
        )
    ) as validated_df:
        store(
            validated_df.filter("reason IS NULL").drop("reason"), f"{job_dir}/details"
        )
        quarantine_df = store(
            validated_df.filter("reason IS NOT NULL"), f"{job_dir}/quarantine"
        )
    return quarantine_df.select(
        "requirement_id", "facility_id", "detail_index", "detail_id", "reason"
    )


def roster_validate(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine and return active bookings that can never count as rostered, each with a rejection reason."""
    tables = Tables.from_folder(spark, data_dir)
    invalid_df = validation.find_invalid_bookings(
        tables.roster, tables.staff_requirement, run
    )
    quarantine_df = store(
        invalid_df,
        f"{resolve_output_folder(spark, output_dir, 'roster_validate')}/quarantine",
    )
    return quarantine_df.select(
        "roster_id", "person_id", "staff_requirement_detail_id", "reason"
    )


def schedule_audit(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the requested person-days per schedule that missing, deleted or invalid cycles drop or duplicate."""
    tables = Tables.from_folder(spark, data_dir)
    return validation.audit_schedules(
        build_requested_day_sets(tables, run), tables.shift_schedule
    )


def roster_double_bookings(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find people booked on two different requirement details for the same days."""
    return validation.find_double_bookings(
        build_booked_day_sets(Tables.from_folder(spark, data_dir), run)
    )


def na_key_collision(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find join key collisions caused by replacing a null contract type with the placeholder 'N/A'."""
    tables = Tables.from_folder(spark, data_dir)
    return placeholders.match_placeholder_pairs(
        requested_headcount(tables, run), present_headcount(tables, run)
    )


def facility_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every facility code in use and whether the plain and active reports would include its rows."""
    return card_audits.audit_facility_codes(Tables.from_folder(spark, data_dir))


def facility_alias_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each chain of facility renames to its final code, detect cycles and count the affected timecards."""
    tables = Tables.from_folder(spark, data_dir)
    return card_audits.with_card_counts(
        follow_renames(tables.facility_alias), tables.timecard
    )


def timecard_funnel(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the timecard rows per day that are included in the report or dropped by each filter rule."""
    return card_audits.compute_timecard_funnel(Tables.from_folder(spark, data_dir), run)


def late_card_impact(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Measure how much attendance the next day's refresh misses because of late-arriving timecards."""
    return card_audits.count_late_arrivals(
        get_presence_records(Tables.from_folder(spark, data_dir), run)
    )


def lookback_recommendation(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    target_share: float = 0.99,
) -> DataFrame:
    """Find the shortest daily refresh lookback window that captures `target_share` of each facility's attendance."""
    presence_df = get_presence_records(Tables.from_folder(spark, data_dir), run)
    return card_audits.compute_min_lookback(presence_df, run.time, target_share)


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate timecard ingestion delay quantiles per facility, to help size the refresh lookback window."""
    return card_audits.compute_ingestion_delays(
        Tables.from_folder(spark, data_dir).timecard
    )


def double_counted_people(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find employees the report counts more than once on a day, under multiple facilities, types or classes."""
    return card_audits.find_double_counts(
        get_presence_records(Tables.from_folder(spark, data_dir), run)
    )


def punch_facility_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the facility where people punch in and the one the report attributes them to."""
    return card_audits.count_punch_facility_mismatches(
        Tables.from_folder(spark, data_dir).timecard
    )


def timecard_audit_sample(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of presence records for manual audit, stratified by facility and month."""
    return card_audits.draw_audit_sample(
        get_presence_records(Tables.from_folder(spark, data_dir), run), size, seed
    )
