"""Tests for the coverage report's aggregation rules, using inputs small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest

from musterbook.columns import (
    PRESENT_METRICS,
    REPORT_KEY,
    REQUESTED_METRICS,
    REQUESTED_TOTAL,
    ROSTERED_METRICS,
)
from musterbook.operators.coverage import compute_coverage, compute_coverage_since
from musterbook.plans.report import jobs
from musterbook.settings import DEFAULT_RUN, Run
from musterbook.sources.schemas import SCHEMAS
from musterbook.sources.tables import Tables
from tests.builders import (
    alias,
    make_assignment,
    at,
    make_booking,
    make_timecard,
    make_detail,
    listing,
    march_date,
    make_punch,
    make_request,
    make_schedule,
    write_tables,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def test_requirement_days_clips_date_ranges_and_skips_invalid_details(spark, tmp_path):
    details = [
        make_detail(1, first=30, last=30_000),
        make_detail(2, first=3, last=2),
        make_detail(3, to_date=None),
        make_detail(4, status="approved"),
        None,
    ]
    input_dir = write_tables(
        tmp_path, staff_requirement=[make_request(*details), make_request()]
    )
    assert collect_sorted_rows(
        jobs.requirement_days(spark, input_dir), "detail_id", "fecha"
    ) == [(1, march_date(30)), (1, march_date(31))]


def test_dates_before_schedule_start_match_only_at_whole_cycle_offsets(spark, tmp_path):
    schedules = [
        make_schedule(1, cycle_days=7, workable=(1, 5), start=8),
        make_schedule(2, cycle_days=0),
        make_schedule(3, is_deleted=True),
    ]
    input_dir = write_tables(tmp_path, shift_schedule=schedules)
    calendar_df = jobs.schedule_calendar(
        spark, input_dir, DEFAULT_RUN.over(march_date(1), march_date(14))
    )
    assert calendar_df.count() == 3 * 14
    assert collect_sorted_rows(calendar_df.filter("workable_shifts > 0")) == [
        (1, march_date(day), 1) for day in (1, 8, 12)
    ]


def test_two_shifts_double_requested_count_but_not_rostered_headcount(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        shift_schedule=[make_schedule(workable=(1, 1))],
        staff_requirement=[
            make_request(
                make_detail(12, quantity=5), make_detail(13, quantity=2, schedule=404)
            )
        ],
        roster=[
            make_booking(1, "12"),
            make_booking(1, "12"),
            make_booking(1, "13"),
            make_booking(2, "13"),
        ],
        dashboard_facility=[listing(1), listing(2)],
    )
    assert collect_sorted_rows(
        jobs.coverage_report(spark, input_dir), *REQUESTED_METRICS, *ROSTERED_METRICS
    ) == [(10, 7, 1, 2)]


def test_booking_must_match_detail_id_exactly_and_be_active_at_run_time(
    spark, tmp_path
):
    bookings = [
        make_booking(1, deleted_at=DEFAULT_RUN.time + timedelta(microseconds=1)),
        make_booking(2, deleted_at=DEFAULT_RUN.time),
        *(
            make_booking(3, detail_id)
            for detail_id in ("012", " 12", "12.0", "REQ-12", None)
        ),
        make_booking(None),
    ]
    input_dir = write_tables(
        tmp_path, staff_requirement=[make_request(make_detail())], roster=bookings
    )
    assert collect_sorted_rows(
        jobs.roster_days(spark, input_dir), "person_id", "workable"
    ) == [(1, False)]


def test_presence_includes_unknown_assignments_and_excludes_deleted(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        employee_schedule=[
            make_assignment(1, provider=9),
            make_assignment(2, is_deleted=True),
        ],
        timecard=[
            make_timecard(1, assignment=1),
            make_timecard(1, assignment=1),
            make_timecard(1),
            make_timecard(2, assignment=2),
            make_timecard(3, assignment=404),
            make_timecard(4, absence=7),
            make_timecard(5, is_deleted=True),
            make_timecard(None, facility="B"),
        ],
    )
    assert collect_sorted_rows(
        jobs.presence(spark, input_dir),
        "facility_id",
        "tipo_contratacion",
        *PRESENT_METRICS,
    ) == [
        ("A", None, 0, 1, 1),
        ("A", "PERMANENT", 1, 0, 0),
        ("B", None, 0, 0, 0),
    ]


def test_null_facility_falls_back_to_first_punch_only(spark, tmp_path):
    def make_timecard_with_punches(employee, *facility_codes):
        return make_timecard(
            employee,
            facility=None,
            punches=[make_punch(at(2, 8), facility=code) for code in facility_codes],
        )

    input_dir = write_tables(
        tmp_path,
        timecard=[
            make_timecard_with_punches(1, "B", "C"),
            make_timecard_with_punches(2, None, "C"),
            make_timecard_with_punches(3),
        ],
    )
    assert collect_sorted_rows(
        jobs.present_cards(spark, input_dir), "employee_id", "facility_id"
    ) == [(1, "B"), (2, None), (3, None)]


def test_null_contract_type_matches_placeholder_only_in_placeholder_report(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        staff_requirement=[make_request(make_detail(contract="N/A", quantity=4))],
        timecard=[make_timecard()],
    )
    columns = ("tipo_contratacion", REQUESTED_TOTAL, PRESENT_METRICS[-1])
    assert collect_sorted_rows(
        jobs.coverage_report(spark, input_dir, facilities=["A"]), *columns
    ) == [(None, 0, 1), ("N/A", 4, 0)]
    placeholder_df = jobs.coverage_report_placeholder(
        spark, input_dir, facilities=["A"]
    )
    assert collect_sorted_rows(placeholder_df, *columns) == [
        (None, 4, 1),
        ("N/A", 4, 1),
    ]


def test_facility_renames_deduplicate_people_only_when_applied_before_aggregation(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        staff_requirement=[
            make_request(facility=code) for code in ("A", "OLD", "OLDER")
        ],
        timecard=[
            make_timecard(facility=code) for code in ("A", "OLD", "OLDER", "IDLE")
        ],
        facility_alias=[alias("OLD", "A"), alias("OLDER", "OLD")],
        dashboard_facility=[listing(1, "A"), listing(1, "IDLE")],
    )
    columns = ("facility_id", PRESENT_METRICS[-1])
    assert collect_sorted_rows(
        jobs.coverage_report_active(spark, input_dir), *columns
    ) == [("A", 1), ("A", 1)]
    assert collect_sorted_rows(
        jobs.facility_recode_merged(spark, input_dir), *columns
    ) == [("A", 1), ("IDLE", 1)]
    custom_report_df = jobs.coverage_report_active(
        spark, input_dir, renames={"OLDER": "Z"}, facilities=["Z", "OLD"]
    )
    assert collect_sorted_rows(custom_report_df, *columns) == [("OLD", 1), ("Z", 1)]


def test_merged_report_without_renames_matches_coverage_report(spark, messy_dir):
    assert_same_rows(
        jobs.facility_recode_merged(spark, messy_dir, renames={}),
        jobs.coverage_report(spark, messy_dir),
    )


def test_report_is_sorted_with_null_contract_type_first(spark, messy_dir):
    report_df = jobs.coverage_report(spark, messy_dir).select(*REPORT_KEY)
    assert [tuple(row) for row in report_df.collect()] == collect_sorted_rows(report_df)


def test_union_of_subperiods_matches_full_period(spark, messy_dir):
    first_period_df = jobs.coverage_report(
        spark, messy_dir, DEFAULT_RUN.over(date(2026, 1, 1), march_date(7))
    )
    second_period_df = jobs.coverage_report(
        spark, messy_dir, DEFAULT_RUN.since(march_date(8))
    )
    assert_same_rows(
        first_period_df.union(second_period_df), jobs.coverage_report(spark, messy_dir)
    )


def test_empty_period_or_facility_list_returns_no_rows(spark, messy_dir):
    assert jobs.coverage_report(
        spark, messy_dir, DEFAULT_RUN.over(march_date(9), march_date(8))
    ).isEmpty()
    assert jobs.coverage_report(spark, messy_dir, facilities=[]).isEmpty()


def test_coverage_ignores_duplicate_bookings_timecards_and_assignments(
    spark, messy_dir
):
    tables = Tables.from_folder(spark, messy_dir)
    duplicated_tables = {
        name: tables.table(name).union(tables.table(name))
        for name in ("roster", "timecard", "employee_schedule")
    }
    assert_same_rows(
        compute_coverage(tables.replace(**duplicated_tables), DEFAULT_RUN),
        compute_coverage(tables, DEFAULT_RUN),
    )


def test_coverage_supports_per_facility_start_dates(spark, messy_dir):
    tables = Tables.from_folder(spark, messy_dir)
    start_dates_df = spark.sql(
        "VALUES ('A', DATE '2026-03-30'), ('B', DATE '2026-01-27') AS (facility_id, first_day)"
    )
    full_df = compute_coverage(tables, DEFAULT_RUN)
    expected_df = (
        full_df.join(start_dates_df, "facility_id")
        .filter("fecha >= first_day")
        .select(*full_df.columns)
    )
    assert_same_rows(
        compute_coverage_since(tables, DEFAULT_RUN, start_dates_df), expected_df
    )


def test_approved_statuses_are_configurable(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        staff_requirement=[
            make_request(make_detail(1), make_detail(2, status="PENDING"))
        ],
    )
    run = replace(DEFAULT_RUN, approved_statuses=("PENDING",))
    assert collect_sorted_rows(
        jobs.requirement_days(spark, input_dir, run), "detail_id"
    ) == [(2,)]


def test_tables_can_be_loaded_from_catalog(spark, messy_dir):
    file_tables = Tables.from_folder(spark, messy_dir)
    for name in SCHEMAS:
        file_tables.table(name).createOrReplaceGlobalTempView(name)
    assert_same_rows(
        compute_coverage(Tables.from_catalog(spark, "global_temp"), DEFAULT_RUN),
        compute_coverage(file_tables, DEFAULT_RUN),
    )


def test_rejects_arguments_that_would_silently_produce_incorrect_results(
    spark, messy_dir
):
    with pytest.raises(ValueError, match="no zone"):
        Run.at(datetime(2026, 4, 1, tzinfo=UTC))
    with pytest.raises(TypeError, match="single code"):
        jobs.coverage_report(spark, messy_dir, facilities="AB")
    with pytest.raises(ValueError, match="timecards"):
        Tables.from_folder(spark, messy_dir).replace(timecards=spark.range(1))
