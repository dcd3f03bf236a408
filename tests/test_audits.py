"""Test the source data audits against hand-computed results."""

from __future__ import annotations

from musterbook.settings import DEFAULT_RUN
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
)


def test_schedule_audit_assigns_first_matching_verdict(job_rows):
    schedules = [
        make_schedule(1, cycle_days=2),
        make_schedule(2, is_deleted=True),
        make_schedule(3, cycle_days=7, workable=[7]),
        make_schedule(4, cycle_days=2, workable=[1, 1, 1]),
        make_schedule(5),
    ]
    details = [
        make_detail(first=2, last=3, quantity=5, schedule=schedule_id)
        for schedule_id in (None, 1, 2, 3, 4, 9)
    ]
    assert job_rows(
        "schedule_audit",
        shift_schedule=schedules,
        staff_requirement=[make_request(*details)],
    ) == [
        (None, 2, 10, 10, 0, "unknown"),
        (1, 2, 10, 5, 0, "ok"),
        (2, 2, 10, 10, 0, "deleted"),
        (3, 2, 10, 10, 0, "never_workable"),
        (4, 2, 10, 5, 10, "doubled"),
        (9, 2, 10, 10, 0, "unknown"),
    ]


def test_double_bookings_count_non_consecutive_overlapping_days(job_rows):
    details = [
        make_detail(1, 1, 20),
        make_detail(2, 1, 20, schedule=2),
        make_detail(3, 1, 20),
    ]
    roster = [
        make_booking(1, "1", 1, 9),
        make_booking(1, "1", 2, 3),
        make_booking(1, "2", 2, 3),
        make_booking(1, "2", 9, 9),
    ]
    rows = job_rows(
        "roster_double_bookings",
        staff_requirement=[make_request(*details)],
        shift_schedule=[make_schedule(1), make_schedule(2, cycle_days=2)],
        roster=[*roster, make_booking(1, "3", 10, 12), make_booking(2, "2", 2, 3)],
    )
    assert rows == [(1, 1, 2, march_date(2), march_date(9), 3, 2)]


def test_null_and_placeholder_join_keys_on_both_sides_produce_four_pairs(job_rows):
    details = [
        make_detail(contract=None, quantity=3),
        make_detail(contract="N/A", quantity=5),
        make_detail(contract="n/a"),
    ]
    rows = job_rows(
        "na_key_collision",
        staff_requirement=[make_request(*details)],
        employee_schedule=[make_assignment(1, "N/A")],
        timecard=[
            make_timecard(1),
            make_timecard(2),
            make_timecard(3, assignment=1),
            make_timecard(1, day=3),
        ],
    )
    assert [row[2:] for row in rows] == [
        (None, None, 3, 2, False),
        (None, "N/A", 3, 1, True),
        ("N/A", None, 5, 2, True),
        ("N/A", "N/A", 5, 1, False),
    ]


def test_facility_code_audit_reports_every_code_variant(job_rows):
    rows = job_rows(
        "facility_code_audit",
        timecard=[
            make_timecard(is_deleted=True),
            make_timecard(facility=None, punches=[make_punch(at(2, 8))]),
            make_timecard(facility="a"),
        ],
        staff_requirement=[
            make_request(facility="OLD"),
            make_request(facility="OLD"),
            make_request(facility="OLDER"),
        ],
        facility_alias=[alias("OLD", "A"), alias("OLDER", "OLD")],
        dashboard_facility=[listing(1), listing(2), listing(1, "B")],
    )
    assert rows == [
        ("A", 2, 0, "A", True, False),
        ("B", 0, 0, "B", True, False),
        ("OLD", 0, 2, "A", False, True),
        ("OLDER", 0, 1, "OLD", False, False),
        ("a", 1, 0, "a", False, False),
    ]


def test_timecard_funnel_assigns_first_matching_outcome(job_rows):
    timecards = [
        make_timecard(applied_for=None, is_deleted=True),
        make_timecard(is_deleted=True, absence=1),
        make_timecard(absence=1, assignment=1),
        make_timecard(assignment=1, facility=None),
        make_timecard(None, facility=None),
        make_timecard(None, facility="B"),
        make_timecard(None),
        *(make_timecard(employee_id, assignment=2) for employee_id in (1, 1, 2)),
    ]
    assignments = [
        make_assignment(1, deleted_at=DEFAULT_RUN.time),
        make_assignment(2, is_deleted=True),
        make_assignment(2),
    ]
    tables = {
        "timecard": timecards,
        "employee_schedule": assignments,
        "dashboard_facility": [listing()] * 2,
    }
    assert job_rows("timecard_funnel", **tables) == [
        (None, "no_day", 1, 1),
        (march_date(2), "absence", 1, 1),
        (march_date(2), "assignment_deleted", 1, 1),
        (march_date(2), "counted", 3, 2),
        (march_date(2), "deleted", 1, 1),
        (march_date(2), "no_employee", 1, 0),
        (march_date(2), "no_facility", 1, 0),
        (march_date(2), "unlisted", 1, 0),
    ]


def test_arrival_deadlines_are_inclusive(job_rows):
    arrival_times = [at(3, 12), at(3, 12.001), at(10, 12), at(10, 12.001)]
    timecards = [
        make_timecard(employee_id, loaded_at=loaded_at)
        for employee_id, loaded_at in enumerate(arrival_times)
    ]
    ignored_timecards = [
        make_timecard(0, loaded_at=at(20, 0)),
        make_timecard(3, loaded_at=at(2, 9), is_deleted=True),
    ]
    assert job_rows("late_card_impact", timecard=timecards + ignored_timecards) == [
        (march_date(2), "A", 4, 1, 2, 1)
    ]


def test_days_too_recent_for_late_arrivals_do_not_shorten_lookback(job_rows):
    older_timecards = [
        make_timecard(employee_id, day=2, loaded_at=at(8 if employee_id < 2 else 3, 12))
        for employee_id in range(10)
    ]
    recent_timecards = [
        make_timecard(employee_id, day=day)
        for employee_id in range(200)
        for day in (30, 31)
    ]
    assert job_rows(
        "lookback_recommendation", timecard=older_timecards + recent_timecards
    ) == [("A", 410, 0.8, 5, 1)]


def test_single_timecard_can_be_counted_in_multiple_report_cells(job_rows):
    duplicate = make_timecard(3)
    timecards = [
        make_timecard(1, assignment=1),
        make_timecard(2),
        make_timecard(2, facility="B"),
        make_timecard(2, assignment=9),
        duplicate,
        duplicate,
        make_timecard(3),
    ]
    assignments = [make_assignment(1), make_assignment(1, contract=None)]
    assert job_rows(
        "double_counted_people", timecard=timecards, employee_schedule=assignments
    ) == [
        (1, march_date(2), 2, 1, 2, 1, 1),
        (2, march_date(2), 3, 2, 1, 2, 3),
    ]


def test_any_punch_at_another_facility_is_a_mismatch(job_rows):
    matching_punch, mismatched_punch, null_facility_punch = (
        make_punch(at(2, 8), facility=code) for code in ("A", "B", None)
    )
    timecards = [
        *[make_timecard(1, punches=[mismatched_punch, mismatched_punch])] * 2,
        make_timecard(1, punches=[matching_punch, mismatched_punch]),
        make_timecard(None, punches=[None, mismatched_punch, null_facility_punch]),
        make_timecard(2, punches=[mismatched_punch], absence=1),
        make_timecard(2, punches=[mismatched_punch], facility=None),
    ]
    assert job_rows("punch_facility_mismatch", timecard=timecards) == [
        ("A", "B", 3, 1, 1)
    ]


def test_missing_expected_facility_falls_back_to_first_punch_in_array(job_rows):
    other_facility_punch = make_punch(at(2, 8), facility="B")
    null_facility_punch = make_punch(at(2, 7), facility=None)
    timecards = [
        make_timecard(
            timecard_id=1,
            punches=[other_facility_punch],
            absence=5,
            assignment=6,
            is_deleted=True,
        ),
        make_timecard(
            timecard_id=2,
            facility=None,
            punches=[other_facility_punch, null_facility_punch],
        ),
        make_timecard(
            timecard_id=3,
            facility=None,
            punches=[null_facility_punch, other_facility_punch],
        ),
        make_timecard(timecard_id=4, day=32),
    ]
    assert job_rows("timecards_resolved", timecard=timecards) == [
        (1, 1, at(2, 8), march_date(2), "A", 5, 6, True, at(2, 20)),
        (2, 1, at(2, 8), march_date(2), "B", None, None, False, at(2, 20)),
        (3, 1, at(2, 8), march_date(2), None, None, None, False, at(2, 20)),
    ]


def test_facility_with_any_request_is_active_even_if_unlisted(job_rows):
    rows = job_rows(
        "presence_active_facilities",
        timecard=[make_timecard(), make_timecard(facility="B")],
        staff_requirement=[make_request(facility="B"), make_request(facility="B")],
        dashboard_facility=[listing()],
    )
    assert rows == [(march_date(2), "B", None, 0, 0, 1)]
