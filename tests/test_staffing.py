"""Tests for the facility staffing jobs against hand-calculated results. March 2, 2026 is a Monday."""

from __future__ import annotations

from musterbook.settings import DEFAULT_RUN
from tests.builders import (
    make_assignment,
    at,
    make_booking,
    make_timecard,
    make_detail,
    make_leave,
    limit,
    listing,
    march_date,
    make_request,
    make_schedule,
)


def make_staffing_tables(
    **facilities: dict[int, tuple[int, int]],
) -> dict[str, list[dict]]:
    """Build input tables from a {day: (requested, present)} mapping per facility, listing each facility on dashboard 1."""
    daily_counts = [
        (code, day, *counts)
        for code, counts_by_day in facilities.items()
        for day, counts in counts_by_day.items()
    ]
    return {
        "staff_requirement": [
            make_request(make_detail(day, day, day, requested), facility=code)
            for code, day, requested, _ in daily_counts
        ],
        "timecard": [
            make_timecard(employee, day, code)
            for code, day, _, present in daily_counts
            for employee in range(present)
        ],
        "shift_schedule": [make_schedule()],
        "dashboard_facility": [listing(1, code) for code in facilities],
    }


def test_coverage_gap_rates_are_null_unless_denominator_is_positive(job_rows):
    tables = make_staffing_tables(A={2: (4, 1), 3: (0, 2)})
    assert job_rows(
        "coverage_gaps",
        roster=[make_booking(1, "2"), make_booking(1, "2"), make_booking(2, "2")],
        **tables,
    ) == [
        (march_date(2), "A", 4, 2, 1, 3, 0.5, 0.5, 0.25),
        (march_date(3), "A", 0, 0, 2, 0, None, None, None),
    ]


def test_rollup_distinguishes_null_contract_type_from_subtotal(job_rows):
    rows = job_rows(
        "coverage_rollup",
        **make_staffing_tables(A={1: (1, 0), 2: (2, 1)}, B={8: (4, 0)}),
    )
    projected_rows = [(*row[:5], row[-1]) for row in rows]
    assert [row for row in projected_rows if row[0] in (3, 5, 6, 7)] == [
        (3, march_date(-5), None, None, 1, 0),
        (3, march_date(2), None, None, 6, 1),
        (5, None, "A", None, 3, 1),
        (5, None, "B", None, 4, 0),
        (6, None, None, None, 0, 1),
        (6, None, None, "PERMANENT", 7, 0),
        (7, None, None, None, 7, 1),
    ]
    assert [sum(row[0] == level for row in rows) for level in (0, 1, 2, 4)] == [
        4,
        3,
        3,
        3,
    ]


def test_coverage_trend_uses_seven_calendar_day_window(job_rows):
    run = DEFAULT_RUN.over(march_date(1), march_date(9))
    rows = job_rows(
        "coverage_trend",
        {"run": run},
        **make_staffing_tables(A={1: (4, 3), 7: (4, 1), 8: (1, 1)}, IDLE={}),
    )
    assert len(rows) == 18 and rows[-1] == ("IDLE", march_date(9), 0, 0, 0, 0, None, 0)
    assert rows[5:9] == [
        ("A", march_date(6), 0, 0, 4, 3, 0.75, None),
        ("A", march_date(7), 4, 1, 8, 4, 0.5, None),
        ("A", march_date(8), 1, 1, 5, 2, 0.4, -2),
        ("A", march_date(9), 0, 0, 5, 2, 0.4, 0),
    ]


def test_covered_or_missing_day_ends_understaffed_streak(job_rows):
    counts_by_day = {1: (2, 1), 2: (3, 0), 3: (4, 1), 4: (1, 1), 5: (1, 0), 7: (2, 0)}
    assert job_rows(
        "understaffed_streaks", **make_staffing_tables(A=counts_by_day)
    ) == [
        ("A", march_date(1), march_date(3), 3, 7, march_date(2)),
        ("A", march_date(5), march_date(5), 1, 1, march_date(5)),
        ("A", march_date(7), march_date(7), 1, 2, march_date(7)),
    ]


def test_ranking_breaks_ties_by_facility_code_and_ignores_surplus(job_rows):
    tied_facilities = {code: {2: (1, 0)} for code in "aJIHGFEDCBA"}
    rows = job_rows(
        "worst_covered_facilities",
        **make_staffing_tables(
            Z={2: (5, 0), 8: (1, 9)}, FULL={2: (1, 1)}, **tied_facilities
        ),
    )
    expected_tied_rows = [
        (march_date(2), rank, code, 1, 1, 1 / 16)
        for rank, code in enumerate("ABCDEFGHI", 2)
    ]
    assert rows == [(march_date(2), 1, "Z", 6, 5, 5 / 16), *expected_tied_rows]


def test_anomalies_use_interpolated_median_and_exclusive_threshold(job_rows):
    def make_monday_counts(*present_counts):
        return {30 - 7 * week: (1, count) for week, count in enumerate(present_counts)}

    tables = make_staffing_tables(
        A=make_monday_counts(30, 8, 10, 11, 13, 9),
        AT_LIMIT=make_monday_counts(5, 2, 2, 2, 2),
        FEW=make_monday_counts(30, 1, 1, 1),
    )
    assert job_rows("presence_anomalies", **tables) == [
        ("A", march_date(30), 30, 10.5, 2, 9.75)
    ]


def test_unfilled_and_surplus_days_do_not_offset_each_other(job_rows):
    rows = job_rows(
        "unfilled_requirements",
        staff_requirement=[
            make_request(
                make_detail(1, 2, 4, 2),
                make_detail(2, quantity=None),
                make_detail(None),
            )
        ],
        shift_schedule=[make_schedule()],
        roster=[
            make_booking(1, "1", 2, 3),
            make_booking(1, "1", 2, 2),
            make_booking(2, "1"),
            make_booking(3, "1"),
        ],
    )
    assert rows == [(1, 6, 4, 3, 1, march_date(3)), (2, 0, 0, 0, 0, None)]


def test_roster_as_of_applies_creations_and_deletions_at_midnight_cutoff(job_rows):
    timestamps = [
        {"created_at": at(13, 0)},
        {"created_at": at(13, 0.001)},
        {"deleted_at": at(13, 0)},
        {"created_at": at(1, 0), "deleted_at": at(20, 0.001)},
        {"created_at": at(20, 0.001)},
    ]
    roster = [
        make_booking(person, "12", 20, 20, **columns)
        for person, columns in enumerate(timestamps)
    ]
    rows = job_rows(
        "roster_as_of",
        roster=roster,
        staff_requirement=[make_request(make_detail(12, 20, 20))],
    )
    assert rows == [
        (march_date(20), "A", 0, 3),
        (march_date(20), "A", 7, 2),
        (march_date(20), "A", 14, 2),
    ]


# Facility A requests seven people and has five rostered: person 1 attends, 2 works at B, 3 is excused, 4 has a deleted
# absence and 5 has a timecard with no facility. Neither 6 (present in two categories) nor 7 (absent) is rostered.
BASE_TABLES = {
    "staff_requirement": [make_request(make_detail(quantity=7))],
    "shift_schedule": [make_schedule()],
    "roster": [make_booking(person) for person in (1, 1, 2, 3, 4, 5)],
    "employee_schedule": [make_assignment(1, is_deleted=True)],
    "timecard": [
        *(make_timecard(1), make_timecard(1, facility="B")),
        *(make_timecard(2, facility="B"), make_timecard(2, absence=1)),
        make_timecard(3, absence=1, assignment=1),
        *(make_timecard(4, absence=1, is_deleted=True), make_timecard(4, assignment=1)),
        make_timecard(5, facility=None),
        *(make_timecard(6), make_timecard(6, assignment=9)),
        make_timecard(7, absence=1),
    ],
    "dashboard_facility": [listing(1, "A"), listing(1, "B")],
}


def test_attendance_assigns_first_matching_outcome_per_person_day(job_rows):
    assert [
        (row[0], *row[2:]) for row in job_rows("roster_attendance", **BASE_TABLES)
    ] == [
        (1, "attended", "A", "A"),
        (2, "elsewhere", "A", "B"),
        (3, "excused", "A", None),
        (4, "no_show", "A", None),
        (5, "elsewhere", "A", None),
        (6, "unplanned", None, "A"),
    ]


def test_shortfall_causes_reconcile_requested_and_present_counts(job_rows):
    assert job_rows("shortfall_causes", **BASE_TABLES) == [
        (march_date(2), "A", 7, 2, 2, 1, 1, 1, 1, 3),
        (march_date(2), "B", 0, 0, 0, 0, 0, 2, 0, 2),
    ]


def test_contract_types_are_joined_on_person_day_and_facility(job_rows):
    rows = job_rows(
        "contract_type_mismatch",
        staff_requirement=[
            make_request(make_detail(1, 2, 3), make_detail(2, 2, 3, contract=None))
        ],
        roster=[
            make_booking(1, "1", 2, 3),
            make_booking(2, "1"),
            make_booking(2, "2"),
            make_booking(3, "1"),
        ],
        employee_schedule=[make_assignment(1, "permanent")],
        timecard=[
            *(make_timecard(1, day, assignment=1) for day in (2, 2, 3, 4)),
            make_timecard(2),
            make_timecard(3, facility="B"),
        ],
    )
    assert rows == [
        ("A", None, None, 1, 1, True),
        ("A", "PERMANENT", None, 1, 1, False),
        ("A", "PERMANENT", "permanent", 2, 1, False),
    ]


def test_day_with_any_absence_counts_as_absent(job_rows):
    timecards = [
        make_timecard(1, 2),
        make_timecard(1, 2, absence=1),
        make_timecard(1, 8, absence=2),
        make_timecard(2, 2),
        make_timecard(2, 3),
        make_timecard(2, 9),
    ]
    assert job_rows(
        "absence_rates",
        timecard=[*timecards, make_timecard(2, 9, absence=3, is_deleted=True)],
    ) == [
        ("A", march_date(2), 4, 2, 1, 0.5),
        ("A", march_date(9), 1, 0, 0, 0),
    ]


def test_forward_coverage_extends_schedule_cycle_and_clamps_shortfall_at_zero(job_rows):
    rows = job_rows(
        "forward_coverage",
        staff_requirement=[
            make_request(
                make_detail(12, 31, 35, 2), make_detail(13, 59, 60, 3, contract=None)
            )
        ],
        shift_schedule=[make_schedule(cycle_days=2)],
        roster=[
            make_booking(1, "12", 1, 99),
            make_booking(2, "12", 35, 35),
            make_booking(3, "12", 35, 35),
        ],
        dashboard_facility=[listing(1), listing(2)],
    )
    assert rows == [
        (march_date(32), "A", "PERMANENT", 0, 0, 0),
        (march_date(33), "A", "PERMANENT", 2, 1, 1),
        (march_date(34), "A", "PERMANENT", 0, 0, 0),
        (march_date(35), "A", "PERMANENT", 2, 3, 0),
        (march_date(59), "A", None, 3, 0, 3),
    ]


def test_bookings_are_validated_against_leave_and_strictest_applicable_limit(job_rows):
    rows = job_rows(
        "roster_compliance",
        staff_requirement=[
            make_request(make_detail(1, 1, 99), make_detail(2, 1, 99, contract=None))
        ],
        shift_schedule=[make_schedule()],
        work_time_limit=[limit("PERMANENT", per_week=6, in_a_row=3)],
        timecard=[make_timecard(1, day, facility=None) for day in (29, 30, 31)],
        roster=[
            make_booking(1, "1", 32, 32),
            make_booking(2, "2", 37, 42),
            make_booking(2, "1", 42, 42),
            make_booking(3, "2", 32, 34),
        ],
        planned_leave=[
            make_leave(3, 34, 40),
            make_leave(3, 34, 34),
            make_leave(3, 32, 32, "REQUESTED"),
            make_leave(3, 33, 32),
        ],
    )
    assert rows == [
        (1, march_date(32), False, 3, 6, 4, 3),
        (2, march_date(42), False, 6, 5, 6, 3),
        (3, march_date(34), True, 3, 5, 3, 6),
    ]
