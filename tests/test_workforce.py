"""Tests for workforce jobs against hand-calculated results. March 2 is a Monday."""

from __future__ import annotations

from musterbook.settings import DEFAULT_RUN
from tests.builders import make_assignment, make_booking, make_timecard, march_date


def test_tied_providers_have_same_rank(job_rows):
    work_days_by_provider = {
        1: [(1, 2), (1, 2), (1, 3)],
        2: [(1, 2), (2, 2)],
        3: [(3, 2), (3, 0)],
    }
    timecards = [
        make_timecard(employee, day, assignment=provider)
        for provider, work_days in work_days_by_provider.items()
        for employee, day in work_days
    ]
    assignments = [
        make_assignment(provider, provider=provider)
        for provider in work_days_by_provider
    ]
    assert job_rows(
        "provider_share",
        timecard=[*timecards, make_timecard(9)],
        employee_schedule=assignments,
    ) == [
        (march_date(-27), "A", 3, 1, 1, 1, 1),
        (march_date(1), "A", 1, 1, 2, 0.4, 1),
        (march_date(1), "A", 2, 2, 2, 0.4, 1),
        (march_date(1), "A", 3, 1, 1, 0.2, 3),
    ]


def test_nested_or_adjacent_bookings_merge_into_one_interval(job_rows):
    nested_booking = make_booking(1, "unknown", 2, 3)
    roster = [
        make_booking(1, "1", 1, 9),
        nested_booking,
        nested_booking,
        make_booking(1, "1", 10, 11),
        make_booking(1, "1", 13, 400),
    ]
    ignored_bookings = [
        make_booking(1, "1", 12, 12, deleted_at=DEFAULT_RUN.time),
        make_booking(1, "1", 13, 11),
    ]
    assert job_rows("roster_spells", roster=roster + ignored_bookings) == [
        (1, march_date(1), march_date(11), 11, 3),
        (1, march_date(13), march_date(400), 388, 1),
    ]


def test_longest_streak_tie_is_broken_by_earliest_start(job_rows):
    days = [*range(1, 8), *range(9, 15), *range(25, 34)]
    timecards = [
        make_timecard(1, day, facility=["A", "B", None][day % 3]) for day in days
    ]
    assert job_rows(
        "consecutive_work_days",
        timecard=[*timecards, make_timecard(1, 1), make_timecard(None)],
    ) == [(1, 20, 3, 7, march_date(1), 2)]


def test_worker_stays_active_for_exactly_the_rolling_window(job_rows):
    rows = job_rows(
        "rolling_active_workers",
        timecard=[
            make_timecard(1, 1),
            make_timecard(1, 1),
            make_timecard(1, 2),
            make_timecard(2, 1),
            make_timecard(3, -59),
        ],
    )
    active_by_date = {row[1]: row[2:] for row in rows}
    assert len(rows) == 90 and active_by_date[march_date(-58)] == active_by_date[
        march_date(0)
    ] == active_by_date[march_date(30)] == (0, 0, 0)
    assert [active_by_date[march_date(day)] for day in (1, 2, 7, 8, 28, 29)] == [
        (2, 2, 2),
        (1, 2, 2),
        (0, 2, 2),
        (0, 1, 2),
        (0, 0, 2),
        (0, 0, 1),
    ]


def test_rolling_windows_can_be_longer_than_a_quarter(job_rows):
    options = {
        "run": DEFAULT_RUN.over(march_date(1), march_date(300)),
        "spans": [90, 200],
    }
    rows = job_rows("rolling_active_workers", options, timecard=[make_timecard(1, 29)])
    assert [row[2:] for row in rows] == [(0, 0)] * 28 + [(1, 1)] * 90 + [
        (0, 1)
    ] * 110 + [(0, 0)] * 72


def test_cohort_retention_counts_workers_returning_under_another_contract_type(
    job_rows,
):
    timecards = [
        make_timecard(1, 17),
        make_timecard(1, 17, assignment=1),
        make_timecard(1, 31),
        make_timecard(2, 22, assignment=1),
        make_timecard(3, 30),
    ]
    assert job_rows(
        "workforce_retention",
        timecard=timecards,
        employee_schedule=[make_assignment(1)],
    ) == [
        (march_date(16), "PERMANENT", 0, 2, 2, 1),
        (march_date(16), "PERMANENT", 1, 2, 0, 0),
        (march_date(16), "PERMANENT", 2, 2, 1, 0.5),
        (march_date(30), None, 0, 1, 1, 1),
    ]


def test_transfers_compare_min_facility_code_of_successive_work_days(job_rows):
    facility_days = [
        (1, "A"),
        (2, "A"),
        (2, "B"),
        (3, "B"),
        (4, "A"),
        (8, "B"),
        (9, None),
        (10, "B"),
    ]
    rows = job_rows(
        "facility_transfers",
        timecard=[make_timecard(1, day, code) for day, code in facility_days],
    )
    assert rows == [("A", "B", 2, 1, 2.5), ("B", "A", 1, 1, 1)]
