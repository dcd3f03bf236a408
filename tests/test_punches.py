"""Test worked hours and peak on-site headcount against hand-computed results."""

from __future__ import annotations

from musterbook.plans.workforce.jobs import peak_on_site, worked_hours
from tests.builders import at, make_timecard, march_date, make_punch, write_tables
from tests.compare import collect_sorted_rows


def make_punched_timecard(
    employee: int, day: int, start_hour: float, end_hour: float
) -> dict:
    return make_timecard(
        employee,
        day,
        punches=[
            make_punch(at(day, end_hour), "OUT"),
            make_punch(at(day, start_hour), "IN"),
        ],
    )


def test_worked_hours_merges_punches_across_timecards_and_uses_wall_clock_time(
    spark, tmp_path
):
    night_shift_card = make_punched_timecard(1, 7, 22, 30)
    extra_punches_card = make_timecard(
        1,
        7,
        punches=[
            make_punch(at(7, 21), "IN"),
            make_punch(at(7, 22), "OUT"),
            make_punch(at(7, 31), "OUT"),
            None,
        ],
    )
    input_dir = write_tables(
        tmp_path,
        timecard=[
            night_shift_card,
            night_shift_card,
            extra_punches_card,
            make_timecard(2, 7, punches=[make_punch(at(7, 9), "IN")]),
        ],
    )
    assert collect_sorted_rows(worked_hours(spark, input_dir)) == [
        ("A", march_date(7), 1, 2, 2, 9.0)
    ]


def test_peak_does_not_double_count_adjacent_shifts_or_same_employee_overlaps(
    spark, tmp_path
):
    adjacent_shifts = [
        make_punched_timecard(1, 2, 6, 14),
        make_punched_timecard(2, 2, 14, 24),
    ]
    overnight_shifts = [
        make_punched_timecard(3, 4, 22, 30),
        make_punched_timecard(3, 5, 1, 9),
        make_punched_timecard(4, 4, 23, 26),
    ]
    assert collect_sorted_rows(
        peak_on_site(
            spark, write_tables(tmp_path, timecard=adjacent_shifts + overnight_shifts)
        )
    ) == [
        ("A", march_date(2), 1, at(2, 6)),
        ("A", march_date(4), 2, at(4, 23)),
        ("A", march_date(5), 2, at(5, 0)),
    ]
