"""Test published-snapshot jobs against hand-computed results, using synthetic snapshots (some deliberately malformed)."""

from __future__ import annotations

import json

from musterbook.columns import (
    METRICS,
    PRESENT_WITHOUT_SHIFT,
    REQUESTED_TOTAL,
    ROSTERED_TOTAL,
)
from musterbook.settings import DEFAULT_RUN
from tests.builders import (
    make_assignment,
    make_timecard,
    make_report_row,
    listing,
    march_date,
    snapshot,
    make_wrapped_json,
)


def repeat_for_all_metrics(value):
    return (value,) * len(METRICS)


def test_refresh_plan_uses_latest_non_empty_snapshot_within_a_week(job_rows):
    files = [
        snapshot(1, 32, make_wrapped_json(make_report_row(31), data_end=31)),
        snapshot(1, 31, make_wrapped_json(data_end=30)),
        snapshot(1, 25, make_wrapped_json(make_report_row(24), data_end=22)),
        snapshot(2, 24, make_wrapped_json(make_report_row(23), data_end=23)),
        snapshot(3, None, json.dumps([make_report_row(31)])),
        snapshot(4, 30, "{"),
        snapshot(4, 29, make_wrapped_json(make_report_row(28), data_end=28)),
    ]
    assert job_rows(
        "refresh_plan",
        snapshot_file=files,
        dashboard_facility=[*map(listing, (1, 1, 2, 3, 4))],
    ) == [
        (
            1,
            "data_2026-03-25.json",
            "compute",
            march_date(22),
            march_date(23),
            march_date(31),
            9,
        ),
        (2, None, "compute", march_date(-58), march_date(-57), march_date(31), 89),
        (3, "data.json", "skip", march_date(31), None, None, 0),
        (4, "data_2026-03-30.json", "fail", None, None, None, None),
    ]


def test_published_rows_round_trip_for_each_dashboard(job_rows):
    tables = {
        "timecard": [make_timecard(day=2), make_timecard(day=5, assignment=1)],
        "employee_schedule": [make_assignment(1, " ESTÁGIO", provider=7)],
        "dashboard_facility": [
            listing(1),
            listing(2),
            listing(2),
            listing(3, "NOWHERE"),
        ],
    }
    facility_rows = [
        (march_date(2), "A", None, 0, 0, 0, 0, 0, 0, 1),
        (march_date(5), "A", " ESTÁGIO", 0, 0, 0, 0, 1, 0, 0),
    ]
    rows = job_rows("snapshot_publish", **tables)
    assert rows == [
        (dashboard, *row, march_date(5))
        for dashboard in (1, 2)
        for row in facility_rows
    ]


def test_snapshot_validation_counts_each_error_type(job_rows):
    legacy_row = make_report_row(3) | {REQUESTED_TOTAL: None, ROSTERED_TOTAL: None}
    partial_legacy_row = make_report_row(4) | {REQUESTED_TOTAL: None}
    contents = [
        make_wrapped_json(
            make_report_row(2), make_report_row(2, contract="N/A"), data_end=2
        ),
        make_wrapped_json(
            make_report_row(3),
            legacy_row,
            partial_legacy_row,
            {"fecha": "2026-02-30"},
            7,
            data_end=4,
        ),
        make_wrapped_json(make_report_row(3), data_end=2),
        json.dumps([make_report_row(2)]),
        '{"data_end":"2026-03-02"}',
    ]
    rows = job_rows(
        "snapshot_validate",
        snapshot_file=[snapshot(n, None, text) for n, text in enumerate(contents)],
    )
    assert [row[2:] for row in rows] == [
        ("wrapped", 2, 0, 0, 0, march_date(2), march_date(2), True),
        ("wrapped", 5, 2, 1, 1, march_date(4), march_date(4), False),
        ("wrapped", 1, 0, 0, 0, march_date(3), march_date(2), False),
        ("bare", 1, 0, 0, 0, march_date(2), None, False),
        ("unreadable", 0, 0, 0, 0, None, None, False),
    ]


def test_restatements_are_limited_to_overlapping_date_range(job_rows):
    earlier = make_wrapped_json(
        make_report_row(1),
        make_report_row(2, value=5),
        make_report_row(3, "B"),
        make_report_row(3, "C", value=2),
        data_end=3,
    )
    later = make_wrapped_json(
        make_report_row(2, value=3),
        make_report_row(3, "C"),
        make_report_row(3, "C"),
        make_report_row(3, "D", value=4),
        make_report_row(4),
        data_end=4,
    )
    files = [snapshot(1, 4, earlier), snapshot(1, 5, "[]"), snapshot(1, 6, later)]
    assert job_rows("snapshot_restatements", snapshot_file=files) == [
        (
            1,
            march_date(6),
            march_date(4),
            march_date(2),
            "A",
            None,
            "changed",
            *repeat_for_all_metrics(-2),
        ),
        (
            1,
            march_date(6),
            march_date(4),
            march_date(3),
            "B",
            None,
            "removed",
            *repeat_for_all_metrics(-1),
        ),
        (
            1,
            march_date(6),
            march_date(4),
            march_date(3),
            "D",
            None,
            "added",
            *repeat_for_all_metrics(4),
        ),
    ]


def test_totals_cast_numeric_strings_and_treat_non_numeric_as_zero(job_rows):
    rows = [
        make_report_row(2, value="8"),
        make_report_row(2, value=" 8 "),
        make_report_row(5, value=0.5),
        make_report_row(3, None, value="n/a"),
    ]
    files = [
        snapshot(1, None, json.dumps([*rows, make_report_row(9) | {"fecha": "soon"}])),
        snapshot(1, 9, json.dumps(rows)),
    ]
    assert job_rows("dashboard_totals", snapshot_file=files) == [
        (1, None, 1, march_date(3), march_date(3), *repeat_for_all_metrics(0)),
        (1, "A", 3, march_date(2), march_date(5), *repeat_for_all_metrics(16.5)),
    ]


def test_changed_then_reverted_value_has_three_versions(job_rows):
    values_by_day = {3: [1], 4: ["1"], 5: [1, 1], 6: [], 7: [2], 8: [1]}
    files = [
        snapshot(
            1, day, json.dumps([make_report_row(2, value=value) for value in values])
        )
        for day, values in values_by_day.items()
    ]
    assert [row[4:8] for row in job_rows("history_versions", snapshot_file=files)] == [
        (1, march_date(3), march_date(5), 1),
        (2, march_date(5), march_date(8), 2),
        (3, march_date(8), None, 1),
    ]


def test_history_as_of_excludes_previously_removed_rows(job_rows):
    files = [
        snapshot(
            1,
            4,
            make_wrapped_json(
                make_report_row(2),
                make_report_row(3),
                make_report_row(3, "B"),
                data_end=3,
            ),
        ),
        snapshot(1, 29, make_wrapped_json(make_report_row(3, value=2), data_end=3)),
        snapshot(1, 30, make_wrapped_json(make_report_row(3, value=9), data_end=3)),
    ]
    assert job_rows("history_as_of", snapshot_file=files) == [
        (1, march_date(2), "A", None, march_date(4), *repeat_for_all_metrics(1)),
        (1, march_date(3), "A", None, march_date(29), *repeat_for_all_metrics(2)),
    ]


def test_history_gaps_reports_interior_gaps_and_days_recoverable_from_older_snapshots(
    job_rows,
):
    files = [
        snapshot(
            1,
            None,
            make_wrapped_json(
                make_report_row(1),
                make_report_row(5),
                make_report_row(6),
                make_report_row(8),
                data_end=20,
            ),
        ),
        snapshot(
            1,
            5,
            make_wrapped_json(
                make_report_row(1),
                make_report_row(2),
                make_report_row(2, "B"),
                make_report_row(4),
                data_end=4,
            ),
        ),
        snapshot(2, 9, make_wrapped_json(make_report_row(7), data_end=7)),
    ]
    rows = job_rows("history_gaps", snapshot_file=files)
    assert rows == [
        (1, march_date(2), march_date(4), 3, 2),
        (1, march_date(7), march_date(7), 1, 0),
    ]


def test_gaps_are_backfilled_even_before_period_start(job_rows):
    rows = job_rows(
        "history_gap_fill",
        {"run": DEFAULT_RUN.since(march_date(4))},
        snapshot_file=[
            snapshot(
                1,
                None,
                make_wrapped_json(make_report_row(1), make_report_row(5), data_end=5),
            )
        ],
        timecard=[make_timecard(day=day) for day in (1, 2, 4, 5, 6)],
        dashboard_facility=[listing(1), listing(2)],
    )
    assert rows == [
        (1, march_date(day), "A", None, 0, 0, 0, 0, 0, 0, 1) for day in (2, 4)
    ]


def test_reconciliation_classifies_keys_into_four_categories(job_rows):
    matching_row = make_report_row(2, value=0) | {PRESENT_WITHOUT_SHIFT: "1"}
    rows = job_rows(
        "history_reconciliation",
        snapshot_file=[
            snapshot(
                1,
                None,
                make_wrapped_json(
                    matching_row,
                    make_report_row(2, "B"),
                    make_report_row(2, "GONE"),
                    data_end=2,
                ),
            )
        ],
        timecard=[
            *(make_timecard(facility=code) for code in "ABCD"),
            make_timecard(day=3),
        ],
        dashboard_facility=[listing(1, code) for code in "ABC"],
    )
    assert rows == [(1, march_date(2), 1, 1, 1, 1, 3 - (1 + 3 + 3))]
