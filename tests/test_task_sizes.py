"""Tests for peak task memory, shuffle volume and write amplification."""

from __future__ import annotations

import pytest

from musterbook.columns import PRESENT_WITHOUT_SHIFT
from musterbook.operators import skew
from musterbook.operators.presence import present_cards
from musterbook.settings import DEFAULT_RUN
from musterbook.sources.tables import Tables
from musterbook.streaming.backfill import backfill
from musterbook.streaming.headcounts import CoverageStreamJob, PresenceStreamJob
from musterbook.streaming.ingest import TimecardIngestStreamJob
from musterbook.streaming.job import StreamJob
from musterbook.streaming.missing_cards import MissingTimecardsStreamJob
from musterbook.streaming.sessions import PunchSessionsStreamJob
from tests.builders import (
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
from tests.compare import collect_sorted_rows
from tests.task_log import Task, logged_tasks
from tests.test_streams import land_and_process

NUM_PEOPLE = 2000


class BatchTimecardCounter(StreamJob):
    streams = ("timecard",)

    def prepare(self, tables):
        self.counts = []

    def changes(self, tables):
        return tables.timecard

    def apply(self, batch_df, batch_id, tables):
        self.counts.append(batch_df.count())

    def result(self):
        return self.counts


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    timecards = [
        make_timecard(person_id, loaded_at=at(3, person_id / 100))
        for person_id in range(NUM_PEOPLE)
    ]
    return Tables.from_folder(
        spark,
        write_tables(tmp_path, timecard=timecards, dashboard_facility=[listing()]),
    )


def get_large_scan_peak_memory(tasks: list[Task]) -> int:
    """Return the highest peak memory among scan tasks that shuffle at least NUM_PEOPLE / 10 rows."""
    return max(
        task.memory
        for task in tasks
        if task.scanned and task.shuffled >= NUM_PEOPLE / 10
    )


def test_backfill_writes_landing_files_without_sorting(spark, tmp_path, tables):
    with logged_tasks(spark, tmp_path) as tasks:
        counts = backfill(BatchTimecardCounter(spark, f"{tmp_path}/job"), tables)
    assert len(counts) == 3 and sum(counts) == NUM_PEOPLE
    assert max(task.memory for task in tasks) == 0


def test_late_timecard_shuffles_its_week_once_to_merge_and_once_to_count(
    spark, tmp_path, tables
):
    job = CoverageStreamJob(spark, f"{tmp_path}/job", DEFAULT_RUN)
    land_and_process(
        job,
        tables,
        timecard=[make_timecard(person_id) for person_id in range(NUM_PEOPLE)],
    )
    with logged_tasks(spark, tmp_path) as tasks:
        land_and_process(
            job, tables, timecard=[make_timecard(0), make_timecard(NUM_PEOPLE)]
        )
    assert collect_sorted_rows(job.result(), PRESENT_WITHOUT_SHIFT) == [
        (NUM_PEOPLE + 1,)
    ]
    assert sum(task.shuffled for task in tasks) < 2.2 * NUM_PEOPLE


def test_late_punch_is_stored_without_rewriting_its_partition(spark, tmp_path, tables):
    job = PunchSessionsStreamJob(spark, f"{tmp_path}/job")
    land_and_process(
        job,
        tables,
        timecard=[
            make_timecard(person_id, punches=[make_punch(at(2, 20))])
            for person_id in range(NUM_PEOPLE)
        ],
    )
    with logged_tasks(spark, tmp_path) as tasks:
        land_and_process(
            job,
            tables,
            timecard=[
                make_timecard(
                    0, punches=[make_punch(at(2, hour)) for hour in (9, 20, 31, 31)]
                )
            ],
        )
    unchanged_sessions = [
        (person_id, at(2, 20), at(2, 20), 1) for person_id in range(1, NUM_PEOPLE)
    ]
    assert collect_sorted_rows(job.result()) == [
        (0, at(2, 9), at(3, 7), 3),
        *unchanged_sessions,
    ]
    assert sum(task.written for task in tasks) == 2


def test_missing_timecards_are_resolved_without_buffering_input_split(spark, tmp_path):
    static_rows = {
        "staff_requirement": [make_request(make_detail(first=2, last=2))],
        "shift_schedule": [make_schedule()],
    }
    tables = Tables.from_folder(spark, write_tables(tmp_path, **static_rows))
    job = MissingTimecardsStreamJob(spark, f"{tmp_path}/job", DEFAULT_RUN)
    land_and_process(
        job,
        tables,
        roster=[
            make_booking(person_id, first=2, last=2) for person_id in range(NUM_PEOPLE)
        ],
    )
    with logged_tasks(spark, tmp_path) as tasks:
        land_and_process(
            job,
            tables,
            timecard=[make_timecard(person_id) for person_id in range(1, NUM_PEOPLE)],
        )
    assert collect_sorted_rows(job.result()) == [(0, march_date(2), "A", 1)]
    assert get_large_scan_peak_memory(tasks) == 0


def test_presence_counts_are_copied_from_journal_without_shuffle_or_sort(
    spark, tmp_path, tables
):
    job = PresenceStreamJob(spark, f"{tmp_path}/job", DEFAULT_RUN)
    land_and_process(
        job,
        tables,
        timecard=[make_timecard(person_id) for person_id in range(NUM_PEOPLE)],
    )
    with logged_tasks(spark, tmp_path) as tasks:
        land_and_process(
            job,
            tables,
            timecard=[
                make_timecard(NUM_PEOPLE, day=2),
                make_timecard(NUM_PEOPLE, day=3),
            ],
        )
    assert collect_sorted_rows(job.result(), "fecha", PRESENT_WITHOUT_SHIFT) == [
        (march_date(2), NUM_PEOPLE + 1),
        (march_date(3), 1),
    ]
    rows_copied = sum(
        task.written for task in tasks if not task.fetched and not task.memory
    )
    assert rows_copied == job.people.table.read().count() + job.counts.read().count()


def test_deliveries_are_ingested_and_counted_without_buffering_input_split(
    spark, tmp_path, tables
):
    with logged_tasks(spark, tmp_path) as tasks:
        counts_df = backfill(TimecardIngestStreamJob(spark, f"{tmp_path}/job"), tables)
        assert collect_sorted_rows(counts_df, "destination", "deliveries", "cards") == [
            ("landed", NUM_PEOPLE, NUM_PEOPLE)
        ]
    assert get_large_scan_peak_memory(tasks) == 0


def test_present_timecard_deduplication_scales_task_count_not_task_size(
    spark, tmp_path, tables, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 100, raising=False)
    tables_with_duplicates = tables.replace(
        timecard=tables.timecard.union(tables.timecard)
    )
    with logged_tasks(spark, tmp_path) as tasks:
        assert collect_sorted_rows(
            present_cards(tables_with_duplicates, DEFAULT_RUN), "employee_id"
        ) == [(person_id,) for person_id in range(NUM_PEOPLE)]
    assert get_large_scan_peak_memory(tasks) < 1 << 21
    assert max(task.fetched for task in tasks) < 200
