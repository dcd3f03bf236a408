"""Tests for streaming jobs across micro-batches: late data, duplicate input and failure recovery."""

from __future__ import annotations

import os
import uuid
from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from musterbook.columns import PRESENT_WITHOUT_SHIFT, REQUESTED_TOTAL, ROSTERED_TOTAL
from musterbook.settings import DEFAULT_RUN
from musterbook.sources.tables import Tables
from musterbook.streaming.headcounts import CoverageStreamJob, PresenceStreamJob
from musterbook.streaming.ingest import TimecardIngestStreamJob
from musterbook.streaming.job import StreamJob
from musterbook.streaming.missing_cards import MissingTimecardsStreamJob
from musterbook.streaming.sessions import PunchSessionsStreamJob
from musterbook.streaming.snapshot_totals import SnapshotTotalsStreamJob
from tests import builders
from tests.builders import (
    at,
    make_booking,
    make_timecard,
    make_detail,
    make_report_row,
    listing,
    march_date,
    make_punch,
    make_schedule,
    snapshot,
    make_wrapped_json,
)
from tests.compare import (
    assert_same_table,
    list_parquet_files,
    query_reference_table,
    collect_sorted_rows,
)
from tests.messy_tables import generate_messy_tables

JOBS = {
    "stream_timecard_ingest": TimecardIngestStreamJob,
    "stream_presence": lambda spark, path: PresenceStreamJob(spark, path, DEFAULT_RUN),
    "stream_coverage_upsert": lambda spark, path: CoverageStreamJob(
        spark, path, DEFAULT_RUN
    ),
    "stream_snapshot_history": SnapshotTotalsStreamJob,
    "stream_missing_cards": lambda spark, path: MissingTimecardsStreamJob(
        spark, path, DEFAULT_RUN
    ),
    "stream_punch_sessions": PunchSessionsStreamJob,
}


def write_landing_files(job: StreamJob, **rows: list[dict]) -> None:
    for table, records in rows.items():
        builders.write_rows(
            Path(job.path, "landing", table, f"{uuid.uuid4().hex}.parquet"),
            table,
            records,
        )


def land_and_process(job: StreamJob, tables: Tables, **rows: list[dict]) -> None:
    write_landing_files(job, **rows)
    job.start(tables, f"{job.path}/landing").awaitTermination()


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    """Static tables in which facility A requests three workers, with no contract type, for March 2-3."""
    requests = [
        builders.make_request(make_detail(first=2, last=3, quantity=3, contract=None))
    ]
    data_dir = builders.write_tables(
        tmp_path,
        staff_requirement=requests,
        shift_schedule=[make_schedule()],
        dashboard_facility=[listing()],
    )
    return Tables.from_folder(spark, data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_written_but_uncommitted_batch_takes_effect_exactly_once(
    spark, tmp_path, monkeypatch, name
):
    source = generate_messy_tables(seed=2)
    data_dir = builders.write_tables(tmp_path, **source)
    job = JOBS[name](spark, f"{tmp_path}/job")
    static_tables = Tables.from_folder(spark, data_dir)
    shuffled = {
        table: Random(0).sample(source[table], len(source[table]))
        for table in job.streams
    }
    job.prepare(static_tables)
    land_and_process(
        job, static_tables, **{table: rows[::2] for table, rows in shuffled.items()}
    )

    def apply_and_fail(*args, original_apply=job.apply):
        original_apply(*args)
        raise InterruptedError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before the commit"
    ):
        patch.setattr(job, "apply", apply_and_fail)
        land_and_process(
            job,
            static_tables,
            **{table: rows[1::2] + rows[:20:2] for table, rows in shuffled.items()},
        )

    land_and_process(job, static_tables)
    assert_same_table(job.result().toArrow(), query_reference_table(name, data_dir))


def test_each_batch_updates_coverage_without_rewriting_other_partitions(
    spark, tmp_path, tables
):
    def collect_headcounts():
        rows = collect_sorted_rows(
            job.result(),
            "fecha",
            REQUESTED_TOTAL,
            ROSTERED_TOTAL,
            PRESENT_WITHOUT_SHIFT,
        )
        return [row[1:] for row in rows]

    job = CoverageStreamJob(spark, f"{tmp_path}/job", DEFAULT_RUN)
    job.prepare(tables)
    assert collect_headcounts() == [(3, 0, 0), (3, 0, 0)]
    unaffected_files = list_parquet_files(tmp_path / "job/coverage/fecha=2026-03-03")

    land_and_process(job, tables, timecard=[make_timecard(1)])
    assert collect_headcounts() == [(3, 0, 1), (3, 0, 0)]
    land_and_process(
        job,
        tables,
        timecard=[
            make_timecard(1),
            make_timecard(1, is_deleted=True),
            make_timecard(2),
        ],
        roster=[make_booking(1)],
    )
    assert collect_headcounts() == [(3, 1, 2), (3, 0, 0)]
    assert (
        list_parquet_files(tmp_path / "job/coverage/fecha=2026-03-03")
        == unaffected_files
    )

    job.prepare(tables)
    assert collect_headcounts() == [(3, 1, 2), (3, 0, 0)]


def test_timecard_clears_missing_day_whether_it_arrives_before_or_after_booking(
    spark, tmp_path, tables
):
    job = MissingTimecardsStreamJob(spark, f"{tmp_path}/job", DEFAULT_RUN)
    land_and_process(
        job, tables, timecard=[make_timecard(1, day=2, facility="ELSEWHERE")]
    )
    land_and_process(
        job,
        tables,
        roster=[make_booking(1, first=2, last=3)],
        timecard=[make_timecard(1, day=3, is_deleted=True)],
    )
    assert collect_sorted_rows(job.result()) == [(1, march_date(3), "A", 1)]
    land_and_process(job, tables, timecard=[make_timecard(1, day=3, absence=9)])
    assert collect_sorted_rows(job.result()) == []


def test_late_punch_merges_two_sessions(spark, tmp_path, tables):
    job = PunchSessionsStreamJob(spark, f"{tmp_path}/job")
    land_and_process(
        job,
        tables,
        timecard=[
            make_timecard(punches=[make_punch(at(7, 15)), make_punch(at(8, 13))])
        ],
    )
    assert job.result().count() == 2
    unaffected_files = list_parquet_files(tmp_path / "job/punches/fecha=2026-03-07")
    land_and_process(
        job,
        tables,
        timecard=[
            make_timecard(day=1, punches=[make_punch(at(8, 2)), make_punch(at(8, 13))])
        ],
    )
    assert collect_sorted_rows(job.result()) == [(1, at(7, 15), at(8, 13), 3)]
    assert (
        job.punches.read().count() == 3
        and list_parquet_files(tmp_path / "job/punches/fecha=2026-03-07")
        == unaffected_files
    )


def test_older_snapshot_does_not_overwrite_newer_and_malformed_file_is_quarantined(
    spark, tmp_path, tables
):
    job = SnapshotTotalsStreamJob(spark, f"{tmp_path}/job")
    land_and_process(
        job,
        tables,
        snapshot_file=[
            snapshot(1, 9, make_wrapped_json(make_report_row(2, value=9), data_end=2))
        ],
    )
    # The second file contains intentionally truncated JSON.
    land_and_process(
        job,
        tables,
        snapshot_file=[
            snapshot(1, 3, make_wrapped_json(make_report_row(2, value=3), data_end=2)),
            snapshot(1, 10, "["),
        ],
    )
    assert collect_sorted_rows(
        job.result(), "file_day", "publications", REQUESTED_TOTAL
    ) == [(march_date(9), 2, 9)]
    assert collect_sorted_rows(job.quarantine.read(), "file_name", "reason") == [
        ("data_2026-03-10.json", "unreadable_file")
    ]


def test_ingest_deduplicates_regardless_of_event_date_or_file_age(
    spark, tmp_path, tables
):
    job = TimecardIngestStreamJob(spark, f"{tmp_path}/job")
    extreme_date_timecards = [
        make_timecard(applied_for=datetime.min),
        make_timecard(applied_for=datetime.max),
    ]
    land_and_process(job, tables, timecard=extreme_date_timecards)
    old_file = tmp_path / "job/landing/timecard/old.parquet"
    builders.write_rows(
        old_file, "timecard", [*extreme_date_timecards, make_timecard()]
    )
    os.utime(old_file, (86_400, 86_400))
    land_and_process(job, tables)
    assert collect_sorted_rows(job.result(), "fecha", "deliveries") == [
        (date.min, 1),
        (march_date(2), 1),
        (date.max, 1),
    ]


def test_running_query_splits_backlog_into_batches_and_picks_up_new_files(
    spark, tmp_path, tables
):
    job = TimecardIngestStreamJob(spark, f"{tmp_path}/job")
    duplicate_timecard = make_timecard(1)
    write_landing_files(job, timecard=[duplicate_timecard])
    write_landing_files(job, timecard=[duplicate_timecard, make_timecard(None)])
    query = job.start(
        tables, f"{job.path}/landing", interval="100 milliseconds", max_batch_bytes=1
    )
    try:
        query.processAllAvailable()
        assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 2
        builders.write_rows(tmp_path / "new.parquet", "timecard", [make_timecard(2)])
        (tmp_path / "new.parquet").rename(tmp_path / "job/landing/timecard/new.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "destination", "deliveries") == [
        ("landed", 2),
        ("no_employee", 1),
    ]
