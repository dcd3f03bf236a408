"""Tests for tables updated in place: which partitions are rewritten and how they recover from failures."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from musterbook.columns import PRESENT_WITHOUT_SHIFT
from musterbook.plans.refresh.card_table import TimecardTable
from musterbook.plans.refresh.report_tables import CoverageTable, SnapshotSeries
from musterbook.settings import Run
from musterbook.sources.stored_tables import ParquetTable, store
from musterbook.sources.tables import Tables
from tests.builders import at, make_timecard, make_df, listing, march_date, write_tables
from tests.compare import assert_same_rows, list_parquet_files, collect_sorted_rows


@pytest.fixture
def late_cards(spark, tmp_path) -> Tables:
    """One on-time timecard per day for March 1-4, plus one per day for March 1-3 that arrives late on March 5."""
    timecards = [make_timecard(1, day) for day in (1, 2, 3, 4)] + [
        make_timecard(2, day, loaded_at=at(5, 0)) for day in (1, 2, 3)
    ]
    return Tables.from_folder(
        spark,
        write_tables(tmp_path, timecard=timecards, dashboard_facility=[listing()]),
    )


@pytest.mark.parametrize(
    ("lookback", "present"), [({}, [1, 1, 1, 1]), ({"lookback_days": 2}, [1, 2, 2, 1])]
)
def test_refresh_recomputes_only_days_within_lookback(
    spark, tmp_path, late_cards, lookback, present
):
    table = CoverageTable(spark, f"{tmp_path}/coverage")
    table.load(late_cards.loaded_by(at(4, 12)), Run.at(at(4, 12)))
    oldest_partition_files = list_parquet_files(tmp_path / "coverage/fecha=2026-03-01")
    table.refresh(late_cards, Run.at(at(5, 12)), **lookback)

    assert [
        row[1]
        for row in collect_sorted_rows(table.read(), "fecha", PRESENT_WITHOUT_SHIFT)
    ] == present
    assert (
        list_parquet_files(tmp_path / "coverage/fecha=2026-03-01")
        == oldest_partition_files
    )


def test_latest_table_matches_newest_snapshot_including_after_rerun(
    spark, tmp_path, late_cards
):
    series = SnapshotSeries(spark, f"{tmp_path}/series")
    for day in (3, 5, 5, 6):
        series.refresh(late_cards.loaded_by(at(day, 12)), Run.at(at(day, 12)))
        assert_same_rows(series.latest(), series.snapshot(march_date(day)))
    assert series.snapshot(march_date(3)).count() == 2
    assert collect_sorted_rows(
        series.latest(), "fecha", PRESENT_WITHOUT_SHIFT, "run_day"
    ) == [
        (march_date(1), 1, march_date(3)),
        (march_date(2), 1, march_date(3)),
        (march_date(3), 2, march_date(5)),
        (march_date(4), 1, march_date(5)),
    ]


def test_timecard_updates_deletes_and_restores_are_applied_idempotently(
    spark, tmp_path
):
    january = at(-40, 0)
    february = at(-10, 0)
    march = at(5, 0)
    deliveries = [
        make_timecard(timecard_id=1, loaded_at=january),
        make_timecard(timecard_id=1, loaded_at=february, is_deleted=True),
        make_timecard(timecard_id=2, loaded_at=february, is_deleted=True),
        make_timecard(timecard_id=2, loaded_at=march, assignment=5),
        make_timecard(timecard_id=3, loaded_at=february),
        make_timecard(timecard_id=3, loaded_at=february, assignment=7),
    ]
    tables = Tables.from_folder(spark, write_tables(tmp_path, timecard=deliveries))
    table = TimecardTable(spark, f"{tmp_path}/cards")

    assert table.catch_up(tables.loaded_by(february).timecard) == [
        date(2026, 1, 1),
        date(2026, 2, 1),
    ]
    january_files = list_parquet_files(tmp_path / "cards/load_day=2026-01-19")
    assert table.catch_up(tables.timecard) == [date(2026, 2, 1), date(2026, 3, 1)]
    assert list_parquet_files(tmp_path / "cards/load_day=2026-01-19") == january_files
    assert collect_sorted_rows(table.current(), "timecard_id", "assignment_id") == [
        (2, 5),
        (3, 7),
    ]

    for month in (date(2026, 2, 1), date(2026, 1, 1)):
        table.apply_month(tables.timecard, month)
        assert collect_sorted_rows(table.current(), "timecard_id", "assignment_id") == [
            (2, 5),
            (3, 7),
        ]


def test_source_is_read_once_and_update_rewrites_only_affected_partition(
    spark, tmp_path
):
    deliveries = [
        make_timecard(timecard_id=day, loaded_at=at(day, 0)) for day in (-40, -39, -10)
    ]
    correction = make_timecard(timecard_id=-40, loaded_at=at(5, 0), assignment=5)
    tables = Tables.from_folder(
        spark, write_tables(tmp_path, timecard=[*deliveries, correction])
    )
    table = TimecardTable(spark, f"{tmp_path}/cards")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        len(
            table.catch_up(
                tables.loaded_by(at(0, 0)).timecard.mapInArrow(
                    count_rows_read, tables.timecard.schema
                )
            )
        )
        == 2
    )
    assert rows_read.value == len(deliveries)
    unaffected_files = list_parquet_files(
        tmp_path / f"cards/load_day={march_date(-39)}"
    )
    table.catch_up(tables.timecard)
    assert (
        list_parquet_files(tmp_path / f"cards/load_day={march_date(-39)}")
        == unaffected_files
    )
    assert collect_sorted_rows(table.current(), "timecard_id", "assignment_id") == [
        (-40, 5),
        (-39, None),
        (-10, None),
    ]


def test_update_within_open_month_supersedes_only_timecard_in_partition(
    spark, tmp_path
):
    deliveries = [
        make_timecard(timecard_id=1, loaded_at=at(3, 0)),
        make_timecard(timecard_id=1, loaded_at=at(20, 0), assignment=5),
    ]
    tables = Tables.from_folder(spark, write_tables(tmp_path, timecard=deliveries))
    table = TimecardTable(spark, f"{tmp_path}/cards")
    for day in (3, 20):
        table.catch_up(tables.loaded_by(at(day, 0)).timecard)
    assert collect_sorted_rows(table.current(), "timecard_id", "assignment_id") == [
        (1, 5)
    ]


def test_rerun_with_empty_input_removes_previously_published_rows(
    spark, tmp_path, late_cards
):
    series = SnapshotSeries(spark, f"{tmp_path}/series")
    for load_cutoff in (at(3, 12), at(0, 0)):
        series.refresh(late_cards.loaded_by(load_cutoff), Run.at(at(3, 12)))
    assert series.latest().isEmpty() and series.snapshot(march_date(3)).isEmpty()


def test_interrupted_partition_swap_is_completed_by_next_rewrite(
    spark, tmp_path, monkeypatch
):
    table = ParquetTable(spark, f"{tmp_path}/table", "fecha date, value bigint")
    table.create(
        make_df(spark, "fecha value", [(march_date(1), 1), (march_date(2), 2)])
    )

    def remove_partition_and_fail(self, df):
        Path(self.path, "fecha=2026-03-01").rename(tmp_path / "lost")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "replace_partitions", remove_partition_and_fail)
        table.rewrite(lambda df: df.withColumn("value", col("value") * 10))

    for expected in ([(11,), (21,)], [(12,), (22,)]):
        table.rewrite(lambda df: df.withColumn("value", col("value") + 1))
        assert collect_sorted_rows(table.read(), "value") == expected


def test_full_overwrite_of_existing_directory_is_rejected(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not ours")
    with pytest.raises(AnalysisException, match="already exists"):
        store(spark.range(1), str(tmp_path))
    with pytest.raises(ValueError, match="no partitions"):
        ParquetTable(
            spark, str(tmp_path), "id bigint", partition_by=()
        ).replace_partitions(spark.range(1))
    assert (tmp_path / "keep.txt").exists()
