"""Tests for the files written by the daily refresh. Snapshots are synthetic; some are intentionally malformed."""

from __future__ import annotations

import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, least, lit

from musterbook import cli
from musterbook.columns import METRICS, REPORT_COLUMNS, REQUESTED_TOTAL, ROSTERED_TOTAL
from musterbook.operators.refresh import REPLACE_DATES, TRUNCATE_APPEND
from musterbook.plans.refresh import jobs
from musterbook.plans.refresh.daily import (
    DashboardRefreshError,
    PreparedRefresh,
    refresh_dashboards,
    refresh_folder,
)
from musterbook.plans.refresh.records import RunLogStore
from musterbook.settings import DEFAULT_RUN
from musterbook.sources.dashboard_folders import PART_BYTES, open_dashboard_store
from musterbook.sources.row_borders import read_split, find_split_offsets
from musterbook.sources.snapshot_json import summarize_files, read_rows
from musterbook.sources.tables import Tables
from tests.builders import (
    alias,
    make_timecard,
    make_detail,
    make_report_row,
    make_df,
    listing,
    march_date,
    make_request,
    snapshot,
    make_wrapped_json,
    write_tables,
)
from tests.compare import assert_same_rows, collect_sorted_rows

TODAY_FILE = "data_2026-04-01.json"
BEHIND = 1
BROKEN = 2
CURRENT = 3
IDLE = 4
BARE = 5

HISTORY = [
    snapshot(
        BEHIND,
        29,
        make_wrapped_json(
            make_report_row(29),
            make_report_row(28, contract="Z"),
            make_report_row(28),
            make_report_row(30),
            data_end=28,
        ),
    ),
    snapshot(BEHIND, 32, "a leftover of today"),
    snapshot(BROKEN, 31, ""),
    snapshot(BROKEN, None, make_wrapped_json(make_report_row(1), data_end=1)),
    snapshot(
        CURRENT, 31, make_wrapped_json(make_report_row(20, value="2.5"), data_end=33)
    ),
    snapshot(BARE, 31, json.dumps([make_report_row(30)])),
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path,
        timecard=[
            make_timecard(day=28),
            make_timecard(day=30),
            make_timecard(day=31),
            make_timecard(day=31, facility="OLD"),
        ],
        staff_requirement=[make_request(), make_request(facility="OLD")],
        facility_alias=[alias("OLD", "A")],
        dashboard_facility=[
            *map(listing, (BEHIND, BROKEN, CURRENT, BARE)),
            listing(IDLE, "NOWHERE"),
        ],
        snapshot_file=HISTORY,
    )


def make_store(root: Path) -> str:
    for file in HISTORY:
        path = root / str(file["dashboard_id"]) / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["content"])
    return str(root)


def contents(root: Path | str) -> dict[str, str]:
    return {
        str(path.relative_to(root)): path.read_text("utf-8")
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def summarize_snapshot(content: str) -> list[tuple]:
    """Return (day of month, contract type, requested total) per row. The total is 1 for history rows and 0 for computed rows."""
    rows = json.loads(content)["rows"]
    return [
        (int(row["fecha"][-2:]), row["tipo_contratacion"], row[REQUESTED_TOTAL])
        for row in rows
    ]


def test_replace_dates_publishes_all_dashboards_except_failed(
    spark, data_dir, tmp_path
):
    store = make_store(tmp_path / "store with spaces")
    before = contents(store)
    tables = Tables.from_folder(spark, data_dir)
    result = refresh_dashboards(
        tables, DEFAULT_RUN, REPLACE_DATES, f"{tmp_path}/out", store
    )
    after = contents(store)

    published_ids = (BEHIND, CURRENT, IDLE, BARE)
    changed_files = {name for name in after if after[name] != before.get(name)}
    assert changed_files == {
        f"{dashboard}/{name}"
        for dashboard in published_ids
        for name in (TODAY_FILE, "data.json")
    }
    assert all(
        after[f"{dashboard}/{TODAY_FILE}"] == after[f"{dashboard}/data.json"]
        for dashboard in published_ids
    )
    history_rows = [(28, None, 1), (28, "Z", 1), (29, None, 1)]
    computed_rows = [(30, None, 0), (31, None, 0)]
    assert (
        summarize_snapshot(after[f"{BEHIND}/{TODAY_FILE}"])
        == history_rows + computed_rows
    )
    assert json.loads(after[f"{CURRENT}/{TODAY_FILE}"]) == {
        "rows": [make_report_row(20, value=2.5)],
        "data_end": "2026-04-02",
    }
    assert after[f"{IDLE}/{TODAY_FILE}"] == '{"rows":[],"data_end":"2026-03-31"}'

    payloads = contents(tmp_path / "out/payloads")
    assert (
        json.loads(payloads[f"{BEHIND}/rows.json"])
        == json.loads(after[f"{BEHIND}/{TODAY_FILE}"])["rows"]
    )
    assert json.loads(payloads[f"{BEHIND}/summary.json"]) == {
        "row_count": 5,
        "data_end": "2026-03-31",
    }

    assert result.statuses == {
        "refreshed": 2,
        "failed": 1,
        "up_to_date": 1,
        "no_new_rows": 1,
    }
    assert spark.read.parquet(f"{tmp_path}/out/run_log").count() == 5
    with pytest.raises(DashboardRefreshError):
        result.raise_for_failures()


def test_truncate_append_publishes_only_updated_dashboards_with_history_first(
    spark, data_dir, tmp_path
):
    result = refresh_dashboards(
        Tables.from_folder(spark, data_dir),
        DEFAULT_RUN,
        TRUNCATE_APPEND,
        f"{tmp_path}/out",
    )
    written_files = contents(tmp_path / "out/snapshots")

    assert written_files.keys() == {f"{BEHIND}/{TODAY_FILE}", f"{BEHIND}/data.json"}
    assert summarize_snapshot(written_files[f"{BEHIND}/data.json"]) == [
        (28, "Z", 1),
        (28, None, 1),
        (30, None, 0),
        *[(31, None, 0)] * 2,
    ]
    assert collect_sorted_rows(
        spark.read.parquet(result.errors_dir), "dashboard_id", "file_name", "cause"
    ) == [
        (BROKEN, "data_2026-03-31.json", "unreadable"),
        (BARE, "data_2026-03-31.json", "bare_list"),
    ]


def test_refresh_recovers_from_interruption_and_is_idempotent(
    spark, data_dir, tmp_path
):
    def make_refresh_args(store_name):
        return (
            Tables.from_folder(spark, data_dir),
            DEFAULT_RUN,
            REPLACE_DATES,
            f"{tmp_path}/out",
            f"{tmp_path}/{store_name}",
        )

    baseline_store = make_store(tmp_path / "undisturbed")
    interrupted_store = make_store(tmp_path / "disturbed")
    refresh_dashboards(*make_refresh_args("undisturbed"))

    partial_refresh = PreparedRefresh.prepare(*make_refresh_args("disturbed"))
    partial_refresh.publication.write_payloads()
    partial_refresh.publication.write_dated(partial_refresh.snapshots)
    assert f"{BEHIND}/data.json" not in contents(interrupted_store)

    for _ in range(2):
        refresh_dashboards(*make_refresh_args("disturbed"))
        assert contents(interrupted_store) == contents(baseline_store)
    assert spark.read.parquet(f"{tmp_path}/out/run_log").count() == 5


def test_cli_refreshes_incrementally_and_exits_nonzero_on_failure(
    spark, data_dir, tmp_path
):
    command = [
        "refresh",
        "--data",
        data_dir,
        "--output",
        f"{tmp_path}/out",
        "--store",
        f"{tmp_path}/store",
    ]
    assert cli.main([*command, "--run-time", "2026-03-31T12:00"]) == 0
    (tmp_path / f"store/{BROKEN}/data_2026-03-31.json").write_text("{")
    assert cli.main([*command, "--run-time", "2026-04-01T12:00"]) == 1

    log_df = spark.read.parquet(f"{tmp_path}/out/run_log").filter(
        col("dashboard_id") == BEHIND
    )
    assert collect_sorted_rows(log_df, "history_rows", "new_rows", "merged_rows") == [
        (0, 2, 2),
        (2, 1, 3),
    ]


def test_strict_run_completes_both_modes_before_raising(spark, data_dir, tmp_path):
    with pytest.raises(DashboardRefreshError):
        jobs.refresh_run_log(spark, data_dir, output_dir=f"{tmp_path}/out", strict=True)
    for mode in (REPLACE_DATES, TRUNCATE_APPEND):
        assert (tmp_path / f"out/{mode.name}/snapshots/{BEHIND}/data.json").exists()
        assert spark.read.parquet(f"{tmp_path}/out/{mode.name}/run_log").count() == 5


def test_payload_serializes_rows_as_compact_json(spark, tmp_path):
    contract_types = ["", 'Q"\\\n}', "ESTÁGIO", None, "None", "Z", "😀"]
    details = [
        make_detail(contract=name, quantity=20_000_000) for name in contract_types
    ]
    input_dir = write_tables(
        tmp_path,
        staff_requirement=[make_request(*details)],
        dashboard_facility=[listing()],
    )
    expected = [
        make_report_row(2, contract=name, value=0.0) | {REQUESTED_TOTAL: 2e7}
        for name in sorted(contract_types, key=str)
    ]
    payload = jobs.dashboard_payload(spark, input_dir).first().payload
    assert payload == json.dumps(expected, ensure_ascii=False, separators=(",", ":"))
    assert tuple(json.loads(payload)[0]) == REPORT_COLUMNS
    assert all(isinstance(json.loads(payload)[0][name], float) for name in METRICS)


def test_write_lists_preserves_order_across_partitions(spark, tmp_path):
    rows_df = spark.range(0, 120_000, numPartitions=5).withColumn(
        "dashboard_id", least(col("id"), lit(3))
    )
    dashboards_df = spark.range(5).toDF("dashboard_id")
    store = open_dashboard_store(spark, str(tmp_path))
    store.write_lists(
        dashboards_df, "list.json", rows_df, col("id").cast("string"), [-col("id")]
    )
    lists = {name: json.loads(text) for name, text in contents(tmp_path).items()}
    assert [lists[f"{n}/list.json"] for n in range(5)] == [
        [0],
        [1],
        [2],
        list(range(119_999, 2, -1)),
        [],
    ]


@pytest.mark.parametrize("part_bytes", [100, 2000])
def test_split_snapshot_read_matches_whole_file_read(spark, tmp_path, part_bytes):
    rows = [
        make_report_row(day, facility='Ñ},{"fecha":"[]', value=day)
        for day in range(1, 32)
    ]
    valid_json = make_wrapped_json(*rows, data_end=31)
    texts = [
        valid_json,
        json.dumps(rows, ensure_ascii=False, separators=(",", ":")),
        json.dumps({"data_end": "2026-03-31", "rows": rows}, indent=2),
        json.dumps(rows, sort_keys=True),
        json.dumps({"tags": [], "rows": rows, "data_end": "2026-03-31", "notes": []}),
        json.dumps(
            {
                "before": rows[:3],
                "nested": {"rows": rows[:3]},
                "rows": rows,
                "after": rows[:3],
            }
        ),
        json.dumps([{"first": rows[:2]} | row for row in rows]),
        valid_json.replace("}, {", "},, {", 1),
        valid_json.replace("}],", "},],"),
        valid_json[:-300],
        valid_json.replace(": 17,", ": 17", 1),
    ]
    files_df = make_df(
        spark,
        "dashboard_id file_name content",
        [(n, "data.json", text) for n, text in enumerate(texts)],
    )
    store = open_dashboard_store(spark, str(tmp_path))
    store.write(files_df)
    splits_df = store.read(files_df.select("dashboard_id"), part_bytes=part_bytes)

    assert splits_df.count() > 4 * len(texts)
    assert_same_rows(summarize_files(splits_df), summarize_files(files_df))
    sorted_df = (
        read_rows(splits_df)
        .filter("dashboard_id < 7")
        .orderBy("dashboard_id", "part", "row_index")
    )
    assert [row[REQUESTED_TOTAL] for row in sorted_df.collect()] == list(
        range(1, 32)
    ) * 7


TEXT_STRATEGY = st.text('[]{},:"\\a', max_size=4)
JSON_VALUE_STRATEGY = st.recursive(
    TEXT_STRATEGY | st.just(1),
    lambda children: st.lists(children) | st.dictionaries(TEXT_STRATEGY, children),
    max_leaves=5,
)


@settings(deadline=None, max_examples=300)
@given(
    JSON_VALUE_STRATEGY,
    st.lists(JSON_VALUE_STRATEGY, min_size=3),
    JSON_VALUE_STRATEGY,
    st.integers(1, 9),
    st.integers(0, 200),
    st.sampled_from('],"\\ '),
)
def test_splitting_preserves_file_validity_and_rows(
    before, rows, after, scan_bytes, position, inserted_char
):
    def parse_rows(*texts):
        try:
            return [row for text in texts for row in json.loads(text)["rows"]]
        except (ValueError, KeyError, TypeError):
            return None

    valid_json = json.dumps({"before": before, "rows": rows, "after": after}).replace(
        '"rows"', '"r\\u006fws"'
    )
    for text in (
        valid_json,
        valid_json[:position] + inserted_char + valid_json[position:],
    ):
        file = pa.BufferReader(text.encode())
        offsets = find_split_offsets(file, 1, scan_bytes)
        splits = [
            read_split(file, offsets[0], *bounds, offsets[-1])
            for bounds in pairwise(offsets)
        ] or [text]
        assert parse_rows(*splits) == parse_rows(text)
        assert text != valid_json or len(splits) == len(rows)


@pytest.mark.parametrize(
    ("mode", "new_rows"), [(REPLACE_DATES, 2), (TRUNCATE_APPEND, 3)]
)
def test_refresh_folder_preserves_history_from_large_legacy_snapshot(
    spark, data_dir, tmp_path, mode, new_rows
):
    base_row = {
        name: value
        for name, value in make_report_row(20, value="8").items()
        if not name.endswith("_total")
    }
    history = [
        base_row | {"facility_id": f"F{i:04}", "remark": "x" * 9000}
        for i in range(2000)
    ]
    legacy_json = json.dumps(
        {"tags": [], "rows": history, "data_end": "2026-03-28", "notes": []}
    )
    assert len(legacy_json) > PART_BYTES
    folder = tmp_path / "site"
    folder.mkdir()
    (folder / "data_2026-03-29.json").write_text(legacy_json)
    unused_tables = dict.fromkeys(
        ["dashboard_facility", "facility_alias", "snapshot_file"]
    )
    tables = Tables.from_folder(spark, data_dir).replace(**unused_tables)

    refresh_folder(
        tables, DEFAULT_RUN, mode, f"{tmp_path}/out", str(folder), ["A"], {"OLD": "A"}
    ).raise_for_failures()
    after = contents(folder)
    assert {path.name for path in folder.iterdir()} == {
        "data_2026-03-29.json",
        TODAY_FILE,
        "data.json",
    }
    assert (
        after["data_2026-03-29.json"] == legacy_json
        and after[TODAY_FILE] == after["data.json"]
    )
    published_rows = json.loads(after["data.json"])["rows"]
    expected_history = [
        make_report_row(20, row["facility_id"], value=8)
        | {REQUESTED_TOTAL: 0, ROSTERED_TOTAL: 0}
        for row in history
    ]
    assert (
        published_rows[:2000] == expected_history
        and [row["facility_id"] for row in published_rows[2000:]] == ["A"] * new_rows
    )
    assert (
        json.loads(contents(tmp_path / "out/payloads")["rows.json"]) == published_rows
    )


@pytest.mark.parametrize("mode", [REPLACE_DATES, TRUNCATE_APPEND])
def test_cli_backfills_from_watermark_before_start_date(
    data_dir, spark, tmp_path, mode
):
    (tmp_path / "site").mkdir()
    (tmp_path / "site/data_2026-03-28.json").write_text(
        make_wrapped_json(make_report_row(27), data_end=27)
    )
    options = [
        "--mode",
        mode.name,
        "--run-time",
        "2026-04-01T12:00",
        "--start",
        "2026-03-31",
        "--facility",
        "A",
    ]
    command = [
        "refresh-folder",
        f"{tmp_path}/site",
        "--data",
        data_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    assert cli.main([*command, *options]) == 0
    assert [
        day for day, *_ in summarize_snapshot(contents(tmp_path / "site")["data.json"])
    ] == [27, 28, 30, 31]


def test_replace_dates_backfills_from_arbitrarily_old_watermark(job_rows):
    stale_json = json.dumps({"rows": [make_report_row(1)], "data_end": "0001-01-01"})
    tables = {
        "timecard": [make_timecard(day=-70), make_timecard(day=2)],
        "snapshot_file": [snapshot(1, None, stale_json)],
    }
    rows = job_rows("refresh_replace_dates", dashboard_facility=[listing()], **tables)
    assert [row[1] for row in rows] == [march_date(-70), march_date(1), march_date(2)]


def test_last_errors_track_crash_failure_and_recovery(spark, data_dir, tmp_path):
    store = make_store(tmp_path / "store")
    tables = Tables.from_folder(spark, data_dir)
    log_store = RunLogStore(
        spark, f"{tmp_path}/out", DEFAULT_RUN.day, REPLACE_DATES.name
    )
    before = contents(store)
    refresh_args = (DEFAULT_RUN, REPLACE_DATES, f"{tmp_path}/out", store)
    missing_tables = Tables.from_folder(spark, f"{tmp_path}/nowhere")
    tables_without_timecards = Tables(
        spark,
        lambda name: (missing_tables if name == "timecard" else tables).table(name),
    )

    with pytest.raises(AnalysisException, match="timecard"):
        refresh_dashboards(tables_without_timecards, *refresh_args)
    [crash] = log_store.last_errors.read().collect()
    assert (
        "timecard" in crash.cause
        and "Traceback" in crash.trace
        and contents(store) == before
    )

    refresh_dashboards(tables, *refresh_args)
    assert collect_sorted_rows(
        log_store.last_errors.read(), "dashboard_id", "cause"
    ) == [(BROKEN, "unreadable")]
    Path(store, f"{BROKEN}/data_2026-03-31.json").write_text(
        make_wrapped_json(make_report_row(30), data_end=30)
    )
    refresh_dashboards(tables, *refresh_args)
    assert log_store.last_errors.read().isEmpty()

    log_df = log_store.attempts.read()
    job_statuses = collect_sorted_rows(
        log_df.filter("dashboard_id IS NULL"), "attempt", "status"
    )
    assert (
        job_statuses == [(1, "crashed"), (2, "some_failed"), (3, "finished")]
        and log_df.count() == 3 + 2 * 5
    )


def test_original_exception_is_raised_when_error_logging_fails(spark, tmp_path):
    (tmp_path / "out").write_text("a file where the output folder should be")
    missing_tables = Tables.from_folder(spark, f"{tmp_path}/nowhere")
    with pytest.raises(AnalysisException, match="nowhere"):
        refresh_dashboards(
            missing_tables, DEFAULT_RUN, REPLACE_DATES, f"{tmp_path}/out"
        )


def test_task_failure_during_write_preserves_existing_file(spark, tmp_path):
    files_df = make_df(
        spark, "dashboard_id file_name content", [(1, "data.json", "[]")]
    )
    store = open_dashboard_store(spark, str(tmp_path))
    store.write(files_df)
    with pytest.raises(Exception, match="FileNotFoundError"):
        store.copy(
            files_df,
            "data.json",
            store,
            "missing.json",
            around=(lit('{"rows":'), lit("}")),
        )
    assert contents(tmp_path / "1") == {"data.json": "[]"}


def test_write_rejects_path_traversal_in_file_name(spark, tmp_path):
    files_df = make_df(
        spark, "dashboard_id file_name content", [(1, "../2/data.json", "[]")]
    )
    with pytest.raises(Exception, match="not the name of a file"):
        open_dashboard_store(spark, str(tmp_path)).write(files_df)
    assert contents(tmp_path) == {}
