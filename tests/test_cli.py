from __future__ import annotations

import json
from pathlib import Path

import pytest

from musterbook import cli
from musterbook.columns import PRESENT_WITHOUT_SHIFT
from musterbook.plans.catalog import get_all_jobs, get_job_description
from tests.builders import make_timecard, make_report_row, write_rows, write_tables


def test_list_prints_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    job_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert job_names == list(get_all_jobs())


def test_docs_list_all_jobs_with_descriptions():
    docs_text = (Path(__file__).parents[1] / "docs/jobs.md").read_text("utf-8")
    assert [
        name
        for name, job in get_all_jobs().items()
        if f"| `{name}` | {get_job_description(job)} |" not in docs_text
    ] == []


def test_run_forwards_period_and_parameters_and_writes_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        timecard=[
            make_timecard(day=day, facility=code) for day in (1, 2, 3) for code in "AB"
        ],
    )
    run_args = [
        "--run-time",
        "2026-03-03T12:00",
        "--start",
        "2026-03-02",
        "--set",
        'facilities=["B"]',
    ]
    output_args = ["--result", f"{tmp_path}/result", "--format", "json"]
    assert (
        cli.main(
            ["run", "coverage_report", "--data", data_dir, *run_args, *output_args]
        )
        == 0
    )
    output_rows = [
        json.loads(line)
        for path in tmp_path.glob("result/*.json")
        for line in path.read_text().splitlines()
    ]
    assert output_rows == [
        make_report_row(2, "B", value=0) | {PRESENT_WITHOUT_SHIFT: 1}
    ]


def test_run_rejects_unknown_job_parameter():
    with pytest.raises(SystemExit, match="no parameter sise"):
        cli.main(
            ["run", "timecard_audit_sample", "--data", "unused", "--set", "sise=3"]
        )


def test_follow_ingests_new_files_incrementally(spark, tmp_path, empty_dir):
    path_args = [
        "--data",
        empty_dir,
        "--landing",
        f"{tmp_path}/landing",
        "--output",
        f"{tmp_path}/job",
    ]
    with pytest.raises(SystemExit, match="needs --end"):
        cli.main(["follow", "presence", *path_args])
    for employee_id in (1, 2):
        write_rows(
            tmp_path / f"landing/timecard/{employee_id}.parquet",
            "timecard",
            [make_timecard(employee_id)],
        )
        assert cli.main(["follow", "presence", *path_args, "--end", "2026-12-31"]) == 0
        assert (
            spark.read.parquet(f"{tmp_path}/job/presence").first()[
                PRESENT_WITHOUT_SHIFT
            ]
            == employee_id
        )
