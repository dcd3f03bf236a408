"""The command line: `python -m musterbook list | run | refresh | refresh-folder | follow`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime

from musterbook.operators.refresh import MODES, REPLACE_DATES
from musterbook.plans.catalog import (
    AREAS,
    get_all_jobs,
    get_area_jobs,
    get_job_description,
)
from musterbook.plans.refresh.daily import (
    DashboardRefreshError,
    refresh_dashboards,
    refresh_folder,
)
from musterbook.session import build_session
from musterbook.settings import REPORTING_START, Run
from musterbook.sources.tables import Tables
from musterbook.streaming.headcounts import CoverageStreamJob, PresenceStreamJob
from musterbook.streaming.ingest import TimecardIngestStreamJob
from musterbook.streaming.missing_cards import MissingTimecardsStreamJob
from musterbook.streaming.sessions import PunchSessionsStreamJob
from musterbook.streaming.snapshot_totals import SnapshotTotalsStreamJob
from musterbook.workspace import scratch_scope

STREAM_JOBS = {
    "timecard_ingest": TimecardIngestStreamJob,
    "presence": PresenceStreamJob,
    "coverage": CoverageStreamJob,
    "snapshot_totals": SnapshotTotalsStreamJob,
    "missing_cards": MissingTimecardsStreamJob,
    "punch_sessions": PunchSessionsStreamJob,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code, which is 1 if a refresh finished but some dashboards failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.command(args)
    except DashboardRefreshError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _list_jobs(args: argparse.Namespace) -> None:
    for area in AREAS:
        print(f"{area}:")
        for name, job in get_area_jobs(area).items():
            print(f"  {name:<28} {get_job_description(job)}")


def _run_job(args: argparse.Namespace) -> None:
    job = get_all_jobs()[args.job]
    job_params = list(inspect.signature(job).parameters)[2:]
    options = dict(args.set)
    if args.output:
        options["output_dir"] = args.output
    if unknown := sorted(options.keys() - job_params):
        raise SystemExit(
            f"{args.job} has no parameter {', '.join(unknown)}; it takes: {', '.join(job_params) or 'none'}"
        )
    if "run" in job_params:
        options["run"] = _build_run(args)
    result = job(build_session(f"musterbook {args.job}"), args.data, **options)
    if args.result:
        result.write.format(args.format).options(
            header=True, ignoreNullFields=False
        ).save(args.result)
    else:
        result.show()


def _refresh(args: argparse.Namespace) -> None:
    tables = Tables.from_folder(build_session("musterbook refresh"), args.data)
    refresh_dashboards(
        tables, _build_run(args), MODES[args.mode], args.output, args.store
    ).raise_for_failures()


def _refresh_folder(args: argparse.Namespace) -> None:
    tables = Tables.from_folder(build_session("musterbook refresh"), args.data)
    dashboard_args = args.folder, args.facility, dict(args.rename)
    refresh_folder(
        tables, _build_run(args), MODES[args.mode], args.output, *dashboard_args
    ).raise_for_failures()


def _run_stream(args: argparse.Namespace) -> None:
    job_class = STREAM_JOBS[args.job]
    options = (
        {"run": _build_run(args)}
        if "run" in inspect.signature(job_class).parameters
        else {}
    )
    if options and not args.end:
        raise SystemExit(
            f"{args.job} needs --end: rows of later days are passed over for good"
        )
    spark = build_session(f"musterbook {args.job}")
    job = job_class(spark, args.output, **options)
    tables = Tables.from_folder(spark, args.data)
    job.prepare(tables)
    job.start(
        tables, args.landing, args.interval, args.max_batch_bytes
    ).awaitTermination()


def _build_run(args: argparse.Namespace) -> Run:
    run = Run.at(args.run_time or datetime.now(UTC).replace(tzinfo=None), args.start)
    return run.over(args.start, args.end) if args.end else run


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse `name=value`, trying the value as JSON, then as an ISO date, and falling back to a string."""
    name, value = text.split("=", 1)
    for parse in (json.loads, date.fromisoformat):
        try:
            return name, parse(value)
        except ValueError:
            continue
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    source_options = argparse.ArgumentParser(add_help=False)
    source_options.add_argument(
        "--data", required=True, help="folder with the source tables as <name>.parquet"
    )
    source_options.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="time of the run, without zone (now, in UTC)",
    )
    source_options.add_argument(
        "--start",
        type=date.fromisoformat,
        default=REPORTING_START,
        help="first day (%(default)s)",
    )
    source_options.add_argument(
        "--end", type=date.fromisoformat, help="last day (the day before the run)"
    )

    parser = argparse.ArgumentParser(
        "musterbook", description="Daily workforce coverage on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[source_options], help="run one job, and show or save its result"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="a name that `list` shows"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run_parser.add_argument(
        "--output", help="folder for the tables and files that the job itself writes"
    )
    run_parser.add_argument(
        "--result",
        help="new folder to save the result in, instead of showing its first rows",
    )
    run_parser.add_argument(
        "--format",
        choices=["parquet", "json", "csv"],
        default="parquet",
        help="format of --result",
    )

    refresh_options = argparse.ArgumentParser(add_help=False, parents=[source_options])
    refresh_options.add_argument("--mode", choices=MODES, default=REPLACE_DATES.name)
    refresh_options.add_argument(
        "--output",
        required=True,
        help="folder for payloads, the run log and error records",
    )

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[refresh_options], help="bring all dashboards up to date"
    )
    refresh_parser.set_defaults(command=_refresh)
    refresh_parser.add_argument(
        "--store",
        help="the dashboards' snapshot folders, to read history from and publish to",
    )

    folder_parser = subparsers.add_parser(
        "refresh-folder",
        parents=[refresh_options],
        help="bring one snapshot folder up to date",
    )
    folder_parser.set_defaults(command=_refresh_folder)
    folder_parser.add_argument(
        "folder", help="the folder that holds data.json and the dated snapshots"
    )
    folder_parser.add_argument(
        "--facility",
        action="append",
        required=True,
        metavar="CODE",
        help="a facility to show",
    )
    folder_parser.add_argument(
        "--rename",
        action="append",
        nargs=2,
        default=[],
        metavar=("OLD", "NEW"),
        help="a former code",
    )

    follow_parser = subparsers.add_parser(
        "follow", parents=[source_options], help="run a stream job on arriving files"
    )
    follow_parser.set_defaults(command=_run_stream)
    follow_parser.add_argument("job", choices=STREAM_JOBS)
    follow_parser.add_argument(
        "--landing",
        required=True,
        help="folder in which files land, under their table's name",
    )
    follow_parser.add_argument(
        "--output", required=True, help="folder for the job's tables and checkpoint"
    )
    follow_parser.add_argument(
        "--interval",
        help='keep running, with a batch every "1 minute" or so (stop when caught up)',
    )
    follow_parser.add_argument(
        "--max-batch-bytes",
        type=int,
        help="cut a backlog into batches of about this size",
    )
    return parser
