"""Registry of jobs by name, for the CLI and other callers that need to iterate over them."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from musterbook.plans.history import jobs as history
from musterbook.plans.planning import jobs as planning
from musterbook.plans.quality import jobs as quality
from musterbook.plans.refresh import jobs as refresh
from musterbook.plans.report import jobs as report
from musterbook.plans.staffing import jobs as staffing
from musterbook.plans.streams import jobs as streams
from musterbook.plans.workforce import jobs as workforce

Job = Callable[..., DataFrame]

AREAS = {
    "report": report,
    "refresh": refresh,
    "history": history,
    "quality": quality,
    "staffing": staffing,
    "workforce": workforce,
    "planning": planning,
    "streams": streams,
}


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return an area's jobs, which are the public functions defined in its module."""
    module = AREAS[area]
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
