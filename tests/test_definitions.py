"""Verify that each job with a SQL definition returns the same columns and rows as that definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from musterbook.plans.catalog import get_all_jobs
from musterbook.plans.definitions import has_sql_definition
from tests.compare import assert_same_table, query_reference_table

JOBS = get_all_jobs()
JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_sql_definition(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the jobs for all selected tests concurrently, since a single job leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:

        def submit_job(name, tables):
            data_dir = request.getfixturevalue(tables)
            return pool.submit(lambda: JOBS[name](spark, data_dir).toArrow())

        selected_cases = [
            item.callspec.params
            for item in request.session.items
            if item.module is request.module
        ]
        yield {
            (case["name"], case["tables"]): submit_job(**case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["messy_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(request, results, name, tables):
    assert_same_table(
        results[name, tables].result(),
        query_reference_table(name, request.getfixturevalue(tables)),
    )


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_SQL_DEFINITION]
)
def test_job_without_sql_definition_returns_no_rows_for_empty_tables(
    results, name, tables
):
    assert results[name, tables].result().num_rows == 0
