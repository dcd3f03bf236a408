from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from musterbook.plans.catalog import get_all_jobs
from musterbook.session import build_session
from tests.builders import write_tables
from tests.compare import collect_sorted_rows
from tests.messy_tables import generate_messy_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The JVM's optimizing JIT compiler isn't worth its overhead for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # This zone has a DST transition on 2026-03-08, which exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("musterbook tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic sample tables with about 30,000 timecards."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small random tables in which every kind of data quality issue is frequent."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def job_rows(spark: SparkSession, tmp_path: Path):
    """Return a function that runs a job with the given options and source rows, and collects its sorted output."""

    def run_job(
        name: str, options: dict | None = None, **tables: list[dict]
    ) -> list[tuple]:
        return collect_sorted_rows(
            get_all_jobs()[name](
                spark, write_tables(tmp_path, **tables), **(options or {})
            )
        )

    return run_job
