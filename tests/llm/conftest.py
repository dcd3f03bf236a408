from __future__ import annotations

from collections.abc import Iterator

import pytest

from musterbook.session import session_settings


@pytest.fixture
def small_batches(spark) -> Iterator[None]:
    """Use multiple partitions and tiny Arrow batches so that groups are split as they would be on a cluster."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
