"""Spark session settings. They affect performance on skewed data, but never results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Day sets explode to many times their shuffle size, so even a small shuffle should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A single job generates more classes than the default cache size of 100, so loops would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "musterbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Master and resources come from `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings within a block, skipping any that the user has set explicitly."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_concurrent_writer_session(
    spark: SparkSession, num_partitions: int
) -> SparkSession:
    """Clone the session so each task can write `num_partitions` output partitions concurrently without sorting first.

    A separate session is needed because any other write would fail if the setting changed between planning and execution.
    """
    writer_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - writer_session.conf.getAll.items():
        writer_session.conf.set(key, value)
    # Spark falls back to sorting as soon as the limit is reached, not when it is exceeded.
    writer_session.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", str(num_partitions + 1)
    )
    return writer_session
