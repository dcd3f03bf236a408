"""Collect per-task input, memory, shuffle and output metrics from the Spark event log."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """Peak execution memory (bytes used for sorts and hash tables) and record counts for one task."""

    memory: int
    scanned: int
    fetched: int
    shuffled: int
    written: int


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with the metrics of every task that ran inside the context."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    tasks = []
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty(60_000)
    spark_context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / log_name).read_bytes().splitlines())
    tasks.extend(
        _parse_task_metrics(event["Task Metrics"])
        for event in events
        if "Task Metrics" in event
    )


def _parse_task_metrics(metrics: dict) -> Task:
    return Task(
        metrics["Peak Execution Memory"],
        metrics["Input Metrics"]["Records Read"],
        metrics["Shuffle Read Metrics"]["Total Records Read"],
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
        metrics["Output Metrics"]["Records Written"],
    )
