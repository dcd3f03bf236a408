"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from musterbook.session import session_settings
from musterbook.sources.paths import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Without this, shuffle files stay on disk until their query plan is garbage collected.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Step = TypeVar("Step", bound=Callable[..., DataFrame | tuple[DataFrame, ...]])


@dataclass
class _ScratchTable:
    folder: ScratchFolder
    rows: DataFrame | None = None


_scratch_tables: ContextVar[list[_ScratchTable]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="musterbook-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, path: str | None, job_name: str) -> str:
    """Return a job's output folder: `path` if provided, otherwise a unique path under the shared folder."""
    return (
        path.rstrip("/")
        if path
        else f"{get_shared_folder(spark)}/musterbook/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a scratch table in the shared folder and read it back, truncating the lineage.

    Unlike a checkpoint, a table gives the planner accurate size statistics. Estimates would compound with every join
    in a loop, making them unreliable for deciding whether to broadcast.
    """
    spark = rows.sparkSession
    table = _ScratchTable(
        ScratchFolder(spark, f"{get_shared_folder(spark)}/musterbook/scratch")
    )
    _scratch_tables.get([]).append(table)
    rows.write.partitionBy(*partition_by).parquet(table.folder.path)
    table.rows = spark.read.schema(rows.schema).parquet(table.folder.path)
    return table.rows


def stored(step: Step) -> Step:
    """Decorate a step to materialize its output and clean up its intermediate scratch tables and shuffle files.

    The step must take a DataFrame as its first argument and return a DataFrame or a tuple of DataFrames. A chain of
    decorated steps uses disk space for only one step's intermediate data at a time.
    """

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs):
        outer_tables = _scratch_tables.get([])

        def materialize_to_outer_scope(result: DataFrame) -> DataFrame:
            inner_tables = _scratch_tables.get()
            if not any(table.rows is result for table in inner_tables):
                result = materialize(result)
            outer_tables.extend(table for table in inner_tables if table.rows is result)
            inner_tables[:] = [
                table for table in inner_tables if table.rows is not result
            ]
            return result

        with scratch_scope(), session_settings(
            rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS
        ):
            results = step(rows, *args, **kwargs)
            return (
                tuple(map(materialize_to_outer_scope, results))
                if isinstance(results, tuple)
                else materialize_to_outer_scope(results)
            )

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. DataFrames that depend on them become unreadable.

    Scratch tables created outside any scope are retained, because a returned DataFrame may still depend on them.
    """
    tables: list[_ScratchTable] = []
    token = _scratch_tables.set(tables)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for table in tables:
            table.folder.remove()
