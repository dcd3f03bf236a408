"""Base class for streaming jobs, covering file sources, state location and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from musterbook.sources import paths
from musterbook.sources.schemas import SCHEMAS
from musterbook.sources.tables import Tables


class StreamJob(ABC):
    """Reads selected source tables as streams and stores its output and checkpoint under `path`.

    On restart, Spark replays the unfinished micro-batch. `apply` is idempotent, so each row takes effect exactly once.
    State is kept in the job's own tables rather than Spark's state store: late data must never be dropped, so the
    state could never expire, and using the state store would disable adaptive execution.
    """

    streams: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def prepare(self, tables: Tables) -> None:
        """Write any output that depends only on static tables. Call this while the stream is stopped."""

    @abstractmethod
    def changes(self, tables: Tables) -> DataFrame:
        """Return the streaming DataFrame to process. The tables named in `streams` are passed in as streams."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int, tables: Tables) -> None:
        """Write one micro-batch of `changes`, using the static `tables` for lookups."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(
        self,
        tables: Tables,
        landing_dir: str,
        interval: str | None = None,
        max_batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Start streaming Parquet files from `<landing_dir>/<table>`, reading static tables from `tables`.

        With an `interval`, such as "1 minute", the query runs until stopped. Otherwise it processes all available
        files and terminates. In both cases it resumes from the job's checkpoint.
        """
        source_streams = {
            name: self._arriving(name, f"{landing_dir}/{name}", max_batch_bytes)
            for name in self.streams
        }
        writer = (
            self.changes(tables.replace(**source_streams))
            .writeStream.option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, batch_id, tables)
            )
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def _arriving(
        self, table_name: str, source_dir: str, max_batch_bytes: int | None
    ) -> DataFrame:
        paths.make_folder(self.spark, source_dir)
        # By default, Spark ignores files with timestamps over a week older than the newest, even if they just arrived.
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        return (
            reader.option("maxBytesPerTrigger", max_batch_bytes)
            if max_batch_bytes
            else reader
        ).parquet(source_dir)
