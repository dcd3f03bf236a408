"""File storage with one directory per dashboard: `<root>/<dashboard_id>/<file_name>`.

Pages fetch these files by name, but Spark's writers can't control file names. Spark's readers also skip empty files,
which must be treated as corrupt here. Tasks therefore list, read and write files directly through Arrow file systems.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from musterbook.sources import paths
from musterbook.sources.row_borders import read_split, find_split_offsets

STAGING_DIR = "_drafts"
COPY_BLOCK_BYTES = 8 << 20
PART_BYTES = 16 << 20

# Serialize this module with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class DashboardFileStore:
    """A file store that stages each file outside the dashboard's directory and then moves it into place.

    Readers see either the old file or the new one, never a partial write, and tasks are safe to retry.
    """

    uri: str

    def read(
        self,
        dashboards: DataFrame,
        file_names: Sequence[str] | None = None,
        part_bytes: int | None = PART_BYTES,
    ) -> DataFrame:
        """Return the `contents` of the files found by `listing`. Files are read lazily, when the result is computed."""
        return self.contents(self.listing(dashboards, file_names), part_bytes)

    def listing(
        self, dashboards: DataFrame, file_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Explode `dashboards` into one row per `file_name` in each directory, optionally limited to `file_names`."""

        def list_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                file_lists = [
                    self._names(dashboard_id, file_names)
                    for dashboard_id in batch["dashboard_id"].to_pylist()
                ]
                yield batch.append_column(
                    "files", pa.array(file_lists, pa.list_(pa.string()))
                )

        listings = _repartition_by_dashboard(dashboards).mapInArrow(
            list_files, f"{dashboards.schema.toDDL()}, files array<string>"
        )
        return listings.select(*dashboards.columns, explode("files").alias("file_name"))

    def contents(
        self, files: DataFrame, part_bytes: int | None = PART_BYTES
    ) -> DataFrame:
        """Read the files identified by `dashboard_id` and `file_name`, adding `part` and `content` columns.

        A snapshot larger than `part_bytes` is divided into splits that are read by different tasks. Each split is a
        complete document with a contiguous range of the rows, so together they hold exactly the file's data.
        """

        def plan_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                file_keys = batch.select(["dashboard_id", "file_name"]).to_pylist()
                file_splits = [
                    self._parts(**file_key, part_bytes=part_bytes)
                    for file_key in file_keys
                ]
                yield batch.append_column(
                    "parts", pa.array(file_splits, pa.list_(pa.list_(pa.int64())))
                )

        def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, split in enumerate(
                    batch.select(["dashboard_id", "file_name", "borders"]).to_pylist()
                ):
                    yield batch.slice(index, 1).append_column(
                        "content", pa.array([self._part(**split)], pa.binary())
                    )

        splits = files.mapInArrow(
            plan_splits, f"{files.schema.toDDL()}, parts array<array<bigint>>"
        ).select(*files.columns, posexplode("parts").alias("part", "borders"))
        return (
            _repartition_by_dashboard(splits, "file_name", "part")
            .mapInArrow(read_splits, f"{splits.schema.toDDL()}, content binary")
            .select(*files.columns, "part", col("content").cast("string"))
        )

    def write(self, files: DataFrame) -> None:
        """Write one file per `dashboard_id, file_name, content` row, overwriting any file with the same name."""

        def write_partition(rows: Iterable[Row]) -> None:
            for row in rows:
                self._replace(row.dashboard_id, row.file_name, [row.content])

        encoded_files = files.select(
            "dashboard_id", "file_name", col("content").cast("binary")
        )
        _repartition_by_dashboard(encoded_files, "file_name").foreachPartition(
            write_partition
        )

    def write_lists(
        self,
        dashboards: DataFrame,
        file_name: str,
        rows: DataFrame,
        row_json: Column,
        sort_order: Sequence[Column | str],
    ) -> None:
        """Write one JSON array per dashboard, containing `row_json` for each of its `rows` in `sort_order`.

        Rows are range-partitioned so that many tasks sort and serialize a large dashboard. The task that writes the
        file only appends the serialized chunks, holding just a few in memory at a time.
        """
        chunks = (
            rows.repartitionByRange("dashboard_id", *sort_order)
            .sortWithinPartitions("dashboard_id", *sort_order)
            .select(
                "dashboard_id",
                monotonically_increasing_id().alias("position"),
                row_json.alias("text"),
            )
            .mapInArrow(
                _concat_json_items, "dashboard_id bigint, position bigint, text binary"
            )
        )

        def write_partition(sorted_chunks: Iterable[Row]) -> None:
            for dashboard_id, dashboard_chunks in groupby(
                sorted_chunks, lambda chunk: chunk.dashboard_id
            ):
                self._replace(
                    dashboard_id,
                    file_name,
                    _stream_json_array(
                        chunk.text for chunk in dashboard_chunks if chunk.text
                    ),
                )

        with_empty_dashboards = chunks.unionByName(
            dashboards.select("dashboard_id"), allowMissingColumns=True
        )
        _repartition_by_dashboard(with_empty_dashboards).sortWithinPartitions(
            "dashboard_id", "position"
        ).foreachPartition(write_partition)

    def copy(
        self,
        dashboards: DataFrame,
        file_name: str,
        source: DashboardFileStore,
        source_name: str,
        around: tuple[Column, Column] | None = None,
    ) -> None:
        """Copy one file per dashboard from `source`, optionally wrapped in the `(prefix, suffix)` pair `around`."""
        prefix, suffix = around or (lit(""), lit(""))

        def copy_partition(rows: Iterable[Row]) -> None:
            for row in rows:
                blocks = source._blocks(row.dashboard_id, source_name)
                self._replace(
                    row.dashboard_id,
                    file_name,
                    chain([row.head.encode()], blocks, [row.tail.encode()]),
                )

        copy_specs = dashboards.select(
            "dashboard_id", prefix.alias("head"), suffix.alias("tail")
        )
        _repartition_by_dashboard(copy_specs).foreachPartition(copy_partition)

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    def _folder(self, dashboard_id: int) -> str:
        return f"{self._location[1]}/{dashboard_id}"

    def _drafts(self) -> str:
        return f"{self._location[1]}/{STAGING_DIR}"

    def _open(self, dashboard_id: int, file_name: str) -> pa.NativeFile:
        return self._location[0].open_input_file(
            f"{self._folder(dashboard_id)}/{file_name}"
        )

    def _names(self, dashboard_id: int, file_names: Sequence[str] | None) -> list[str]:
        folder = self._folder(dashboard_id)
        folder_selector = fs.FileSelector(folder, allow_not_found=True)
        paths_or_selector = (
            folder_selector
            if file_names is None
            else [f"{folder}/{name}" for name in file_names]
        )
        return [
            entry.base_name
            for entry in self._location[0].get_file_info(paths_or_selector)
            if entry.is_file
        ]

    def _parts(
        self, dashboard_id: int, file_name: str, part_bytes: int | None
    ) -> list[list[int]]:
        """Return the byte offsets that `read_split` needs for each split. An unsplit file has one empty offset list."""
        with self._open(dashboard_id, file_name) as file:
            offsets = (
                find_split_offsets(file, part_bytes)
                if part_bytes and file.size() > part_bytes
                else []
            )
        return [
            [offsets[0], start, end, offsets[-1]] for start, end in pairwise(offsets)
        ] or [[]]

    def _part(self, dashboard_id: int, file_name: str, borders: list[int]) -> bytes:
        with self._open(dashboard_id, file_name) as file:
            return read_split(file, *borders) if borders else file.read()

    def _blocks(self, dashboard_id: int, file_name: str) -> Iterator[bytes]:
        with self._open(dashboard_id, file_name) as file:
            while block := file.read(COPY_BLOCK_BYTES):
                yield block

    def _replace(
        self, dashboard_id: int, file_name: str, blocks: Iterable[bytes]
    ) -> None:
        if "/" in file_name or not file_name.strip("."):
            raise ValueError(
                f"{file_name!r} is not the name of a file in the folder of dashboard {dashboard_id}"
            )
        filesystem = self._location[0]
        folder = self._folder(dashboard_id)
        filesystem.create_dir(self._drafts())
        filesystem.create_dir(folder)
        staging_path = f"{self._drafts()}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(staging_path, compression=None) as stream:
            for block in blocks:
                stream.write(block)
        filesystem.move(staging_path, f"{folder}/{file_name}")


class SingleDashboardFileStore(DashboardFileStore):
    """A file store that keeps one dashboard's files directly in the root and stages writes there as hidden files."""

    @staticmethod
    def dashboard(spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with a placeholder ID for this store's dashboard."""
        return spark.range(1, numPartitions=1).toDF("dashboard_id")

    def _folder(self, dashboard_id: int) -> str:
        return self._location[1]

    def _drafts(self) -> str:
        return self._location[1]


def open_dashboard_store(
    spark: SparkSession,
    root: str,
    store_class: type[DashboardFileStore] = DashboardFileStore,
) -> DashboardFileStore:
    """Open the dashboard file store at `root`, resolving the path as a Spark reader would."""
    return store_class(
        paths.get_qualified_uri(spark, root).replace("s3a://", "s3://", 1)
    )


def _repartition_by_dashboard(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition by dashboard across all cores. The rows are so small that Spark would otherwise use a single task."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "dashboard_id", *extra_keys
    )


def _concat_json_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate JSON items into one comma-separated chunk per dashboard and batch, keeping the first item's position."""
    for batch in batches:
        offsets = pa.concat_arrays(
            [
                pa.array([0], pa.int32()),
                pc.run_end_encode(batch["dashboard_id"]).run_ends,
            ]
        )
        grouped_items = pa.ListArray.from_arrays(
            offsets, batch["text"].cast(pa.binary())
        )
        chunk_keys = batch.select(["dashboard_id", "position"]).take(offsets[:-1])
        yield chunk_keys.append_column("text", pc.binary_join(grouped_items, b","))


def _stream_json_array(chunks: Iterable[bytes]) -> Iterator[bytes]:
    yield b"["
    for index, chunk in enumerate(chunks):
        if index:
            yield b","
        yield chunk
    yield b"]"
