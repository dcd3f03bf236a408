"""Distributed sorting and running totals that spread groups of any size across many partitions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from musterbook.llm.batches import is_run_start
from musterbook.llm.documents import temp_column_name
from musterbook.workspace import materialize


def range_sort(df: DataFrame, *columns: str) -> DataFrame:
    """Sort globally by range partitioning. The source partition id breaks ties, so equal keys can span partitions."""
    source_partition_col = temp_column_name()
    partitioned = df.withColumn(
        source_partition_col, spark_partition_id()
    ).repartitionByRange(*columns, source_partition_col)
    return partitioned.drop(source_partition_col).sortWithinPartitions(*columns)


def running_totals(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    keep: Sequence[str],
    **weights: Column,
) -> DataFrame:
    """Return the `group` and `keep` columns with the inclusive cumulative sum of each non-negative weight per group.

    A window function would sort a whole group in one task. Instead, each partition computes its local cumulative sums
    and then adds the totals of the preceding partitions. These offsets are broadcast (one row per partition plus one
    per `group` value), so `group` must be an integer column of bounded cardinality.
    """
    weight_cols = (weight.cast("long").alias(name) for name, weight in weights.items())
    ordered = range_sort(df, group, *order).select(
        group, *keep, spark_partition_id().alias("range"), *weight_cols
    )
    local_sums = materialize(
        ordered.mapInArrow(partial(_accumulate, group, list(weights)), ordered.schema)
    )

    preceding_window = (
        Window.partitionBy(group)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_totals = local_sums.groupBy(group, "range").agg(
        *(F.max(name).alias(name) for name in weights)
    )
    offset = struct(
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in weights
        )
    )
    offsets = broadcast(partition_totals.select(group, "range", offset.alias("offset")))
    global_sums = ((col(name) + col("offset")[name]).alias(name) for name in weights)
    return local_sums.join(offsets, [group, "range"]).select(group, *keep, *global_sums)


def _accumulate(
    group: str, weights: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_group = None
    last_totals = dict.fromkeys(weights, 0)
    for batch in filter(len, batches):
        columns = dict(zip(batch.schema.names, batch.columns))
        groups = batch[group].to_numpy()
        group_starts = np.maximum.accumulate(
            np.arange(len(batch)) * is_run_start(groups)
        )
        for name in weights:
            values = batch[name].to_numpy()
            sums = values.cumsum()
            columns[name] = (
                sums
                - (sums - values)[group_starts]
                + last_totals[name] * (groups == last_group)
            )
            last_totals[name] = columns[name][-1]
        last_group = groups[-1]
        yield pa.record_batch(columns, schema=batch.schema)
