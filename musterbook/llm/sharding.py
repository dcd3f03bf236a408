"""Partition documents into byte-balanced shards of similar documents, using a k-d tree over their metadata.

The tree is built one level at a time, and each leaf is a shard. A node covers `leaves` consecutive shards starting at
shard `node`. It is split along its widest dimension at the exact weighted median, found with a distributed sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    log,
    octet_length,
    replace,
    shiftright,
    struct,
    when,
    xxhash64,
)

from musterbook.llm.documents import text_bytes, temp_column_name, with_struct_fields
from musterbook.llm.ordering import running_totals, range_sort
from musterbook.operators.skew import allow_skew_split
from musterbook.workspace import materialize, stored

# Each level's splits are broadcast with one row per node, so this also limits the broadcast size.
MAX_SHARDS = 1 << 20
GROUP_SHARE = 0.05
WHOLE_GROUP_SENTINEL = -(1 << 63)
TEXT_DIMENSIONS = ("log_size", "log_line_length", "bytes_per_char")


def with_text_metadata(documents: DataFrame) -> DataFrame:
    """Add the default input columns for `assign_shards`: `size` (UTF-8 bytes + 1), `text_hash` and `TEXT_DIMENSIONS`.

    All are derived from the text alone, so identical texts map to the same point. Null text is treated as empty.
    """
    text = coalesce("text", lit(""))
    size = length(text_bytes()).cast("long") + 1
    n_lines = size - octet_length(replace(text, lit("\n")))
    dimensions = dict(
        zip(
            TEXT_DIMENSIONS, (log(size), log(size / n_lines), size / (length(text) + 1))
        )
    )
    return documents.withColumns(
        {"size": size, "text_hash": xxhash64(text), **dimensions}
    )


def assign_shards(
    documents: DataFrame,
    target_bytes: int | None = None,
    shards: int | None = None,
    dimensions: Sequence[str] = TEXT_DIMENSIONS,
    size: str = "size",
    group: str = "text_hash",
) -> DataFrame:
    """Add a zero-based `shard` id and `slot`, the consecutive zero-based row number within each shard.

    Specify exactly one of `target_bytes` and `shards`. `dimensions` are numeric columns; a node's widest dimension is
    the one where it spans the largest fraction of the global range. Null and non-finite values sort first, and null
    or negative sizes count as 0. Rows with the same `group` and dimensions go to the same shard, unless their total
    size exceeds both 5% of a shard and the largest row, in which case they are split by `doc_id`. Rows that also
    share an id are never separated. Small inputs may leave some shards empty.
    Empty input returns no rows, and input columns with the same name as an output are overwritten.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("give either target_bytes or shards")
    rows = documents.select(
        struct("*").alias("row"),
        array(
            *(_finite_or_null(col(name).cast("double")) for name in dimensions)
        ).alias("point"),
        xxhash64(group).alias("group"),
        xxhash64("doc_id").alias("member"),
        greatest(col(size).cast("long"), lit(0)).alias("weight"),
    )
    total_weight, max_weight, extents = rows.agg(
        F.sum("weight"), F.max("weight"), _extents([1.0] * len(dimensions))
    ).first()
    if shards is None:
        shards = math.ceil((total_weight or 1) / target_bytes)
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"{shards} shards are not between 1 and {MAX_SHARDS}")

    root = {"node": lit(0), "leaves": lit(shards)}
    points = _build_weighted_points(
        rows, max(GROUP_SHARE * (total_weight or 0) / shards, max_weight or 0)
    ).withColumns(root)
    level_splits: list[DataFrame] = []
    for _ in range((shards - 1).bit_length()):
        level_splits.append(
            _compute_splits(
                reduce(_assign_to_children, level_splits, points),
                [extent or 1.0 for extent in extents],
            )
        )

    assigned = reduce(_assign_to_children, level_splits, rows.withColumns(root))
    numbered = running_totals(
        assigned, "node", ["group", "member"], ["row"], count=lit(1)
    )
    temp_col = temp_column_name()
    assignment = struct(col("node").alias("shard"), (col("count") - 1).alias("slot"))
    return with_struct_fields(
        numbered.select("row.*", assignment.alias(temp_col)), col(temp_col)
    ).drop(temp_col)


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write rows to `<output_dir>/shard=<number>/`, with files and rows in slot order. `output_dir` must not exist."""
    range_sort(assigned, "shard", "slot").write.partitionBy("shard").parquet(output_dir)


@stored
def _build_weighted_points(rows: DataFrame, max_group_weight: float) -> DataFrame:
    """Aggregate rows into one weighted point per group, or one per member for groups over `max_group_weight`."""
    group_weights = rows.groupBy("group").agg(F.sum("weight").alias("group_weight"))
    oversized_groups = allow_skew_split(
        group_weights.filter(col("group_weight") > max_group_weight)
    )
    member = when(col("group_weight").isNotNull(), col("member")).otherwise(
        WHOLE_GROUP_SENTINEL
    )
    joined = allow_skew_split(rows.drop("row").join(oversized_groups, "group", "left"))
    return joined.groupBy("point", "group", member.alias("member")).agg(
        F.sum("weight").alias("weight")
    )


@stored
def _compute_splits(points: DataFrame, scales: list[float]) -> DataFrame:
    """Compute each non-leaf node's split `axis` and `cut`, the sort key of the first point in its right child.

    An odd number of leaves can't be halved, so the weight is split in proportion to each child's leaf count.
    """
    points = points.filter(col("leaves") > 1)
    nodes = points.groupBy("node").agg(
        F.sum("weight").alias("total"), _extents(scales).alias("extents")
    )
    widest_axis = (array_position("extents", array_max("extents")) - 1).cast("int")
    nodes = broadcast(
        materialize(nodes.select("node", "total", widest_axis.alias("axis")))
    )

    keyed_points = points.join(nodes, "node").withColumn("cut", _axis_sort_key())
    cumulative = running_totals(
        keyed_points,
        "node",
        ["cut"],
        ["leaves", "cut", "weight"],
        through=col("weight"),
    )
    left_weight = col("total") * (shiftright("leaves", 1) / col("leaves"))
    right_points = cumulative.join(nodes, "node").filter(
        col("through") - col("weight") / 2 >= left_weight
    )
    return right_points.groupBy("node", "axis").agg(F.min("cut").alias("cut"))


def _assign_to_children(points: DataFrame, cuts: DataFrame) -> DataFrame:
    """Assign each point to its node's left or right child based on the split. Points in leaf nodes are unchanged."""
    is_right = col("cut").isNull() | (_axis_sort_key() >= col("cut"))
    left_leaves = shiftright("leaves", 1)
    child = {
        "node": when(is_right, col("node") + left_leaves).otherwise(col("node")),
        "leaves": when(is_right, col("leaves") - left_leaves).otherwise(left_leaves),
    }
    return (
        points.join(broadcast(cuts), "node", "left")
        .withColumns(child)
        .drop("axis", "cut")
    )


def _axis_sort_key() -> Column:
    return struct(
        coalesce(get("point", "axis"), lit(-math.inf)).alias("value"), "group", "member"
    )


def _extents(scales: list[float]) -> Column:
    values = [col("point")[axis] / scale for axis, scale in enumerate(scales)]
    return array(*(coalesce(F.max(value) - F.min(value), lit(0.0)) for value in values))


def _finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < math.inf, value)
