"""Mitigate data skew so that a hot key (facility, person, detail or dashboard) doesn't overload a single task."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from musterbook.workspace import materialize

MAX_BROADCAST_ROWS = 1_000_000
SHUFFLE_PARTITIONS_UPPER_BOUND = 1 << 24
MEMBERS_PER_TILE = 256
MIN_TASK_ROWS, TASK_ROWS = 1_000, 500_000


def allow_skew_split(rows: DataFrame) -> DataFrame:
    """Wrap a join's input or output so that adaptive query execution (AQE) can split its skewed partitions.

    Spark splits a skewed join only if each side comes straight from a shuffle and nothing downstream relies on its
    partitioning. A side that was just aggregated by the join key breaks the first condition, an aggregation by that
    key after the join the second. This `coalesce` moves no data; it only hides the partitioning from the planner.
    """
    return rows.coalesce(SHUFFLE_PARTITIONS_UPPER_BOUND)


def prepare_lookup_table(
    rows: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize the lookup side of a join and hint a broadcast or sort-merge join based on its row count.

    Use this when Spark's size estimates are unreliable. It estimates parsed snapshots from their compressed file
    size and would broadcast them, while it overestimates join results and would shuffle all timecards to join them.
    """
    materialized = materialize(rows)
    return materialized.hint(
        "broadcast" if materialized.count() <= max_broadcast_rows else "merge"
    )


def rebalance_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Colocate rows with equal keys, splitting hot keys across as many partitions as their size requires.

    Shuffling on a hash of the keys rather than the keys themselves means a downstream aggregation keeps its final
    step and doesn't prevent the split.
    """
    return (
        rows.withColumn("key_hash", xxhash64(*keys))
        .hint("rebalance", "key_hash")
        .drop("key_hash")
    )


def compute_partition_count(rows: DataFrame) -> int:
    """Count `rows` and return the partitions needed for at most about `TASK_ROWS` each, or more to use idle cores."""
    row_count = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(row_count / TASK_ROWS), min(ceil(row_count / MIN_TASK_ROWS), num_cores), 1
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys` into partitions of bounded size. `rows` is read twice, so materialize it first.

    Use this before aggregating by high-cardinality keys. Map-side aggregation would save nothing there, but would
    hold a whole input split, uncompressed, in one hash table.
    """
    return rows.repartition(compute_partition_count(rows), *keys)


def repartition_by_key_range(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by `keys` into partitions of bounded size. `rows` is read three times, so materialize it first.

    This single shuffle serves both an aggregation by the keys and a write partitioned by the first key.
    """
    return rows.repartitionByRange(compute_partition_count(rows), *keys)


def self_join_within_groups(
    rows: DataFrame,
    group: list[str],
    member_col: str,
    tile_members: int = MEMBERS_PER_TILE,
) -> DataFrame:
    """Self-join `rows` to produce all pairs of members in each group. Use this when the output is itself pairwise.

    Returns the `group` columns and structs `a` and `b` of the other columns, with `a.<member_col>` the smaller.
    Single-row groups are dropped before the join. Large groups are salted into tiles of about `tile_members` rows,
    each joined to the full group under its own join key, which distributes the pairs across the cluster.
    """
    payload = struct(*(name for name in rows.columns if name not in group))
    group_sizes = rows.groupBy(*group).count().filter(col("count") > 1)
    tile_counts = group_sizes.select(
        *group, F.ceil(col("count") / tile_members).alias("tiles")
    )
    members = rows.join(allow_skew_split(tile_counts), group)
    left, right = (
        members.select(*group, "tiles", payload.alias(side)) for side in "ab"
    )
    return _join_tiles(left, right, group, col("a")[member_col]).filter(
        col("a")[member_col] < col("b")[member_col]
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    tile_members: int = MEMBERS_PER_TILE,
) -> DataFrame:
    """Run a salted inner join for many-to-many keys, splitting `left` into tiles as in `self_join_within_groups`.

    AQE detects skew from the size of a join's inputs, so it never splits a key that is skewed only in the output.
    """
    tile_counts = allow_skew_split(
        left.groupBy(*keys).agg(F.ceil(count("*") / tile_members).alias("tiles"))
    )
    return _join_tiles(
        left.join(tile_counts, keys),
        right.join(tile_counts, keys),
        keys,
        struct(*left.columns),
    )


def _join_tiles(
    left: DataFrame, right: DataFrame, keys: list[str], salt_source: Column
) -> DataFrame:
    """Join on `keys` plus a salt, hashing left rows by `salt_source` and replicating right rows to all `tiles`."""
    salt = pmod(xxhash64(salt_source), col("tiles"))
    all_salts = explode(sequence(lit(0).cast("long"), col("tiles") - 1))
    # The output is far larger than the inputs. Pin the partition count and join strategy so that Spark doesn't
    # choose them from the input sizes.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = (
        left.withColumn("tile", salt)
        .drop("tiles")
        .repartition(num_partitions, *keys, "tile")
    )
    right = right.withColumn("tile", all_salts).drop("tiles")
    return left.hint("shuffle_hash").join(right, [*keys, "tile"]).drop("tile")
