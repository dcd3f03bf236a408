"""Transitive closure algorithms whose iteration count is logarithmic in the length of the longest path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from musterbook.functions.numbers import coalesce_zero
from musterbook.operators.skew import allow_skew_split
from musterbook.workspace import materialize, stored


@stored
def follow_renames(aliases: DataFrame) -> DataFrame:
    """Resolve the rename chain of each unique `old_code` to its `final_code` and number of `hops`.

    Uses pointer jumping: each self-join doubles the resolved path length. Every iteration resolves at least one
    acyclic chain while any remain, so once an iteration makes no progress, the rest are flagged as cyclic in `loops`.
    """
    is_self_mapping = col("old_code") == col("new_code")
    chains_df = aliases.select(
        "old_code",
        col("new_code").alias("reached"),
        (~is_self_mapping).cast("long").alias("hops"),
        is_self_mapping.alias("done"),
    )
    unresolved_count, previous_count = None, -1
    while unresolved_count not in (0, previous_count):
        successors_df = chains_df.select(
            col("old_code").alias("reached"),
            struct("reached", "hops", "done").alias("onward"),
        )
        chains_df = materialize(
            chains_df.join(successors_df, "reached", "left").select(
                "old_code",
                coalesce("onward.reached", "reached").alias("reached"),
                (col("hops") + coalesce_zero("onward.hops")).alias("hops"),
                coalesce("onward.done", lit(True)).alias("done"),
            )
        )
        previous_count = unresolved_count
        unresolved_count = chains_df.filter(~col("done")).count()
    is_resolved = col("done")
    return chains_df.select(
        "old_code",
        when(is_resolved, col("reached")).alias("final_code"),
        when(is_resolved, col("hops").cast("int")).alias("hops"),
        (~is_resolved).alias("loops"),
    )


@stored
def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a, b` with a representative node of its connected `component`.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node maps to the node with the smallest hash
    among itself and its neighbors, and edges are remapped to these representatives until none remain. The graph
    shrinks by a constant fraction per iteration, regardless of its topology.
    """
    mapping_dfs = []
    links = materialize(links)
    while not mapping_dfs or not links.isEmpty():
        mapping_dfs.append(_merge_with_neighbors(links, seed=len(mapping_dfs)))
        links = materialize(_contract_edges(links, mapping_dfs[-1]))

    labels_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        final_labels_df = allow_skew_split(labels_df.toDF("component", "final"))
        labels_df = mapping_df.join(final_labels_df, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels_df


def _merge_with_neighbors(links: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    ]
    candidates_df = links.select(
        explode(array("a", "b")).alias("node"), least(*hashed_endpoints).alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["name"].alias("component"))


def _contract_edges(links: DataFrame, mapping_df: DataFrame) -> DataFrame:
    mapping_df = allow_skew_split(mapping_df)
    return (
        links.join(mapping_df.toDF("a", "new_a"), "a")
        .join(mapping_df.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
