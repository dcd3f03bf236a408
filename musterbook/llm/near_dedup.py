"""Near-duplicate detection: circulant MinHash, LSH banding, exact Jaccard verification and connected components.

Candidate pairs are never materialized. Documents with identical shingle sets collapse into one *node*. A bucket's
*leader* is its smallest node, and all buckets with the same leader form a *neighborhood*, whose members are compared
in one task using their full shingle sets.

A neighborhood too large for one task is partitioned into tiles, and members are first compared within each tile. This
connects a large cluster of near-duplicates at linear cost. The remaining cross-tile edges are then found exactly: a
prefix filter prunes documents that share only boilerplate, and the remaining nodes outside the largest component are
compared with every tile.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from musterbook.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    to_struct_array,
    make_text_udf,
)
from musterbook.llm.documents import (
    DOCUMENT_KEY,
    MISSING_ID,
    select_keyed_texts,
    deduplicate_by_key,
    with_struct_fields,
    join_document_results,
)
from musterbook.llm.minhash import CirculantMinHash, merge_similar, compute_shingle_sets
from musterbook.operators.graphs import connected_components
from musterbook.operators.skew import allow_skew_split
from musterbook.workspace import stored

# A document uses one tile slot per this many shingles, capped at a quarter of the tile's slots.
SHINGLES_PER_SLOT = 4096


@dataclass(frozen=True)
class NearDedupConfig:
    """Documents match if their sets of `shingle_words`-word shingles meet the Jaccard `similarity` threshold.

    The `minhash` bands must be short enough for that threshold. `tile_places`, the number of slots per tile, limits
    the work per task and does not affect the result.
    """

    similarity: float = 0.75
    shingle_words: int = 5
    minhash: CirculantMinHash = CirculantMinHash()
    tile_places: int = 256

    @property
    def exact_similarity(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator()


def mark_near_duplicates(
    documents: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the connected component's smallest `doc_id`) and `kept` (the row has that id).

    Texts are compared in full, regardless of length. Text that is null or has no words has no shingles and matches
    nothing. The similarity threshold is inclusive. Duplicate rows get identical results, and rows that share only an
    id are evaluated independently. Null ids sort last: a component with only null ids has a null `component_id`, and
    its rows are kept.

    Empty input gives empty output. Input columns with the same name as a result column are overwritten.
    """

    def build_fields(result: Column) -> Column:
        min_doc_id = result["first"]["doc"]
        component_id = nullif(min_doc_id, lit(MISSING_ID)).alias("component_id")
        return struct(
            result["n_shingles"].alias("n_shingles"),
            component_id,
            (min_doc_id == result["doc"]).alias("kept"),
        )

    return join_document_results(
        documents,
        _find_duplicate_groups(select_keyed_texts(documents), settings),
        build_fields,
    )


def remove_near_duplicates(
    documents: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per `mark_near_duplicates` component, choosing one with the smallest id."""
    groups = _find_duplicate_groups(select_keyed_texts(documents), settings)
    return deduplicate_by_key(
        documents, groups.filter(col("first") == struct(*DOCUMENT_KEY))
    )


@stored
def _find_duplicate_groups(texts: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Return each document key with its `n_shingles` and the smallest key in its component (`first`)."""
    sketches = _compute_sketches(texts, settings)
    nodes = _build_nodes(sketches, settings)
    labelled = _with_components(
        nodes.select("node", "digest", "first"),
        _find_components(nodes, texts, settings),
    )
    representatives = allow_skew_split(
        labelled.groupBy("component").agg(F.min("first").alias("first"))
    )
    by_digest = labelled.drop("first").join(representatives, "component")
    return (
        sketches.drop("buckets")
        .join(by_digest, "digest")
        .select(*DOCUMENT_KEY, "n_shingles", "first")
        .distinct()
    )


@stored
def _compute_sketches(texts: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Compute each row's `n_shingles`, shingle set `digest` and LSH `buckets`.

    An empty set gets no buckets and a digest unique to its document key.
    """

    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(batch, settings.shingle_words)
        has_shingles = np.diff(offsets) > 0
        keys = settings.minhash.band_keys(shingles, offsets)[has_shingles]
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        buckets = to_list_array(
            keys.ravel(), lengths_to_offsets(has_shingles * settings.minhash.bands)
        )
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests, pa.binary(), mask=~has_shingles),
            buckets=buckets,
        )

    sketches = with_struct_fields(
        texts,
        make_text_udf(
            sketch_batch, "n_shingles long, digest binary, buckets array<long>"
        )("text"),
    )
    return sketches.drop("text").withColumn(
        "digest", coalesce("digest", concat_ws(" ", *DOCUMENT_KEY).cast("binary"))
    )


@stored
def _build_nodes(sketches: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Assign each distinct shingle set a `node` id, its smallest document key (`first`) and slot count (`places`)."""
    n_slots = least(
        ceil(first("n_shingles") / SHINGLES_PER_SLOT),
        lit(max(settings.tile_places // 4, 1)),
    )
    distinct_sets = sketches.groupBy("digest").agg(
        F.min(struct(*DOCUMENT_KEY)).alias("first"),
        n_slots.alias("places"),
        first("buckets").alias("buckets"),
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


@stored
def _find_components(
    nodes: DataFrame, texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return the connected `component` of each `node` that has an edge."""
    members = _build_neighborhoods(
        nodes.select("node", "places", explode("buckets").alias("bucket"))
    )
    sets = _get_node_shingle_sets(
        nodes.join(members, "node", "left_semi"), texts, settings
    )
    tiled = _with_tiles(members, settings)
    within_tile_tasks = tiled.select(
        "node", col("node").alias("component"), array("leader", "tile").alias("task")
    )
    labels = connected_components(
        _find_verified_edges(within_tile_tasks, sets, settings)
    )

    unresolved = _filter_unresolved_neighborhoods(
        _with_components(tiled.filter(col("tiles") > 1), labels)
    )
    if unresolved.isEmpty():
        return labels
    cross_tile_tasks = _build_comparison_tasks(
        _refine_neighborhoods(unresolved, sets, settings), settings
    )
    component_mapping = connected_components(
        _find_verified_edges(cross_tile_tasks, sets, settings)
    )
    all_labels = labels.union(unresolved.select("node", "component")).distinct()
    merged = all_labels.join(
        component_mapping.toDF("component", "merged"), "component", "left"
    )
    return merged.select("node", coalesce("merged", "component").alias("component"))


@stored
def _build_neighborhoods(entries: DataFrame) -> DataFrame:
    """Return the entries of every `bucket` with multiple nodes, deduplicated per bucket `leader`."""
    node_ranges = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    leaders = allow_skew_split(
        node_ranges.filter(col("leader") < col("last")).drop("last")
    )
    return entries.join(leaders, "bucket").drop("bucket").distinct()


@stored
def _get_node_shingle_sets(
    nodes: DataFrame, texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Compute the full shingle set of each given node."""
    shingle_udf = make_text_udf(
        lambda batch: to_list_array(
            *compute_shingle_sets(batch, settings.shingle_words)
        ),
        "array<long>",
    )
    node_texts = (
        texts.join(nodes.select("node", "first.*"), list(DOCUMENT_KEY))
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return node_texts.select("node", shingle_udf("text").alias("shingles"))


@stored
def _with_tiles(members: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Add the number of `tiles` each neighborhood needs, and assign each member to a `tile` by hash."""
    tile_counts = members.groupBy("leader").agg(
        ceil(F.sum("places") / settings.tile_places).alias("tiles")
    )
    return members.join(allow_skew_split(tile_counts), "leader").withColumn(
        "tile", pmod(xxhash64("leader", "node"), "tiles")
    )


def _find_verified_edges(
    members: DataFrame, sets: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Compare the members of each `task` and return only the component edges `a, b` needed to connect similar nodes."""

    def verify_candidates(candidates: pa.Table) -> pa.Table:
        shingle_sets = candidates["shingles"].combine_chunks()
        shingles = shingle_sets.flatten().to_numpy()
        offsets = lengths_to_offsets(shingle_sets.value_lengths().to_numpy())
        old_labels = candidates["component"].to_numpy()
        new_labels = merge_similar(
            shingles, offsets, old_labels, settings.exact_similarity
        )
        return pa.table(
            {
                "a": new_labels[new_labels != old_labels],
                "b": old_labels[new_labels != old_labels],
            }
        )

    return (
        members.join(sets, "node")
        .drop("node")
        .groupBy("task")
        .applyInArrow(verify_candidates, "a long, b long")
    )


@stored
def _filter_unresolved_neighborhoods(members: DataFrame) -> DataFrame:
    """Return the members of neighborhoods that still span multiple components."""
    neighborhood_stats = members.groupBy("leader").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return members.join(
        allow_skew_split(neighborhood_stats.filter("mixed")), "leader", "left_semi"
    )


@stored
def _refine_neighborhoods(
    members: DataFrame, sets: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Shrink neighborhoods by prefix filtering, without losing any edges.

    Neighborhoods with at most two tiles are left unchanged, as comparing them directly is cheaper.
    """
    node_cols = ["node", "places", "component"]
    is_small = col("tiles") <= 2
    filtered = _build_neighborhoods(
        _build_prefix_buckets(
            members.filter(~is_small).select(node_cols).distinct(), sets, settings
        )
    )
    return filtered.unionByName(
        members.filter(is_small).select("leader", *node_cols)
    ).distinct()


@stored
def _build_prefix_buckets(
    nodes: DataFrame, sets: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Bucket nodes so that any two similar nodes in different components share a bucket.

    Uses prefix filtering (Chaudhuri et al., 2006): under any global ordering, similar sets share one of their first
    `n - ceil(similarity * n) + 1` shingles. Shingles unique to one component sort first and need no bucket. The rest
    follow in ascending order of frequency.
    """
    shingles = nodes.join(sets, "node").withColumn("size", F.size("shingles"))
    shingles = shingles.select(
        "node", "places", "component", "size", explode("shingles").alias("bucket")
    )
    shingle_stats = shingles.groupBy("bucket").agg(
        count("*").alias("holders"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(asc_nulls_first("holders"), "bucket")
    )
    ranked = shingles.join(
        allow_skew_split(shingle_stats.filter("mixed")), "bucket", "left"
    ).withColumn("rank", rank)
    threshold = settings.exact_similarity
    size = col("size").cast("long")
    in_prefix = (
        size - col("rank") + 1
    ) * threshold.denominator >= size * threshold.numerator
    return ranked.filter(col("mixed") & in_prefix).select(
        "node", "places", "component", "bucket"
    )


@stored
def _build_comparison_tasks(members: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Build one `task` per pair of a neighborhood tile and a tile of the members outside its largest component."""
    component_sizes = members.groupBy("leader", "component").count()
    largest = allow_skew_split(
        component_sizes.groupBy("leader").agg(
            F.max(struct("count", "component"))["component"].alias("main")
        )
    )
    other_members = (
        allow_skew_split(members.join(largest, "leader"))
        .filter(col("component") != col("main"))
        .drop("main")
    )
    all_members, other_members = (
        _with_tiles(df, settings) for df in (members, other_members)
    )

    def replicate_per_tile(df: DataFrame, other_df: DataFrame) -> DataFrame:
        tile_counts = allow_skew_split(
            other_df.select("leader", col("tiles").alias("other_tiles")).distinct()
        )
        other_tile = explode(sequence(lit(0).cast("long"), col("other_tiles") - 1))
        return df.join(tile_counts, "leader").withColumn("other_tile", other_tile)

    left_tasks = replicate_per_tile(all_members, other_members).select(
        "node", "component", array("leader", "tile", "other_tile")
    )
    right_tasks = replicate_per_tile(other_members, all_members).select(
        "node", "component", array("leader", "other_tile", "tile")
    )
    return left_tasks.union(right_tasks).toDF("node", "component", "task").distinct()


def _with_components(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
