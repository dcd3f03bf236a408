from __future__ import annotations

import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, get, lit

from musterbook.llm.ordering import running_totals
from musterbook.llm.sharding import (
    TEXT_DIMENSIONS,
    assign_shards,
    with_text_metadata,
    write_shards,
)
from tests.llm.corpora import (
    assert_same_records,
    documents,
    make_edge_case_documents,
    generate_text,
    collect_checked_rows,
    table,
)

ADDED_COLUMNS = ("size", "text_hash", *TEXT_DIMENSIONS, "shard", "slot")


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_running_totals_continue_across_tasks_and_batches(spark, small_batches):
    rows = [(i % 7 // 4, i, i % 5) for i in range(3000)]
    input_df = table(spark, rows, group=pa.int64(), place=pa.int64(), weight=pa.int64())
    actual_df = running_totals(
        input_df, "group", ["place"], ["place"], total=col("weight")
    )
    totals, expected = [0, 0], []
    for group, position, weight in rows:
        totals[group] += weight
        expected.append((group, position, totals[group]))
    assert_same_records(map(tuple, actual_df.collect()), expected)


def test_shards_are_balanced_and_only_hot_key_is_split(spark, small_batches):
    rng = random.Random(1)
    hot_text = generate_text(rng, 40)
    other_texts = [
        generate_text(rng, rng.randint(1, 60), "ka lé mi. ren").replace(".", "\n")
        for _ in range(700)
    ]
    texts = other_texts * 2 + [hot_text] * 700
    metadata_df = with_text_metadata(documents(spark, list(enumerate(texts))))
    shards = group_by_shard(
        collect_checked_rows(assign_shards(metadata_df, shards=5), *ADDED_COLUMNS)
    )
    sizes = [sum(row.size for row in shards[shard]) for shard in range(5)]
    assert sum(sizes) == sum(len(text.encode()) + 1 for text in texts) and max(
        sizes
    ) < 1.03 * min(sizes)
    text_shard_pairs = {
        (row.text, shard)
        for shard, shard_rows in shards.items()
        for row in shard_rows
        if row.text != hot_text
    }
    assert len(text_shard_pairs) == len(set(texts)) - 1


def test_each_node_is_split_along_its_widest_dimension(spark, tmp_path):
    # After the first split on x, the lower half varies most in y and the upper half varies most in x.
    points = [(0, 0), (1, 10), (2, 1), (3, 9), (10, 5), (12, 4), (18, 5), (20, 4)]
    rows = [(doc_id, x, y, 10) for doc_id, (x, y) in enumerate(points)]
    metadata_df = table(
        spark, rows, doc_id=pa.int64(), x=pa.float64(), y=pa.int32(), size=pa.int64()
    )
    assigned_df = assign_shards(
        metadata_df, target_bytes=21, dimensions=["x", "y"], group="doc_id"
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    shards = group_by_shard(spark.read.parquet(str(tmp_path / "shards")).collect())
    assert [{row.doc_id for row in shards[shard]} for shard in range(4)] == [
        {0, 2},
        {1, 3},
        {4, 5},
        {6, 7},
    ]


def test_assigns_shards_to_edge_case_rows_with_null_or_non_finite_dimensions(spark):
    rows = make_edge_case_documents()
    edge_case_value = get(
        lit([math.nan, math.inf, 1.0]), (col("doc_id") % 4).cast("int")
    )
    metadata_df = with_text_metadata(documents(spark, rows)).withColumn(
        "log_line_length", edge_case_value
    )
    actual = collect_checked_rows(assign_shards(metadata_df, shards=8), *ADDED_COLUMNS)
    assert_same_records(((row.doc_id, row.text) for row in actual), rows)
    assert set(group_by_shard(actual)) <= set(range(8)) and {
        row.size for row in actual if not row.text
    } == {1}


def test_handles_empty_input_and_requires_shard_count_or_target_size(spark):
    empty_df = with_text_metadata(documents(spark, []))
    assert collect_checked_rows(assign_shards(empty_df, shards=2), *ADDED_COLUMNS) == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(empty_df)
