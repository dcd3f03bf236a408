"""Tests for query plan properties that determine scalability on large and skewed data."""

from __future__ import annotations

import re
from itertools import combinations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from musterbook.operators.presence import join_assignments
from musterbook.operators.skew import (
    rebalance_by_keys,
    prepare_lookup_table,
    self_join_within_groups,
    allow_skew_split,
    tiled_join,
)
from musterbook.plans.catalog import get_all_jobs
from musterbook.settings import DEFAULT_RUN
from musterbook.sources import snapshot_json
from musterbook.sources.tables import Tables
from musterbook.streaming.headcounts import (
    extract_present_day_sets,
    extract_rostered_day_sets,
)
from tests.builders import (
    make_assignment,
    make_timecard,
    make_detail,
    make_df,
    march_date,
    make_request,
    make_schedule,
    write_rows,
    write_tables,
)
from tests.compare import collect_sorted_rows

JOBS = get_all_jobs()


@pytest.fixture
def large(spark) -> SparkSession:
    """Return a session that simulates large inputs by disabling auto-broadcast and lowering the AQE skew thresholds."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.maxMetadataStringLength": "5000",
        "spark.sql.shuffle.partitions": "40",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def make_skewed_df(session: SparkSession, hot_key: int | None = 0) -> DataFrame:
    df = session.range(0, 90_000, numPartitions=12)
    return df.withColumn(
        "key", when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    )


def get_largest_partition_share(df: DataFrame) -> float:
    partition_ids = df.select("*", spark_partition_id().alias("task")).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_rebalance_splits_hot_key_across_partitions(large):
    assert (
        get_largest_partition_share(rebalance_by_keys(make_skewed_df(large), "key"))
        < 0.1
    )


def test_join_to_aggregate_splits_hot_key_only_with_allow_skew_split(large):
    df = make_skewed_df(large)
    counts_df = df.groupBy("key").count()
    assert get_largest_partition_share(df.join(counts_df, "key")) > 0.33
    assert (
        get_largest_partition_share(df.join(allow_skew_split(counts_df), "key")) < 0.1
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_row_limit(spark, plan_of, limit, join):
    assert join in plan_of(
        spark.range(3).join(prepare_lookup_table(spark.range(10), limit), "id")
    )


def test_null_assignment_keys_are_salted_and_never_match(large):
    large.conf.set("spark.sql.adaptive.enabled", "false")
    timecards_df = make_skewed_df(large, hot_key=None).toDF(
        "timecard_id", "assignment_id"
    )
    salt_collisions_df = timecards_df.select(
        xxhash64("timecard_id").alias("id"), lit(True).alias("matched")
    )
    joined_df = join_assignments(timecards_df, salt_collisions_df, ["timecard_id"])
    assert get_largest_partition_share(joined_df) < 0.1
    assert joined_df.filter("matched").isEmpty()


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
def test_self_join_returns_all_pairs_and_distributes_large_groups(
    large, broadcast_threshold
):
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    groups = {"large": range(120), "small": range(2), "single": range(1)}
    members_df = make_df(
        large,
        "name member",
        [(name, member) for name in groups for member in groups[name]],
    )
    pairs_df = self_join_within_groups(members_df, ["name"], "member", tile_members=4)
    expected = [
        (name, *pair) for name in groups for pair in combinations(groups[name], 2)
    ]
    assert (
        collect_sorted_rows(
            pairs_df.select("name", col("a.member").alias("a"), "b.member")
        )
        == expected
    )
    assert get_largest_partition_share(pairs_df) < 0.25


def test_tiled_join_distributes_high_fanout_key_across_partitions(large):
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    left_df, right_df = (
        large.range(200).selectExpr(f"id AS {side}", "if(id < 190, 0, id) AS key")
        for side in "ab"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_members=4)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert get_largest_partition_share(joined_df) < 0.25


def test_micro_batch_distributes_skewed_assignment_and_detail_keys(
    large, tmp_path, plan_of
):
    static_tables = {
        "employee_schedule": [make_assignment(i) for i in range(3000)],
        "staff_requirement": [
            make_request(make_detail(i, schedule=i)) for i in range(3000)
        ],
        "shift_schedule": [make_schedule(0)],
    }
    tables = Tables.from_folder(large, write_tables(tmp_path, **static_tables))
    batch_df = make_skewed_df(large).selectExpr(
        "id", "key % 3000 AS key", "DATE '2026-03-02' AS day"
    )
    batch_df = batch_df.selectExpr(
        "struct(id AS employee_id, 'A' AS facility_id, key AS assignment_id, day AS fecha) AS card",
        """struct(id AS person_id, string(key) AS staff_requirement_detail_id, day AS from_date, day AS to_date,
                  CAST(NULL AS timestamp_ntz) AS deleted_at) AS booking""",
    )
    for day_sets_df in (
        extract_present_day_sets(batch_df, tables, DEFAULT_RUN),
        extract_rostered_day_sets(batch_df, tables, DEFAULT_RUN),
    ):
        assert not re.findall("Broadcast|Python|Arrow", plan_of(day_sets_df))
        assert get_largest_partition_share(day_sets_df) < 0.1


@pytest.mark.parametrize("renames", [None, {"OLD": "A"}])
@pytest.mark.parametrize("name", ["coverage_report_active", "facility_recode_merged"])
def test_facility_filter_is_applied_before_first_shuffle(
    large, sample_dir, plan_of, name, renames
):
    plan = plan_of(
        JOBS[name](large, sample_dir, facilities=["A", "B"], renames=renames)
    )
    scan_stages = [
        stage
        for stage in plan.split("Exchange")
        if re.search("(timecard|requirement).parquet", stage)
    ]
    assert len(scan_stages) >= 3
    assert all(
        re.search(r"LeftSemi|facility\S* IN \(|\) IN \(", stage)
        for stage in scan_stages
    )


def test_attendance_scans_timecards_once(large, sample_dir, plan_of):
    assert (
        plan_of(JOBS["roster_attendance"](large, sample_dir)).count("timecard.parquet")
        == 1
    )


def test_report_uses_predicate_pushdown_and_column_pruning(large, sample_dir, plan_of):
    plan = plan_of(JOBS["coverage_report"](large, sample_dir, facilities=["A", "B"]))
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "timecard.parquet" in line
    ]
    assert "GreaterThanOrEqual(applied_for,2026-01-01T00:00)" in scan
    assert "punches:array<struct<facility_id:string>>" in scan and "note" not in scan
    assert "In(facility, [A,B])" in plan


def test_timecard_partitions_outside_period_are_pruned(spark, tmp_path):
    timecard_dir = tmp_path / "timecard.parquet"
    write_rows(
        timecard_dir / "applied_day=2026-03-31/part.parquet",
        "timecard",
        [make_timecard(day=31)],
    )
    write_rows(tmp_path / "employee_schedule.parquet", "employee_schedule", [])
    # This file is intentionally corrupt, so the job fails if its partition is read.
    (timecard_dir / "applied_day=2026-03-30").mkdir()
    (timecard_dir / "applied_day=2026-03-30/part.parquet").write_text("not Parquet")
    assert (
        JOBS["presence"](
            spark, str(tmp_path), DEFAULT_RUN.since(march_date(31))
        ).count()
        == 1
    )


@pytest.mark.parametrize("name", ["worst_covered_facilities", "timecard_audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(large, sample_dir, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(JOBS[name](large, sample_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "coverage_report_active",
        "coverage_trend",
        "history_reconciliation",
        "peak_on_site",
        "roster_attendance",
        "roster_as_of",
        "roster_double_bookings",
        "rolling_active_workers",
        "timecard_funnel",
        "workforce_retention",
    ],
)
def test_plans_avoid_broadcasts_cross_joins_single_partitions_and_python_udfs(
    large, sample_dir, plan_of, name
):
    assert not re.findall(
        r"Broadcast|Cartesian|SinglePartition|Python|Arrow",
        plan_of(JOBS[name](large, sample_dir)),
    )


def test_filtering_snapshot_rows_parses_json_once(large, sample_dir, plan_of):
    df = snapshot_json.read_rows(Tables.from_folder(large, sample_dir).snapshot_file)
    plan_nodes = plan_of(df.filter("data_end IS NOT NULL AND facility_id = 'A'")).split(
        "+- "
    )
    assert sum("from_json" in node for node in plan_nodes) == 1
