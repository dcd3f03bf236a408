"""Test sketch-based estimates and sampling against exact results."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, product
from random import Random

import pytest

from musterbook.operators.card_audits import draw_audit_sample
from musterbook.operators.presence import get_presence_records
from musterbook.plans.quality.jobs import (
    approx_load_delay_quantiles,
    timecard_audit_sample,
)
from musterbook.plans.workforce.jobs import (
    approx_distinct_workers,
    approx_shared_workforce,
)
from musterbook.settings import DEFAULT_RUN
from musterbook.sources.tables import Tables
from tests.builders import at, make_timecard, write_tables
from tests.compare import assert_same_rows, query_reference_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write more workers than a sketch can count exactly, partially overlapping workforces and one worker at every facility."""
    rng = Random(0)
    timecards = [
        make_timecard(
            n // 2, rng.randint(-20, 20), "BIG", loaded_at=at(21, rng.expovariate(0.02))
        )
        for n in range(40_000)
    ]
    timecards += [
        make_timecard(50_000 + 3 * site + n, facility=f"S{site}")
        for site in range(40)
        for n in range(40)
    ]
    timecards += [
        make_timecard(0, facility=f"{prefix}{site}")
        for prefix in "ST"
        for site in range(40)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), timecard=timecards)


@pytest.fixture(params=["messy_dir", "sample_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_worker_counts_are_within_tolerance_and_day_counts_exact_at_all_cube_levels(
    spark, data_dir
):
    workers, days = defaultdict(set), defaultdict(set)
    for row in query_reference_rows("attributable_cards", data_dir):
        for group in product(
            [row["facility_id"], None], [row["fecha"].replace(day=1), None]
        ):
            workers[group].add(row["employee_id"])
            days[group].add(row["fecha"])

    estimates = approx_distinct_workers(spark, data_dir).collect()
    assert len(estimates) == len(workers)
    assert {
        (facility, month): day_count for facility, month, day_count, _ in estimates
    } == {group: len(dates) for group, dates in days.items()}
    for facility, month, _, estimate in estimates:
        assert estimate == pytest.approx(len(workers[facility, month]), rel=0.05)


def test_delay_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    delays = defaultdict(list)
    for row in query_reference_rows("flat_cards", data_dir):
        if row["applied_for"]:
            delays[row["facility_id"]].append(
                (row["loaded_at"] - row["applied_for"]) / timedelta(hours=1)
            )

    estimates = approx_load_delay_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(delays)
    for facility, count, min_delay, *quantiles, max_delay in estimates:
        sorted_delays = sorted(delays[facility])
        assert (count, min_delay, max_delay) == (
            len(sorted_delays),
            sorted_delays[0],
            sorted_delays[-1],
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = math.floor((probability - 0.002) * count) - 1
            high = math.ceil((probability + 0.002) * count)
            assert (
                sorted_delays[max(low, 0)]
                <= estimate
                <= sorted_delays[min(high, count - 1)]
            )


def test_shared_workforce_finds_all_similar_pairs_with_exact_jaccard_similarity(
    spark, data_dir
):
    workforces = defaultdict(set)
    for row in query_reference_rows("attributable_cards", data_dir):
        workforces[row["facility_id"]].add(row["employee_id"])
    pairs = [
        (
            a,
            b,
            len(workers_a),
            len(workers_b),
            len(workers_a & workers_b) / len(workers_a | workers_b),
        )
        for (a, workers_a), (b, workers_b) in combinations(
            sorted(workforces.items()), 2
        )
    ]
    actual = collect_sorted_rows(approx_shared_workforce(spark, data_dir))
    assert actual and actual == [pair for pair in pairs if pair[-1] >= 0.5]


def test_audit_sample_is_unbiased_with_correct_stratum_sizes_and_weights(
    spark, data_dir
):
    ids_by_stratum = defaultdict(set)
    samples_by_stratum = defaultdict(list)
    for row in query_reference_rows("present_cards", data_dir):
        if row["facility_id"] is not None:
            ids_by_stratum[row["facility_id"], row["fecha"].replace(day=1)].add(
                row["timecard_id"]
            )
    for row in timecard_audit_sample(spark, data_dir).collect():
        samples_by_stratum[row.facility_id, row.month_start].append(row)

    assert samples_by_stratum.keys() == ids_by_stratum.keys()
    relative_ranks = []
    for stratum, rows in samples_by_stratum.items():
        ids, sample_size = sorted(ids_by_stratum[stratum]), min(
            len(ids_by_stratum[stratum]), 20
        )
        assert sorted(row.draw_no for row in rows) == list(range(1, sample_size + 1))
        assert len({row.timecard_id for row in rows}) == sample_size
        assert {(row.stratum_cards, row.weight) for row in rows} == {
            (len(ids), len(ids) / sample_size)
        }
        relative_ranks += [
            (ids.index(row.timecard_id) + 0.5) / len(ids) for row in rows
        ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(0.5, abs=0.03)


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, messy_dir):
    presence_df = get_presence_records(
        Tables.from_folder(spark, messy_dir), DEFAULT_RUN
    )
    sample_df = draw_audit_sample(presence_df, size=3, seed=1)
    assert_same_rows(
        draw_audit_sample(
            presence_df.union(presence_df).repartition(5), size=3, seed=1
        ),
        sample_df,
    )
    assert collect_sorted_rows(
        draw_audit_sample(presence_df, size=3, seed=2)
    ) != collect_sorted_rows(sample_df)
