"""Test that the models beat naive baselines on holdout days, avoid data leakage and are deterministic."""

from __future__ import annotations

from collections import defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from musterbook.models.facility_lines import (
    fit_attendance_regression,
    forecast_presence,
)
from musterbook.models.no_shows import predict_no_shows
from musterbook.models.week_shapes import (
    WEEKDAY_SHARE_COLUMNS,
    cluster_profiles,
    split_off_outlier,
    build_weekly_profiles,
)
from musterbook.plans.planning import jobs
from tests.builders import make_df, march_date
from tests.compare import (
    query_reference_rows,
    query_reference_table,
    collect_sorted_rows,
)


def load_reference_df(spark, name, data_dir):
    return spark.createDataFrame(query_reference_table(name, data_dir))


def test_attendance_regression_handles_zero_variance(spark):
    points = [
        ("rising", 1, 3),
        ("rising", 3, 7),
        ("flat", 1, 4),
        ("flat", 2, 4),
        ("fixed", 5, 1),
        ("fixed", 5, 2),
    ]
    assert collect_sorted_rows(
        fit_attendance_regression(
            make_df(spark, "facility_id rostered present", points)
        )
    ) == [
        ("fixed", 2, None, None, None),
        ("flat", 2, 0, 4, None),
        ("rising", 2, 2, 1, 1),
    ]


@pytest.mark.parametrize(
    ("tables", "error_ratio"), [("sample_dir", 0.75), ("messy_dir", None)]
)
def test_forecast_covers_holdout_days_and_beats_mean_baseline(
    request, spark, tables, error_ratio
):
    data_dir = request.getfixturevalue(tables)
    training, holdout = defaultdict(list), {}
    for row in query_reference_rows("coverage_gaps", data_dir):
        if row["fecha"] <= march_date(10):
            training[row["facility_id"]].append(row["present"])
        elif row["fecha"] <= march_date(24):
            holdout[row["facility_id"], row["fecha"]] = row["present"]

    forecast = jobs.presence_forecast(spark, data_dir).collect()
    assert {row[:2]: row.actual for row in forecast} == {
        key: n for key, n in holdout.items() if key[0] in training
    }
    assert all(
        row.baseline == pytest.approx(mean(training[row.facility_id]))
        for row in forecast
    )
    assert all(0 <= row.predicted < float("inf") for row in forecast)
    if error_ratio:
        errors = np.abs(
            [
                (row.predicted - row.actual, row.baseline - row.actual)
                for row in forecast
            ]
        ).sum(axis=0)
        assert errors[0] <= error_ratio * errors[1]


def test_forecast_ignores_presence_after_training_cutoff(spark, sample_dir):
    gaps_df = load_reference_df(spark, "coverage_gaps", sample_dir)
    altered_df = gaps_df.withColumn(
        "present", when(col("fecha") > march_date(10), 999).otherwise(col("present"))
    )
    columns = ("facility_id", "fecha", "predicted")
    expected = collect_sorted_rows(forecast_presence(gaps_df, march_date(10)), *columns)
    assert (
        collect_sorted_rows(
            forecast_presence(altered_df.repartition(3), march_date(10)), *columns
        )
        == expected
    )


@pytest.mark.parametrize(
    ("tables", "error_ratio"), [("sample_dir", 0.9), ("messy_dir", None)]
)
def test_no_show_predictions_cover_all_scheduled_days_and_beat_base_rate(
    request, spark, tables, error_ratio
):
    data_dir = request.getfixturevalue(tables)
    labels = {
        (row["person_id"], row["fecha"]): row["outcome"] in ("excused", "no_show")
        for row in query_reference_rows("roster_attendance", data_dir)
        if row["outcome"] != "unplanned"
    }
    predictions = jobs.no_show_model(spark, data_dir).collect()
    assert sorted(row[:3] for row in predictions) == sorted(
        (*key, labels[key]) for key in labels if key[1] >= march_date(1)
    )
    assert {row.base_rate for row in predictions} == {
        mean(labels[key] for key in labels if key[1] < march_date(1))
    }
    assert all(0 <= row.probability <= 1 for row in predictions)
    if error_ratio:
        errors = np.square(
            [
                (row.probability - row.missed, row.base_rate - row.missed)
                for row in predictions
            ]
        ).sum(0)
        assert errors[0] <= error_ratio * errors[1]


def test_no_show_probability_ignores_same_day_and_future_outcomes(spark, sample_dir):
    outcomes_df = load_reference_df(spark, "roster_attendance", sample_dir).filter(
        "outcome != 'unplanned'"
    )
    altered_df = outcomes_df.withColumn(
        "outcome",
        when(col("fecha") >= march_date(10), "no_show").otherwise(col("outcome")),
    )

    def collect_predictions(df):
        return collect_sorted_rows(
            predict_no_shows(df, march_date(1))
            .filter(col("fecha") <= march_date(10))
            .drop("missed")
        )

    assert collect_predictions(altered_df.repartition(3)) == collect_predictions(
        outcomes_df
    )


@pytest.mark.parametrize(
    ("history", "chance"), [([], 0.5), ([(2, march_date(0), "attended")], 0.0)]
)
def test_no_show_probability_falls_back_to_base_rate_with_insufficient_training_data(
    spark, history, chance
):
    outcomes_df = make_df(
        spark, "person_id fecha outcome", [*history, (1, march_date(1), "no_show")]
    )
    assert collect_sorted_rows(predict_no_shows(outcomes_df, march_date(1))) == [
        (1, march_date(1), True, chance, chance)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_clusters_are_compact_and_deterministic(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    weekday_totals = defaultdict(lambda: np.zeros(7))
    for row in query_reference_rows("coverage_gaps", data_dir):
        weekday_totals[row["facility_id"]][row["fecha"].weekday()] += row["present"]

    rows = collect_sorted_rows(jobs.facility_week_clusters(spark, data_dir))
    assert [row[:-1] for row in rows] == sorted(
        (code, *n / n.sum()) for code, n in weekday_totals.items() if n.any()
    )
    points = np.array([row[1:-1] for row in rows])
    labels = np.array([row[-1] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centers = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.square(points[:, None] - centers).sum(axis=2).argmin(axis=1) == labels
    ).all()
    assert (
        np.square(points - centers[labels]).sum()
        <= 0.5 * np.square(points - points.mean(axis=0)).sum()
    )

    profiles_df = build_weekly_profiles(
        load_reference_df(spark, "coverage_gaps", data_dir)
    ).repartition(5)
    assert collect_sorted_rows(cluster_profiles(profiles_df, 4)) == rows


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(spark):
    rows = [
        ("small", march_date(2), 1),
        ("small", march_date(3), 2),
        ("large", march_date(9), 70),
        ("large", march_date(3), 140),
    ]
    gaps_df = make_df(
        spark,
        "facility_id fecha present",
        [*rows, ("other", march_date(4), 5), ("closed", march_date(4), 0)],
    )
    clusters = dict(
        cluster_profiles(build_weekly_profiles(gaps_df), 4)
        .drop(*WEEKDAY_SHARE_COLUMNS)
        .collect()
    )
    assert clusters == {"small": 1, "large": 1, "other": 0}


def test_empty_cluster_is_filled_with_outlier_from_multi_profile_cluster(spark):
    monday_profiles = {
        "A": (0.1, 0),
        "B": (0.1, 0),
        "C": (0.2, 0),
        "D": (0.6, 0),
        "E": (0.6, 0),
        "ALONE": (1.0, 1),
    }
    rows = [
        (code, share, 1 - share, *[0.0] * 5, cluster)
        for code, (share, cluster) in monday_profiles.items()
    ]
    reassigned_df = split_off_outlier(
        make_df(
            spark, f"facility_id {' '.join(WEEKDAY_SHARE_COLUMNS)} cluster_id", rows
        ),
        2,
    )
    assert dict(collect_sorted_rows(reassigned_df, "facility_id", "cluster_id")) == {
        "A": 0,
        "B": 0,
        "C": 0,
        "D": 2,
        "E": 2,
        "ALONE": 1,
    }
