"""Cluster facilities by their distribution of attendance across the days of the week."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, max_by, struct, when

from musterbook.functions.numbers import safe_divide, sum_or_zero
from musterbook.workspace import cached, materialize

WEEKDAY_SHARE_COLUMNS = tuple(
    f"share_{day}" for day in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
)
PROFILES_PER_TASK = 200_000

# Keep the best of this many fits. Each runs until its centroids converge, which k-means guarantees.
NUM_FITS = 3
MAX_ITERATIONS = 2**31 - 1


def build_weekly_profiles(gaps: DataFrame) -> DataFrame:
    """Compute each weekday's share of attendance for each facility in `staffing.compute_daily_gaps` that has any."""
    shares = [
        safe_divide(
            sum_or_zero(when(F.weekday("fecha") == weekday, col("present"))),
            F.sum("present"),
        ).alias(name)
        for weekday, name in enumerate(WEEKDAY_SHARE_COLUMNS)
    ]
    return gaps.filter(col("present") > 0).groupBy("facility_id").agg(*shares)


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a `cluster_id` from k-means. No cluster is empty; with few distinct profiles, each is its own cluster."""
    profiles = materialize(profiles)
    features = array(*WEEKDAY_SHARE_COLUMNS)
    distinct_profiles = profiles.groupBy(*WEEKDAY_SHARE_COLUMNS).count()
    num_distinct = distinct_profiles.count()
    if num_distinct <= num_clusters:
        assignments = [
            when(features == lit(list(row)), cluster)
            for cluster, row in enumerate(
                sorted(distinct_profiles.drop("count").collect())
            )
        ]
        return profiles.withColumn("cluster_id", coalesce(*assignments, lit(0)))

    # K-means initialization samples by partition and row position, so repartition and sort by value for determinism.
    sorted_profiles = distinct_profiles.repartition(
        num_distinct // PROFILES_PER_TASK + 1, *WEEKDAY_SHARE_COLUMNS
    ).sortWithinPartitions(*WEEKDAY_SHARE_COLUMNS)
    estimator = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster_id",
        maxIter=MAX_ITERATIONS,
        tol=1e-9,
    )
    with cached(
        sorted_profiles.withColumn("features", array_to_vector(features))
    ) as training_data:
        models = [
            estimator.setSeed(seed).fit(training_data) for seed in range(NUM_FITS)
        ]
        best_model = min(
            models,
            key=lambda model: (
                -sum(map(bool, model.summary.clusterSizes)),
                model.summary.trainingCost,
            ),
        )
        nonempty_clusters = {
            cluster
            for cluster, size in enumerate(best_model.summary.clusterSizes)
            if size
        }
    labelled = best_model.transform(
        profiles.withColumn("features", array_to_vector(features))
    ).drop("features")
    return reduce(
        split_off_outlier,
        sorted(set(range(num_clusters)) - nonempty_clusters),
        labelled,
    )


def split_off_outlier(labelled: DataFrame, cluster: int) -> DataFrame:
    """Fill an empty cluster with the profile farthest from its centroid, among clusters with several distinct profiles."""
    features = array(*WEEKDAY_SHARE_COLUMNS)
    centroids = labelled.groupBy("cluster_id").agg(
        array(*map(avg, WEEKDAY_SHARE_COLUMNS)).alias("mean"),
        (F.min(features) < F.max(features)).alias("has_several"),
    )
    squared_distance = sum(
        (col(name) - col("mean")[day]) ** 2
        for day, name in enumerate(WEEKDAY_SHARE_COLUMNS)
    )
    candidates = labelled.join(centroids.filter("has_several"), "cluster_id")
    outlier = candidates.agg(
        max_by(features, struct(squared_distance, features))
    ).first()[0]
    return labelled.withColumn(
        "cluster_id",
        when(features == lit(outlier), cluster).otherwise(col("cluster_id")),
    )
