"""Find facilities that share workers. `present` is always the output of `presence.build_present_day_sets`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from musterbook.operators.graphs import connected_components
from musterbook.operators.presence import filter_attributable
from musterbook.operators.skew import (
    self_join_within_groups,
    allow_skew_split,
    tiled_join,
)
from musterbook.workspace import materialize, stored


def get_facility_employee_pairs(present: DataFrame) -> DataFrame:
    """Return the distinct pairs of `facility_id` and `employee_id`."""
    return filter_attributable(present).select("facility_id", "employee_id").distinct()


def find_labor_pools(present: DataFrame) -> DataFrame:
    """Assign each facility to a labor pool: a connected component of facilities linked by shared workers.

    Each employee adds edges from their facilities to their lowest `facility_id`, which gives the same components
    as linking all pairs.
    """
    members = materialize(get_facility_employee_pairs(present))
    anchors = members.groupBy("employee_id").agg(F.min("facility_id").alias("home"))
    edges = materialize(
        members.join(allow_skew_split(anchors), "employee_id")
        .groupBy("facility_id", "home")
        .count()
    )
    is_self_loop = col("facility_id") == col("home")
    components = connected_components(
        edges.filter(~is_self_loop).select("facility_id", "home").toDF("a", "b")
    )
    facilities = materialize(
        edges.groupBy("facility_id")
        .agg(F.sum(when(is_self_loop, col("count"))).alias("own_employees"))
        .join(components.toDF("facility_id", "component"), "facility_id", "left")
        .withColumn("component", coalesce("component", "facility_id"))
    )
    pool_sizes = facilities.groupBy("component").agg(
        F.min("facility_id").alias("pool_id"),
        count("*").alias("pool_facilities"),
        F.sum("own_employees").alias("pool_employees"),
    )
    return facilities.join(allow_skew_split(pool_sizes), "component").drop(
        "component", "own_employees"
    )


def find_similar_workforces(present: DataFrame) -> DataFrame:
    """Return all pairs of facilities whose workforces have a Jaccard `similarity` of at least 0.5.

    Identical workforces are deduplicated by a 128-bit fingerprint, so only one representative of each is included
    in the similarity join.
    """
    members = materialize(get_facility_employee_pairs(present))
    fingerprint = array(
        *(bit_xor(xxhash64(lit(seed), "employee_id")) for seed in range(2))
    )
    facilities = materialize(
        members.groupBy("facility_id").agg(
            count("*").alias("workers"), fingerprint.alias("team")
        )
    )
    identical_pairs = self_join_within_groups(
        facilities, ["team"], "facility_id"
    ).select("a", "b", lit(1.0).alias("similarity"))

    representatives = allow_skew_split(
        facilities.groupBy("team", "workers").agg(
            F.min("facility_id").alias("facility_id")
        )
    )
    facility_lookup = facilities.select("team", struct("facility_id", "workers"))
    pairs = _find_similar_teams(
        members.join(representatives, "facility_id").drop("facility_id")
    )
    for team_col, facility_col in (("smaller", "one"), ("larger", "other")):
        pairs = tiled_join(
            facility_lookup.toDF(team_col, facility_col), pairs, [team_col]
        )
    similar_pairs = pairs.select(
        least("one", "other").alias("a"),
        greatest("one", "other").alias("b"),
        "similarity",
    )
    return identical_pairs.unionByName(similar_pairs).select(
        col("a.facility_id").alias("facility_a"),
        col("b.facility_id").alias("facility_b"),
        col("a.workers").alias("workers_a"),
        col("b.workers").alias("workers_b"),
        "similarity",
    )


@stored
def _find_similar_teams(members: DataFrame) -> DataFrame:
    """Find team pairs with a Jaccard similarity of at least 0.5, given rows of `team, workers, employee_id`.

    Such a pair shares at least two thirds of the smaller team, so any subset larger than a third of that team
    includes a shared worker (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Only its workers with the
    lowest team counts are therefore probed, and only against teams of a compatible size. This keeps a worker who
    appears in every team from causing a cross join, without missing any pair.
    """
    team_counts = allow_skew_split(
        members.groupBy("employee_id").agg(count("*").alias("teams"))
    )
    members = materialize(members.join(team_counts, "employee_id"))
    shared_members = members.filter(col("teams") > 1)

    running_count = F.sum("count").over(Window.partitionBy("team").orderBy("teams"))
    cutoffs = (
        members.groupBy("team", "workers", "teams")
        .count()
        .withColumn("is_enough", 3 * running_count > col("workers"))
        .filter("is_enough")
        .groupBy("team")
        .agg(F.min("teams").alias("cutoff"))
    )
    probes = (
        shared_members.join(allow_skew_split(cutoffs.filter(col("cutoff") > 1)), "team")
        .filter(col("teams") <= col("cutoff"))
        .select(
            "employee_id",
            explode(array(_team_size_bucket(), _team_size_bucket() + 1)),
            "team",
            "workers",
        )
        .toDF("employee_id", "size_class", "smaller", "smaller_size")
    )
    join_keys = ["employee_id", "size_class"]
    targets = shared_members.select(
        "employee_id", _team_size_bucket(), "team", "workers"
    ).toDF(*join_keys, "larger", "larger_size")
    candidates = (
        tiled_join(materialize(probes), targets, join_keys)
        .filter(
            "smaller_size < larger_size OR (smaller_size = larger_size AND smaller < larger)"
        )
        .filter("larger_size <= 2 * smaller_size")
        .select(
            "smaller",
            "larger",
            (col("smaller_size") + col("larger_size")).alias("both_sizes"),
        )
        .distinct()
    )
    member_lookup = shared_members.select("team", "employee_id")
    return (
        candidates.join(member_lookup.toDF("smaller", "employee_id"), "smaller")
        .join(
            member_lookup.toDF("larger", "employee_id"),
            ["larger", "employee_id"],
            "left_semi",
        )
        .groupBy("smaller", "larger", "both_sizes")
        .agg((count("*") / (col("both_sizes") - count("*"))).alias("similarity"))
        .filter(col("similarity") >= 0.5)
    )


def _team_size_bucket() -> Column:
    """Return the bit length of the team size. A team up to twice as large falls in the same or the next bucket."""
    return length(F.bin("workers"))
