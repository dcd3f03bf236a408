"""Matching of open slots to available workers. A `post` is a struct column of facility and contract type.

Struct equality is null-safe for fields, so posts with a null contract type still match in joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    row_number,
    spark_partition_id,
    struct,
)

from musterbook.functions.numbers import coalesce_zero
from musterbook.operators import day_sets
from musterbook.operators.bookings import compute_open_slots
from musterbook.operators.frames import union_by_name
from musterbook.operators.intervals import clip_to_period
from musterbook.operators.presence import filter_attributable, build_present_day_sets
from musterbook.operators.roster import get_active_bookings
from musterbook.operators.skew import allow_skew_split
from musterbook.settings import Run
from musterbook.sources.tables import Tables
from musterbook.workspace import materialize, stored

SLOT_GROUP_KEY = ["fecha", "post"]


def post_key() -> Column:
    return struct("facility_id", "tipo_contratacion").alias("post")


def find_slot_candidates(tables: Tables, past_run: Run, future_run: Run) -> DataFrame:
    """For each upcoming day and post with open `slots`, find the available workers with `experience` in that post."""
    slot_groups = compute_open_slots(tables, future_run).select(
        "fecha", post_key(), col("open_slots").alias("slots")
    )
    slot_groups = materialize(slot_groups.filter("slots > 0"))
    worked_days = filter_attributable(build_present_day_sets(tables, past_run)).select(
        "*", post_key(), col("employee_id").alias("person_id")
    )
    experience = (
        day_sets.union_day_sets(worked_days, "person_id", "post")
        .groupBy("person_id", "post")
        .agg(F.sum(day_sets.size("days")).alias("experience"))
    )
    bookings = day_sets.pack_ranges(
        clip_to_period(
            get_active_bookings(tables.roster, future_run), future_run.period
        )
    )
    busy_days = day_sets.union_day_sets(bookings, "person_id").withColumnRenamed(
        "days", "busy_days"
    )
    available_days = (
        experience.join(day_sets.pack_days(slot_groups, "post"), "post")
        .join(allow_skew_split(busy_days), ["person_id", "block"], "left")
        .withColumn("days", expr("days & ~coalesce(busy_days, 0)"))
    )
    return (
        day_sets.unpack_days(available_days)
        .join(slot_groups, SLOT_GROUP_KEY)
        .select("fecha", "person_id", "post", "experience", "slots")
    )


@stored
def greedy_offers(candidates: DataFrame) -> DataFrame:
    """Greedily match candidates to each day's slots, ordered by experience (descending), person and post.

    The sequential algorithm accepts a candidate if the person has no offer yet and the group has a slot left. This
    implementation gets the same result with passes that evaluate all candidates in parallel. A candidate is accepted
    if it is the person's first choice and fewer candidates than slots rank ahead of it. It is rejected if at least as
    many first choices as slots rank ahead of it. Only undecided candidates enter the next pass, and each pass resolves
    at least the top candidate of each day.
    """
    candidates, offers = materialize(candidates), []
    while True:
        filtered = materialize(_prefilter_candidates(candidates))
        offers.append(filtered.filter("accepted"))
        pending = filtered.filter(~col("accepted"))
        if pending.isEmpty():
            return union_by_name(*offers).select(
                "fecha", "person_id", "post.*", "experience"
            )
        filled_slots = allow_skew_split(offers[-1].groupBy(*SLOT_GROUP_KEY).count())
        candidates = (
            pending.join(offers[-1], ["fecha", "person_id"], "left_anti")
            .join(filled_slots, SLOT_GROUP_KEY, "left")
            .withColumn("slots", col("slots") - coalesce_zero("count"))
        )


def _prefilter_candidates(candidates: DataFrame) -> DataFrame:
    """Drop the candidates guaranteed to be rejected, and flag those guaranteed to be `accepted`."""
    preference = struct((-col("experience")).alias("inexperience"), "post")
    first_choices = candidates.groupBy("fecha", "person_id").agg(
        F.min(preference).alias("favorite")
    )
    flagged = candidates.join(allow_skew_split(first_choices), ["fecha", "person_id"])
    flagged = flagged.withColumn(
        "is_first", (preference == col("favorite")).cast("int")
    ).drop("favorite")

    # Rank within each range partition (`band`), then add offsets, so no task sorts all candidates of a large post.
    # Range partitioning keeps the partitions evenly sized, even if the id distribution is skewed.
    partitioned = flagged.repartitionByRange(
        *SLOT_GROUP_KEY, desc("experience"), "person_id"
    )
    flagged = materialize(partitioned.withColumn("band", spark_partition_id()))
    band_key = [*SLOT_GROUP_KEY, "experience", "band"]
    group_window = Window.partitionBy(*SLOT_GROUP_KEY).orderBy(
        desc("experience"), "band"
    )
    band_window = Window.partitionBy(*band_key).orderBy("person_id")
    counts = flagged.groupBy(*band_key).agg(
        count("*").alias("all"), F.sum("is_first").alias("firsts")
    )
    offsets = counts.withColumns(
        {name: F.sum(name).over(group_window) - col(name) for name in ("all", "firsts")}
    )
    candidates_ahead = col("all") + row_number().over(band_window) - 1
    first_choices_ahead = (
        col("firsts") + F.sum("is_first").over(band_window) - col("is_first")
    )
    return (
        flagged.join(offsets, band_key)
        .withColumns(
            {
                "accepted": (col("is_first") == 1) & (candidates_ahead < col("slots")),
                "has_chance": first_choices_ahead < col("slots"),
            }
        )
        .filter("has_chance")
        .select("fecha", "person_id", "post", "experience", "slots", "accepted")
    )
