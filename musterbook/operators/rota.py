"""Generate a roster for the upcoming weeks from approved demand and available workers.

Every worker belongs to one post (facility and contract type), so posts can be staffed independently. A large post
is hash-partitioned into *crews*, and each day's open slots are allocated in proportion to each crew's available
workers. Unfilled slots are reallocated until no day has both an open slot and an available worker. Only the daily
shift assignment within a crew runs in Python, vectorized over batches of crews.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    arrays_zip,
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_add,
    date_diff,
    explode,
    inline,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from musterbook.columns import REPORT_KEY, REQUESTED_WORKABLE
from musterbook.functions.numbers import coalesce_zero
from musterbook.operators import day_sets
from musterbook.operators.compliance import (
    DEFAULT_LIMITS,
    build_leave_day_sets,
    with_limits,
)
from musterbook.operators.coverage import requested_headcount
from musterbook.operators.facilities import filter_listed_facilities
from musterbook.operators.frames import union_by_name
from musterbook.operators.matching import post_key
from musterbook.operators.presence import build_present_day_sets, get_active_timecards
from musterbook.operators.roster import build_booked_day_sets, get_workable_day_sets
from musterbook.operators.skew import allow_skew_split
from musterbook.settings import Period, Run
from musterbook.sources.tables import Tables
from musterbook.workspace import materialize, stored

# Days are offsets from the roster's start date. The lookback lets rest rules account for shifts worked before it.
LOOKBACK_DAYS = 6
STAFFING_SCHEMA = "shifts array<array<int>>, filled array<bigint>, free array<bigint>"

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RosterRules:
    """Scheduling rules applied in addition to the weekly and consecutive-day limits in `work_time_limit`.

    `days_in_seven` caps the workdays in any rolling seven-day window and can be overridden per contract type. At
    least one rest day per window is always enforced.
    Workers are eligible if booked for the upcoming weeks or present in the last `recent_days`. No shifts are
    assigned on days of absence or approved leave. `crew_size` only bounds the work per task.
    """

    days_in_seven: int = 6
    days_in_seven_by_type: Mapping[str, int] = field(
        default_factory=lambda: {"REDUCED_HOURS": 5, "ESTÁGIO": 5}
    )
    recent_days: int = 28
    crew_size: int = 500

    def limit(self, contract_type: Column) -> Column:
        overrides = [
            when(contract_type == name, days)
            for name, days in self.days_in_seven_by_type.items()
        ]
        return coalesce(*overrides, lit(self.days_in_seven))


def propose_roster(tables: Tables, coming: Run, rules: RosterRules) -> DataFrame:
    """Propose a roster for all workable slots requested by listed facilities in `coming.period`.

    A filled slot has a `person_id` and the `status` "kept" if that person was already booked for it, otherwise
    "new". Remaining demand is returned as one row per day and post, with the status "unfilled" and a `slots` count.
    """
    if not coming.period.days:
        raise ValueError("a roster covers at least one day")
    requested = filter_listed_facilities(requested_headcount(tables, coming), tables)
    demand = requested.select(
        "fecha", post_key(), col(REQUESTED_WORKABLE).alias("slots")
    ).filter("slots > 0")
    return _build_roster(demand, tables, coming, rules)


@stored
def _build_roster(
    demand: DataFrame, tables: Tables, coming: Run, rules: RosterRules
) -> DataFrame:
    demand = materialize(demand)
    period = coming.period
    crews = _group_into_crews(
        _build_worker_profiles(tables, coming, rules, demand), period, rules.crew_size
    )
    crews = _assign_shifts(
        _with_work_limits(crews, tables.work_time_limit, rules), period, paced=False
    )
    # Only the first iteration scales quotas to capacity. Each later one resolves at least the earliest open day of
    # every post, so the loop terminates.
    paced = True
    while not (
        quotas := materialize(_allocate_crew_quotas(crews, demand, period))
    ).isEmpty():
        crews = _assign_shifts(
            crews.join(quotas, ["post", "crew"], "left"), period, paced
        )
        paced = False

    filled = (
        crews.select("post", inline(arrays_zip("members", "shifts")))
        .withColumn("day", explode("shifts"))
        .filter("day >= 0")
        .select(
            date_add(lit(period.start), "day").alias("fecha"),
            "post",
            "members.person_id",
            when(array_contains("members.booked", col("day")), "kept")
            .otherwise("new")
            .alias("status"),
            lit(1).cast("long").alias("slots"),
        )
    )
    unfilled = (
        union_by_name(demand, filled.withColumn("slots", -col("slots")))
        .groupBy("fecha", "post")
        .agg(lit("unfilled").alias("status"), F.sum("slots").alias("slots"))
        .filter("slots > 0")
    )
    return (
        union_by_name(filled, unfilled)
        .select("*", "post.*")
        .select(*REPORT_KEY, "person_id", "status", "slots")
    )


def _build_worker_profiles(
    tables: Tables, coming: Run, rules: RosterRules, demand: DataFrame
) -> DataFrame:
    """Return one row per person with their primary post and their `worked`, `booked` and `away` day offsets.

    Among posts with demand, the primary post is the one with the most booked days, then the most days present.
    """
    start = coming.period.start
    recent_run = coming.over(
        start - timedelta(days=max(rules.recent_days, LOOKBACK_DAYS)),
        start - timedelta(days=1),
    )
    workable_bookings = get_workable_day_sets(build_booked_day_sets(tables, coming))
    absences = get_active_timecards(tables.timecard, coming.period).filter(
        col("absence_id").isNotNull()
    )
    person_id = col("employee_id").alias("person_id")
    person_days = union_by_name(
        day_sets.unpack_days(workable_bookings).select(
            "person_id", post_key(), col("fecha").alias("booked")
        ),
        day_sets.unpack_days(build_present_day_sets(tables, recent_run)).select(
            person_id, post_key(), col("fecha").alias("worked")
        ),
        absences.select(person_id, col("fecha").alias("away")),
        day_sets.unpack_days(
            build_leave_day_sets(tables.planned_leave, coming.period)
        ).selectExpr("person_id", "fecha AS away"),
    )

    def collect_day_offsets(col_name: str) -> Column:
        day_offset = date_diff(col_name, lit(start))
        return sort_array(
            collect_set(when(day_offset >= -LOOKBACK_DAYS, day_offset))
        ).alias(col_name)

    person_days = materialize(person_days.filter(col("person_id").isNotNull()))
    requested_posts = allow_skew_split(demand.select("post").distinct())
    post_sort_key = struct(size("booked"), "days_present", "post", "booked")
    primary_posts = (
        person_days.groupBy("person_id", "post")
        .agg(collect_day_offsets("booked"), F.count("worked").alias("days_present"))
        .join(requested_posts, "post")
        .groupBy("person_id")
        .agg(F.max(post_sort_key).alias("home"))
    )
    calendars = person_days.groupBy("person_id").agg(
        collect_day_offsets("worked"), collect_day_offsets("away")
    )
    return primary_posts.join(calendars, "person_id").select(
        "person_id", "home.post", "worked", "home.booked", "away"
    )


def _group_into_crews(workers: DataFrame, period: Period, crew_size: int) -> DataFrame:
    """Bucket workers into crews of up to about `crew_size`, one row each with its `members` and recent `shifts`."""
    workers = materialize(workers)
    post_sizes = allow_skew_split(
        workers.groupBy("post").agg(F.count("*").alias("staff"))
    )
    zero_counts = array_repeat(lit(0).cast("long"), period.days)
    return (
        allow_skew_split(workers.join(post_sizes, "post"))
        .groupBy(
            "post",
            pmod(xxhash64("person_id"), ceil(col("staff") / crew_size)).alias("crew"),
        )
        .agg(
            sort_array(
                collect_list(struct("person_id", "worked", "booked", "away"))
            ).alias("members")
        )
        .withColumns(
            {
                "shifts": col("members.worked"),
                "filled": zero_counts,
                "quota": zero_counts,
            }
        )
    )


def _with_work_limits(
    crews: DataFrame, work_time_limit: DataFrame, rules: RosterRules
) -> DataFrame:
    """Add a `limits` struct with the `work_time_limit` values and `days_in_seven` for each crew's contract type."""
    contract_type = col("post.tipo_contratacion")
    limits = struct(
        *DEFAULT_LIMITS,
        least(rules.limit(contract_type), lit(LOOKBACK_DAYS)).alias("days_in_seven"),
    )
    return with_limits(crews, work_time_limit, contract_type).select(
        *crews.columns, limits.alias("limits")
    )


def _allocate_crew_quotas(
    crews: DataFrame, demand: DataFrame, period: Period
) -> DataFrame:
    """Allocate a daily `quota` of open slots to each crew that could fill at least one."""
    crew_days = crews.select(
        "post", "crew", posexplode(arrays_zip("filled", "free")).alias("day", "counts")
    )
    crew_days = crew_days.select(
        "*", "counts.*", date_add(lit(period.start), "day").alias("fecha")
    )
    post_day_window = Window.partitionBy("post", "fecha")
    totals = {
        "all_free": F.sum("free").over(post_day_window),
        "free_through": F.sum("free").over(post_day_window.orderBy("crew")),
        "open": col("slots") - F.sum("filled").over(post_day_window),
    }

    # Quotas are differences of floored running totals, so they sum exactly. An offset hashed from the date varies
    # which crews receive the remainder.
    def cumulative_slots(worker_count: Column) -> Column:
        scaled = worker_count * least("open", "all_free") + pmod(
            xxhash64("fecha"), col("all_free")
        )
        return call_function("div", scaled, col("all_free"))

    crew_quota = cumulative_slots(col("free_through")) - cumulative_slots(
        col("free_through") - col("free")
    )
    day_offsets = sequence(lit(0), lit(period.days - 1))
    return (
        crew_days.join(demand, ["post", "fecha"])
        .withColumns(totals)
        .filter("open > 0 AND free > 0")
        .groupBy("post", "crew")
        .agg(map_from_entries(collect_list(struct("day", crew_quota))).alias("quota"))
        .withColumn(
            "quota",
            transform(
                day_offsets, lambda day: coalesce_zero(try_element_at("quota", day))
            ),
        )
    )


def _assign_shifts(crews: DataFrame, period: Period, paced: bool) -> DataFrame:
    """Assign additional `shifts` up to each crew's `quota` and update its daily `filled` and `free` counts."""
    quota = coalesce("quota", transform("filled", lambda count: count * 0))
    staffing_udf = arrow_udf(staff_crews, STAFFING_SCHEMA)
    first_weekday = lit(period.start.weekday())
    staffing = staffing_udf(
        "members.booked",
        "members.away",
        "shifts",
        quota,
        "limits",
        first_weekday,
        lit(paced),
    )
    staffed_crews = crews.withColumn("staffing", staffing)
    return materialize(
        staffed_crews.select("post", "crew", "members", "limits", "staffing.*")
    )


def staff_crews(
    booked: pa.Array,
    away: pa.Array,
    shifts: pa.Array,
    quota: pa.Array,
    limits: pa.Array,
    first_weekday: pa.Array,
    paced: pa.Array,
) -> pa.Array:
    """Assign each day's slots to the available workers with the fewest shifts, breaking ties by existing booking."""
    crew_sizes = shifts.value_lengths().to_numpy()
    max_weekly, max_streak, max_rolling = (
        limits.field(name).to_numpy() for name in (*DEFAULT_LIMITS, "days_in_seven")
    )
    crew_idx = np.repeat(np.arange(len(crew_sizes)), crew_sizes)
    offsets = np.append(0, np.cumsum(crew_sizes))
    slots = quota.flatten().to_numpy().reshape(len(crew_sizes), -1)
    if paced[0].as_py():
        slots = _scale_demand_to_capacity(
            slots, crew_sizes, np.minimum(max_weekly, max_rolling)
        )
    days = LOOKBACK_DAYS + np.arange(slots.shape[1])
    is_working, is_booked, is_away = (
        _build_day_matrix(lists.flatten(), len(days))
        for lists in (shifts, booked, away)
    )

    def get_availability_mask(day: int) -> np.ndarray:
        weekly, streak, rolling = _count_surrounding_workdays(
            is_working, day, (first_weekday[0].as_py() + day - LOOKBACK_DAYS) % 7
        )
        under_limits = (
            (weekly < max_weekly[crew_idx])
            & (streak < max_streak[crew_idx])
            & (rolling < max_rolling[crew_idx])
        )
        return under_limits & ~is_away[:, day] & ~is_working[:, day]

    rank_in_crew = np.arange(len(crew_idx)) - offsets[crew_idx]
    shift_counts = is_working[:, days].sum(axis=1)
    for day in days:
        is_available = get_availability_mask(day)
        recent_shifts = is_working[:, day - LOOKBACK_DAYS : day].sum(axis=1)
        priority_order = np.lexsort(
            (recent_shifts, ~is_booked[:, day], shift_counts, ~is_available, crew_idx)
        )
        selected = priority_order[
            is_available[priority_order]
            & (rank_in_crew < slots[crew_idx, day - LOOKBACK_DAYS])
        ]
        is_working[selected, day] = True
        shift_counts[selected] += 1

    def count_by_crew_day(mask: np.ndarray) -> pa.Array:
        return pa.array(np.add.reduceat(mask, offsets[:-1], dtype=np.int64).tolist())

    worker_shifts = pa.array(
        [(np.flatnonzero(row) - LOOKBACK_DAYS).tolist() for row in is_working],
        pa.list_(pa.int32()),
    )
    counts = count_by_crew_day(is_working[:, days]), count_by_crew_day(
        np.column_stack([get_availability_mask(day) for day in days])
    )
    crew_shifts = pa.ListArray.from_arrays(offsets, worker_shifts)
    return pa.StructArray.from_arrays(
        [crew_shifts, *counts], ["shifts", "filled", "free"]
    )


def _count_surrounding_workdays(
    is_working: np.ndarray, day: int, weekday: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each worker's workdays around an unassigned `day`.

    Returns the counts for its calendar week, its adjacent streaks and the busiest seven-day window containing it.
    """
    before = is_working[:, day - LOOKBACK_DAYS : day][:, ::-1]
    after = is_working[:, day + 1 : day + LOOKBACK_DAYS + 1]
    rolling_windows = sliding_window_view(
        is_working[:, day - LOOKBACK_DAYS : day + LOOKBACK_DAYS + 1], 7, axis=1
    )
    return (
        is_working[:, day - weekday : day - weekday + 7].sum(axis=1),
        sum(
            np.logical_and.accumulate(side, axis=1).sum(axis=1)
            for side in (before, after)
        ),
        rolling_windows.sum(axis=2).max(axis=1),
    )


def _build_day_matrix(day_lists: pa.Array, num_days: int) -> np.ndarray:
    """Build a boolean matrix with one row per list of day offsets, spanning `LOOKBACK_DAYS` and the roster period."""
    matrix = np.zeros((len(day_lists), LOOKBACK_DAYS + num_days), bool)
    row_idx = np.repeat(np.arange(len(day_lists)), day_lists.value_lengths().to_numpy())
    matrix[row_idx, LOOKBACK_DAYS + day_lists.flatten().to_numpy()] = True
    return matrix


def _scale_demand_to_capacity(
    demand: np.ndarray, crew_sizes: np.ndarray, max_weekly: np.ndarray
) -> np.ndarray:
    """Scale down demand in weeks that exceed a crew's capacity, so that its members' rest days are staggered."""
    week_starts = np.arange(0, demand.shape[1], 7)
    weekly_demand = np.add.reduceat(demand, week_starts, axis=1)[
        :, np.arange(demand.shape[1]) // 7
    ]
    return np.minimum(
        demand,
        np.ceil(
            demand * (crew_sizes * max_weekly)[:, None] / np.maximum(weekly_demand, 1)
        ),
    )
