"""Sets of days encoded as bitmasks.

Bookings, requests and a person's timecards each cover a set of days. One row per day would multiply the shuffle size
of every join and distinct count, so they are encoded as *day sets* instead. Dates are bucketed into nine-week blocks:

* `block` is the block's first day, a Monday, counted in days since 1970-01-01;
* `days` is a bigint in which bit `n` is set if the day `block + n` belongs to the set.

Union is `bit_or`, intersection is `&`, difference is `& ~` and size is `bit_count`, all exact. Day sets are unpacked
into daily rows as the last step. The expression builders take column names or SQL expression strings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or

from musterbook.functions.dates import DAYS_PER_WEEK
from musterbook.operators.skew import rebalance_by_keys

BLOCK_DAYS = 9 * DAYS_PER_WEEK
FIRST_MONDAY = 4

WHOLE_BLOCK = (1 << BLOCK_DAYS) - 1
ALL_MONDAYS = sum(1 << offset for offset in range(0, BLOCK_DAYS, DAYS_PER_WEEK))


def day_mask(day: str) -> Column:
    """Return a bitmask containing only `day`, relative to that day's block."""
    return F.expr(f"shiftleft(1L, {_bit_position_sql(day)})")


def days_before_mask(day: str) -> Column:
    """Return a bitmask of the days in the row's block before `day`.

    `day` may fall outside the block. The mask is empty if `day` is null.
    """
    return F.expr(_days_before_mask_sql(day))


def since(day: str) -> Column:
    """Return a bitmask of the days in the row's block on or after `day`, or the whole block if `day` is null."""
    return F.expr(f"{WHOLE_BLOCK} ^ {_days_before_mask_sql(day)}")


def size(days: Column | str) -> Column:
    return bit_count(days).cast("long")


def first_day(days: str) -> Column:
    """Return the earliest date in a non-empty day set by counting its trailing zero bits."""
    return F.expr(f"date_from_unix_date(block + bit_count(({days} - 1) & ~{days}))")


def stretch(days: str, span: int, blocks_ahead: int = 0) -> Column:
    """Extend each day in the set by the next `span - 1` days and return the mask for block offset `blocks_ahead`."""
    shifts = [offset - blocks_ahead * BLOCK_DAYS for offset in range(span)]
    shift_exprs = [
        f"shift{'left' if shift > 0 else 'right'}({days}, {abs(shift)})"
        for shift in shifts
        if abs(shift) < BLOCK_DAYS
    ]
    return F.expr(f"({' | '.join(shift_exprs) or '0L'}) & {WHOLE_BLOCK}")


def week_start_mask(days: str) -> Column:
    """Return a bitmask with the Monday of each week that has at least one day in the set."""
    shift_exprs = [f"shiftright({days}, {offset})" for offset in range(DAYS_PER_WEEK)]
    return F.expr(f"({' | '.join(shift_exprs)}) & {ALL_MONDAYS}")


def contains_day(days: str) -> Column:
    """Check whether the given day set contains the row's `fecha`. Use after `unpack_days`."""
    return F.expr(f"getbit({days}, day_in_block) = 1")


def pack_days(df: DataFrame, *keys: str, name: str = "days") -> DataFrame:
    """Aggregate `fecha` values into one day set per key and `block`."""
    return df.groupBy(*keys, F.expr(f"{_block_start_sql('fecha')} AS block")).agg(
        bit_or(day_mask("fecha")).alias(name)
    )


def pack_ranges(df: DataFrame) -> DataFrame:
    """Explode each `from_date..to_date` range, which must be valid, into one row per `block` with its `days` mask."""
    blocks_sql = (
        f"sequence({_block_start_sql('from_date')}, unix_date(to_date), {BLOCK_DAYS})"
    )
    days_sql = (
        f"{_days_before_mask_sql('to_date + 1')} ^ {_days_before_mask_sql('from_date')}"
    )
    return df.selectExpr("*", f"explode({blocks_sql}) AS block").selectExpr(
        "*", f"{days_sql} AS days"
    )


def union_day_sets(
    df: DataFrame, *keys: str, sets: Sequence[str] = ("days",)
) -> DataFrame:
    """Union each day set column in `sets` per key and `block`, treating nulls as empty sets."""
    return df.groupBy(*keys, "block").agg(
        *(F.expr(f"coalesce(bit_or({name}), 0) AS {name}") for name in sets)
    )


def explode_weeks(df: DataFrame) -> DataFrame:
    """Explode day sets into one row per non-empty week, with its Monday as `week` and `days` masked to that week."""
    weeks_df = df.selectExpr(
        "*", f"explode(sequence(0, {BLOCK_DAYS - 1}, {DAYS_PER_WEEK})) AS monday"
    )
    week_days_sql = f"days & shiftleft({(1 << DAYS_PER_WEEK) - 1}L, monday) AS days"
    week_sql = "date_from_unix_date(block + monday) AS week"
    return weeks_df.selectExpr(
        "* EXCEPT (days, monday)", week_days_sql, week_sql
    ).filter("days != 0")


def unpack_days(df: DataFrame) -> DataFrame:
    """Explode day sets into one row per day in `days`, with the date as `fecha`."""
    return (
        df.selectExpr("*", f"explode(sequence(0, {BLOCK_DAYS - 1})) AS day_in_block")
        .filter(contains_day("days"))
        .selectExpr("*", "date_from_unix_date(block + day_in_block) AS fecha")
    )


def sum_by_day(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Sum `value_cols` per `fecha` and key over the rows whose `days` contain that date. Null sums become 0."""
    return _sums(df, keys, {name: name for name in value_cols})


def count_by_day(
    df: DataFrame, keys: Sequence[str], subset_cols: Sequence[str]
) -> DataFrame:
    """Like `sum_by_day`, but count the rows in which each of `subset_cols` (subsets of `days`) contains the date."""
    return _sums(
        df, keys, {name: f"getbit({name}, day_in_block)" for name in subset_cols}
    )


def _sums(
    df: DataFrame, keys: Sequence[str], value_exprs: Mapping[str, str]
) -> DataFrame:
    """Rebalance the packed rows by key and block, then unpack and sum them within each partition.

    Only the complete sums, and the partial sums of skewed keys, are shuffled again.
    """
    daily_df = unpack_days(rebalance_by_keys(df, *keys, "block"))
    agg_exprs = [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in value_exprs.items()
    ]
    return daily_df.groupBy("fecha", *keys).agg(*agg_exprs)


def _bit_position_sql(day: str) -> str:
    return f"pmod(unix_date({day}) - {FIRST_MONDAY}, {BLOCK_DAYS})"


def _block_start_sql(day: str) -> str:
    return f"unix_date({day}) - {_bit_position_sql(day)}"


def _days_before_mask_sql(day: str) -> str:
    return (
        f"~shiftleft(-1L, least(greatest(unix_date({day}) - block, 0), {BLOCK_DAYS}))"
    )
