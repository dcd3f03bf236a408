"""Distributed suffix sorting for multiple strings, using the difference-cover algorithm modulo 3 (DC3).

Follows Kärkkäinen, Sanders and Burkhardt (2006): assign lexicographic names to the triples at positions 1 and 2
modulo 3, rank those *sampled* suffixes by recursing on the strings of names, and merge in the remaining third.
Every step is a range-partitioned sort or a join, so partitions stay balanced even when many suffixes are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from musterbook.llm.ordering import running_totals, range_sort
from musterbook.workspace import stored

END_SENTINEL = -(1 << 63)
DIRECT_SORT_DEPTH = 9
TRIPLE_COLUMNS = ("first", "second", "third")


@stored
def suffix_ranks(strings: DataFrame, depth: int) -> DataFrame:
    """Return the global, 1-based `ranks` of the suffixes of `symbols` for each `string` id.

    This is the inverse suffix array. A suffix sorts before its extensions, and ties are broken by string id.
    To end the recursion early, only the first `depth` symbols are guaranteed to be compared: suffixes that share
    them are ranked arbitrarily within their common range. Ids must be unique and non-negative, and they double at
    each recursion level. Empty strings produce no rows.
    """
    strings = strings.select("string", "symbols")
    if depth <= DIRECT_SORT_DEPTH:
        return _rank_by_prefix(strings, depth)
    return _merge_suffix_ranks(
        strings, suffix_ranks(_build_reduced_strings(strings), -(-depth // 3))
    )


@stored
def _build_reduced_strings(strings: DataFrame) -> DataFrame:
    """Reduce each string to two: the names of its triples at positions 1, 4, 7, ... and at 2, 5, 8, ..."""
    position = col("place")
    sampled = _suffixes(strings).filter(position % 3 > 0)
    triples = sampled.select(
        (col("string") * 2 + position % 3 - 1).alias("string"),
        _triple_index(position).alias("place"),
        *(_symbol_at(offset).alias(name) for offset, name in enumerate(TRIPLE_COLUMNS)),
    )
    named_triples = triples.join(_names(triples), list(TRIPLE_COLUMNS))
    return _collect_in_text_order(
        named_triples.repartition("string"), "name", "symbols"
    )


@stored
def _names(triples: DataFrame) -> DataFrame:
    """Assign each distinct triple a `name`, an id that preserves lexicographic order."""
    return range_sort(
        triples.select(*TRIPLE_COLUMNS).distinct(), *TRIPLE_COLUMNS
    ).withColumn("name", monotonically_increasing_id())


def _merge_suffix_ranks(strings: DataFrame, sample_ranks: DataFrame) -> DataFrame:
    """Rank all suffixes, given the relative ranks of the sampled suffixes.

    Suffixes at 0 and 1 modulo 3 both reach a sampled position after one step; those at 0 and 2 need two steps.
    The unsampled suffixes are therefore merged with each sampled residue class, using at most two symbols and a known
    rank as the sort key. A suffix's final rank is the sum of the running counts of each class up to that suffix.
    """
    for residue in (1, 2):
        residue_ranks = sample_ranks.filter(col("string") % 2 == residue - 1).select(
            shiftright("string", 1), "ranks"
        )
        strings = strings.join(
            residue_ranks.toDF("string", f"ranks_{residue}"), "string", "left"
        )

    def get_sample_rank(position: Column) -> Column:
        index = _triple_index(position)
        return when(position % 3 == 1, get("ranks_1", index)).when(
            position % 3 == 2, get("ranks_2", index)
        )

    position, steps = col("place"), col("steps")
    is_sampled = position % 3 > 0
    merge_steps = when(is_sampled, array(position % 3)).otherwise(lit([1, 2]))
    keyed = _suffixes(strings).withColumn("steps", explode(merge_steps))
    keyed = keyed.select(
        "steps",
        _symbol_at(0).alias("first"),
        when(steps == 2, _symbol_at(1)).alias("second"),
        get_sample_rank(position + steps).alias("rank_ahead"),
        "string",
        "place",
        get_sample_rank(position).alias("own_rank"),
    )
    running_counts = running_totals(
        keyed,
        "steps",
        order=["first", "second", "rank_ahead", "string", "place"],
        keep=["string", "place", "own_rank"],
        sampled=is_sampled,
        unsampled=~is_sampled,
    )
    first_merge_unsampled = when(steps == 1, col("unsampled")).otherwise(0)
    partial_rank = when(is_sampled, col("own_rank") + col("unsampled")).otherwise(
        col("sampled") + first_merge_unsampled
    )
    partial_ranks = running_counts.select(
        "string", "place", partial_rank.alias("count")
    ).repartition("string")
    return _collect_in_text_order(
        partial_ranks.groupBy("string", "place").agg(F.sum("count").alias("rank")),
        "rank",
        "ranks",
    )


def _rank_by_prefix(strings: DataFrame, depth: int) -> DataFrame:
    prefix_cols = {f"symbol_{offset}": _symbol_at(offset) for offset in range(depth)}
    keyed = (
        _suffixes(strings).withColumns({"all": lit(0), **prefix_cols}).drop("symbols")
    )
    ranked = running_totals(
        keyed,
        "all",
        [*prefix_cols, "string", "place"],
        ["string", "place"],
        rank=lit(1),
    )
    return _collect_in_text_order(ranked.repartition("string"), "rank", "ranks")


def _suffixes(strings: DataFrame) -> DataFrame:
    return strings.select("*", posexplode("symbols").alias("place", "symbol")).drop(
        "symbol"
    )


def _symbol_at(offset: int) -> Column:
    return coalesce(get("symbols", col("place") + offset), lit(END_SENTINEL))


def _triple_index(position: Column) -> Column:
    return (position / 3).cast("int")


def _collect_in_text_order(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    return df.groupBy("string").agg(
        sort_array(collect_list(struct("place", value_col)))[value_col].alias(
            output_col
        )
    )
