"""Join key collisions caused by replacing a null contract type with a placeholder when joining measures.

The placeholder is also a real contract type in the sources, so such a join produces false matches. The report
doesn't join that way. These operators explain and reproduce the metrics of systems that do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode_outer,
    lit,
    struct,
    when,
)

from musterbook.columns import (
    METRICS,
    PRESENT_METRICS,
    REPORT_KEY,
    REQUESTED_TOTAL,
    REQUESTED_WORKABLE,
    ROSTERED_TOTAL,
    ROSTERED_WORKABLE,
)
from musterbook.functions.numbers import coalesce_zero, total_present
from musterbook.operators import day_sets
from musterbook.operators.coverage import to_report_schema
from musterbook.operators.demand import requested_counts, build_requested_day_sets
from musterbook.operators.facilities import Facilities, filter_listed_facilities
from musterbook.operators.frames import union_by_name
from musterbook.operators.presence import compute_present_counts, build_present_day_sets
from musterbook.operators.roster import build_booked_day_sets, compute_rostered_counts
from musterbook.settings import Run
from musterbook.sources.tables import Tables

# Sentinel value substituted for a null contract type.
MISSING_TYPE_PLACEHOLDER = "N/A"

# Separately joined measures: maps each marker column (positive where the measure has a row) to its metrics.
MEASURES = {
    "workable_shifts": (REQUESTED_WORKABLE,),
    "request_rows": (REQUESTED_TOTAL,),
    ROSTERED_WORKABLE: (ROSTERED_WORKABLE,),
    ROSTERED_TOTAL: (ROSTERED_TOTAL,),
    "card_rows": PRESENT_METRICS,
}


def match_placeholder_pairs(requested: DataFrame, present: DataFrame) -> DataFrame:
    """Return the pairs of headcount rows that would join on the placeholder if it replaced null contract types.

    A pair is `crossed` if one side has a null type and the other has the placeholder as its actual type.
    """
    contract_type = col("tipo_contratacion")
    is_null_or_placeholder = contract_type.isNull() | (
        contract_type == MISSING_TYPE_PLACEHOLDER
    )
    return (
        requested.filter(is_null_or_placeholder)
        .withColumnRenamed("tipo_contratacion", "requested_type")
        .join(present.filter(is_null_or_placeholder), ["fecha", "facility_id"])
        .select(
            "fecha",
            "facility_id",
            "requested_type",
            contract_type.alias("present_type"),
            col(REQUESTED_TOTAL).alias("requested"),
            total_present().alias("present"),
            (~contract_type.eqNullSafe(col("requested_type"))).alias("crossed"),
        )
    )


def build_placeholder_coverage(
    tables: Tables, run: Run, facilities: Facilities | None = None
) -> DataFrame:
    """Build the report with join fan-out: one row per key and combination of matching measure rows.

    Only null and the placeholder collide, so a key has at most two matches in each of the five measures.
    """
    counts = union_by_name(
        requested_counts(build_requested_day_sets(tables, run)).withColumn(
            "request_rows", lit(1)
        ),
        compute_rostered_counts(build_booked_day_sets(tables, run)),
        compute_present_counts(build_present_day_sets(tables, run)).withColumn(
            "card_rows", lit(1)
        ),
    )
    daily_totals = day_sets.sum_by_day(
        counts,
        REPORT_KEY[1:],
        [*METRICS, "workable_shifts", "request_rows", "card_rows"],
    )
    joined_type = coalesce("tipo_contratacion", lit(MISSING_TYPE_PLACEHOLDER))
    join_key_window = Window.partitionBy("fecha", "facility_id", "joined_type")
    matches = {
        f"{marker}_match": collect_list(when(col(marker) > 0, struct(*metrics))).over(
            join_key_window
        )
        for marker, metrics in MEASURES.items()
    }
    df = (
        filter_listed_facilities(daily_totals, tables, facilities)
        .withColumn("joined_type", joined_type)
        .withColumns(matches)
    )
    for name in matches:
        df = df.withColumn(name, explode_outer(name))
    metric_columns = {
        name: coalesce_zero(f"{marker}_match.{name}")
        for marker, metrics in MEASURES.items()
        for name in metrics
    }
    return to_report_schema(df.withColumns(metric_columns))
