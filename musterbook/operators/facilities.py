"""Facility filtering and code renaming. Facility lists and renames can be DataFrames or small Python collections."""

from __future__ import annotations

from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at

from musterbook.sources.tables import Tables

Facilities = DataFrame | Collection[str]
Renames = DataFrame | Mapping[str, str]


def filter_facilities(df: DataFrame, facilities: Facilities) -> DataFrame:
    """Keep rows whose `facility_id` is in `facilities`. Duplicates in `facilities` do not duplicate rows.

    A small Python collection becomes a predicate that Spark pushes down to the scans. A DataFrame usually lists nearly
    all facilities, so it is joined at the call site, ideally after aggregation has removed any facility skew.
    """
    if isinstance(facilities, DataFrame):
        return df.join(
            facilities.select("facility_id").distinct(), "facility_id"
        ).select(*df.columns)
    return df.filter(col("facility_id").isin(_to_code_list(facilities)))


def filter_listed_facilities(
    df: DataFrame, tables: Tables, facilities: Facilities | None = None
) -> DataFrame:
    """Keep rows for the given facilities, defaulting to those listed on any dashboard."""
    return filter_facilities(
        df, tables.dashboard_facility if facilities is None else facilities
    )


def rename_facilities(df: DataFrame, renames: Renames) -> DataFrame:
    """Map old `facility_id` codes to new ones, non-transitively, and keep the original in `source_code`."""
    df = df.withColumn("source_code", col("facility_id"))
    if isinstance(renames, DataFrame):
        df = df.join(
            renames.select("old_code", "new_code"),
            col("facility_id") == col("old_code"),
            "left",
        )
    else:
        code_map = create_map(
            *(lit(code) for pair in renames.items() for code in pair)
        ).cast("map<string,string>")
        df = df.withColumn("new_code", try_element_at(code_map, "facility_id"))
    return df.withColumn("facility_id", coalesce("new_code", "facility_id")).drop(
        "old_code", "new_code"
    )


def expand_with_former_codes(
    spark: SparkSession, facilities: Facilities, renames: Renames
) -> Facilities:
    """Return the given facility codes plus any former codes that map to them."""
    if not isinstance(facilities, DataFrame) and not isinstance(renames, DataFrame):
        return {
            *_to_code_list(facilities),
            *(old for old, new in renames.items() if new in facilities),
        }
    facilities_df = to_facility_df(spark, facilities)
    former_codes_df = to_rename_df(spark, renames).join(
        facilities_df.toDF("new_code"), "new_code", "left_semi"
    )
    return facilities_df.union(former_codes_df.select("old_code")).distinct()


def to_facility_df(spark: SparkSession, facilities: Facilities) -> DataFrame:
    if isinstance(facilities, DataFrame):
        return facilities.select("facility_id")
    return spark.createDataFrame(
        pa.table({"facility_id": pa.array(_to_code_list(facilities), pa.string())})
    )


def to_rename_df(spark: SparkSession, renames: Renames) -> DataFrame:
    if isinstance(renames, DataFrame):
        return renames.select("old_code", "new_code")
    old_codes, new_codes = (
        pa.array(list(codes), pa.string()) for codes in (renames, renames.values())
    )
    return spark.createDataFrame(
        pa.table({"old_code": old_codes, "new_code": new_codes})
    )


def get_requesting_facilities(staff_requirement: DataFrame) -> DataFrame:
    """Return the distinct facility codes that appear on any request, regardless of its details."""
    return (
        staff_requirement.select(col("facility").alias("facility_id"))
        .dropna()
        .distinct()
    )


def get_dashboard_ids(dashboard_facility: DataFrame) -> DataFrame:
    return dashboard_facility.select("dashboard_id").distinct()


def get_dashboard_facility_pairs(dashboard_facility: DataFrame) -> DataFrame:
    return dashboard_facility.select("dashboard_id", "facility_id").distinct()


def expand_per_dashboard(
    report_df: DataFrame, dashboard_facility: DataFrame
) -> DataFrame:
    """Repeat each report row once for every dashboard that shows its facility."""
    return report_df.join(
        get_dashboard_facility_pairs(dashboard_facility), "facility_id"
    ).select("dashboard_id", *report_df.columns)


def _to_code_list(facilities: Collection[str]) -> list[str]:
    if isinstance(facilities, str):
        raise TypeError("facilities must be a collection of codes, not a single code")
    return list(facilities)
