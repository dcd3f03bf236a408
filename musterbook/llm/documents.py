"""Helpers for keying documents and adding result columns while preserving the other input columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from musterbook.operators.skew import allow_skew_split

# Ids may be duplicated or null, so documents use a composite key: the id (`doc`) and a hash of the text (`variant`).
DOCUMENT_KEY = ("doc", "variant")
MISSING_ID = (1 << 63) - 1
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def text_words(column: str = "text") -> Column:
    """Split the text on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(column, lit("")), lit(WORD_PATTERN), 0)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the document key and `text` as bytes. Null ids become `MISSING_ID`, which sorts last."""
    doc, variant = _key_columns()
    return documents.select(
        doc.alias("doc"), variant.alias("variant"), text_bytes().alias("text")
    )


def nest_original_columns(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest all columns in the `original` struct so results cannot overwrite them."""
    return documents.select("doc_id", "text", struct("*").alias("original"))


def with_struct_fields(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = temp_column_name()
    df = documents.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_document_results(
    documents: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join `results` on the document key and add the fields of the struct returned by `build_fields`.

    `build_fields` receives the matching result row as a struct, or null if there is no match.
    """
    result_col = temp_column_name()
    key_cols = [temp_column_name() for _ in DOCUMENT_KEY]
    nested_results = allow_skew_split(
        results.select(*DOCUMENT_KEY, struct("*")).toDF(*key_cols, result_col)
    )
    joined = documents.withColumns(dict(zip(key_cols, _key_columns()))).join(
        nested_results, key_cols, "left"
    )
    return with_struct_fields(joined, build_fields(col(result_col))).drop(
        result_col, *key_cols
    )


def deduplicate_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `documents` per key in `keys`. Duplicates are combined map-side, before the shuffle."""
    key_cols = [temp_column_name() for _ in DOCUMENT_KEY]
    deduplicated = documents.withColumns(
        dict(zip(key_cols, _key_columns()))
    ).dropDuplicates(key_cols)
    return deduplicated.join(
        keys.select(*DOCUMENT_KEY).toDF(*key_cols), key_cols, "left_semi"
    ).drop(*key_cols)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().int}"


def _key_columns() -> tuple[Column, Column]:
    return coalesce(col("doc_id").cast("long"), lit(MISSING_ID)), xxhash64("text")
