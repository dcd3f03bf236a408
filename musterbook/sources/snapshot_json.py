"""Parse published JSON snapshots.

A snapshot is either *wrapped*, `{"rows": [...], "data_end": "YYYY-MM-DD"}`, or a *bare* array of rows. Anything else
is *unreadable*. The parsing functions take rows of `dashboard_id, file_name, content`, parse each file once in the
task that read it, and never raise on malformed content. A very large file may span several rows, numbered by `part`.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    expr,
    lit,
    regexp_extract,
    some,
    when,
)

from musterbook.columns import METRICS, REPORT_COLUMNS
from musterbook.functions.dates import parse_iso_date
from musterbook.functions.json_values import parse_metric_value

# Each folder holds one dated file per run, plus a copy of the latest under a fixed name.
LATEST_FILE = "data.json"
DATED_FILE_PATTERN = r"\Adata_(.{10})\.json\z"

FILE_KEY = ("dashboard_id", "file_name")

DAY_FIELDS = ("fecha",)

STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damaged')"""
IS_BARE_ARRAY_SQL = r"startswith(trim(LEADING ' \t\r\n' FROM content), '[')"

# Random, so that file content can't be mistaken for the envelope added around it during parsing.
RANDOM_SENTINEL = f"n{uuid.uuid4().hex}"
# The pattern for a JSON string's body, and a string marker that no other JSON value can start with.
STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+)'
QUOTED_MARKER = "~"


def dated_file_name(day: date) -> str:
    return f"data_{day.isoformat()}.json"


def file_day() -> Column:
    """Extract the date from a dated file's name, or return null for any other name."""
    return parse_iso_date(regexp_extract("file_name", DATED_FILE_PATTERN, 1))


def filter_dated_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(file_day().isNotNull())


def filter_latest_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(col("file_name") == LATEST_FILE)


def parse_file_elements(
    files_df: DataFrame, fields: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Parse files into one row per array element, with the file's `shape` and `data_end`.

    `element` holds the `fields` as strings, and `fecha` holds the element's date if it is valid. An empty or
    unreadable file produces one placeholder row; only those rows have a null `row_index`.
    """
    if "part" not in files_df.columns:
        files_df = files_df.withColumn("part", lit(0))
    document_sql = _parse_content_sql(fields)
    # Parse inside a generator to block predicate pushdown: each pushed filter would parse the file again.
    parsed_df = files_df.selectExpr(
        *FILE_KEY,
        "part",
        f"inline(array(struct({document_sql} AS document, {IS_BARE_ARRAY_SQL} AS is_bare)))",
    )
    documents_df = parsed_df.select(
        *FILE_KEY,
        "part",
        file_day().alias("file_day"),
        expr(
            "CASE WHEN document IS NULL THEN 'unreadable' WHEN is_bare THEN 'bare' ELSE 'wrapped' END AS shape"
        ),
        parse_iso_date(col("document.data_end")).alias("data_end"),
        "document.rows",
    )
    elements_df = documents_df.selectExpr(
        "* EXCEPT (rows)", "posexplode_outer(rows) AS (row_index, element)"
    )
    return elements_df.withColumn("fecha", parse_iso_date(col("element.fecha")))


def read_rows(files_df: DataFrame) -> DataFrame:
    """Return rows with valid dates from all readable files, normalizing old and new layouts to the report columns."""
    return extract_valid_rows(parse_file_elements(files_df))


def extract_valid_rows(elements_df: DataFrame) -> DataFrame:
    """Return the same rows as `read_rows`, given the output of `parse_file_elements`."""
    return elements_df.filter(col("fecha").isNotNull()).select(
        *FILE_KEY,
        "row_index",
        "file_day",
        "fecha",
        "element.facility_id",
        "element.tipo_contratacion",
        *(parse_metric_value(f"element.{name}").alias(name) for name in METRICS),
        "data_end",
        "part",
    )


def get_rejected_records(files_df: DataFrame) -> DataFrame:
    """Return the unreadable files and rows with invalid dates that `read_rows` drops, each with a `reason`."""
    reason = when(col("shape") == "unreadable", "unreadable_file").when(
        col("row_index").isNotNull() & col("fecha").isNull(), "bad_date"
    )
    return (
        parse_file_elements(files_df, DAY_FIELDS)
        .select(
            *FILE_KEY,
            "row_index",
            col("element.fecha").alias("fecha_text"),
            reason.alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )


def summarize_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its `shape`, `data_end`, and the count and latest date of its valid rows."""
    return summarize_elements(parse_file_elements(files_df, DAY_FIELDS))


def summarize_elements(elements_df: DataFrame) -> DataFrame:
    """Return the same summary as `summarize_files`, given the output of `parse_file_elements`."""
    is_readable = every(col("shape") != "unreadable")
    shape = (
        when(~is_readable, "unreadable")
        .when(some(col("shape") == "bare"), "bare")
        .otherwise("wrapped")
    )
    return elements_df.groupBy(*FILE_KEY).agg(
        shape.alias("shape"),
        when(is_readable, F.max("data_end")).alias("data_end"),
        when(is_readable, count("fecha")).otherwise(0).alias("good_rows"),
        when(is_readable, F.max("fecha")).alias("max_fecha"),
    )


def _parse_content_sql(fields: Sequence[str]) -> str:
    """Build SQL that parses `content`, reading the given fields of each row as strings.

    Reading them directly as strings is fastest, but fails on non-object elements and can't distinguish a JSON number,
    which may have an exponent, from a quoted one, which may not. Only affected files are reparsed with the fallback.
    """
    fields_ddl = ", ".join(f"{name}: string" for name in fields)
    fast_path_sql = _parse_document_sql(
        "content", f"struct<{fields_ddl}>", f'{{"fecha":"{RANDOM_SENTINEL}"}}'
    )
    if has_exponent := " OR ".join(
        f"contains(item.{name}, 'E')" for name in fields if name in METRICS
    ):
        fast_path_sql = _null_unless_sql(
            fast_path_sql, f"exists(it.rows, item -> {has_exponent}) IS NOT TRUE"
        )
    return f"coalesce({fast_path_sql}, {_fallback_parse_sql(fields)})"


def _fallback_parse_sql(fields: Sequence[str]) -> str:
    """Build SQL for the slower fallback, which parses elements individually and tracks which values were quoted.

    Every JSON string, including keys, is first prefixed with a marker that is preserved when read as a string.
    """

    def build_field_sql(name: str) -> str:
        value = f"item.`{QUOTED_MARKER}{name}`"
        unmarked = f"""regexp_replace({value}, r'"{QUOTED_MARKER}{STRING_BODY_PATTERN}"', '"$1"')"""
        string_body = (
            f"if(contains({value}, 'E'), '', substr({value}, 2))"
            if name in METRICS
            else f"substr({value}, 2)"
        )
        return f"if(startswith({value}, '{QUOTED_MARKER}'), {string_body}, {unmarked}) AS {name}"

    marked_content_sql = f"""regexp_replace(content, r'"{STRING_BODY_PATTERN}"', '"{QUOTED_MARKER}$1"')"""
    document_sql = _parse_document_sql(
        marked_content_sql, "string", f'"{RANDOM_SENTINEL}"', QUOTED_MARKER
    )
    schema = ", ".join(f"`{QUOTED_MARKER}{name}` string" for name in fields)
    items_sql = f"transform(doc.rows, text -> from_json(if(startswith(text, '{{'), text, NULL), '{schema}'))"
    rows_sql = f"transform({items_sql}, item -> struct({', '.join(map(build_field_sql, fields))}))"
    result_sql = f"struct({rows_sql} AS rows, doc.data_end AS data_end)"
    return (
        f"get(transform(array_compact(array({document_sql})), doc -> {result_sql}), 0)"
    )


def _parse_document_sql(
    json_sql: str, element_type: str, sentinel_element: str, key_prefix: str = ""
) -> str:
    """Build SQL that parses bare or wrapped JSON into `rows` and `data_end`; null unless rows match `element_type`."""
    rows_type = f"array<{element_type}>"
    bare_sql = f"struct({_strict_from_json_sql(json_sql, rows_type, f'[{sentinel_element}]')} AS rows, string(NULL) AS data_end)"
    wrapper_type = (
        f"struct<`{key_prefix}rows`: {rows_type}, `{key_prefix}data_end`: string>"
    )
    wrapped_sql = _strict_from_json_sql(
        json_sql, wrapper_type, f'{{"{key_prefix}data_end":"{RANDOM_SENTINEL}"}}'
    )
    if key_prefix:
        renamed_sql = f"struct(doc.`{key_prefix}rows` AS rows, substr(doc.`{key_prefix}data_end`, 2) AS data_end)"
        wrapped_sql = f"get(transform(array({wrapped_sql}), doc -> {renamed_sql}), 0)"
    return _null_unless_sql(
        f"if({IS_BARE_ARRAY_SQL}, {bare_sql}, {wrapped_sql})", "it.rows IS NOT NULL"
    )


def _strict_from_json_sql(json_sql: str, data_type: str, end_marker: str) -> str:
    """Build SQL that parses JSON as `data_type`, returning null unless the entire input is a single JSON value.

    `from_json` stops after the first complete value and ignores trailing content. The input is therefore parsed as the
    first of two array items, and is accepted only if the second is `end_marker`, which contains `RANDOM_SENTINEL`.
    The parser also continues after some errors, which can only be detected through its corrupt-record field.
    """
    schema = f"{RANDOM_SENTINEL} array<{data_type}>, damaged string"
    items_sql = f"it.{RANDOM_SENTINEL}"
    parsed_sql = f"""from_json('{{"{RANDOM_SENTINEL}":[' || {json_sql} || ',{end_marker}]}}', '{schema}', {STRICT_JSON_OPTIONS})"""
    is_valid = f"it.damaged IS NULL AND array_size({items_sql}) = 2 AND contains(string(get({items_sql}, 1)), '{RANDOM_SENTINEL}')"
    return f"get({_null_unless_sql(parsed_sql, is_valid)}.{RANDOM_SENTINEL}, 0)"


def _null_unless_sql(value: str, predicate: str) -> str:
    """Build SQL that returns `value` if `predicate` holds for `it`, else null. Unlike CASE, it evaluates `value` once."""
    return f"get(filter(array({value}), it -> {predicate}), 0)"
