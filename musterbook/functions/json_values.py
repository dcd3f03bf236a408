"""Lenient JSON parsing and canonical JSON serialization for report rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, concat_ws, expr, lit, struct, to_json

from musterbook.columns import METRICS, REPORT_KEY

NUMBER_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)(E-?\d+)? *\z"


def parse_metric_value(value_expr: str) -> Column:
    """Parse a metric string as a double, defaulting to 0 if it isn't numeric. Legacy snapshots quote their numbers."""
    return expr(
        f"coalesce(CASE WHEN {value_expr} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({value_expr} AS double) END, 0)"
    )


def metric_json(metric: str) -> Column:
    """Serialize a metric as a JSON field. Whole numbers are formatted like `8.0`, even where Spark would use `1.0E7`."""
    is_integer = f"abs({metric}) < 1e18 AND rint({metric}) = {metric}"
    return expr(
        f"""'"{metric}":' || if({is_integer}, string(bigint({metric})) || '.0', string({metric}))"""
    )


def report_row_json() -> Column:
    """Serialize a report row as a compact JSON object, with explicit nulls and unescaped accented characters."""
    json_prefix = btrim(
        to_json(struct(*REPORT_KEY), {"ignoreNullFields": "false"}), lit("}")
    )
    return concat(concat_ws(",", json_prefix, *map(metric_json, METRICS)), lit("}"))
