"""Data quality checks for uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.operators.quality import QUALITY_ISSUE_CONDITIONS
from tierwise.sources.customer_csv import parse_lines, split_fields
from tierwise.sources.schemas import UPLOAD_FIELDS

# Column types in widening order; each can hold the values of those before it.
_TYPES = ("int", "bigint", "double", "string")


def file_quality(lines: DataFrame, alert_pct: float = 3) -> DataFrame:
    """Count parsed lines, malformed lines and quality issues in the parsed lines for each file.

    Accepts batch or streaming input. ``alert`` is true if more than ``alert_pct`` percent of a
    file's data lines are malformed.
    """
    is_parsed = "is_data AND malformed_line IS NULL"
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            sf.expr(f"count_if({is_parsed}) AS n_parsed"),
            sf.expr("count_if(is_data AND malformed_line IS NOT NULL) AS n_malformed"),
            *[
                sf.expr(f"count_if({is_parsed} AND {condition}) AS {issue}")
                for issue, condition in QUALITY_ISSUE_CONDITIONS.items()
            ],
        )
        .withColumn(
            "alert",
            sf.expr(f"100 * n_malformed > {alert_pct} * (n_parsed + n_malformed)"),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the narrowest type for each column of each file, and the number of values it was inferred from.

    This shows what schema inference would get wrong, such as IDs read as numbers or numbers read as strings.
    """
    raw_fields = lines.select(
        "file_name", "line_no", sf.inline(sf.array(split_fields(sf.col("line"))))
    )
    type_indices = raw_fields.selectExpr(
        "file_name",
        *[f"{_type_index_sql(field)} AS {field}" for field in UPLOAD_FIELDS],
    )
    column_stats = [
        sf.expr(
            f"struct('{field}' AS column_name, max({field}) AS widest, count({field}) AS n_values)"
        )
        for field in UPLOAD_FIELDS
    ]
    inferred_type = sf.element_at(
        sf.lit(list(_TYPES)), sf.coalesce("widest", sf.lit(len(_TYPES)))
    )
    return (
        type_indices.groupBy("file_name")
        .agg(sf.array(*column_stats).alias("columns"))
        .select("file_name", sf.inline("columns"))
        .select(
            "file_name", "column_name", inferred_type.alias("inferred_type"), "n_values"
        )
    )


def _type_index_sql(field: str) -> str:
    """Build SQL for the 1-based index in ``_TYPES`` of the narrowest type that fits a value.

    The expression is null for headers, malformed lines and null values.
    """
    return rf"""CASE
        WHEN line_no = 1 OR malformed_line IS NOT NULL OR {field} IS NULL THEN NULL
        WHEN {field} NOT RLIKE '\\A[+-]?[0-9]+(?:[.][0-9]+)?\\z' THEN 4
        WHEN contains({field}, '.') OR try_cast({field} AS bigint) IS NULL THEN 3
        WHEN try_cast({field} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 1
        ELSE 2 END"""
