"""Monitor the data quality of each uploaded file as its lines are ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierwise.operators.quality import QUALITY_ISSUE_CONDITIONS
from tierwise.operators.upload_audit import file_quality
from tierwise.sources.keyed_table import KeyedTable
from tierwise.streaming.runner import start_upsert_query

_COUNT_COLUMNS = ("n_parsed", "n_malformed", *QUALITY_ISSUE_CONDITIONS)
_SCHEMA = f"file_name string, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, alert boolean"


def start(
    lines: DataFrame, output_dir: str, *, every: str | None = None
) -> list[StreamingQuery]:
    """Start a query that maintains the ``file_quality`` table from a stream of (file_name, line_no, line) rows."""
    table = _get_file_quality_table(lines.sparkSession, output_dir)
    return [
        start_upsert_query(
            table, file_quality(lines), f"{output_dir}/checkpoints/file_quality", every
        )
    ]


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the data quality counts and alert flag for each file processed so far."""
    return _get_file_quality_table(spark, output_dir).read()


def _get_file_quality_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/file_quality", _SCHEMA, "file_name")
