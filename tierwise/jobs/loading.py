"""Load uploaded CSV files into the warehouse and report loaded and malformed line counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf

from tierwise.session import session_defaults, uneven_file_read_conf
from tierwise.sources import customer_csv, warehouse
from tierwise.sources.outputs import publish
from tierwise.sources.schemas import LOADED_SCHEMA
from tierwise.sources.scratch import materialized
from tierwise.sources.uploads import list_uploads


def ensure_customer_table(spark: SparkSession, table: str, output_dir: str) -> None:
    """Create the raw customer table, stored under ``output_dir``, if it does not exist in the catalog."""
    warehouse.create_table_if_not_exists(
        spark, table, LOADED_SCHEMA, f"{output_dir}/customer_table"
    )


def load_uploads(
    spark: SparkSession,
    input_path: str,
    table: str,
    output_dir: str,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite ``table`` with the well-formed lines from the files at ``input_path``.

    The full overwrite means a rerun or resumed load creates no duplicates. Publishes ``malformed_lines``,
    then publishes and returns ``load_report``: total, malformed and loaded line counts per file.
    """
    ensure_customer_table(spark, table, output_dir)
    lines = customer_csv.read_files(spark, input_path, fields)
    with session_defaults(spark, uneven_file_read_conf(spark)), materialized(
        lines, "parsed"
    ) as parsed:
        loaded = warehouse.overwrite_table(customer_csv.records(parsed), table)
        malformed = publish(
            customer_csv.malformed_lines(parsed), output_dir, "malformed_lines"
        )
    load_statuses = (
        loaded.selectExpr("file_name", "true AS loaded")
        .union(malformed.selectExpr("file_name", "false"))
        .union(list_uploads(spark, input_path).selectExpr("file_name", "NULL"))
    )
    count_exprs = (
        "count(loaded) AS n_lines",
        "count_if(NOT loaded) AS n_malformed",
        "count_if(loaded) AS n_loaded",
    )
    return publish(
        load_statuses.groupBy("file_name").agg(*map(sf.expr, count_exprs)),
        output_dir,
        "load_report",
    )
