"""Assign each incoming customer record to a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators.segments import SegmentModel
from tierwise.operators.updates import compute_update_metrics
from tierwise.sources.schemas import column_types
from tierwise.streaming.runner import start_query, ensure_checkpoint

_SCHEMA = "update_id bigint, user_id string, R int, F double, M double, cluster_label int, cluster_cn_label string"
_TABLE_NAME = "labelled_updates"


def start(
    updates: DataFrame,
    model: SegmentModel,
    output_dir: str,
    rules: RfmConfig = DEFAULT_RULES,
    *,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append valid updates and their clusters to the ``labelled_updates`` table, deduplicated by ``update_id``."""
    spark = updates.sparkSession
    labelled = model.assign(
        compute_update_metrics(updates, rules).dropDuplicates(["update_id"])
    )
    writer = labelled.select(*column_types(_SCHEMA)).writeStream.format("parquet")
    checkpoint = ensure_checkpoint(spark, output_dir, _TABLE_NAME, rules, model)
    return [
        start_query(
            writer.option("path", f"{output_dir}/{_TABLE_NAME}"),
            spark,
            checkpoint,
            every,
        )
    ]


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the metrics and cluster assignment of every update processed so far."""
    return spark.read.schema(_SCHEMA).parquet(f"{output_dir}/{_TABLE_NAME}")
