"""Exact global ranking without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as sf

from tierwise.sources.scratch import materialize

_BUCKET_WIDTH = 100


def with_row_index(df: DataFrame, sort_cols: Sequence[Column]) -> DataFrame:
    """Add ``position``, the zero-based row index ordered by ``sort_cols``, and ``n_total``, the total row count.

    Rows are range-partitioned, numbered within each partition, then offset by the sizes of preceding partitions.
    ``sort_cols`` must end in a unique column, which also prevents partition skew when many rows are tied.
    The numbered rows are materialized so that they stay consistent with the partition sizes if an executor is lost.
    The windows and the broadcast hold at most one row per shuffle partition.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    numbered_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        ),
        "positions",
    )
    partition_stats = numbered_df.groupBy("_range").agg(
        sf.count("*").alias("size"), sf.min("_serial").alias("first")
    )
    offsets = partition_stats.select(
        "_range",
        (
            _exclusive_running_sum("size", Window.orderBy("_range")) - sf.col("first")
        ).alias("_shift"),
        sf.sum("size").over(Window.partitionBy()).alias("n_total"),
    )
    position = sf.expr("_serial + _shift AS position")
    return numbered_df.join(sf.broadcast(offsets), "_range").select(
        *df.columns, position, "n_total"
    )


def cumulative_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return equal, lower and total row counts (n_equal, n_below, n_total) per group and distinct ``value``.

    Intended for metrics with two decimal places. Equal values are aggregated before the shuffle and then sorted
    in buckets of width 100, so each window partition holds at most 10,000 values or one row per bucket.
    """
    bucket_keys = [*group_cols, "_block"]
    counts = (
        df.groupBy(*group_cols, "value")
        .agg(sf.count("*").alias("n_equal"))
        .withColumn("_block", sf.expr(f"coalesce(floor(value / {_BUCKET_WIDTH}), 0)"))
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_offsets = (
        counts.groupBy(*bucket_keys)
        .agg(sf.sum("n_equal").alias("size"))
        .select(
            *bucket_keys,
            _exclusive_running_sum("size", group_window.orderBy("_block")).alias(
                "_earlier"
            ),
            sf.sum("size").over(group_window).alias("n_total"),
        )
    )
    n_below = sf.col("_earlier") + _exclusive_running_sum(
        "n_equal", Window.partitionBy(*bucket_keys).orderBy("value")
    )
    return counts.join(bucket_offsets, bucket_keys).select(
        *group_cols, "value", "n_equal", n_below.alias("n_below"), "n_total"
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return sf.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - sf.col(column)
