"""Helpers built on native Spark expressions: array utilities, and skew-tolerant aggregates and prefix scans."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as sf


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return sf.transform(sf.array(value), lambda x: body(x))[0]


def indices(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array column, which is empty if ``stop`` is 0 or less."""
    return sf.when(stop > 0, sf.sequence(sf.lit(0), stop - 1, sf.lit(step))).otherwise(
        sf.array()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the corpus, so the plan is the same at any data size."""
    return df.hint("merge")


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``keys`` in preparation for a join against skewed data.

    Spark only splits a skewed partition if both sides of the join come directly from a shuffle. Grouping by a struct
    forces one more shuffle of the small aggregated result.
    """
    grouped = df.groupBy(sf.struct(*keys).alias("_keys")).agg(*agg_exprs)
    return grouped.selectExpr("_keys.*", "* EXCEPT (_keys)")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add per-group aggregates to each row. Unlike a window, this never requires a whole group to fit in one task.

    Broadcasting is disabled so the rows are not collected on the driver either. Spark estimates exploded data to be no
    larger than its input, and would otherwise broadcast it at many times the broadcast threshold.
    """
    return df.join(
        disable_broadcast(aggregate_for_skew_join(df, keys, *agg_exprs)), list(keys)
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    block: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each row's group. Scales to groups of any size.

    ``block`` splits the ordering given by ``order_cols`` into ranges and must be non-decreasing in that order. Each
    window partition holds at most one block's rows, or one row per block. Group columns and ``block`` must not be null.
    """
    scanned = _scan_in_blocks(df, sf.sum, value, group_cols, block, order_cols)
    return scanned.select(
        *df.columns,
        sf.expr("coalesce(_in_block, 0) + coalesce(_carried, 0)").alias(output_col),
    )


def with_prefix_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    block: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Like :func:`with_prefix_sum`, but add the maximum preceding value, or null if there is none."""
    scanned = _scan_in_blocks(df, sf.max, value, group_cols, block, order_cols)
    return scanned.select(
        *df.columns, sf.greatest("_in_block", "_carried").alias(output_col)
    )


def _scan_in_blocks(
    df: DataFrame,
    agg_func: Callable[[Column], Column],
    value: Column,
    group_cols: Sequence[str],
    block: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    keys = [*group_cols, "_block"]
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumn("_block", block)
    block_aggregates = df.groupBy(*keys).agg(agg_func(value).alias("_total"))
    block_prefixes = block_aggregates.select(
        *keys, agg_func(sf.col("_total")).over(preceding_blocks).alias("_carried")
    )
    return df.join(block_prefixes, keys).withColumn(
        "_in_block", agg_func(value).over(preceding_rows)
    )
