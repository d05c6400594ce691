"""DataFrame helpers shared across reports."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as sf

from tierwise.functions.amounts import percent
from tierwise.sources.literals import literal_table


def reindex_to_grid(
    agg_df: DataFrame,
    key_schema: str,
    *axes: Sequence[object],
    zero: Sequence[str] = (),
) -> DataFrame:
    """Reindex ``agg_df`` to the Cartesian product of ``axes``. See :func:`reindex_to_rows`."""
    grid = literal_table(agg_df.sparkSession, product(*axes), key_schema)
    return reindex_to_rows(agg_df, grid, grid.columns, zero)


def reindex_to_rows(
    agg_df: DataFrame,
    index_df: DataFrame,
    join_keys: Sequence[str],
    zero: Sequence[str] = (),
) -> DataFrame:
    """Left join a report's fixed rows, ``index_df``, to ``agg_df`` and fill nulls with 0 in the ``zero`` columns.

    ``agg_df`` is aggregated by the join keys, so the broadcast is no larger than the report.
    """
    joined_df = index_df.coalesce(1).join(sf.broadcast(agg_df), list(join_keys), "left")
    return joined_df.fillna(0, list(zero)) if zero else joined_df


def percent_of_total(column: str, *partition_cols: str) -> Column:
    """Return each row's percentage of the column total, overall or per partition. Use only on small aggregates."""
    return percent(
        sf.col(column), sf.sum(column).over(Window.partitionBy(*partition_cols))
    )


def as_scalar_subquery(summary: DataFrame) -> Column:
    """Convert a single-row aggregate to a struct-valued scalar subquery, usable in another DataFrame without a join.

    If both DataFrames depend on the same shuffle, Spark reuses it.
    """
    return summary.select(sf.struct("*")).scalar()
