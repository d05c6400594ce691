"""Maintain customer counts and spend per value level from the account update stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf
from pyspark.sql.streaming import StreamingQuery

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.functions.amounts import to_cents
from tierwise.jobs.customer_table import init_customer_table
from tierwise.labels import VALUE_LEVELS
from tierwise.operators import cleaning, scoring
from tierwise.operators.updates import get_latest_updates
from tierwise.sources.keyed_table import KeyedTable
from tierwise.sources.literals import literal_table
from tierwise.streaming.runner import start_foreach_batch, ensure_checkpoint

_TOTAL_COLUMNS = ("users", "repeat_users", "m_cents")
_SCHEMA = (
    "customer_value_level string, users bigint, repeat_users bigint, m_cents bigint"
)


def start(
    updates: DataFrame,
    raw_records: DataFrame,
    output_dir: str,
    rules: RfmConfig = DEFAULT_RULES,
    *,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start a query that upserts updates into ``customers`` and publishes ``level_counts`` after each micro-batch.

    The first run initialises both tables from ``raw_records``. After that, only the customers in a batch are rescored:
    their previous contribution is subtracted from the totals and their new one is added. The customer table is
    bucketed, so looking up previous records shuffles only the batch and the recent changes.
    """
    spark = updates.sparkSession
    checkpoint_dir = ensure_checkpoint(spark, output_dir, "level_counts", rules)
    customer_table = init_customer_table(raw_records, output_dir, rules, bucketed=True)
    totals_table = _get_level_counts_table(spark, output_dir)
    if totals_table.last_version() is None:
        zero_totals_df = literal_table(
            spark, [(level, 0, 0, 0) for level in VALUE_LEVELS], _SCHEMA
        )
        totals_table.replace(
            0,
            _apply_deltas(
                zero_totals_df,
                customer_table.read(0).selectExpr("*", "1 AS sign"),
                rules,
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        customer_table.merge(version, get_latest_updates(batch_df, rules))
        totals_table.replace(
            version,
            _apply_deltas(
                totals_table.read(version - 1),
                customer_table.difference(version),
                rules,
            ),
        )

    return [start_foreach_batch(updates, process_batch, checkpoint_dir, every)]


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest customer count, repeat customer count and monthly spend for each of the four value levels."""
    return (
        _get_level_counts_table(spark, output_dir)
        .read()
        .selectExpr("* EXCEPT (m_cents)", "m_cents / 100 AS total_m")
    )


def _apply_deltas(
    totals: DataFrame, customer_changes: DataFrame, rules: RfmConfig
) -> DataFrame:
    """Add each customer record's contribution, multiplied by its ``sign``, to the totals."""
    sign = sf.col("sign")
    is_repeat = sf.col("is_repeat_customer")
    cents = to_cents(sf.col("M"))
    scored_df = scoring.score(
        cleaning.with_pay_date(customer_changes, rules), rules
    ).filter(scoring.is_reportable())
    deltas_df = scored_df.select(
        "customer_value_level", sign, sign * is_repeat, sign * cents
    )
    return (
        totals.union(deltas_df)
        .groupBy("customer_value_level")
        .agg(*[sf.sum(name).alias(name) for name in _TOTAL_COLUMNS])
    )


def _get_level_counts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/level_counts", _SCHEMA, "customer_value_level"
    )
