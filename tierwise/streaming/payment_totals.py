"""Maintain each customer's running totals and value level from the payment stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf
from pyspark.sql.streaming import StreamingQuery

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators import cleaning, ledger, scoring
from tierwise.sources.keyed_table import KeyedTable
from tierwise.streaming.runner import start_upsert_query, ensure_checkpoint

_SCHEMA = "user_id string, pay_times bigint, cents bigint, last_paid_at timestamp_ntz, customer_value_level string"


def start(
    payments: DataFrame,
    output_dir: str,
    rules: RfmConfig = DEFAULT_RULES,
    *,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start a query that maintains the ``payment_totals`` table for the date range in ``rules``.

    Outliers get totals but a null value level. Processed payment IDs and running totals are kept in Spark's state
    store, so each micro-batch accesses only its own payments and payers.
    """
    spark = payments.sparkSession
    valid_df = ledger.filter_valid_payments(payments, rules.start_date, rules.end_date)
    deduplicated_df = valid_df.select(
        "payment_id", "user_id", "paid_at", "cents"
    ).dropDuplicates(["payment_id"])
    agg_exprs = (
        "count(*) AS pay_times",
        "sum(cents) AS cents",
        "max(paid_at) AS last_paid_at",
    )
    totals_df = _add_value_level(
        deduplicated_df.groupBy("user_id").agg(*map(sf.expr, agg_exprs)), rules
    )
    checkpoint_dir = ensure_checkpoint(spark, output_dir, "payment_totals", rules)
    return [
        start_upsert_query(
            _get_payment_totals_table(spark, output_dir),
            totals_df,
            checkpoint_dir,
            every,
        )
    ]


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each customer's payment count, total amount, latest payment timestamp and resulting value level."""
    totals_df = _get_payment_totals_table(spark, output_dir).read()
    return totals_df.selectExpr(
        "user_id",
        "pay_times",
        "cents / 100 AS pay_num",
        "last_paid_at",
        "customer_value_level",
    )


def _add_value_level(totals: DataFrame, rules: RfmConfig) -> DataFrame:
    scored_df = scoring.score(
        totals.selectExpr(
            "*", "cents / 100 AS pay_num", "date(last_paid_at) AS pay_date"
        ),
        rules,
    )
    value_level = sf.when(cleaning.within_limits(rules), sf.col("customer_value_level"))
    return scored_df.select(*totals.columns, value_level.alias("customer_value_level"))


def _get_payment_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/payment_totals", _SCHEMA, "user_id")
