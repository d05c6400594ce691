"""Aggregate payments by date and customer value level, tracking late arrivals separately from settled totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf
from pyspark.sql.streaming import StreamingQuery

from tierwise.functions.lookups import lookup_name
from tierwise.labels import UNKNOWN, VALUE_LEVELS
from tierwise.operators import ledger
from tierwise.sources import files
from tierwise.sources.keyed_table import KeyedTable
from tierwise.sources.outputs import publish
from tierwise.sources.scratch import cached
from tierwise.streaming.runner import (
    start_foreach_batch,
    ensure_checkpoint,
    create_file_stream_reader,
)

_AGGREGATE_EXPRS = {
    "n_payments": "count_if(NOT late)",
    "cents": "sum(if(late, 0, cents))",
    "n_late": "count_if(late)",
    "late_cents": "sum(if(late, cents, 0))",
}
_CELL_KEY_SCHEMA = "cell struct<pay_date: date, customer_value_level: string>"
_LEVEL_NAMES = dict(enumerate((UNKNOWN, *VALUE_LEVELS)))


def start(
    payments: DataFrame,
    scored_customers: DataFrame,
    output_dir: str,
    *,
    settle_hours: int = ledger.SETTLE_HOURS,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start a query that maintains ``daily_spend`` and writes payments logged after ``settle_hours`` to ``late_payments``.

    The first run snapshots the value levels of ``scored_customers`` to ``payer_levels``, so they are computed
    once and stay consistent across restarts.
    """
    spark = payments.sparkSession
    checkpoint_dir = ensure_checkpoint(spark, output_dir, "daily_spend", settle_hours)
    table = _get_daily_spend_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            levels_df = batch_df.filter("level IS NOT NULL").select("user_id", "level")
            flagged_df = (
                batch_df.filter("level IS NULL")
                .drop("level")
                .withColumn("late", ledger.is_late(settle_hours))
            )
            late_df = flagged_df.filter("late").selectExpr(
                "* EXCEPT (late, cents)", "cents / 100 AS amount"
            )
            publish(late_df, output_dir, f"late_payments/batch={batch_id}")
            subtotals_df = _aggregate_by_date_and_level(
                flagged_df, levels_df
            ).unionByName(table.read(batch_id - 1))
            table.replace(
                batch_id,
                subtotals_df.groupBy("cell").agg(
                    *[sf.sum(name).alias(name) for name in _AGGREGATE_EXPRS]
                ),
            )

    valid_df = ledger.filter_valid_payments(payments).select(
        "payment_id", "user_id", "paid_at", "logged_at", "cents"
    )
    payer_levels_df = _enrich_with_levels(
        valid_df.select("user_id"), scored_customers, output_dir
    )
    stream_df = valid_df.dropDuplicates(["payment_id"]).unionByName(
        payer_levels_df, allowMissingColumns=True
    )
    return [start_foreach_batch(stream_df, process_batch, checkpoint_dir, every)]


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the count and total amount of on-time and late payments per pay date and value level."""
    totals_df = _get_daily_spend_table(spark, output_dir).read()
    return totals_df.selectExpr(
        "cell.*",
        "n_payments",
        "cents / 100 AS spend",
        "n_late",
        "late_cents / 100 AS late_spend",
    )


def _enrich_with_levels(
    payers: DataFrame, scored_customers: DataFrame, output_dir: str
) -> DataFrame:
    """Return a stream of each micro-batch's distinct payers with their numeric ``level`` code.

    The first batch loads all levels into the state store. Later batches look up only their own payers, avoiding
    the full customer scan that a stream-static join would require.
    """
    spark = payers.sparkSession
    if not files.exists(spark, f"{output_dir}/payer_levels"):
        level_code = sf.array_position(
            sf.lit(list(VALUE_LEVELS)), sf.col("customer_value_level")
        ).cast("int")
        publish(
            scored_customers.select("user_id", level_code.alias("level")),
            output_dir,
            "payer_levels",
        )
    snapshot_df = (
        create_file_stream_reader(spark, batch_files=None)
        .schema("user_id string, level int")
        .parquet(f"{output_dir}/payer_levels")
    )
    return (
        snapshot_df.union(payers.selectExpr("user_id", "0"))
        .groupBy("user_id")
        .agg(sf.max("level").alias("level"))
    )


def _aggregate_by_date_and_level(payments: DataFrame, levels: DataFrame) -> DataFrame:
    """Aggregate a micro-batch by pay date and value level, pre-aggregating by user and date to reduce the join input."""
    agg_exprs = [
        sf.expr(f"{expr} AS {name}") for name, expr in _AGGREGATE_EXPRS.items()
    ]
    daily_df = payments.groupBy("user_id", sf.expr("date(paid_at) AS pay_date")).agg(
        *agg_exprs
    )
    cell_key = sf.struct(
        "pay_date",
        lookup_name(sf.col("level"), _LEVEL_NAMES).alias("customer_value_level"),
    )
    return daily_df.join(levels, "user_id").select(
        cell_key.alias("cell"), *_AGGREGATE_EXPRS
    )


def _get_daily_spend_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = ", ".join(
        [_CELL_KEY_SCHEMA, *[f"{name} bigint" for name in _AGGREGATE_EXPRS]]
    )
    return KeyedTable(spark, f"{output_dir}/daily_spend", schema, "cell")
