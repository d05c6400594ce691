"""Generate alerts for lapsed customers from the payment stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierwise.operators.habits import lapses
from tierwise.sources.keyed_table import KeyedTable
from tierwise.streaming.runner import start_upsert_query, ensure_checkpoint

_SCHEMA = "user_id string, lapses array<struct<last_pay_date: date, alert_date: date, returned_on: date>>"


def start(
    payments: DataFrame,
    output_dir: str,
    *,
    inactivity_days: int = 30,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start a query that maintains the ``lapses`` table of per-customer payment gaps longer than ``inactivity_days``.

    The state holds each customer's distinct pay dates. Every payment recomputes all alerts for its customer, so a
    late-arriving payment retracts or corrects them. The open gap after the latest pay date is stored with its future
    alert date, so inactive customers need no timers or further updates.
    """
    spark = payments.sparkSession
    checkpoint_dir = ensure_checkpoint(spark, output_dir, "lapses", inactivity_days)
    return [
        start_upsert_query(
            _get_lapses_table(spark, output_dir),
            lapses(payments, inactivity_days),
            checkpoint_dir,
            every,
        )
    ]


def read(spark: SparkSession, output_dir: str, as_of: date) -> DataFrame:
    """Return alerts due on or before ``as_of``. ``returned_on`` is null unless the customer had paid again by then."""
    return (
        _get_lapses_table(spark, output_dir)
        .read()
        .selectExpr("user_id", "inline(lapses)")
        .filter(f"alert_date <= DATE '{as_of}'")
        .selectExpr(
            "* EXCEPT (returned_on)",
            f"if(returned_on <= DATE '{as_of}', returned_on, NULL) AS returned_on",
        )
    )


def _get_lapses_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/lapses", _SCHEMA, "user_id")
