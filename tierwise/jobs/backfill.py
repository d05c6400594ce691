"""Backfill the score history table from the payment ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators.history import score_periods
from tierwise.sources.outputs import publish_all
from tierwise.sources.scratch import materialized

HISTORY_TABLE = "score_history"


def backfill_scores(
    payments: DataFrame,
    output_dir: str,
    end_dates: Sequence[date],
    rules: RfmConfig = DEFAULT_RULES,
) -> DataFrame:
    """Write one ``score_history`` partition per end date from a single ledger scan, and return the table.

    Other partitions are left unchanged. Each partition is overwritten explicitly, because dynamic partition
    overwrite would leave stale rows for a date whose result is now empty.
    """
    table_path = f"{output_dir}/{HISTORY_TABLE}"
    with materialized(score_periods(payments, end_dates, rules), "history") as scores:
        partitions = {
            f"end_date={day}": scores.filter(f"end_date = DATE '{day}'").drop(
                "end_date"
            )
            for day in end_dates
        }
        publish_all(partitions, table_path)
    return (
        payments.sparkSession.read.schema(scores.schema)
        .parquet(table_path)
        .select(*scores.columns)
    )
