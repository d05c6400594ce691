"""Maintain the cleaned customer table and its scores from the change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators import cleaning, scoring
from tierwise.operators.updates import (
    PRECEDENCE_COLUMNS,
    get_latest_updates,
    level_changes,
)
from tierwise.sources import files
from tierwise.sources.feeds import split_by_arrival
from tierwise.sources.keyed_table import KeyedTable
from tierwise.sources.outputs import publish
from tierwise.sources.schemas import CORE_COLUMNS, CORE_SCHEMA, RESULT_SCHEMA

_CUSTOMERS_SCHEMA = (
    f"{CORE_SCHEMA}, update_id bigint, changed_at timestamp_ntz, closed boolean"
)
_WATERMARK_FILE = "merged_until.txt"


def customer_table(
    spark: SparkSession, output_dir: str, bucketed: bool = False
) -> KeyedTable:
    """Return the ``customers`` table: core columns plus the latest update's ``update_id`` and ``changed_at``.

    Closed accounts are retained as tombstones so that a late-arriving older update cannot reinsert them.
    """
    path = f"{output_dir}/customers"
    return KeyedTable(
        spark,
        path,
        _CUSTOMERS_SCHEMA,
        "user_id",
        PRECEDENCE_COLUMNS,
        "closed",
        bucketed=bucketed,
    )


def init_customer_table(
    records: DataFrame,
    output_dir: str,
    rules: RfmConfig = DEFAULT_RULES,
    *,
    bucketed: bool = False,
) -> KeyedTable:
    """Return the customer table, first cleaning and loading the raw ``records`` if it is uninitialized."""
    table = customer_table(records.sparkSession, output_dir, bucketed)
    if table.last_version() is None:
        cdc_defaults = (
            "bigint(NULL) AS update_id",
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "false AS closed",
        )
        table.replace(
            0,
            cleaning.clean_customers(records, rules).selectExpr(
                *CORE_COLUMNS, *cdc_defaults
            ),
        )
    return table


def merge_updates(
    table: KeyedTable,
    updates: DataFrame,
    rules: RfmConfig = DEFAULT_RULES,
    *,
    batches: int = 1,
    stop_after: int | None = None,
) -> None:
    """Upsert the updates logged since the last merge in batches, optionally stopping after ``stop_after`` batches.

    The watermark is saved after each batch. Merges are idempotent, so a failure between the merge and the save
    is safe. The watermark filter is inclusive to pick up late-arriving updates with the same timestamp.
    """
    watermark_path = f"{table.path}/{_WATERMARK_FILE}"
    if files.exists(table.spark, watermark_path):
        updates = updates.filter(
            f"logged_at >= TIMESTAMP_NTZ '{files.read_text(table.spark, watermark_path)}'"
        )
    for batch in split_by_arrival(updates, batches)[:stop_after]:
        table.merge(table.last_version() + 1, get_latest_updates(batch.rows, rules))
        files.write_text(table.spark, watermark_path, str(batch.until))


def result_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ``scores`` table, versioned by end date (e.g. 20160720)."""
    return KeyedTable(
        spark, f"{output_dir}/scores", RESULT_SCHEMA, "user_id", keep_history=True
    )


def store_scores(customers: DataFrame, output_dir: str, rules: RfmConfig) -> DataFrame:
    """Score cleaned customers as of ``rules.end_date``, write them to the result table, and return the stored rows."""
    table = result_table(customers.sparkSession, output_dir)
    table.replace(
        _version(rules),
        scoring.reportable_scores(cleaning.with_pay_date(customers, rules), rules),
    )
    return table.read(_version(rules))


def refresh_scores(
    customers: DataFrame, output_dir: str, rules: RfmConfig
) -> DataFrame:
    """Recompute the result table for a new end date, then publish and return ``level_changes``.

    All customers are rescored because recency increases even without updates. Changes are computed against
    the previous end date rather than the last run, so reruns are idempotent.
    """
    previous_scores = result_table(customers.sparkSession, output_dir).read(
        _version(rules) - 1
    )
    current_scores = store_scores(customers, output_dir, rules)
    return publish(
        level_changes(previous_scores, current_scores),
        output_dir,
        f"level_changes/end_date={rules.end_date}",
    )


def refresh(
    records: DataFrame,
    updates: DataFrame,
    output_dir: str,
    extract_date: date,
    rules: RfmConfig,
    *,
    batches: int = 1,
) -> DataFrame:
    """Merge new updates, recompute scores as of ``rules.end_date``, and return the value level changes.

    The first run bootstraps from the raw ``records`` and uses their scores as of ``extract_date`` as the baseline.
    """
    table = init_customer_table(records, output_dir, rules)
    if result_table(records.sparkSession, output_dir).last_version() is None:
        if extract_date >= rules.end_date:
            raise ValueError(
                f"the end date {rules.end_date} must lie after the extract's date {extract_date}"
            )
        store_scores(table.read(), output_dir, rules.extended_to(extract_date))
    merge_updates(table, updates, rules, batches=batches)
    return refresh_scores(table.read(), output_dir, rules)


def _version(rules: RfmConfig) -> int:
    return int(f"{rules.end_date:%Y%m%d}")
