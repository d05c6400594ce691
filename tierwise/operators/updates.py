"""Validate, deduplicate and apply updates from the billing extract's change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators import cleaning, scoring
from tierwise.sources.schemas import CORE_COLUMNS

# Order by event time rather than ingestion time; arrival order breaks ties within the same second.
PRECEDENCE_COLUMNS = ("changed_at", "update_id")


def get_latest_updates(
    updates: DataFrame, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's latest valid update: an account closure or a clean record.

    Invalid updates are dropped first, so they never supersede a valid one.
    """
    valid_updates = updates.filter(
        sf.expr("closed AND user_id <> ''") | _is_clean_record(rules)
    )
    latest_update = sf.max(
        sf.struct(*PRECEDENCE_COLUMNS, "closed", *CORE_COLUMNS[1:])
    ).alias("winner")
    return (
        valid_updates.groupBy("user_id")
        .agg(latest_update)
        .select("user_id", "winner.*")
    )


def current_customers(
    records: DataFrame, updates: DataFrame, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Merge the full change feed into the cleaned customers and add ``pay_date``, without persisting a table."""
    latest_updates = get_latest_updates(updates, rules)
    merged_columns = [
        sf.expr(f"if(closed IS NULL, old.{name}, new.{name}) AS {name}")
        for name in CORE_COLUMNS[1:]
    ]
    joined = (
        cleaning.clean_customers(records, rules)
        .alias("old")
        .join(latest_updates.alias("new"), "user_id", "full")
    )
    return cleaning.with_pay_date(
        joined.filter("closed IS NOT TRUE").select("user_id", *merged_columns), rules
    )


def compute_update_metrics(
    updates: DataFrame, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute RFM metrics for each clean update, batch or streaming, as of its event date, ``changed_on``."""
    records = cleaning.with_pay_date(updates.filter(_is_clean_record(rules)), rules)
    dated_records = records.withColumn("changed_on", sf.expr("date(changed_at)"))
    metrics = scoring.with_metrics(dated_records, rules, end_date=sf.col("changed_on"))
    return metrics.filter(scoring.is_reportable()).select(
        "update_id", "user_id", "changed_on", *scoring.METRICS
    )


def level_changes(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return customers who were added, removed or changed value level, with their new metrics."""
    return (
        old_scores.selectExpr("user_id", "customer_value_level AS old_level")
        .join(
            new_scores.selectExpr(
                "user_id", "customer_value_level AS new_level", *scoring.METRICS
            ),
            "user_id",
            "full",
        )
        .filter("old_level IS DISTINCT FROM new_level")
    )


def _is_clean_record(rules: RfmConfig) -> Column:
    return (
        sf.expr("NOT closed") & cleaning.is_valid(rules) & cleaning.within_limits(rules)
    )
