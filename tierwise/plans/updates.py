"""Incremental updates to customers and scores from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.jobs import customer_table
from tierwise.plans.inputs import rules_for_feeds
from tierwise.sources.schemas import CORE_COLUMNS
from tierwise.sources.scratch import create_scratch_folder
from tierwise.sources.tables import read_subscribers, read_updates


def merge_customer_updates(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Merge new, updated and closed accounts into the clean customer table, and return the result.

    The feed is applied in three batches in arrival order; the job stops after the first batch and then resumes.
    """
    subscribers = read_subscribers(spark, data_dir)
    updates = read_updates(spark, data_dir)
    table = customer_table.init_customer_table(
        subscribers, create_scratch_folder(spark, "merge"), rules
    )
    customer_table.merge_updates(table, updates, rules, batches=3, stop_after=1)
    customer_table.merge_updates(table, updates, rules, batches=2)
    return table.read().select(*CORE_COLUMNS, "update_id")


def refresh_scores(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Merge updates, refresh scores as of the feed's end date, and return customers whose value level changed."""
    subscribers = read_subscribers(spark, data_dir)
    updates = read_updates(spark, data_dir)
    return customer_table.refresh(
        subscribers,
        updates,
        create_scratch_folder(spark, "refresh"),
        rules.end_date,
        rules_for_feeds(rules),
    )
