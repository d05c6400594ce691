"""Inputs shared by multiple queries."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators import cleaning, history, scoring, updates
from tierwise.sources import customer_csv, tables


def rules_for_feeds(rules: RfmConfig = DEFAULT_RULES) -> RfmConfig:
    """Return ``rules`` extended to the next month end, since the feeds continue past the billing period."""
    next_day = rules.end_date + timedelta(days=1)
    return rules.extended_to(
        next_day.replace(day=monthrange(next_day.year, next_day.month)[1])
    )


def month_ends(rules: RfmConfig = DEFAULT_RULES) -> list[date]:
    """Return the last four monthly period end dates."""
    return history.monthly_dates(rules.end_date, 4)


def clean_subscribers(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the cleaned customers from the billing extract, with ``pay_date``."""
    return cleaning.clean_customers(tables.read_subscribers(spark, data_dir), rules)


def current_subscribers(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the cleaned customers after applying the full change feed, with ``pay_date``."""
    records = tables.read_subscribers(spark, data_dir)
    changes = tables.read_updates(spark, data_dir)
    return updates.current_customers(records, changes, rules)


def dated_subscribers(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Score all cleaned customers with a payment date, as training data for clustering."""
    return scoring.dated_scores(clean_subscribers(spark, data_dir, rules), rules)


def scored_subscribers(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the scored customers used in reports."""
    return scoring.rfm_result(tables.read_subscribers(spark, data_dir), rules)


def scored_uploads(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Score the customers uploaded by branches, parsed directly from the archived CSV lines."""
    parsed = customer_csv.parse_lines(tables.read_upload_lines(spark, data_dir)).filter(
        "is_data"
    )
    return scoring.rfm_result(customer_csv.records(parsed), rules)
