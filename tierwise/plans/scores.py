"""Cleaning and RFM scoring queries for the billing extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators import scoring, standing
from tierwise.plans.inputs import clean_subscribers, scored_subscribers
from tierwise.sources.schemas import CORE_COLUMNS


def clean_customers(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the six core columns of each customer's latest valid record, excluding outliers."""
    return clean_subscribers(spark, data_dir, rules).select(*CORE_COLUMNS)


def rfm_metrics(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return recency in days and monthly frequency and spend per clean customer; null without a payment date."""
    metrics = scoring.with_metrics(clean_subscribers(spark, data_dir, rules), rules)
    return metrics.select(
        "user_id", "R", "consume_days", "consume_months", "F", "M", "is_repeat_customer"
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the R, F and M scores (1-5), total score and value level for each clean customer."""
    scored = scoring.score(clean_subscribers(spark, data_dir, rules), rules)
    return scored.select(
        "user_id", *scoring.SCORE_COLUMNS, "rfm_total_score", "customer_value_level"
    )


def rfm_result(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return metrics, scores, value level and repeat flag for clean customers who last paid by the period end."""
    return scored_subscribers(spark, data_dir, rules)


def quintile_scores(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Score customers by exact quintile to cross-check the fixed score thresholds."""
    return standing.quintile_scores(scored_subscribers(spark, data_dir, rules))


def approx_rfm_quantiles(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return approximate RFM quantiles, overall and per value level, as a cheap check on the score thresholds."""
    return standing.metric_quantiles(scored_subscribers(spark, data_dir, rules))
