"""Churn risk, value trend and retention campaign queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.jobs import campaigns
from tierwise.labels import CLUSTER_NAMES_BY_NUMBER
from tierwise.operators import churn, marketing, trends
from tierwise.plans.clusters import assign_stored_centres
from tierwise.plans.inputs import scored_subscribers
from tierwise.sources.scratch import create_scratch_folder
from tierwise.sources.tables import read_payments, read_retention_labels


def churn_risk_job(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Classify each customer's churn risk from recency and frequency, and publish the high-risk customers."""
    scored = scored_subscribers(spark, data_dir, rules)
    return campaigns.publish_churn_warnings(
        scored, create_scratch_folder(spark, "churn_risk")
    )


def churn_profile(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Summarize customer metrics by churn risk level (high, medium, low)."""
    return churn.risk_profile(scored_subscribers(spark, data_dir, rules))


def churn_rule_backtest(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Backtest the rule-based churn risk against observed churn."""
    risk_df = churn.with_churn_risk(scored_subscribers(spark, data_dir, rules))
    return churn.backtest(
        risk_df, read_retention_labels(spark, data_dir), "churn_risk", churn.RISK_LEVELS
    )


def cluster_churn_backtest(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Measure observed churn per stored cluster to validate the churn-prone cluster's label."""
    segments = assign_stored_centres(spark, data_dir, rules)
    labels = read_retention_labels(spark, data_dir)
    return churn.backtest(segments, labels, "cluster_cn_label", CLUSTER_NAMES_BY_NUMBER)


def value_trend_job(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Compare each customer's spend in the last 30 days with the prior 30; publish golden and declining customers."""
    scored = scored_subscribers(spark, data_dir, rules)
    payments = read_payments(spark, data_dir)
    return campaigns.publish_value_trends(
        scored, payments, create_scratch_folder(spark, "value_trend"), rules
    )


def win_back_list(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return high- and medium-value customers who are at risk or declining, ranked by lost spend."""
    return trends.win_back_list(
        scored_subscribers(spark, data_dir, rules),
        read_payments(spark, data_dir),
        rules,
    )


def marketing_advice(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return a marketing action and reason per customer, based on cluster, value level, churn risk and trend."""
    return marketing.advice(
        assign_stored_centres(spark, data_dir, rules),
        read_payments(spark, data_dir),
        rules,
    )
