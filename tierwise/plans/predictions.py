"""Queries that predict churn, spend and upgrade propensity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.jobs import campaigns
from tierwise.operators import churn_model, forecasts, marketing
from tierwise.plans.inputs import month_ends, scored_subscribers
from tierwise.sources.scratch import materialize, create_scratch_folder
from tierwise.sources.tables import read_payments, read_retention_labels


def churn_model_scores(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Train and save a churn model on labels before the test period, and publish each customer's churn probability."""
    scored = scored_subscribers(spark, data_dir, rules)
    labels = read_retention_labels(spark, data_dir)
    return campaigns.publish_churn_scores(
        scored,
        labels,
        create_scratch_folder(spark, "churn_scores"),
        _test_start_date(rules),
    )


def churn_model_gains(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute cumulative gains on the test set: churners captured by targeting the highest-risk deciles first."""
    return churn_model.cumulative_gains(_with_churn_probability(spark, data_dir, rules))


def churn_drivers(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return churn coefficients for recency, frequency, spend, age and gender, each controlling for the others."""
    return churn_model.feature_coefficients(
        scored_subscribers(spark, data_dir, rules),
        read_retention_labels(spark, data_dir),
    )


def spend_at_risk(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Estimate the number of churners and lost monthly spend per value level, for sizing a retention budget."""
    return churn_model.spend_at_risk(_with_churn_probability(spark, data_dir, rules))


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Estimate each customer's discounted spend over the next three years.

    The estimate is based on payment frequency, typical payment amount and churn probability.
    """
    payments = read_payments(spark, data_dir)
    return marketing.lifetime_value(
        _with_churn_probability(spark, data_dir, rules), payments, rules
    )


def next_spend_forecast(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's predicted and actual spend for the 30 days after the cutoff date."""
    return forecasts.next_spend(
        read_payments(spark, data_dir), _cutoff_date(rules), rules
    )


def upgrade_propensity(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Predict the probability that each customer below the top value level reaches it within a month."""
    return forecasts.upgrade_propensity(
        read_payments(spark, data_dir), _cutoff_date(rules), rules
    )


def _cutoff_date(rules: RfmConfig) -> date:
    """Return the forecast cutoff, one month before the end date so that predictions can be compared with actuals."""
    return month_ends(rules)[-2]


def _test_start_date(rules: RfmConfig) -> date:
    """Return the start of the test period, preserving its default offset from the end date."""
    return rules.end_date + (churn_model.TEST_FROM - DEFAULT_RULES.end_date)


def _with_churn_probability(
    spark: SparkSession, data_dir: str, rules: RfmConfig
) -> DataFrame:
    scored = scored_subscribers(spark, data_dir, rules)
    labels = read_retention_labels(spark, data_dir)
    customers = materialize(
        churn_model.with_train_test_split(scored, labels, _test_start_date(rules)),
        "checked",
    )
    return churn_model.with_churn_probability(customers, churn_model.train(customers))
