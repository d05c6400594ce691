"""Queries for campaign planning and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.jobs import campaigns
from tierwise.operators import experiments, scoring
from tierwise.plans.inputs import (
    clean_subscribers,
    current_subscribers,
    rules_for_feeds,
)
from tierwise.sources.scratch import create_scratch_folder
from tierwise.sources.tables import (
    read_campaign_contacts,
    read_payments,
    read_retention_labels,
)


def campaign_audience_job(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Publish an audience of current at-risk customers not recently contacted, with a random 10% control group."""
    scored = scoring.reportable_scores(
        current_subscribers(spark, data_dir, rules), rules_for_feeds(rules)
    )
    contacts = read_campaign_contacts(spark, data_dir)
    output_dir = create_scratch_folder(spark, "audience")
    return campaigns.publish_audience(
        scored, contacts, output_dir, rules_for_feeds(rules)
    )


def campaign_balance(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Check covariate balance between each action's treatment and control groups.

    Uplift estimates are only credible if both groups had similar payment behaviour before the campaign.
    """
    return experiments.balance_by_action(_load_participants(spark, data_dir, rules))


def campaign_uplift(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Estimate each marketing action's spend and churn uplift over its control group, with standard errors."""
    return experiments.uplift_by_action(
        _load_participants(spark, data_dir, rules),
        read_retention_labels(spark, data_dir),
    )


def campaign_targeting(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Predict each participant's uplift in payment probability if contacted, training on the campaign's first week."""
    participants = _load_participants(spark, data_dir, rules)
    customers = clean_subscribers(spark, data_dir, rules)
    return campaigns.publish_uplift_scores(
        participants, customers, create_scratch_folder(spark, "targeting")
    )


def _load_participants(
    spark: SparkSession, data_dir: str, rules: RfmConfig
) -> DataFrame:
    return experiments.participants(
        read_campaign_contacts(spark, data_dir), read_payments(spark, data_dir), rules
    )
