"""Queries for RFM scores, score history and payment behaviour from the payment ledger."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.jobs.backfill import backfill_scores
from tierwise.operators import habits, history, sketches
from tierwise.operators.segments import SegmentModel
from tierwise.plans.inputs import (
    dated_subscribers,
    rules_for_feeds,
    month_ends,
    scored_subscribers,
)
from tierwise.sources.schemas import RESULT_COLUMNS
from tierwise.sources.scratch import create_scratch_folder
from tierwise.sources.tables import read_payments

# The active payer report covers one quarter.
_ACTIVE_PAYER_DAYS = 92


def rfm_from_payments(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute RFM metrics, scores and value levels from the ledger, without waiting for a billing extract."""
    columns = [column for column in RESULT_COLUMNS if column not in ("gender", "age")]
    return history.score_ledger(read_payments(spark, data_dir), rules).select(*columns)


def rfm_backfill(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Backfill scores for the last four monthly periods and return the history table."""
    return backfill_scores(
        read_payments(spark, data_dir),
        create_scratch_folder(spark, "backfill"),
        month_ends(rules),
        rules,
    )


def level_migration(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Summarise customer transitions between value levels over the last month."""
    end_dates = month_ends(rules)[-2:]
    return history.level_migration(
        history.score_periods(read_payments(spark, data_dir), end_dates, rules),
        *end_dates,
    )


def cluster_migration(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Summarise customer transitions between the stored clusters over the last month."""
    model = SegmentModel.with_stored_centres(dated_subscribers(spark, data_dir, rules))
    return history.cluster_migration(
        read_payments(spark, data_dir), model, *month_ends(rules)[-2:], rules
    )


def level_history(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Collapse 14 weekly snapshots into contiguous intervals at the same value level for each customer."""
    end_dates = history.weekly_dates(rules.end_date, 14)
    return history.level_intervals(
        history.score_periods(read_payments(spark, data_dir), end_dates, rules),
        rules.end_date,
    )


def level_forecast(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Forecast existing customers' value level distribution for the next six months from recent transition rates."""
    end_dates = month_ends(rules)
    return history.level_forecast(
        history.score_periods(read_payments(spark, data_dir), end_dates, rules),
        end_dates,
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of first payment."""
    return habits.cohort_retention(read_payments(spark, data_dir))


def channel_mix_by_level(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the payment channel mix for each value level, to guide the choice of campaign channels."""
    return habits.channel_mix(
        scored_subscribers(spark, data_dir, rules),
        read_payments(spark, data_dir),
        rules,
    )


def payment_rhythm(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Flag customers who are overdue relative to their own median payment interval.

    This signals churn earlier than fixed recency thresholds.
    """
    return habits.payment_rhythm(read_payments(spark, data_dir), rules.end_date)


def approx_active_payers(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Estimate daily rolling counts of distinct payers over each of the four recency windows."""
    end_date = rules_for_feeds(rules).end_date
    start_date = end_date - timedelta(days=_ACTIVE_PAYER_DAYS - 1)
    return sketches.active_payers(
        read_payments(spark, data_dir), start_date, end_date, rules.recency_limits
    )


def approx_frequent_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters with over 0.1% of all payments: shared and dealer accounts that would distort scores."""
    return sketches.frequent_payers(read_payments(spark, data_dir))
