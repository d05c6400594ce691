"""Data quality queries for the billing extract and the payment ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.jobs.quarantine import quarantine_records
from tierwise.operators import quality
from tierwise.plans.inputs import clean_subscribers, scored_subscribers, scored_uploads
from tierwise.sources.scratch import create_scratch_folder
from tierwise.sources.tables import read_payments, read_subscribers


def quality_report(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return one row with raw and exported row counts, missing and invalid counts, and valid and repeat rates."""
    audit = quality.audit_records(read_subscribers(spark, data_dir), rules)
    return quality.quality_report(quality.cleaning_funnel(audit, rules))


def parse_pay_dates(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the parse result and row count for each distinct last payment date string."""
    return quality.profile_date_strings(read_subscribers(spark, data_dir), rules)


def rejection_breakdown(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Classify raw rows by the first cleaning rule they fail, and quarantine the rejected rows."""
    return quarantine_records(
        read_subscribers(spark, data_dir),
        create_scratch_folder(spark, "quarantine"),
        rules,
    )


def duplicate_customer_audit(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """List customers with multiple valid records, and whether deduplication affects their level or excludes them."""
    return quality.duplicate_audit(read_subscribers(spark, data_dir), rules)


def outlier_limit_sweep(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Compare total and high-value customer counts and mean spend across 16 pairs of outlier thresholds."""
    return quality.outlier_limit_sweep(read_subscribers(spark, data_dir), rules=rules)


def reconcile_totals_with_payments(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each customer's billing extract totals with the ledger to validate the scoring inputs."""
    customers = clean_subscribers(spark, data_dir, rules)
    return quality.reconcile_with_ledger(
        customers, read_payments(spark, data_dir), rules
    )


def ledger_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's duplicates, invalid rows, refunds and late-arriving payments per day to detect feed issues."""
    return quality.ledger_quality(read_payments(spark, data_dir))


def score_drift(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Measure score drift between warehouse and newly uploaded customers, to decide whether to refit."""
    return quality.score_drift(
        scored_subscribers(spark, data_dir, rules),
        scored_uploads(spark, data_dir, rules),
    )
