"""Reports on the scored customer base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators import reports, standing
from tierwise.plans.inputs import scored_subscribers


def kpi_report(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return seven KPIs covering customer count, mean age, gender shares, repeat rate and mean monthly spend."""
    return reports.kpis(scored_subscribers(spark, data_dir, rules))


def level_distribution(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the customer count, share and mean monthly spend for each value level."""
    return reports.level_distribution(scored_subscribers(spark, data_dir, rules))


def gender_distribution(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the customer count and share by gender."""
    return reports.gender_distribution(scored_subscribers(spark, data_dir, rules))


def repeat_distribution(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the count and share of repeat and one-time customers."""
    return reports.repeat_distribution(scored_subscribers(spark, data_dir, rules))


def age_histogram(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return customer counts in 15 equal-width bins over the observed age range, along with the mean age."""
    return reports.age_histogram(scored_subscribers(spark, data_dir, rules))


def level_radar(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Compare the top three value levels on spend, repeat rate and age."""
    return reports.level_radar(scored_subscribers(spark, data_dir, rules))


def persona_job(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Aggregate spend and repeat rate over a cube of age band, gender and value level."""
    return reports.personas(scored_subscribers(spark, data_dir, rules))


def rfm_score_cells(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the customer count and monthly spend for each cell of the 5x5x5 RFM score grid."""
    return reports.score_cells(scored_subscribers(spark, data_dir, rules))


def top_customers_per_level(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the top 100 customers by monthly spend in each value level, for account managers."""
    return standing.top_customers_per_level(scored_subscribers(spark, data_dir, rules))


def spend_concentration(
    spark: SparkSession, data_dir: str, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the cumulative share of monthly spend from the top N% of customers, for N from 1 to 100."""
    return standing.spend_concentration(scored_subscribers(spark, data_dir, rules))
