"""RFM metrics, scores and value levels for customer DataFrames. Scoring requires no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.functions import rfm
from tierwise.functions.structs import unpack_once
from tierwise.operators.cleaning import clean_customers
from tierwise.sources.schemas import RESULT_COLUMNS

METRICS = ("R", "F", "M")
SCORE_COLUMNS = ("R_score", "F_score", "M_score")


def with_metrics(
    customers: DataFrame,
    rules: RfmConfig = DEFAULT_RULES,
    *,
    start_date: Column | None = None,
    end_date: Column | None = None,
) -> DataFrame:
    """Add R, F, M, the consumption period and the repeat flag, derived from pay_date, pay_times and pay_num.

    Metrics are null when pay_date is null. ``start_date`` and ``end_date`` override the configured period per row.
    """
    pay_date = sf.col("pay_date")
    pay_times = sf.col("pay_times")
    months = sf.col("consume_months")
    start = sf.lit(rules.start_date) if start_date is None else start_date
    end = sf.lit(rules.end_date) if end_date is None else end_date
    day_counts = {
        "R": rfm.recency(pay_date, end),
        "consume_days": rfm.consume_days(pay_date, start),
    }
    rates = sf.struct(
        rfm.monthly_rate(pay_times, months).alias("F"),
        rfm.monthly_rate(sf.col("pay_num"), months).alias("M"),
    )
    return (
        customers.drop("F", "M")
        .withColumns(
            {**day_counts, "is_repeat_customer": rfm.repeat_flag(pay_times, rules)}
        )
        .withColumn("consume_months", rfm.consume_months(sf.col("consume_days"), rules))
        .select("*", unpack_once(rates))
    )


def with_scores(metrics: DataFrame, rules: RfmConfig = DEFAULT_RULES) -> DataFrame:
    """Add the R, F and M scores (1 to 5), their total and the value level."""
    scores = {
        "R_score": rfm.recency_score(sf.col("R"), rules),
        "F_score": rfm.frequency_score(sf.col("F"), rules),
        "M_score": rfm.monetary_score(sf.col("M"), rules),
    }
    return (
        metrics.withColumns(scores)
        .withColumn("rfm_total_score", sf.expr(" + ".join(scores)))
        .withColumn(
            "customer_value_level", rfm.value_level(sf.col("rfm_total_score"), rules)
        )
    )


def score(customers: DataFrame, rules: RfmConfig = DEFAULT_RULES) -> DataFrame:
    """Add metrics and scores to all customers, including those whose pay_date is null or after the period end."""
    return with_scores(with_metrics(customers, rules), rules)


def is_reportable() -> Column:
    """Return a predicate for scored customers whose last payment date is non-null and on or before the period end."""
    return sf.expr("R >= 0")


def dated_scores(customers: DataFrame, rules: RfmConfig = DEFAULT_RULES) -> DataFrame:
    """Score clean customers with a non-null pay_date and select ``RESULT_COLUMNS``.

    Customers who last paid after the period end are kept because clustering also trains on them.
    """
    return score(customers.filter("pay_date IS NOT NULL"), rules).select(
        *RESULT_COLUMNS
    )


def reportable_scores(
    customers: DataFrame, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Score clean customers and return ``RESULT_COLUMNS`` for the reportable rows."""
    return dated_scores(customers, rules).filter(is_reportable())


def rfm_result(records: DataFrame, rules: RfmConfig = DEFAULT_RULES) -> DataFrame:
    """Clean and score raw records, returning one row of ``RESULT_COLUMNS`` per reportable customer."""
    return reportable_scores(clean_customers(records, rules), rules)
