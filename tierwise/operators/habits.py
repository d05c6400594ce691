"""Payment behaviour: cohort retention, channel mix, payment cadence and lapses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.labels import UNKNOWN
from tierwise.operators import ledger
from tierwise.operators.frames import percent_of_total


def cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute monthly payers, retention and spend for each cohort, defined by month of first payment.

    The window functions run after aggregation, so each window partition has one row per calendar month.
    """
    return (
        ledger.subtotals(payments)
        .groupBy("user_id", sf.trunc("pay_date", "month").alias("month"))
        .agg(sf.sum("cents").alias("cents"))
        .withColumn("cohort_month", sf.expr("min(month) OVER (PARTITION BY user_id)"))
        .groupBy("cohort_month", "month")
        .agg(sf.expr("count(*) AS payers"), sf.expr("sum(cents) / 100 AS spend"))
        .withColumn(
            "cohort_size",
            sf.expr("first(payers) OVER (PARTITION BY cohort_month ORDER BY month)"),
        )
        .selectExpr(
            "cohort_month",
            "int(months_between(month, cohort_month)) AS months_since",
            "payers",
            "cohort_size",
            "100 * payers / cohort_size AS retention_pct",
            "spend",
        )
    )


def channel_mix(
    scored: DataFrame, payments: DataFrame, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the period's payers, payments and spend by value level and channel, with spend share per level."""
    return (
        ledger.filter_valid_payments(payments, rules.start_date, rules.end_date)
        .selectExpr(
            "payment_id",
            "user_id",
            "cents",
            f"coalesce(lower(channel), '{UNKNOWN}') AS channel",
        )
        .distinct()
        .groupBy("user_id", "channel")
        .agg(sf.expr("count(*) AS times"), sf.expr("sum(cents) AS cents"))
        .join(scored, "user_id")
        .groupBy("customer_value_level", "channel")
        .agg(
            *map(
                sf.expr,
                (
                    "count(*) AS payers",
                    "sum(times) AS n_payments",
                    "sum(cents) / 100 AS spend",
                ),
            )
        )
        .withColumn("spend_pct", percent_of_total("spend", "customer_value_level"))
    )


def payment_rhythm(
    payments: DataFrame, as_of: date, overdue_multiplier: float = 2
) -> DataFrame:
    """Compute each customer's median and maximum gap between payment dates, and flag overdue customers.

    A customer is overdue when the time since their last payment exceeds ``overdue_multiplier`` times their
    median gap. The gap statistics and the flag are null for customers with only one payment date.
    """
    gaps_sql = "sort_array(transform(slice(days, 2, size(days)), (day, i) -> datediff(day, days[i])))"
    return (
        ledger.pay_days(payments, as_of)
        .withColumn("gaps", sf.expr(gaps_sql))
        .selectExpr(
            "user_id",
            "size(days) AS pay_days",
            "(get(gaps, int((size(gaps) - 1) DIV 2)) + get(gaps, int(size(gaps) DIV 2))) / 2 AS median_gap",
            "array_max(gaps) AS max_gap",
            f"datediff(DATE '{as_of}', array_max(days)) AS days_since",
        )
        .withColumn(
            "overdue", sf.expr(f"days_since > {overdue_multiplier} * median_gap")
        )
    )


def lapses(payments: DataFrame, inactivity_days: int = 30) -> DataFrame:
    """Find each customer's inactive periods longer than ``inactivity_days``, plus the one since their last payment.

    Each element of the ``lapses`` array has the ``last_pay_date``, the ``alert_date`` on which the threshold was
    or will be exceeded, and ``returned_on``, the next payment date if any. Supports streaming DataFrames.
    """
    lapse_struct = f"""named_struct(
        'last_pay_date', day, 'alert_date', date_add(day, {inactivity_days + 1}), 'returned_on', get(days, i + 1))"""
    lapse_condition = (
        "pause.returned_on IS NULL OR pause.returned_on > pause.alert_date"
    )
    return ledger.pay_days(payments).selectExpr(
        "user_id",
        f"filter(transform(days, (day, i) -> {lapse_struct}), pause -> {lapse_condition}) AS lapses",
    )
