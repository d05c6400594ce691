"""Column expressions for recency, frequency and monetary (RFM) metrics, scores and value levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as sf

from tierwise.config import RfmConfig
from tierwise.functions.amounts import round_to_cent
from tierwise.functions.lookups import first_match
from tierwise.labels import LOW_VALUE, VALUE_LEVELS

SCORES = (1, 2, 3, 4, 5)


def recency(pay_date: Column, end_date: Column) -> Column:
    """Return the days from the last payment to the period end; negative for a later payment."""
    return sf.datediff(end_date, pay_date)


def consume_days(pay_date: Column, start_date: Column) -> Column:
    """Return the days from the period start to the last payment, inclusive; 0 or less for an earlier payment."""
    return sf.datediff(pay_date, start_date) + 1


def consume_months(days: Column, rules: RfmConfig) -> Column:
    """Convert days to months, rounding up, with a minimum of one. Nulls are preserved."""
    return sf.ceil(sf.when(days < 1, 1).otherwise(days) / rules.month_days)


def monthly_rate(total: Column, months: Column) -> Column:
    """Return the monthly average to two decimals: frequency for payment counts, monetary value for spend in yuan."""
    return round_to_cent(total / months)


def repeat_flag(pay_times: Column, rules: RfmConfig) -> Column:
    """Return 1 for a repeat customer, otherwise 0."""
    return (pay_times >= rules.repeat_times).cast("int")


def recency_score(days: Column, rules: RfmConfig) -> Column:
    """Score recency from 1 to 5 (most recent). Null scores 1."""
    return _score_from_thresholds(
        [days <= threshold for threshold in rules.recency_limits]
    )


def frequency_score(payments: Column, rules: RfmConfig) -> Column:
    """Score payments per month from 1 to 5 (most frequent). Null scores 1."""
    return _score_from_thresholds(
        [payments >= threshold for threshold in rules.frequency_limits]
    )


def monetary_score(spend: Column, rules: RfmConfig) -> Column:
    """Score monthly spend from 1 to 5 (highest spend). Null scores 1."""
    return _score_from_thresholds(
        [spend >= threshold for threshold in rules.monetary_limits]
    )


def value_level(total_score: Column, rules: RfmConfig) -> Column:
    """Return the highest value level whose threshold the total RFM score meets."""
    conditions = {
        level: total_score >= threshold
        for level, threshold in zip(VALUE_LEVELS, rules.level_limits)
    }
    return first_match(conditions, LOW_VALUE)


def _score_from_thresholds(conditions: list[Column]) -> Column:
    return first_match(dict(zip(reversed(SCORES), conditions)), SCORES[0])
