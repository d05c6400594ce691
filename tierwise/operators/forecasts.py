"""Forecast each customer's next month from the payment ledger.

Models are trained on features from one month before the cutoff, with labels from the month ending at the cutoff,
and then applied to the features at the cutoff. Payments after the cutoff only populate the actual outcome columns.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.labels import HIGH_VALUE
from tierwise.operators import cleaning, ledger, scoring
from tierwise.operators.regression import CountModel, LogisticModel
from tierwise.sources.scratch import materialize

# The all-time payment count is expressed as a rate, so it is comparable across ledgers of any length.
FEATURES = (
    "log(usual_amount)",
    "log(habit_times / (days_known + 7))",
    "30 / (days_known + 7)",
    "log1p(recent_times)",
    "log1p(carried_times)",
    "R / 30",
)


def next_spend(
    payments: DataFrame, cutoff: date, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return last month's spend and next month's predicted and actual spend for each customer scored at the cutoff.

    The model predicts the payment count, which is multiplied by the customer's mean payment amount in the period.
    This lets it train on all customers and leaves predictions uncapped, without outlier amounts skewing the fit.
    """
    train_df, predict_df = _snapshots(payments, cutoff, rules)
    predicted = CountModel.fit(
        train_df, "next_month_times", FEATURES
    ).prediction() * sf.col("usual_amount")
    return predict_df.select(
        "user_id", "recent_spend", "actual_spend", predicted.alias("predicted_spend")
    )


def upgrade_propensity(
    payments: DataFrame, cutoff: date, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the probability of being high value a month after the cutoff, along with the actual outcome.

    Only customers below the high-value level at the cutoff are included.
    """
    not_high_value = sf.col("customer_value_level") != HIGH_VALUE
    train_df, predict_df = (
        snapshot.filter(not_high_value)
        for snapshot in _snapshots(payments, cutoff, rules)
    )
    probability = LogisticModel.fit(train_df, "upgraded", FEATURES).prediction()
    return predict_df.select(
        "user_id",
        "customer_value_level",
        "upgraded",
        probability.alias("upgrade_probability"),
    )


def _snapshots(
    payments: DataFrame, cutoff: date, rules: RfmConfig
) -> tuple[DataFrame, DataFrame]:
    """Build features and next-month labels for scored customers, one month before the cutoff and at the cutoff.

    Both snapshots are computed in a single pass over the ledger.
    """
    snapshot_dates = {
        "past": cutoff - timedelta(days=rules.month_days),
        "present": cutoff,
    }
    windows = {
        f"{prefix}_{name}": span
        for prefix, as_of in snapshot_dates.items()
        for name, span in _windows(as_of, rules).items()
    }
    totals = ledger.window_totals(payments, windows)
    fields = [
        column.removeprefix("past_")
        for column in totals.columns
        if column.startswith("past_")
    ]
    snapshot_structs = [
        f"struct(DATE '{as_of}' AS as_of, {', '.join(f'{prefix}_{field} AS {field}' for field in fields)})"
        for prefix, as_of in snapshot_dates.items()
    ]
    customers = totals.selectExpr(
        "user_id", f"inline(array({', '.join(snapshot_structs)}))"
    )
    labeled_df = _score_period(
        customers, "next_period", rules.month_days, rules
    ).selectExpr(
        *customers.columns,
        f"int(is_scored AND customer_value_level = '{HIGH_VALUE}') AS upgraded",
    )
    features_df = (
        _score_period(labeled_df, "period", 0, rules)
        .filter("is_scored")
        .selectExpr(
            "user_id",
            "as_of",
            "customer_value_level",
            "R",
            "habit_times",
            "recent_times",
            "carried_times",
            "next_month_times",
            "period_cents / period_times / 100 AS usual_amount",
            "datediff(as_of, habit_first) AS days_known",
            "recent_cents / 100 AS recent_spend",
            "next_month_cents / 100 AS actual_spend",
            "upgraded",
        )
    )
    materialized_df = materialize(features_df, "habits")
    return tuple(
        materialized_df.filter(f"as_of = DATE '{as_of}'")
        for as_of in snapshot_dates.values()
    )


def _windows(as_of: date, rules: RfmConfig) -> dict[str, ledger.DateRange]:
    next_end = as_of + timedelta(days=rules.month_days)
    return {
        "habit": (date.min, as_of),
        "period": ledger.trailing_window(as_of, rules.period_days),
        "recent": ledger.trailing_window(as_of, rules.month_days),
        # The overlap between the current period and the next one.
        "carried": ledger.trailing_window(as_of, rules.period_days - rules.month_days),
        "next_month": ledger.trailing_window(next_end, rules.month_days),
        "next_period": ledger.trailing_window(next_end, rules.period_days),
    }


def _score_period(
    customers: DataFrame, window_name: str, days_ahead: int, rules: RfmConfig
) -> DataFrame:
    """Score the period that ends ``days_ahead`` after ``as_of``. ``is_scored`` is false for non-payers and outliers."""
    end = sf.date_add("as_of", days_ahead)
    records = customers.selectExpr("*", *ledger.billing_record_exprs(window_name))
    metrics = scoring.with_metrics(
        records, rules, start_date=sf.date_sub(end, rules.period_days - 1), end_date=end
    )
    is_scored = sf.expr("pay_times > 0") & cleaning.within_limits(rules)
    return scoring.with_scores(metrics, rules).withColumn("is_scored", is_scored)
