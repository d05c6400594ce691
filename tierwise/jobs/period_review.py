"""Run all customer analyses for an arbitrary period of the payment ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tierwise.config import RfmConfig
from tierwise.operators import (
    churn,
    churn_model,
    cleaning,
    forecasts,
    history,
    marketing,
    reports,
    trends,
)
from tierwise.operators.segments import SegmentModel
from tierwise.sources.outputs import publish_all
from tierwise.sources.scratch import materialized

_COLUMNS = (
    *("user_id", "gender", "age", "R", "F", "M", "customer_value_level"),
    *("churn_risk", "recent_spend", "prior_spend", "value_trend"),
)


def review_period(
    records: DataFrame,
    payments: DataFrame,
    retention_labels: DataFrame,
    output_dir: str,
    rules: RfmConfig,
) -> DataFrame:
    """Analyze customers with a clean record and a payment in the configured period, and return ``customers``.

    Publishes ``customers``, ``personas``, ``advice``, ``spend_forecasts`` and ``lifetime_values`` to a directory named
    after the period. All five are staged before any existing output is replaced. Payments after the end date do not
    affect them, but the churn model used for lifetime values is trained on all retention labels.
    """
    demographics = cleaning.clean_customers(records, rules).select(
        "user_id", "gender", "age"
    )
    scored = history.score_ledger(payments, rules).join(demographics, "user_id")
    with materialized(
        trends.with_value_trend(churn.with_churn_risk(scored), payments, rules),
        "review",
    ) as customers:
        fitted_churn_model = churn_model.train(
            churn_model.with_train_test_split(
                customers, retention_labels, test_from=date.max
            )
        )
        forecast = forecasts.next_spend(payments, rules.end_date, rules).select(
            "user_id", "predicted_spend"
        )
        outputs = {
            "customers": customers.select(*_COLUMNS),
            "personas": reports.personas(customers),
            "advice": marketing.assign_actions(
                SegmentModel.fit(customers).assign(customers)
            ),
            "spend_forecasts": forecast.join(
                customers.hint("merge"), "user_id", "left_semi"
            ),
            "lifetime_values": marketing.lifetime_value(
                churn_model.with_churn_probability(customers, fitted_churn_model),
                payments,
                rules,
            ),
        }
        return publish_all(
            outputs, f"{output_dir}/{rules.start_date}_to_{rules.end_date}"
        )["customers"]
