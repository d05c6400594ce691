"""Tests for marketing advice and customer lifetime value, using one synthetic customer per scenario."""

import pytest

from tests.builders import make_df, make_payment
from tests.comparison import assert_matches_sql
from tierwise.labels import (
    CORE,
    HIGH_VALUE,
    CHURN_RISK,
    LOW_VALUE,
    MEDIUM_VALUE,
    ORDINARY_VALUE,
)
from tierwise.operators import marketing
from tierwise.plans import clusters_sql, predictions, retention, retention_sql
from tierwise.sources.literals import literal_table
from tierwise.sources.tables import read_payments


def test_each_action_rule_matches_its_target_customers(spark):
    # Expected action -> (cluster, value level, recency score, prior month's spend, latest month's spend).
    cases = {
        "personal_win_back_call": (CHURN_RISK, MEDIUM_VALUE, 1, "0", "0"),
        "retention_offer": (CORE, HIGH_VALUE, 5, "100", "49.99"),
        "vip_service": (CORE, HIGH_VALUE, 5, "100", "100"),
        "loyalty_reward": (CORE, HIGH_VALUE, 5, "100", "50"),
        "reactivation_coupon": (ORDINARY_VALUE, LOW_VALUE, 1, "0", "0"),
        "top_up_reminder": (ORDINARY_VALUE, ORDINARY_VALUE, 3, "10", "10"),
        "bundle_upgrade": (CORE, ORDINARY_VALUE, 5, "10", "20"),
        "regular_newsletter": (CORE, ORDINARY_VALUE, 5, "10", "10"),
    }
    segments = literal_table(
        spark,
        [(action, *case[:3], 3) for action, case in cases.items()],
        "user_id string, cluster_cn_label string, customer_value_level string, R_score int, F_score int",
    )
    payment_dates = ("2016-06-20", "2016-06-21")
    payment_args = [
        (action, *args)
        for action, case in cases.items()
        for args in zip(payment_dates, case[3:])
    ]
    payments = make_df(
        spark,
        "payments",
        [make_payment(i, *args) for i, args in enumerate(payment_args)],
    )
    advice = marketing.advice(segments, payments).orderBy("priority").collect()
    assert [(row.user_id, row.action, row.reason) for row in advice] == [
        (rule.action, rule.action, rule.reason) for rule in marketing.ACTION_RULES
    ]


def test_advice_covers_all_customers_and_includes_rule_inputs(spark, awkward_dir):
    advice = retention.marketing_advice(spark, awkward_dir)
    reference_sql = f"""
        SELECT user_id, cluster_cn_label, customer_value_level, churn_risk, value_trend
        FROM ({clusters_sql.ASSIGN_STORED_CENTRES})
        JOIN ({retention_sql.CHURN_RISK_JOB}) USING (user_id, customer_value_level)
        JOIN ({retention_sql.VALUE_TREND_JOB}) USING (user_id, customer_value_level)"""
    assert_matches_sql(
        advice.dropna().drop("action", "reason", "priority"), reference_sql, awkward_dir
    )


def test_lifetime_value_sums_discounted_monthly_spend(spark):
    # User ID -> churn probability, followed by the expected basis, payments per month and spend per payment.
    cases = {
        "steady": (0.19, "ledger", 2.0, 50.0),
        "not in the ledger": (0.0, "extract", 2.0, 50.0),
        "shared": (0.5, "ledger", 190.0, 50.0),
        "gone": (1.0, "extract", 2.0, 50.0),
    }
    customers = literal_table(
        spark,
        [
            (user_id, ORDINARY_VALUE, 2.0, 100.0, case[0])
            for user_id, case in cases.items()
        ],
        "user_id string, customer_value_level string, F double, M double, churn_probability double",
    )
    payment_args = [("2016-05-22", "20"), ("2016-06-10", "40"), ("2016-07-20", "60")]
    payment_args += [("2016-07-01", "500000"), ("2016-07-21", "9")]
    payments = [
        make_payment(payment_id, "steady", *args)
        for payment_id, args in enumerate(payment_args)
    ] * 2
    payments += [
        make_payment(payment_id, "shared", "2016-07-01")
        for payment_id in range(10, 200)
    ]

    rows = marketing.lifetime_value(
        customers, make_df(spark, "payments", payments)
    ).collect()
    assert len(rows) == len(cases)
    for row in rows:
        churn_probability, basis, frequency, amount = cases[row.user_id]
        survival = {
            month: (1 - churn_probability) ** (month / 2) for month in range(1, 37)
        }
        expected_ltv = sum(
            frequency * amount * prob / 1.1 ** (month / 12)
            for month, prob in survival.items()
        )
        assert (
            row.basis,
            row.payments_per_month,
            row.spend_per_payment,
        ) == pytest.approx((basis, frequency, amount))
        assert (row.expected_months, row.lifetime_value) == pytest.approx(
            (sum(survival.values()), expected_ltv)
        )


def test_future_spend_increases_with_lifetime_value_quintile(spark, sample_dir):
    future_df = read_payments(spark, sample_dir).where(
        "paid_at >= '2016-07-21' AND amount BETWEEN 0 AND 99999"
    )
    spend_df = (
        future_df.groupBy("user_id")
        .sum("amount")
        .selectExpr("user_id", "double(`sum(amount)`) AS spend")
    )
    pdf = (
        predictions.customer_lifetime_value(spark, sample_dir)
        .join(spend_df, "user_id", "left")
        .toPandas()
    )
    quintile_means = (
        pdf.spend.fillna(0)
        .groupby(pdf.lifetime_value.rank(method="first", pct=True) // 0.2001)
        .mean()
    )
    assert (pdf.lifetime_value >= 0).all() and pdf.user_id.is_unique
    assert len(quintile_means) == 5 and quintile_means.is_monotonic_increasing
