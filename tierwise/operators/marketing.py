"""Recommend marketing actions for segmented customers and estimate customer lifetime value."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.functions.lookups import first_match, lookup_name
from tierwise.labels import CORE, HIGH_VALUE, CHURN_RISK, MEDIUM_VALUE
from tierwise.operators import ledger
from tierwise.operators.churn import with_churn_risk
from tierwise.operators.trends import with_value_trend


class ActionRule(NamedTuple):
    """A marketing action, its reason, and the SQL condition under which it applies."""

    action: str
    reason: str
    condition: str


_IS_VALUABLE = f"(customer_value_level IN ('{HIGH_VALUE}', '{MEDIUM_VALUE}') OR cluster_cn_label = '{HIGH_VALUE}')"
_IS_INACTIVE = f"(churn_risk = 'high' OR cluster_cn_label = '{CHURN_RISK}')"
_IS_DECLINING = "(churn_risk = 'medium' OR value_trend = 'declining')"

# Highest priority first. Personal outreach is reserved for valuable customers; the others get automated messages.
ACTION_RULES = (
    ActionRule(
        "personal_win_back_call",
        "valuable, but silent for a long time",
        f"{_IS_VALUABLE} AND {_IS_INACTIVE}",
    ),
    ActionRule(
        "retention_offer",
        "valuable, but paying later or less",
        f"{_IS_VALUABLE} AND {_IS_DECLINING}",
    ),
    ActionRule(
        "vip_service",
        "among the best customers",
        f"value_trend = 'golden' OR cluster_cn_label = '{HIGH_VALUE}'",
    ),
    ActionRule(
        "loyalty_reward",
        "high value, but spending a little less",
        f"customer_value_level = '{HIGH_VALUE}'",
    ),
    ActionRule("reactivation_coupon", "silent for a long time", _IS_INACTIVE),
    ActionRule("top_up_reminder", "paying later or less", _IS_DECLINING),
    ActionRule(
        "bundle_upgrade",
        "active, with room to grow",
        f"{_IS_VALUABLE} OR (cluster_cn_label = '{CORE}' AND recent_spend > prior_spend)",
    ),
    ActionRule("regular_newsletter", "steady at a modest level", "true"),
)


def advice(
    segments: DataFrame,
    payments: DataFrame,
    rules: RfmConfig = DEFAULT_RULES,
    action_rules: Sequence[ActionRule] = ACTION_RULES,
) -> DataFrame:
    """Add churn risk and value trend to segmented customers, then apply :func:`assign_actions`."""
    return assign_actions(
        with_value_trend(with_churn_risk(segments), payments, rules), action_rules
    )


def assign_actions(
    customers: DataFrame, action_rules: Sequence[ActionRule] = ACTION_RULES
) -> DataFrame:
    """Assign each customer the action of the first matching rule; ``priority`` is that rule's 1-based position."""
    rules_by_rank = dict(enumerate(action_rules, start=1))
    priority = sf.col("priority")
    matched_rank = first_match(
        {rank: sf.expr(rule.condition) for rank, rule in rules_by_rank.items()}
    )
    return customers.withColumn("priority", matched_rank).select(
        "user_id",
        "cluster_cn_label",
        "customer_value_level",
        "churn_risk",
        "value_trend",
        lookup_name(
            priority, {rank: rule.action for rank, rule in rules_by_rank.items()}
        ).alias("action"),
        lookup_name(
            priority, {rank: rule.reason for rank, rule in rules_by_rank.items()}
        ).alias("reason"),
        priority,
    )


def lifetime_value(
    customers: DataFrame,
    payments: DataFrame,
    rules: RfmConfig = DEFAULT_RULES,
    *,
    horizon_months: int = 36,
    yearly_discount: float = 0.1,
    churn_months: float = 2,
) -> DataFrame:
    """Estimate lifetime value as expected discounted spend for scored customers with a ``churn_probability``.

    ``churn_probability`` is the probability of churning within ``churn_months`` and is assumed constant over time.
    Payment rate and typical amount are computed from all payments up to the end date. The amount is the median of the
    daily mean payments, which is robust to outliers. For customers missing from the ledger, both fall back to the
    billing extract; ``basis`` records the source.
    """
    tenure_days_sql = f"greatest(datediff(DATE '{rules.end_date}', min(pay_date)) + 1, {rules.month_days})"
    payment_stats = (
        ledger.daily_totals(payments, rules.end_date)
        .groupBy("user_id")
        .agg(
            sf.expr(f"sum(times) / {tenure_days_sql} AS daily_pace"),
            sf.expr("median(cents / times) / 100 AS amount"),
        )
    )
    monthly_discount = (1 + yearly_discount) ** (-1 / 12)
    return (
        customers.join(payment_stats, "user_id", "left")
        .selectExpr(
            "user_id",
            "customer_value_level",
            "if(amount IS NULL, 'extract', 'ledger') AS basis",
            f"coalesce(daily_pace * {rules.month_days}, F) AS payments_per_month",
            "coalesce(amount, try_divide(M, F), 0) AS spend_per_payment",
            "churn_probability",
            f"pow(1 - churn_probability, {1 / churn_months!r}D) AS stays",
        )
        .selectExpr(
            "* EXCEPT (stays)",
            f"{_geometric_sum('stays', horizon_months)} AS expected_months",
            f"""payments_per_month * spend_per_payment
                * {_geometric_sum(f"stays * {monthly_discount!r}D", horizon_months)} AS lifetime_value""",
        )
    )


def _geometric_sum(ratio: str, num_terms: int) -> str:
    """Build SQL for the geometric series ``ratio + ratio**2 + ... + ratio**num_terms``."""
    return f"coalesce(try_divide(({ratio}) * (1 - pow({ratio}, {num_terms})), 1 - ({ratio})), {num_terms})"
