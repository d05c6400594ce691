"""Customer spend trends and win-back prioritisation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.labels import HIGH_VALUE, MEDIUM_VALUE
from tierwise.operators import ledger
from tierwise.operators.churn import with_churn_risk
from tierwise.operators.ranking import with_row_index


def with_value_trend(
    scored: DataFrame, payments: DataFrame, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Add spend for the latest and prior months, the month-over-month decrease, and ``value_trend``.

    The trend is ``golden`` for high-value customers whose spend did not decrease, ``declining`` for
    any customer whose spend fell by more than half, and ``stable`` otherwise.
    """
    month_windows = {
        "recent": ledger.trailing_window(rules.end_date, rules.month_days),
        "prior": ledger.trailing_window(
            rules.end_date - timedelta(days=rules.month_days), rules.month_days
        ),
    }
    spend = ledger.window_totals(payments, month_windows).select(
        "user_id", "recent_cents", "prior_cents"
    )
    return (
        scored.join(spend, "user_id", "left")
        .fillna(0, ["recent_cents", "prior_cents"])
        .selectExpr(
            "* EXCEPT (recent_cents, prior_cents)",
            "recent_cents / 100 AS recent_spend",
            "prior_cents / 100 AS prior_spend",
            "greatest(prior_cents - recent_cents, 0) / 100 AS lost_spend",
            f"""CASE
                WHEN customer_value_level = '{HIGH_VALUE}' AND recent_cents >= prior_cents THEN 'golden'
                WHEN 2 * recent_cents < prior_cents THEN 'declining'
                ELSE 'stable' END AS value_trend""",
        )
    )


def win_back_list(
    scored: DataFrame, payments: DataFrame, rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Return all high- and medium-value customers who are at risk or declining, ranked by lost spend."""
    columns = (
        "user_id",
        "customer_value_level",
        "churn_risk",
        "value_trend",
        "lost_spend",
    )
    eligible = scored.filter(
        f"customer_value_level IN ('{HIGH_VALUE}', '{MEDIUM_VALUE}')"
    )
    candidates = with_value_trend(with_churn_risk(eligible), payments, rules).filter(
        "churn_risk <> 'low' OR value_trend = 'declining'"
    )
    ranked = with_row_index(
        candidates.select(*columns, "M"),
        [sf.desc("lost_spend"), sf.desc("M"), sf.asc("user_id")],
    )
    return ranked.selectExpr(*columns, "position + 1 AS priority")
