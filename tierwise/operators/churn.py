"""Rule-based churn risk and backtesting against observed churn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.functions.amounts import percent
from tierwise.operators.frames import reindex_to_grid, percent_of_total
from tierwise.operators.measures import summarize

RISK_LEVELS = ("high", "medium", "low")


def with_churn_risk(scored: DataFrame) -> DataFrame:
    """Add ``churn_risk``. Risk is high for long inactivity, or for shorter inactivity with low payment frequency."""
    risk_expr = """CASE
        WHEN R_score = 1 OR (R_score = 2 AND F_score <= 2) THEN 'high'
        WHEN R_score <= 3 THEN 'medium'
        ELSE 'low' END"""
    return scored.withColumn("churn_risk", sf.expr(risk_expr))


def risk_profile(scored: DataFrame) -> DataFrame:
    """Summarise each risk level: customer count, mean age and RFM values, repeat rate and high-value customer count."""
    metrics = (
        "users",
        "avg_age",
        "avg_r",
        "avg_f",
        "avg_m",
        "repeat_pct",
        "high_value_users",
    )
    return summarize(with_churn_risk(scored), ["churn_risk"], *metrics)


def get_latest_outcomes(retention_labels: DataFrame) -> DataFrame:
    """Return ``checked_on`` and ``churned`` from each customer's latest retention check with a known outcome.

    Conflicting labels on the same day resolve to churned.
    """
    return (
        retention_labels.filter("churned IN (0, 1)")
        .groupBy("user_id")
        .agg(
            sf.expr("max(checked_on) AS checked_on"),
            sf.expr("max(if(churned = 1, checked_on, NULL)) AS left_on"),
        )
        .selectExpr("user_id", "checked_on", "int(left_on <=> checked_on) AS churned")
    )


def backtest(
    customers: DataFrame,
    retention_labels: DataFrame,
    group_col: str,
    groups: Sequence[str],
) -> DataFrame:
    """Compute each group's churn rate among labelled customers and its share of all churners.

    ``groups`` lists the values of ``group_col`` to report.
    """
    counts = (
        customers.join(get_latest_outcomes(retention_labels), "user_id", "left")
        .groupBy(group_col)
        .agg(
            *map(
                sf.expr,
                (
                    "count(*) AS users",
                    "count(churned) AS labelled",
                    "count_if(churned = 1) AS churners",
                ),
            )
        )
    )
    return reindex_to_grid(
        counts, f"{group_col} string", groups, zero=["users", "labelled", "churners"]
    ).withColumns(
        {
            "churn_pct": percent(sf.col("churners"), sf.col("labelled")),
            "caught_pct": percent_of_total("churners"),
        }
    )
