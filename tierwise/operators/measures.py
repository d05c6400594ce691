"""Aggregate measures for reports on groups of scored customers.

Measures are defined on pre-aggregated rows, each with a customer count (``users``) and total monthly spend
(``m_cents``). A single customer has ``users = 1``, so reports accept either customer-level or pre-aggregated data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf

from tierwise.functions.amounts import to_cents
from tierwise.labels import HIGH_VALUE

_HIGH_VALUE_FILTER = f"FILTER (WHERE customer_value_level = '{HIGH_VALUE}')"

_MEASURES = {
    "users": "coalesce(sum(users), 0)",
    "total_users": "coalesce(sum(users), 0)",
    "m_cents": "sum(m_cents)",
    "total_m": "sum(m_cents) / 100",
    "avg_r": "sum(R * users) / sum(users)",
    "avg_f": "sum(F * users) / sum(users)",
    "avg_m": "sum(m_cents) / sum(users) / 100",
    "avg_age": "sum(age * users) / sum(users)",
    "male_pct": "100 * sum(if(gender = 1, users, 0)) / sum(users)",
    "female_pct": "100 * sum(if(gender = 2, users, 0)) / sum(users)",
    "repeat_users": "sum(is_repeat_customer * users)",
    "repeat_pct": "100 * sum(is_repeat_customer * users) / sum(users)",
    "high_value_users": f"coalesce(sum(users) {_HIGH_VALUE_FILTER}, 0)",
    "high_value_avg_m": f"sum(m_cents) {_HIGH_VALUE_FILTER} / sum(users) {_HIGH_VALUE_FILTER} / 100",
}


def measure_columns(*measure_names: str) -> list[Column]:
    """Return the aggregate expressions that compute the named measures over pre-aggregated rows."""
    return [sf.expr(f"{_MEASURES[name]} AS {name}") for name in measure_names]


def summarize(
    customers: DataFrame, group_cols: Sequence[str | Column], *measure_names: str
) -> DataFrame:
    """Compute the named measures for each group of scored customers or pre-aggregated rows."""
    if "users" not in customers.columns:
        customers = customers.withColumns(
            {"users": sf.expr("1L"), "m_cents": to_cents(sf.col("M"))}
        )
    return customers.groupBy(*group_cols).agg(*measure_columns(*measure_names))


def tally(customers: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Pre-aggregate scored customers into ``users`` and ``m_cents`` totals by ``group_cols``."""
    return summarize(customers, group_cols, "users", "m_cents")
