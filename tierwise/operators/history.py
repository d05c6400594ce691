"""Score customers directly from the payment ledger and track value level changes over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.functions.amounts import to_cents
from tierwise.functions.lookups import lookup_name
from tierwise.labels import NO_LEVEL, VALUE_LEVELS
from tierwise.operators import cleaning, ledger, scoring
from tierwise.operators.frames import percent_of_total
from tierwise.operators.segments import SegmentModel
from tierwise.sources.literals import literal_table

STATES = (*VALUE_LEVELS, NO_LEVEL)


def score_ledger(payments: DataFrame, rules: RfmConfig = DEFAULT_RULES) -> DataFrame:
    """Compute RFM metrics and scores for customers who paid in the period, excluding outliers."""
    return scoring.score(
        ledger.period_totals(payments, rules).filter(cleaning.within_limits(rules)),
        rules,
    )


def score_periods(
    payments: DataFrame, end_dates: Sequence[date], rules: RfmConfig = DEFAULT_RULES
) -> DataFrame:
    """Score customers as in :func:`score_ledger` for a period of the configured length ending on each of ``end_dates``.

    All periods are computed in a single pass over the ledger. The result stays partitioned by customer, so
    per-customer operations across periods need no further shuffle.
    """
    periods = {
        f"until_{end:%Y%m%d}": ledger.trailing_window(end, rules.period_days)
        for end in end_dates
    }
    period_structs = [
        f"struct(DATE '{first}' AS start_date, DATE '{last}' AS end_date, {', '.join(ledger.billing_record_exprs(name))})"
        for name, (first, last) in periods.items()
    ]
    totals = ledger.window_totals(payments, periods).selectExpr(
        "user_id", f"inline(array({', '.join(period_structs)}))"
    )
    valid_df = totals.filter("pay_times > 0").filter(cleaning.within_limits(rules))
    metrics = scoring.with_metrics(
        valid_df, rules, start_date=sf.col("start_date"), end_date=sf.col("end_date")
    )
    return scoring.with_scores(metrics, rules).select(
        "end_date",
        "user_id",
        *scoring.METRICS,
        "rfm_total_score",
        "customer_value_level",
    )


def level_migration(history: DataFrame, from_date: date, to_date: date) -> DataFrame:
    """Compute the customer count and spend change for each value level transition between two end dates."""
    return _count_transitions(
        history, "customer_value_level", VALUE_LEVELS, from_date, to_date, "level"
    )


def cluster_migration(
    payments: DataFrame,
    model: SegmentModel,
    from_date: date,
    to_date: date,
    rules: RfmConfig = DEFAULT_RULES,
) -> DataFrame:
    """Compute the customer count and spend change for each cluster transition between two end dates.

    Customers with no payments in a period are assigned using their last active month, as in the billing extract.
    Otherwise no customer could ever be assigned to the churn-risk cluster.
    """
    window_start_sql = f"if(last_day >= start_date, start_date, date_sub(last_day, {rules.month_days - 1}))"
    totals = (
        ledger.daily_totals(payments, to_date)
        .withColumn("end_date", sf.explode(sf.lit([from_date, to_date])))
        .filter("pay_date <= end_date")
        .withColumn("start_date", sf.date_sub("end_date", rules.period_days - 1))
        .withColumn(
            "last_day", sf.expr("max(pay_date) OVER (PARTITION BY user_id, end_date)")
        )
        .filter(f"pay_date >= {window_start_sql}")
        .groupBy("user_id", "start_date", "end_date")
        .agg(
            *map(
                sf.expr,
                (
                    "sum(times) AS pay_times",
                    "sum(cents) / 100 AS pay_num",
                    "max(pay_date) AS pay_date",
                ),
            )
        )
        .filter(cleaning.within_limits(rules))
    )
    metrics = scoring.with_metrics(
        totals, rules, start_date=sf.col("start_date"), end_date=sf.col("end_date")
    )
    return _count_transitions(
        model.assign(metrics),
        "cluster_cn_label",
        model.names,
        from_date,
        to_date,
        "cluster",
    )


def level_intervals(history: DataFrame, latest_date: date) -> DataFrame:
    """Collapse a weekly score history ending on ``latest_date`` into contiguous intervals per customer and level."""
    # Gaps and islands: the end date minus row_number weeks is constant across consecutive weeks at the same level.
    island_key_sql = "date_sub(end_date, 7 * row_number() OVER (PARTITION BY user_id, customer_value_level ORDER BY end_date))"
    return (
        history.withColumn("run", sf.expr(island_key_sql))
        .groupBy("user_id", "customer_value_level", "run")
        .agg(
            sf.min("end_date").alias("first_date"),
            sf.max("end_date").alias("last_date"),
        )
        .selectExpr(
            "user_id",
            "first_date",
            "last_date",
            "customer_value_level",
            "int(datediff(last_date, first_date) DIV 7 + 1) AS weeks",
            f"last_date = DATE '{latest_date}' AS is_current",
        )
    )


def level_forecast(
    history: DataFrame, end_dates: Sequence[date], horizon_months: int = 6
) -> DataFrame:
    """Forecast the customer count per level for the months after the last of the monthly ``end_dates``.

    Uses a Markov chain estimated from transitions between consecutive end dates. Spark counts the transitions, of
    which there are at most 25 types per month. A level with no observed outgoing transitions is an absorbing state.
    """
    end_dates = sorted(end_dates)
    if len(end_dates) < 2:
        raise ValueError("a forecast needs at least two end dates")
    counts = (
        history.filter(sf.col("end_date").isin(end_dates))
        .groupBy("user_id")
        .agg(sf.expr(f"array({', '.join(map(_state_index_sql, end_dates))}) AS states"))
        .selectExpr("states", f"explode(sequence(1, {len(end_dates) - 1})) AS step")
        .selectExpr(
            "states[step - 1] AS old",
            "states[step] AS new",
            f"step = {len(end_dates) - 1} AS is_latest",
        )
        .groupBy("old", "new", "is_latest")
        .count()
    )
    transition_counts = np.zeros((len(STATES), len(STATES)))
    latest_counts = np.zeros(len(STATES))
    for from_state, to_state, is_latest, count in counts.collect():
        transition_counts[from_state, to_state] += count
        latest_counts[to_state] += count * is_latest
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = [
        (months_ahead, state, float(expected))
        for months_ahead in range(horizon_months + 1)
        for state, expected in zip(
            STATES,
            latest_counts @ np.linalg.matrix_power(transition_matrix, months_ahead),
        )
    ]
    return literal_table(
        history.sparkSession,
        rows,
        "months_ahead int, state string, expected_users double",
    )


def weekly_dates(end_date: date, count: int) -> list[date]:
    """Return ``count`` weekly dates ending on ``end_date``."""
    return [end_date - timedelta(weeks=offset) for offset in reversed(range(count))]


def monthly_dates(end_date: date, count: int) -> list[date]:
    """Return ``count`` monthly dates ending on ``end_date``, clamping the day to the end of shorter months."""
    dates, month_end = [end_date], end_date
    for _ in range(count - 1):
        month_end = month_end.replace(day=1) - timedelta(days=1)
        dates.insert(0, month_end.replace(day=min(end_date.day, month_end.day)))
    return dates


def _count_transitions(
    history: DataFrame,
    column: str,
    states: Sequence[str],
    from_date: date,
    to_date: date,
    suffix: str,
) -> DataFrame:
    """Count customers by their state in ``column`` on two end dates, using ``NO_LEVEL`` where they have no row."""
    signed_cents = to_cents(sf.expr(f"if(end_date = DATE '{to_date}', M, -M)"))
    state_names = dict(enumerate((*states, NO_LEVEL)))
    return (
        history.filter(sf.col("end_date").isin(from_date, to_date))
        .groupBy("user_id")
        .agg(
            *[
                sf.expr(_state_index_sql(day, column, states))
                for day in (from_date, to_date)
            ],
            sf.sum(signed_cents),
        )
        .toDF("user_id", "old", "new", "cents")
        .groupBy("old", "new")
        .agg(sf.expr("count(*) AS users"), sf.expr("sum(cents) / 100 AS m_change"))
        .select(
            lookup_name(sf.col("old"), state_names).alias(f"from_{suffix}"),
            lookup_name(sf.col("new"), state_names).alias(f"to_{suffix}"),
            "users",
            percent_of_total("users", "old").alias("pct"),
            "m_change",
        )
    )


def _state_index_sql(
    end_date: date,
    column: str = "customer_value_level",
    states: Sequence[str] = VALUE_LEVELS,
) -> str:
    """Build a SQL aggregate for the first index in ``states`` matching a customer's state on ``end_date``.

    It evaluates to ``len(states)`` if the customer has no row on that date.
    """
    when_clauses = " ".join(
        f"WHEN '{state}' THEN {index}" for index, state in enumerate(states)
    )
    return f"min(if(end_date = DATE '{end_date}', CASE {column} {when_clauses} END, {len(states)}))"
