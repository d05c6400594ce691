"""Relative customer rankings: quintiles, percentiles and top-N lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as sf

from tierwise.functions.amounts import percent, to_cents
from tierwise.functions.rfm import SCORES
from tierwise.labels import ALL
from tierwise.operators.frames import as_scalar_subquery
from tierwise.operators.ranking import cumulative_counts
from tierwise.operators.scoring import METRICS

# Recency is negated so that higher is better for every metric.
_QUINTILE_SORT_EXPRS = {
    "r_quintile": "double(-R)",
    "f_quintile": "F",
    "m_quintile": "M",
}


def quintile_scores(customers: DataFrame) -> DataFrame:
    """Assign quintile scores (1 to 5) from the fraction of customers ranked strictly lower, so ties share a score.

    Four cutoffs per metric are computed from the exact distribution. Comparing customers against
    these twelve cutoffs avoids sorting or joining the customer rows.
    """
    sort_values = customers.selectExpr(
        *[f"{sort_expr} AS {name}" for name, sort_expr in _QUINTILE_SORT_EXPRS.items()]
    )
    value_quintiles = cumulative_counts(
        sort_values.unpivot([], list(_QUINTILE_SORT_EXPRS), "name", "value"), "name"
    ).withColumn("quintile", sf.expr("1 + 5 * n_below DIV n_total"))
    cutoffs = value_quintiles.selectExpr(
        *[
            f"min(value) FILTER (WHERE name = '{name}' AND quintile >= {score}) AS {name}_{score}"
            for name in _QUINTILE_SORT_EXPRS
            for score in SCORES[1:]
        ]
    )
    quintile_exprs = [
        "1 + "
        + " + ".join(
            f"if({sort_expr} >= steps.{name}_{score}, 1, 0)" for score in SCORES[1:]
        )
        + f" AS {name}"
        for name, sort_expr in _QUINTILE_SORT_EXPRS.items()
    ]
    return (
        customers.withColumn("steps", as_scalar_subquery(cutoffs))
        .selectExpr("user_id", *quintile_exprs, "rfm_total_score")
        .selectExpr(
            "user_id",
            *_QUINTILE_SORT_EXPRS,
            " + ".join(_QUINTILE_SORT_EXPRS) + " AS quintile_total",
            "rfm_total_score",
        )
    )


def spend_concentration(customers: DataFrame) -> DataFrame:
    """Return monthly spend and its cumulative share per customer percentile, highest spenders first.

    Customers with equal spend occupy a range of consecutive ranks, which is split at percentile boundaries.
    """
    rank_ranges = cumulative_counts(customers.selectExpr("M AS value")).selectExpr(
        "value",
        "n_total",
        "n_total - n_below - n_equal AS run_start",
        "n_total - n_below AS run_end",
    )
    percentile_splits = rank_ranges.selectExpr(
        "*",
        "explode(sequence(100 * run_start DIV n_total, 100 * (run_end - 1) DIV n_total)) AS percentile",
    ).selectExpr(
        "int(percentile + 1) AS top_percent",
        "value",
        """least(run_end, ((percentile + 1) * n_total + 99) DIV 100)
           - greatest(run_start, (percentile * n_total + 99) DIV 100) AS users""",
    )
    running_total = sf.expr("sum(cents) OVER (ORDER BY top_percent)")
    grand_total = sf.expr("sum(cents) OVER ()")
    return (
        percentile_splits.filter("users > 0")
        .groupBy("top_percent")
        .agg(
            sf.sum("users").alias("users"),
            sf.min("value").alias("min_m"),
            sf.sum(to_cents(sf.col("value")) * sf.col("users")).alias("cents"),
        )
        .withColumns(
            {
                "total_m": sf.col("cents") / 100,
                "cumulative_pct": percent(running_total, grand_total),
            }
        )
        .drop("cents")
    )


def top_customers_per_level(customers: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` customers by monthly spend in each value level.

    For rank limits up to 1,000, Spark applies the limit in each task before the shuffle, so a level's window
    processes only the top rows from each task.
    """
    window = Window.partitionBy("customer_value_level").orderBy(
        sf.desc("M"), sf.desc("F"), "R", "user_id"
    )
    rank = sf.row_number().over(window).alias("place")
    return customers.select("customer_value_level", rank, "user_id", *METRICS).filter(
        sf.col("place") <= top_n
    )


def metric_quantiles(
    customers: DataFrame,
    percentiles: Sequence[int] = (20, 40, 50, 60, 80, 99),
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate quantiles of R, F and M per value level and overall, using mergeable sketches.

    Each result is an observed value whose rank is within ``relative_error`` times the group size of the exact rank.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    quantile_exprs = [
        sf.percentile_approx(
            sf.col(metric).cast("double"), fractions, round(1 / relative_error)
        ).alias(metric)
        for metric in METRICS
    ]
    return (
        customers.rollup("customer_value_level")
        .agg(sf.count("*").alias("users"), *quantile_exprs)
        .fillna(ALL, ["customer_value_level"])
        .unpivot(["customer_value_level", "users"], list(METRICS), "metric", "value")
        .withColumn("percent", sf.lit(list(percentiles)))
        .select(
            "customer_value_level",
            "metric",
            "users",
            sf.inline(sf.arrays_zip("percent", "value")),
        )
        .select("customer_value_level", "metric", "percent", "users", "value")
    )
