"""Churn model training and evaluation, using labels from the retention team's checks."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.functions.amounts import percent, to_cents
from tierwise.operators.churn import get_latest_outcomes
from tierwise.operators.ranking import with_row_index
from tierwise.operators.regression import LogisticModel, build_training_set
from tierwise.sources.literals import literal_table
from tierwise.sources.scratch import materialized

# Customers checked on or after this date are held out for out-of-time evaluation.
TEST_FROM = date(2016, 9, 20)

# Three recency transforms let the predicted risk plateau.
FEATURES = (
    "log1p(R)",
    "30 / (R + 30)",
    "exp(-R / 30)",
    "log1p(F)",
    "log1p(M)",
    "age / 10",
    "gender",
)

TRAITS = ("R", "F", "M", "age", "gender")


def with_train_test_split(
    scored: DataFrame, retention_labels: DataFrame, test_from: date = TEST_FROM
) -> DataFrame:
    """Add the ``churned`` label and the split column ``role``: train, test, or unlabelled if there is no outcome."""
    split_expr = f"if(churned IS NULL, 'unlabelled', if(checked_on < DATE '{test_from}', 'train', 'test'))"
    # Use a sort-merge join: both sides scale with customer count and far exceed their on-disk size when broadcast.
    outcomes = get_latest_outcomes(retention_labels).hint("merge")
    return scored.join(outcomes, "user_id", "left").withColumn(
        "role", sf.expr(split_expr)
    )


def train(customers: DataFrame) -> LogisticModel:
    """Fit a logistic churn model on the training split from :func:`with_train_test_split`."""
    return LogisticModel.fit(customers.filter("role = 'train'"), "churned", FEATURES)


def with_churn_probability(scored: DataFrame, model: LogisticModel) -> DataFrame:
    """Add each customer's ``churn_probability``."""
    return scored.withColumn("churn_probability", model.prediction())


def cumulative_gains(customers: DataFrame) -> DataFrame:
    """Compute the cumulative share of test-set churners captured by risk decile, highest risk first."""
    test_df = customers.filter("role = 'test'").select(
        "user_id", "churn_probability", "churned"
    )
    running_total = sf.expr("sum(churners) OVER (ORDER BY decile)")
    total = sf.expr("sum(churners) OVER ()")
    # Clamp the mean to [min, max] so rounding error cannot make it increase from one decile to the next.
    mean_expr = "greatest(min(churn_probability), least(avg(churn_probability), max(churn_probability)))"
    return (
        with_row_index(test_df, [sf.desc("churn_probability"), sf.asc("user_id")])
        .groupBy(sf.expr("int(10 * position DIV n_total + 1) AS decile"))
        .agg(
            *map(
                sf.expr,
                (
                    "count(*) AS users",
                    "sum(churned) AS churners",
                    f"{mean_expr} AS avg_probability",
                ),
            )
        )
        .withColumns(
            {"cumulative_pct": percent(running_total, total), "total_churners": total}
        )
    )


def spend_at_risk(customers: DataFrame) -> DataFrame:
    """Estimate expected churners and lost monthly spend per value level from ``churn_probability``."""
    return (
        customers.groupBy("customer_value_level")
        .agg(
            sf.expr("count(*) AS users"),
            sf.expr("sum(churn_probability) AS expected_leavers"),
            (sf.sum(to_cents(sf.col("M"))) / 100).alias("total_m"),
            sf.expr("sum(churn_probability * M) AS m_at_risk"),
        )
        .withColumn("at_risk_pct", percent(sf.col("m_at_risk"), sf.col("total_m")))
    )


def feature_coefficients(
    scored: DataFrame, retention_labels: DataFrame, l2_penalty: float = 0.005
) -> DataFrame:
    """Return the change in churn log odds per standard deviation of each feature, holding the others constant.

    The coefficients minimise the mean log loss plus ``l2_penalty`` times their sum of squares. The result is empty
    unless both classes are present.
    """
    rows = []
    examples = scored.join(get_latest_outcomes(retention_labels), "user_id").select(
        "churned", *TRAITS
    )
    with materialized(examples, "examples") as labelled_df:
        n_users, n_churners, *moments = labelled_df.selectExpr(
            "count(*)",
            "count_if(churned = 1)",
            *[
                f"array(avg({name}), if(min({name}) < max({name}), std({name}), NULL))"
                for name in TRAITS
            ],
        ).first()
        if 0 < n_churners < n_users:
            features = [
                f"({name} - {avg!r}D) / {std!r}D" if std else "0"
                for name, (avg, std) in zip(TRAITS, moments)
            ]
            estimator = LogisticRegression(
                family="binomial", regParam=2 * l2_penalty, standardization=False
            )
            model = estimator.fit(build_training_set(labelled_df, "churned", features))
            weights = zip(
                ("intercept", *TRAITS), (model.intercept, *model.coefficients.toArray())
            )
            rows = [(term, float(weight), n_users) for term, weight in weights]
    return literal_table(
        scored.sparkSession, rows, "term string, weight double, users bigint"
    )
