"""Publish customer lists and scores for the marketing and retention teams. Each run overwrites the previous output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tierwise.config import DEFAULT_RULES, RfmConfig
from tierwise.operators import churn, churn_model, experiments, trends
from tierwise.operators.regression import LogisticModel
from tierwise.operators.scoring import METRICS
from tierwise.sources.outputs import publish, publish_all
from tierwise.sources.scratch import materialized

# Contacts on or after this date are held out, so the model is tested on data newer than its training set.
TEST_CONTACTS_FROM = date(2016, 6, 28)


def publish_churn_warnings(scored: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return rule-based ``churn_risks``, and publish the high-risk subset as ``churn_warnings``."""
    with_risk = churn.with_churn_risk(scored).select(
        "user_id", "customer_value_level", *METRICS, "churn_risk"
    )
    risks = publish(with_risk, output_dir, "churn_risks")
    publish(risks.filter("churn_risk = 'high'"), output_dir, "churn_warnings")
    return risks


def publish_value_trends(
    scored: DataFrame,
    payments: DataFrame,
    output_dir: str,
    rules: RfmConfig = DEFAULT_RULES,
) -> DataFrame:
    """Publish and return everyone's ``value_trends``, and publish ``golden_customers`` and ``declining_customers``."""
    columns = (
        "user_id",
        "customer_value_level",
        "recent_spend",
        "prior_spend",
        "value_trend",
    )
    customers = publish(
        trends.with_value_trend(scored, payments, rules).select(*columns),
        output_dir,
        "value_trends",
    )
    outputs = {
        f"{trend}_customers": customers.filter(f"value_trend = '{trend}'")
        for trend in ("golden", "declining")
    }
    publish_all(outputs, output_dir)
    return customers


def publish_churn_scores(
    scored: DataFrame,
    retention_labels: DataFrame,
    output_dir: str,
    test_from: date = churn_model.TEST_FROM,
) -> DataFrame:
    """Train and save the ``churn_model``, then publish and return ``churn_scores`` for all customers."""
    spark = scored.sparkSession
    model_dir = f"{output_dir}/churn_model"
    with materialized(
        churn_model.with_train_test_split(scored, retention_labels, test_from),
        "checked",
    ) as customers:
        churn_model.train(customers).save(spark, model_dir)
        scores = churn_model.with_churn_probability(
            customers, LogisticModel.load(spark, model_dir)
        )
        return publish(
            scores.select("user_id", "role", "churn_probability"),
            output_dir,
            "churn_scores",
        )


def publish_audience(
    scored: DataFrame,
    contacts: DataFrame,
    output_dir: str,
    rules: RfmConfig = DEFAULT_RULES,
    **sampling_options: float,
) -> DataFrame:
    """Publish the next campaign's ``contact_list`` and ``control_group``, and return their union.

    ``sampling_options`` (``control_share``, ``seed``) are passed to ``experiments.select_audience``.
    """
    audience = experiments.select_audience(scored, contacts, rules, **sampling_options)
    outputs = {
        "contact_list": audience.filter("NOT is_control"),
        "control_group": audience.filter("is_control"),
    }
    return DataFrame.union(*publish_all(outputs, output_dir).values())


def publish_uplift_scores(
    participants: DataFrame,
    customers: DataFrame,
    output_dir: str,
    test_from: date = TEST_CONTACTS_FROM,
) -> DataFrame:
    """Train and save the ``uplift_model`` on contacts before ``test_from``, then publish and return ``uplift_scores``.

    Age and gender are joined from the cleaned ``customers``.
    """
    spark = participants.sparkSession
    model_dir = f"{output_dir}/uplift_model"
    joined = participants.join(
        customers.select("user_id", "age", "gender"), "user_id", "left"
    )
    with_split = joined.selectExpr(
        "*", f"if(contacted_on < DATE '{test_from}', 'train', 'test') AS role"
    )
    with materialized(with_split, "participants") as examples:
        experiments.UpliftModel.fit(examples.filter("role = 'train'")).save(
            spark, model_dir
        )
        uplift = (
            experiments.UpliftModel.load(spark, model_dir)
            .prediction()
            .alias("predicted_uplift")
        )
        scores = examples.select(
            "user_id", "action", "is_control", "role", "responded", uplift
        )
        return publish(scores, output_dir, "uplift_scores")
