"""Tests for predictive models: accuracy on held-out data and absence of data leakage."""

import sys
from datetime import date, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as sf

from tests.awkward import generate_edge_case_tables
from tests.builders import make_df, make_payment, record
from tests.comparison import assert_matches_sql
from tierwise.operators import churn_model, forecasts, history, scoring
from tierwise.operators.regression import LogisticModel
from tierwise.plans import inputs, predictions
from tierwise.plans.inputs_sql import PAID, ledger_history
from tierwise.sources.tables import read_payments, read_retention_labels

CUTOFF = date(2016, 6, 20)

HISTORY_SQL = f"""WITH {PAID}, {ledger_history("['2016-06-20', '2016-07-20']")}"""

SPEND_AROUND_CUTOFF_SQL = f"""{HISTORY_SQL}
SELECT user_id,
    coalesce(sum(amount) FILTER (day BETWEEN '2016-05-22' AND '2016-06-20'), 0)::DOUBLE AS recent_spend,
    coalesce(sum(amount) FILTER (day BETWEEN '2016-06-21' AND '2016-07-20'), 0)::DOUBLE AS actual_spend
FROM history JOIN paid USING (user_id) WHERE end_date = '2016-06-20' GROUP BY user_id"""

UPGRADES_SQL = f"""{HISTORY_SQL},
top AS (SELECT user_id FROM history WHERE end_date = '2016-07-20' AND rfm_total_score >= 12)
SELECT user_id, customer_value_level, (user_id IN (FROM top))::INT AS upgraded
FROM history WHERE end_date = '2016-06-20' AND rfm_total_score < 12"""


def auc(scores, labels):
    ranks, positives = scores.rank(), labels.sum()
    return (
        (ranks[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def load_scores_with_outcomes(spark, data_dir):
    labels = pd.read_parquet(f"{data_dir}/retention_labels.parquet").query(
        "churned in (0, 1)"
    )
    latest_labels = labels.sort_values(["checked_on", "churned"]).drop_duplicates(
        "user_id", keep="last"
    )
    return (
        inputs.scored_subscribers(spark, data_dir)
        .toPandas()
        .merge(latest_labels, how="left", on="user_id")
    )


@cache
def scores_with_outcomes(spark, data_dir):
    scores = predictions.churn_model_scores(spark, data_dir).toPandas()
    return load_scores_with_outcomes(spark, data_dir).merge(
        scores, how="outer", on="user_id", validate="1:1"
    )


def test_train_test_split_uses_latest_label_date(spark, data_dir):
    churn_scores = scores_with_outcomes(spark, data_dir)
    expected_roles = [
        "unlabelled" if pd.isna(day) else "train" if day < date(2016, 9, 20) else "test"
        for day in churn_scores.checked_on
    ]
    assert list(churn_scores.role) == expected_roles
    assert churn_scores.churn_probability.between(0, 1).all()


def test_churn_model_auc_and_calibration_on_held_out_customers(spark, sample_dir):
    held_out = scores_with_outcomes(spark, sample_dir).query("role == 'test'")
    assert (
        auc(held_out.churn_probability, held_out.churned)
        >= auc(held_out.R, held_out.churned) - 0.01
    )
    assert held_out.churn_probability.mean() == pytest.approx(
        held_out.churned.mean(), abs=0.05
    )


def test_churn_model_is_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir
):
    scored_df = inputs.scored_subscribers(spark, sample_dir)
    labels = read_retention_labels(spark, sample_dir)
    flipped_labels = labels.withColumn(
        "churned", sf.expr("if(checked_on >= '2016-09-20', 1 - churned, churned)")
    )
    expected = churn_model.train(churn_model.with_train_test_split(scored_df, labels))
    assert (
        churn_model.train(
            churn_model.with_train_test_split(scored_df, flipped_labels).repartition(7)
        )
        == expected
    )


def test_gains_table_is_consistent_with_churn_scores(spark, data_dir):
    churn_scores = scores_with_outcomes(spark, data_dir)
    ranked = churn_scores.sort_values(
        ["churn_probability", "user_id"], ascending=[False, True]
    )
    held_out = ranked.query("role == 'test'")
    deciles = held_out.groupby(10 * np.arange(len(held_out)) // len(held_out) + 1)
    churners = deciles.churned.sum()
    total = held_out.churned.sum()
    expected_columns = [
        churners.index,
        deciles.size(),
        churners,
        deciles.churn_probability.mean(),
    ]
    expected_columns += [100 * churners.cumsum() / total, [total] * len(deciles)]
    gains = (
        predictions.churn_model_gains(spark, data_dir).toPandas().sort_values("decile")
    )
    assert gains.to_numpy() == pytest.approx(np.column_stack(expected_columns))


def test_spend_at_risk_is_consistent_with_churn_scores(spark, data_dir):
    churn_scores = scores_with_outcomes(spark, data_dir)
    customers = churn_scores.assign(
        users=1, lost=churn_scores.M * churn_scores.churn_probability
    )
    expected = customers.groupby("customer_value_level")[
        ["users", "churn_probability", "M", "lost"]
    ].sum()
    actual = (
        predictions.spend_at_risk(spark, data_dir)
        .toPandas()
        .set_index("customer_value_level")
        .sort_index()
    )
    assert actual.to_numpy() == pytest.approx(
        expected.assign(pct=100 * expected.lost / expected.M).to_numpy()
    )


def test_churn_coefficients_match_newtons_method(spark, data_dir):
    labelled = load_scores_with_outcomes(spark, data_dir).dropna(subset="churned")
    features = labelled[list(churn_model.TRAITS)]
    design = np.column_stack(
        [np.ones(len(features)), (features - features.mean()) / features.std()]
    )
    weights = np.zeros(6)
    ridge = np.diag([0] + [0.01] * 5)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (probs - labelled.churned.to_numpy()) / len(design)
            + ridge @ weights
        )
        weights -= np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design / len(design) + ridge, gradient
        )

    actual = predictions.churn_drivers(spark, data_dir).toPandas()
    assert list(actual.term) == ["intercept", "R", "F", "M", "age", "gender"]
    assert actual.weight.to_numpy() == pytest.approx(weights, abs=1e-4)
    assert set(actual.users) == {len(labelled)}


def test_coefficients_are_zero_for_constant_features_and_empty_for_single_class(spark):
    scored_df = scoring.rfm_result(
        make_df(spark, "subscribers", [record("a", age=20), record("b", age=60)])
    )
    labels = [
        dict(user_id=user_id, checked_on=date(2016, 9, 1), churned=int(user_id == "b"))
        for user_id in "ab"
    ]
    weights = churn_model.feature_coefficients(
        scored_df, make_df(spark, "retention_labels", labels)
    )
    assert [row.term for row in weights.where("abs(weight) > 1e-6").collect()] == [
        "age"
    ]
    assert churn_model.feature_coefficients(
        scored_df, make_df(spark, "retention_labels", labels[:1])
    ).isEmpty()


def test_spend_forecast_outperforms_last_month_baseline(spark, sample_dir):
    result_df = predictions.next_spend_forecast(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("predicted_spend"), SPEND_AROUND_CUTOFF_SQL, sample_dir
    )

    inliers = result_df.drop("user_id").where("actual_spend < 100000").toPandas()
    rank_correlation = inliers.rank().corr().actual_spend
    rmse = (inliers.sub(inliers.actual_spend, axis=0) ** 2).mean() ** 0.5
    assert rank_correlation.predicted_spend > rank_correlation.recent_spend
    assert rmse.predicted_spend <= 1.25 * rmse.recent_spend
    assert inliers.predicted_spend.sum() == pytest.approx(
        inliers.actual_spend.sum(), rel=0.15
    )


def test_upgrade_propensity_outperforms_rfm_score_baseline(spark, sample_dir):
    result_df = predictions.upgrade_propensity(spark, sample_dir)
    assert_matches_sql(result_df.drop("upgrade_probability"), UPGRADES_SQL, sample_dir)

    scores = history.score_periods(read_payments(spark, sample_dir), [CUTOFF])
    pdf = result_df.join(
        scores.select("user_id", "rfm_total_score"), "user_id"
    ).toPandas()
    assert auc(pdf.upgrade_probability, pdf.upgraded) > auc(
        pdf.rfm_total_score, pdf.upgraded
    )
    assert pdf.upgrade_probability.sum() == pytest.approx(pdf.upgraded.sum(), rel=0.25)


@pytest.mark.parametrize(
    ("query", "sql", "most"),
    [
        (predictions.next_spend_forecast, SPEND_AROUND_CUTOFF_SQL, sys.float_info.max),
        (predictions.upgrade_propensity, UPGRADES_SQL, 1),
    ],
    ids=["spend", "upgrade"],
)
def test_forecasts_stay_in_range_on_edge_case_payments(
    spark, awkward_dir, query, sql, most
):
    result_df = query(spark, awkward_dir)
    assert_matches_sql(result_df.drop(result_df.columns[-1]), sql, awkward_dir)
    assert all(0 <= row[-1] <= most for row in result_df.collect())


@pytest.mark.parametrize("seed", [2, 7])
def test_spend_model_is_robust_to_small_samples_with_outliers(spark, seed):
    payments = make_df(spark, "payments", generate_edge_case_tables(seed)["payments"])
    predicted = forecasts.next_spend(payments, CUTOFF).toPandas().predicted_spend
    assert (
        np.isfinite(predicted).all()
        and predicted.min() >= 0
        and predicted.median() < 10_000
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.next_spend, forecasts.upgrade_propensity]
)
def test_payments_after_cutoff_do_not_leak_into_predictions(
    spark, sample_dir, forecast
):
    payments = read_payments(spark, sample_dir)
    past_payments = payments.where(
        f"paid_at < '{CUTOFF + timedelta(days=1)}'"
    ).repartition(5)
    with_future, without_future = (
        forecast(df, CUTOFF).collect() for df in (payments, past_payments)
    )
    assert {row[0]: row[-1] for row in with_future} == {
        row[0]: row[-1] for row in without_future
    }


@pytest.mark.parametrize(
    ("examples", "label", "features", "expected"),
    [
        (100, "0", ["id"], (0, 0)),
        (100, "int(id >= 50)", ["id"], (0, 1)),
        (100, "int(id % 4 = 0)", ["1", "id % 2", "id % 2"], (0.5, 0)),
    ],
    ids=["one outcome", "separable", "constant and repeated features"],
)
def test_logistic_model_fits_degenerate_training_data(
    spark, examples, label, features, expected
):
    df = spark.range(examples)
    probs = df.select(LogisticModel.fit(df, label, features).prediction()).collect()
    assert (probs[0][0], probs[-1][0]) == pytest.approx(expected, abs=0.01)


def test_logistic_model_learns_nontrivial_weights_from_small_sample(spark):
    model = LogisticModel.fit(
        spark.range(20), "int(id >= 12 OR id = 5)", ["id", "id % 2", "id % 3", "id % 5"]
    )
    assert len(model.weights) == 4 and model.weights["id"] > 0.1


def test_spend_forecast_is_not_capped(spark):
    steady = [
        (f"u{user}", day, "50") for user in range(30) for day in range(user % 5, 110, 5)
    ]
    growing = [
        (f"n{user}", day, "50") for user in range(30) for day in (31, 25, 20, 15, 10, 5)
    ]
    payments = [*steady, *growing, ("big newcomer", 1, "90000")]
    rows = [
        make_payment(i, user, str(CUTOFF - timedelta(day)), amount)
        for i, (user, day, amount) in enumerate(payments)
    ]
    forecast = forecasts.next_spend(make_df(spark, "payments", rows), CUTOFF)
    assert forecast.where("user_id = 'big newcomer'").first().predicted_spend > 100_000
