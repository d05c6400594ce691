"""Tests for campaign audience selection and uplift modelling on the previous campaign."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as sf

from tests.builders import make_df
from tests.comparison import assert_matches_sql
from tierwise.jobs.campaigns import publish_uplift_scores
from tierwise.operators import experiments
from tierwise.plans import campaigns, inputs
from tierwise.plans.campaigns_sql import PARTICIPANTS
from tierwise.plans.inputs_sql import MERGED, SUBSCRIBERS
from tierwise.sources.tables import read_campaign_contacts, read_payments

AUDIENCE_SQL = f"""WITH {SUBSCRIBERS}, {MERGED}
SELECT user_id, customer_value_level, if(R > 60 OR (R > 30 AND F < 2), 'high', 'medium') AS churn_risk,
       count(*) OVER (PARTITION BY customer_value_level, churn_risk) AS stratum_size
FROM new_result
ANTI JOIN (FROM campaign_contacts WHERE NOT is_control AND contacted_on BETWEEN '2016-07-02' AND '2016-07-31')
    USING (user_id)
WHERE R > 15"""

RESPONSES_SQL = f"""WITH {PARTICIPANTS}
SELECT user_id, action, is_control, if(contacted_on < '2016-06-28', 'train', 'test') AS role,
       (spend > 0)::INT AS responded
FROM participants"""


def test_control_group_is_ten_percent_of_each_stratum(spark, data_dir):
    audience_df = campaigns.campaign_audience_job(spark, data_dir)
    assert_matches_sql(audience_df.drop("is_control"), AUDIENCE_SQL, data_dir)
    control_counts = Counter()
    for row in audience_df.collect():
        control_counts[row[1:4]] += row.is_control
    assert control_counts and all(
        count == size // 10 for (_, _, size), count in control_counts.items()
    )


def test_control_sampling_is_unbiased_and_depends_only_on_seed(spark):
    def sample_control_ids(df, seed):
        audience_df = experiments.select_audience(
            df, make_df(spark, "campaign_contacts", []), control_share=0.29, seed=seed
        )
        return {int(row.user_id) for row in audience_df.where("is_control").collect()}

    scored_df = spark.range(3000).selectExpr(
        "string(id) AS user_id", "'x' AS customer_value_level", "1 AS R_score"
    )
    scored_df = scored_df.withColumn("F_score", sf.lit(1))
    control_ids = sample_control_ids(scored_df, 1)
    assert len(control_ids) == 870 and np.mean(list(control_ids)) == pytest.approx(
        1500, abs=100
    )
    assert (
        control_ids
        == sample_control_ids(scored_df.repartition(7), 1)
        != sample_control_ids(scored_df, 2)
    )


def test_uplift_scores_cover_all_participants(spark, data_dir):
    scores_df = campaigns.campaign_targeting(spark, data_dir)
    assert_matches_sql(scores_df.drop("predicted_uplift"), RESPONSES_SQL, data_dir)
    assert all(-1 <= row.predicted_uplift <= 1 for row in scores_df.collect())


def test_uplift_model_recovers_synthetic_effect_without_holdout_leakage(
    spark, sample_dir, out
):
    def score_uplift(df):
        return publish_uplift_scores(
            df, inputs.clean_subscribers(spark, sample_dir), out
        ).toPandas()

    participants_df = experiments.participants(
        read_campaign_contacts(spark, sample_dir), read_payments(spark, sample_dir)
    )
    # Synthetic responses: a retention call raises the response rate from 30% to 80%; nothing else has any effect.
    response_expr = "int(pmod(hash(user_id), 10) < if(action = 'retention_call' AND NOT is_control, 8, 3))"
    synthetic_df = participants_df.withColumn("responded", sf.expr(response_expr))
    scores = score_uplift(synthetic_df)
    uplift_by_call = (
        scores.query("role == 'test'")
        .groupby(scores.action == "retention_call")
        .predicted_uplift.mean()
    )
    assert list(uplift_by_call) == pytest.approx([0, 0.5], abs=0.1)

    is_holdout = "contacted_on >= '2016-06-28'"
    flip_exprs = {
        "responded": f"if({is_holdout}, 1 - responded, responded)",
        "is_control": f"is_control != ({is_holdout})",
    }
    rescored = score_uplift(
        synthetic_df.withColumns(
            {column: sf.expr(expr) for column, expr in flip_exprs.items()}
        )
    )
    assert dict(zip(rescored.user_id, rescored.predicted_uplift)) == dict(
        zip(scores.user_id, scores.predicted_uplift)
    )


def test_control_group_with_higher_prior_spend_is_imbalanced(spark):
    customers_df = spark.range(401).selectExpr(
        "if(id = 400, 'lonely', 'call') AS action",
        "id % 2 = 0 AS is_control",
        "id DIV 2 % 10 AS past_times",
        "0 AS recent_times",
        "id DIV 2 % 10 + if(id % 2 = 0, 3, 0) AS usual_amount",
        "id AS days_silent",
        "id AS days_known",
    )
    rows = {
        (row.action, row.metric): row
        for row in experiments.balance_by_action(customers_df).collect()
    }
    balance_flags = [
        rows["call", metric].balanced
        for metric in ("past_times", "days_known", "usual_amount", "recent_times")
    ]
    assert (
        balance_flags == [True, True, False, None]
        and rows["lonely", "days_known"].balanced is None
    )
    assert rows["call", "usual_amount"].std_difference == pytest.approx(
        -3 / np.std([*range(10)] * 20, ddof=1)
    )
