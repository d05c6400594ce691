"""Tests for reviewing arbitrary periods and resegmenting updated customers from a saved model."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as sf

from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tierwise.config import RfmConfig
from tierwise.jobs import period_review, segmentation
from tierwise.operators.segments import SegmentModel
from tierwise.plans import inputs, runs_sql
from tierwise.plans.inputs_sql import MERGED, SUBSCRIBERS
from tierwise.plans.runs import SECOND_QUARTER
from tierwise.sources import tables
from tierwise.sources.export import read_export


def test_period_review_output_is_unchanged_by_date_shift_and_failed_rerun(
    spark, awkward_dir, out, monkeypatch
):
    shift = timedelta(days=3000)
    rules = RfmConfig(
        start_date=SECOND_QUARTER.start_date + shift,
        end_date=SECOND_QUARTER.end_date + shift,
    )
    records = tables.read_subscribers(spark, awkward_dir)
    labels = tables.read_retention_labels(spark, awkward_dir)
    payments = tables.read_payments(spark, awkward_dir).withColumn(
        "paid_at", sf.col("paid_at") + shift
    )
    customers = period_review.review_period(records, payments, labels, out, rules)
    (folder,) = Path(out).iterdir()
    for name in ("advice", "spend_forecasts", "lifetime_values"):
        output_user_ids = (
            spark.read.parquet(f"{folder}/{name}").dropna().select("user_id")
        )
        assert_same_rows(
            output_user_ids.collect(), customers.select("user_id").collect()
        )

    monkeypatch.setattr(
        period_review.reports,
        "personas",
        lambda df: df.select(sf.raise_error("lost").cast("int")),
    )
    with pytest.raises(PySparkException):
        period_review.review_period(
            records.filter("gender = 1"), payments, labels, out, rules
        )
    assert_matches_sql(
        spark.read.parquet(f"{folder}/customers"),
        runs_sql.PERIOD_REVIEW_JOB,
        awkward_dir,
    )
    assert not spark.read.parquet(f"{folder}/personas").isEmpty()


def test_resegment_matches_lloyds_algorithm_initialised_from_saved_centres(
    spark, data_dir, out
):
    def assign_clusters(centres):
        return ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)

    model = SegmentModel.with_stored_centres(inputs.dated_subscribers(spark, data_dir))
    model.save(spark, f"{out}/model")
    current_df = inputs.current_subscribers(spark, data_dir)
    result_df = segmentation.resegment(
        current_df, f"{out}/model", out, inputs.rules_for_feeds()
    )

    rfm_sql = "SELECT user_id, R, F, M, customer_value_level FROM new_clean WHERE R IS NOT NULL"
    rows = run_sql(f"WITH {SUBSCRIBERS}, {MERGED} {rfm_sql}", data_dir)
    points, centres, max_shift = (
        np.array([model.scaling.point(row[1:4]) for row in rows]),
        np.array(model.centres),
        1,
    )
    while max_shift > 1e-4:
        clusters = [points[assign_clusters(centres) == label] for label in range(4)]
        means = np.array(
            [
                group.mean(axis=0) if len(group) else centre
                for group, centre in zip(clusters, centres)
            ]
        )
        centres, max_shift = means, np.linalg.norm(means - centres, axis=1).max()
    assignments = zip(
        rows,
        assign_clusters(np.array(model.centres)).tolist(),
        assign_clusters(centres).tolist(),
    )
    expected = [
        (*row, old, new, model.names[new], *centres[new])
        for row, old, new in assignments
        if row[1] >= 0
    ]
    assert_same_rows(result_df.collect(), expected)

    exported_df = read_export(spark, f"{out}/customer_segments.csv").select(
        "user_id", "cluster_label"
    )
    assert_same_rows(
        exported_df.collect(), result_df.select("user_id", "cluster_label").collect()
    )
    assert SegmentModel.load(spark, f"{out}/model") == model
    assert np.array(
        SegmentModel.load(spark, f"{out}/model_2016-07-31").centres
    ) == pytest.approx(centres)
