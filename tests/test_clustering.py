"""Tests comparing fitted clusters with brute-force results on the collected points."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from tests.comparison import assert_matches_sql, run_sql
from tierwise.config import DEFAULT_CLUSTERING
from tierwise.labels import (
    CLUSTER_NAMES_BY_NUMBER,
    CLUSTER_NAMES_BY_RANK,
    CORE,
    HIGH_VALUE,
    ORDINARY_VALUE,
)
from tierwise.operators import cluster_stats, kmeans
from tierwise.operators.scaling import COORDINATES, RfmScaler
from tierwise.operators.segments import (
    CENTRE_COLUMNS,
    STORED_CENTRES,
    SegmentModel,
    names_by_rank,
)
from tierwise.plans import clusters, clusters_sql, inputs, runs, scores_sql, streams_sql
from tierwise.plans.inputs_sql import UPLOADS, scoring_ctes
from tierwise.sources.literals import literal_table


def load_points_by_user(data_dir):
    return {
        row[0]: row[4:] for row in run_sql(clusters_sql.SCALE_RFM_FEATURES, data_dir)
    }


def load_points(data_dir):
    return np.array(list(load_points_by_user(data_dir).values()))


def squared_distances(points, other_points):
    return ((np.asarray(points)[:, None] - np.asarray(other_points)[None]) ** 2).sum(
        axis=2
    )


def get_centroids(clusters_pdf):
    return clusters_pdf.sort_values("cluster_label")[list(CENTRE_COLUMNS)].to_numpy()


def assign_clusters(points, clusters_pdf):
    return squared_distances(points, get_centroids(clusters_pdf)).argmin(axis=1)


def assert_valid_clustering(clusters_pdf, points, k):
    labels = assign_clusters(points, clusters_pdf)
    assert sorted(clusters_pdf.cluster_label) == list(range(k))
    for row, centroid in zip(
        clusters_pdf.sort_values("cluster_label").itertuples(),
        get_centroids(clusters_pdf),
    ):
        members = points[labels == row.cluster_label]
        assert row.members == len(members) > 0
        assert (
            np.linalg.norm(members.mean(axis=0) - centroid)
            <= DEFAULT_CLUSTERING.tolerance
        )
        if "cost" in clusters_pdf:
            assert row.cost == pytest.approx(((members - centroid) ** 2).sum())


def metrics(spark, rows):
    return literal_table(spark, rows, "R int, F double, M double")


def fit(customers_df, settings=DEFAULT_CLUSTERING):
    with kmeans.points_of(customers_df) as points:
        return kmeans.fit(points, settings)


def test_fitted_centroids_are_cluster_means(spark, data_dir):
    assert_valid_clustering(
        clusters.fit_cluster_centres(spark, data_dir).toPandas(),
        load_points(data_dir),
        4,
    )


def test_fit_is_independent_of_row_order_and_partitioning(spark, sample_dir, settings):
    customers_df = inputs.dated_subscribers(spark, sample_dir)
    expected = fit(customers_df).centres
    settings(
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"}
    )
    assert fit(customers_df.orderBy("age", "M")).centres == expected


def test_fit_cost_is_comparable_to_mllib(spark, sample_dir):
    assembler = VectorAssembler(inputCols=list(COORDINATES), outputCol="features")
    features_df = assembler.transform(clusters.scale_rfm_features(spark, sample_dir))
    mllib_cost = (
        KMeans(k=4, maxIter=100, seed=12345).fit(features_df).summary.trainingCost
    )
    assert fit(inputs.dated_subscribers(spark, sample_dir)).cost < 1.05 * mllib_cost


@pytest.mark.parametrize("distinct", [1, 2, 3, 4])
def test_up_to_k_distinct_points_each_get_a_cluster(spark, distinct):
    result = fit(
        metrics(spark, [(7, 1.0, 0.07 * (i + 1)) for i in range(distinct)] * 3)
    )
    assert [cluster.members for cluster in result.clusters] == [3] * distinct
    assert result.cost == pytest.approx(0)


def test_fit_finds_four_clusters_when_outlier_skews_scaling(spark):
    result = fit(
        metrics(spark, [(days, 1.0, 5.0) for days in (0, 1, 10, 11, 20, 21, 700_000)])
    )
    assert sorted(cluster.members for cluster in result.clusters) == [1, 2, 2, 2]


def test_fit_stops_at_max_iterations(spark, sample_dir):
    single_iteration_settings = replace(DEFAULT_CLUSTERING, max_iterations=1)
    assert (
        fit(
            inputs.dated_subscribers(spark, sample_dir), single_iteration_settings
        ).iterations
        == 1
    )


def test_refine_matches_lloyds_algorithm(spark, data_dir):
    points, centroids = load_points(data_dir), np.array(STORED_CENTRES)
    iterations, shift = 0, 1
    while shift > 1e-4 and iterations < 100:
        labels = squared_distances(points, centroids).argmin(axis=1)
        updated = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else centroids[j]
                for j in range(4)
            ]
        )
        iterations, shift, centroids = (
            iterations + 1,
            np.linalg.norm(updated - centroids, axis=1).max(),
            updated,
        )

    clusters_pdf = clusters.refine_stored_centres(spark, data_dir).toPandas()
    assert set(clusters_pdf.rounds) == {iterations}
    assert get_centroids(clusters_pdf) == pytest.approx(centroids, abs=1e-12)
    assert list(clusters_pdf.members) == list(
        np.bincount(assign_clusters(points, clusters_pdf), minlength=4)
    )
    assert clusters_pdf.cost.sum() == pytest.approx(
        squared_distances(points, centroids).min(axis=1).sum()
    )


def test_refine_leaves_empty_cluster_centroids_unchanged(spark):
    with kmeans.points_of(metrics(spark, [(1, 1.0, 1.0)])) as points:
        assert kmeans.refine(points, STORED_CENTRES).centres == (
            (0.5, 0.5, 0.5),
            *STORED_CENTRES[1:],
        )


def test_cluster_count_sweep_fits_every_k(spark, data_dir):
    sweep_pdf = clusters.cluster_count_sweep(spark, data_dir).toPandas()
    points = load_points(data_dir)
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert set(sweep_pdf.k) == set(range(2, 9))
    for k, rows in sweep_pdf.groupby("k"):
        assert_valid_clustering(rows, points, k)
        assert rows.total_cost.to_numpy() == pytest.approx(total_sum_of_squares)
        assert rows.explained.to_numpy() == pytest.approx(
            1 - rows.cost.sum() / total_sum_of_squares
        )


def test_seed_stability_matches_each_cluster_to_base_fit(spark, data_dir):
    stability_pdf = clusters.cluster_seed_stability(spark, data_dir).toPandas()
    points = load_points(data_dir)
    base_labels = assign_clusters(
        points, clusters.fit_cluster_centres(spark, data_dir).toPandas()
    )
    assert set(stability_pdf.seed) == {12345, 1, 2, 3, 4}
    assert set(stability_pdf[stability_pdf.seed == 12345].overlap) == {1}
    for _, rows in stability_pdf.groupby("seed"):
        assert_valid_clustering(rows, points, 4)
        for row in rows.itertuples():
            in_cluster = assign_clusters(points, rows) == row.cluster_label
            in_base = base_labels == row.base_label
            assert row.base_label == np.bincount(base_labels[in_cluster]).argmax()
            assert row.overlap == pytest.approx(
                (in_cluster & in_base).sum() / (in_cluster | in_base).sum()
            )


def test_silhouette_scores_match_pairwise_brute_force(spark, awkward_dir):
    labels_by_user = {
        row[0]: row[6]
        for row in run_sql(clusters_sql.ASSIGN_STORED_CENTRES, awkward_dir)
    }
    points = list(map(load_points_by_user(awkward_dir).get, labels_by_user))
    labels = np.array(list(labels_by_user.values()))
    silhouettes = []
    for label, distances in zip(labels, squared_distances(points, points)):
        intra_distances = distances[labels == label]
        nearest_mean = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        intra_mean = intra_distances.sum() / max(len(intra_distances) - 1, 1)
        silhouettes.append(
            (nearest_mean - intra_mean) / max(nearest_mean, intra_mean)
            if len(intra_distances) > 1
            else 0
        )

    scores_pdf = (
        clusters.cluster_silhouette(spark, awkward_dir)
        .toPandas()
        .set_index("cluster_label")
    )
    assert scores_pdf.avg_silhouette.to_dict() == pytest.approx(
        pd.Series(silhouettes).groupby(labels).mean().to_dict()
    )
    assert scores_pdf.overall_silhouette.to_numpy() == pytest.approx(
        np.mean(silhouettes)
    )


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        ([70, 70], [(3, 2, None, None)]),
        ([10, 70, 70, 70], [(2, 1, 0, 0.75), (3, 3, 1, 0.75)]),
    ],
)
def test_silhouette_scores_for_single_cluster_and_singleton_cluster(
    spark, days, expected
):
    model = SegmentModel(
        RfmScaler((0, 0, 0), (100, 100, 1000)), STORED_CENTRES, CLUSTER_NAMES_BY_NUMBER
    )
    assigned_df = model.assign(
        metrics(spark, [(recency, 1.0, 1.0) for recency in days])
    )
    for row, expected_row in zip(
        sorted(cluster_stats.silhouette_scores(assigned_df).collect()),
        expected,
        strict=True,
    ):
        assert tuple(row) == pytest.approx(expected_row)


def test_names_by_rank_orders_by_score_and_breaks_ties_by_lower_label():
    assert names_by_rank([(0.5, 0, 0), (0, 1, 1), (0.5, 0, 0)]) == (
        CORE,
        HIGH_VALUE,
        ORDINARY_VALUE,
    )


def test_cluster_profile_matches_segment_table_job(spark, data_dir):
    profile = (
        clusters.cluster_profile(spark, data_dir)
        .toPandas()
        .sort_values("cluster_label")
    )
    result_df = runs.segment_table_job(spark, data_dir)
    assert_matches_sql(
        result_df.drop("cluster_label", "cluster_cn_label"),
        scores_sql.RFM_RESULT,
        data_dir,
    )

    customers = result_df.toPandas()
    points = list(customers.user_id.map(load_points_by_user(data_dir)))
    assert list(customers.cluster_label) == list(assign_clusters(points, profile))
    ranked = profile.assign(
        merit=profile.centre_f + profile.centre_m - profile.centre_r
    ).sort_values("merit")
    assert tuple(ranked.cluster_cn_label[::-1]) == CLUSTER_NAMES_BY_RANK
    for row in profile.itertuples():
        members = customers[customers.cluster_label == row.cluster_label]
        assert set(members.cluster_cn_label) == {row.cluster_cn_label}
        assert (row.users, row.pct) == pytest.approx(
            (len(members), 100 * len(members) / len(customers))
        )
        means = members[["R", "F", "M", "age", "is_repeat_customer"]].mean().tolist()
        assert [
            row.avg_r,
            row.avg_f,
            row.avg_m,
            row.avg_age,
            row.repeat_pct / 100,
        ] == pytest.approx(means)


def test_segment_customers_job_assigns_uploads_to_nearest_cluster_mean(
    spark, sample_dir
):
    result_df = runs.segment_customers_job(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("cluster_label", "cluster_cn_label"),
        streams_sql.STREAM_CSV_SCORING,
        sample_dir,
    )

    customers = result_df.toPandas()
    rfm = customers[["R", "F", "M"]]
    points = (rfm - rfm.min()) / (rfm.max() - rfm.min())
    means = points.groupby(customers.cluster_label).mean()
    assert (
        squared_distances(points, means).argmin(axis=1) == customers.cluster_label
    ).mean() > 0.95
    assert list(customers.cluster_cn_label) == [
        CLUSTER_NAMES_BY_NUMBER[label] for label in customers.cluster_label
    ]
    assert names_by_rank(means.to_numpy()) == CLUSTER_NAMES_BY_NUMBER


def test_segment_customers_job_matches_fit_on_dated_edge_case_uploads(
    spark, awkward_dir
):
    result_df = runs.segment_customers_job(spark, awkward_dir)
    assert_matches_sql(
        result_df.drop("cluster_label", "cluster_cn_label"),
        streams_sql.STREAM_CSV_SCORING,
        awkward_dir,
    )

    ctes = f"{UPLOADS}, {scoring_ctes('uploaded')}"
    dated_rows = run_sql(
        f"WITH {ctes} SELECT R, F, M FROM clean WHERE R IS NOT NULL", awkward_dir
    )
    rfm_min = np.min(dated_rows, axis=0)
    rfm_range = np.ptp(dated_rows, axis=0)
    clusters_pdf = cluster_stats.centre_table(
        spark, fit(metrics(spark, dated_rows))
    ).toPandas()
    assert_valid_clustering(clusters_pdf, (dated_rows - rfm_min) / rfm_range, 4)
    customers = result_df.toPandas()
    assert list(customers.cluster_label) == list(
        assign_clusters(
            (customers[["R", "F", "M"]] - rfm_min) / rfm_range, clusters_pdf
        )
    )


def test_saved_model_labels_uploads_using_warehouse_scaling(spark, data_dir):
    clusters_pdf = clusters.fit_cluster_centres(spark, data_dir).toPandas()
    warehouse_rfm = np.array(
        [
            (r, f, m)
            for _, r, _, _, f, m, _ in run_sql(scores_sql.RFM_METRICS, data_dir)
        ],
        float,
    )
    uploads = {
        row[0]: row[3:6] for row in run_sql(streams_sql.STREAM_CSV_SCORING, data_dir)
    }
    rfm_min = np.nanmin(warehouse_rfm, axis=0)
    rfm_max = np.nanmax(warehouse_rfm, axis=0)

    assigned_pdf = clusters.apply_saved_model(spark, data_dir).toPandas()
    points = (np.array(list(assigned_pdf.user_id.map(uploads))) - rfm_min) / (
        rfm_max - rfm_min
    )
    assert sorted(assigned_pdf.user_id) == sorted(uploads)
    assert assigned_pdf[list(COORDINATES)].to_numpy() == pytest.approx(points)
    assert list(assigned_pdf.cluster_label) == list(
        assign_clusters(points, clusters_pdf)
    )
    assert np.array_equal(
        assigned_pdf[list(CENTRE_COLUMNS)],
        get_centroids(clusters_pdf)[assigned_pdf.cluster_label],
    )
