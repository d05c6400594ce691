"""Cluster profiling and diagnostics: choice of k, seed stability, separation and agreement with value levels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_CLUSTERING, ClusterConfig
from tierwise.functions.lookups import lookup_name
from tierwise.labels import VALUE_LEVELS
from tierwise.operators import kmeans
from tierwise.operators.frames import reindex_to_grid, reindex_to_rows, percent_of_total
from tierwise.operators.measures import summarize
from tierwise.operators.scaling import (
    COORDINATES,
    as_sql,
    squared_distance,
    with_nearest_centre,
)
from tierwise.operators.segments import SegmentModel
from tierwise.sources.literals import literal_table

_CENTRE_SCHEMA = "centre_r double, centre_f double, centre_m double"
_CLUSTER_SCHEMA = f"cluster_label int, {_CENTRE_SCHEMA}, members bigint"


def centre_table(spark: SparkSession, fit: kmeans.KMeansResult) -> DataFrame:
    """Return the centre, size and cost of each cluster in a k-means result."""
    rows = [
        (label, *cluster.centre, cluster.members, cluster.cost)
        for label, cluster in enumerate(fit.clusters)
    ]
    return literal_table(spark, rows, f"{_CLUSTER_SCHEMA}, cost double")


def profile_clusters(scored: DataFrame, model: SegmentModel) -> DataFrame:
    """Summarise each cluster: name, centre, share of customers, mean RFM values and age, and repeat rate."""
    metrics = ("avg_r", "avg_f", "avg_m", "avg_age", "repeat_pct")
    centres = literal_table(
        scored.sparkSession,
        [
            (label, name, *centre)
            for label, (name, centre) in enumerate(zip(model.names, model.centres))
        ],
        f"cluster_label int, cluster_cn_label string, {_CENTRE_SCHEMA}",
    )
    cluster_stats = summarize(
        model.segment(scored), ["cluster_label"], "users", *metrics
    )
    profiles = reindex_to_rows(
        cluster_stats, centres, ["cluster_label"], zero=["users"]
    )
    return profiles.select(
        *centres.columns, "users", percent_of_total("users").alias("pct"), *metrics
    )


def sweep_cluster_counts(
    points: kmeans.WeightedPoints,
    k_values: Sequence[int] = range(2, 9),
    settings: ClusterConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Fit k-means for each ``k`` and return its clusters and the fraction of variance explained."""
    baseline, *fits = kmeans.fit_many(
        points, [replace(settings, k=k) for k in (1, *k_values)]
    )
    rows = []
    for k, fit in zip(k_values, fits):
        explained_variance = (
            max(1 - fit.cost / baseline.cost, 0.0) if baseline.cost else None
        )
        for label, cluster in enumerate(fit.clusters):
            rows.append(
                (
                    k,
                    label,
                    *cluster.centre,
                    cluster.members,
                    cluster.cost,
                    baseline.cost,
                    explained_variance,
                )
            )
    schema = (
        f"k int, {_CLUSTER_SCHEMA}, cost double, total_cost double, explained double"
    )
    return literal_table(points.rows.sparkSession, rows, schema)


def seed_stability(
    points: kmeans.WeightedPoints,
    other_seeds: Sequence[int] = (1, 2, 3, 4),
    settings: ClusterConfig = DEFAULT_CLUSTERING,
) -> DataFrame:
    """Refit with other seeds and match each cluster to the baseline cluster it shares the most customers with.

    The baseline uses ``settings.seed``. ``overlap`` is the Jaccard similarity of the two clusters' customers.
    """
    seeds = (settings.seed, *other_seeds)
    fits = kmeans.fit_many(points, [replace(settings, seed=seed) for seed in seeds])
    rows = []
    for seed, fit, contingency in zip(
        seeds, fits, _contingency_counts(points, fits, settings.k)
    ):
        for label, cluster in enumerate(fit.clusters):
            base_label = int(contingency[label].argmax())
            intersection = int(contingency[label].max())
            union = (
                cluster.members + fits[0].clusters[base_label].members - intersection
            )
            rows.append(
                (
                    seed,
                    label,
                    *cluster.centre,
                    cluster.members,
                    base_label,
                    intersection / union,
                )
            )
    return literal_table(
        points.rows.sparkSession,
        rows,
        f"seed int, {_CLUSTER_SCHEMA}, base_label int, overlap double",
    )


def silhouette_scores(assigned: DataFrame) -> DataFrame:
    """Compute per-cluster and overall mean silhouette scores from the output of ``SegmentModel.assign``.

    The mean squared distance to a cluster's points equals the squared distance to their centroid plus their
    variance, so two passes give the exact result without computing pairwise distances.
    """
    cluster_stats = (
        assigned.groupBy("cluster_label")
        .agg(
            sf.expr("count(*) AS users"),
            sf.expr(
                f"array({', '.join(f'avg({name})' for name in COORDINATES)}) AS mean"
            ),
            sf.expr(
                f"{' + '.join(f'var_pop({name})' for name in COORDINATES)} AS variance"
            ),
        )
        .collect()
    )
    silhouette = "double(NULL)"
    if len(cluster_stats) > 1:
        intra_cluster_cases, inter_cluster_exprs = [], []
        for label, n_users, mean, variance in cluster_stats:
            distance = f"({squared_distance(as_sql(mean))} + {variance!r}D)"
            intra_cluster_cases.append(
                f"WHEN {label} THEN try_divide({distance} * {n_users}, {n_users - 1})"
            )
            inter_cluster_exprs.append(f"if(cluster_label = {label}, NULL, {distance})")
        assigned = assigned.selectExpr(
            "cluster_label",
            f"CASE cluster_label {' '.join(intra_cluster_cases)} END AS own",
            f"least({', '.join(inter_cluster_exprs)}) AS other",
        )
        silhouette = "coalesce(try_divide(other - own, greatest(own, other)), 0)"
    return (
        assigned.groupBy("cluster_label")
        .agg(
            sf.expr("count(*) AS users"),
            sf.expr(f"avg({silhouette}) AS avg_silhouette"),
        )
        .withColumn(
            "overall_silhouette",
            sf.expr("sum(users * avg_silhouette) OVER () / sum(users) OVER ()"),
        )
    )


def level_crosstab(scored: DataFrame, model: SegmentModel) -> DataFrame:
    """Cross-tabulate customers by value level and cluster, with percentages of each level and each cluster."""
    names = dict(enumerate(model.names))
    counts = summarize(
        model.segment(scored), ["customer_value_level", "cluster_label"], "users"
    )
    grid = reindex_to_grid(
        counts,
        "customer_value_level string, cluster_label int",
        VALUE_LEVELS,
        list(names),
        zero=["users"],
    )
    return grid.select(
        "customer_value_level",
        "cluster_label",
        lookup_name(sf.col("cluster_label"), names).alias("cluster_cn_label"),
        "users",
        percent_of_total("users", "customer_value_level").alias("pct_of_level"),
        percent_of_total("users", "cluster_label").alias("pct_of_cluster"),
    )


def _contingency_counts(
    points: kmeans.WeightedPoints, fits: Sequence[kmeans.KMeansResult], k: int
) -> np.ndarray:
    """Return customer counts indexed by (fit, label in that fit, label in the first fit)."""
    counts = np.zeros((len(fits), k, k), dtype=np.int64)
    if fits[0].clusters:
        baseline_df = with_nearest_centre(
            points.rows, list(map(as_sql, fits[0].centres))
        ).selectExpr(*COORDINATES, "members", "cluster_label AS base_label")
        labelled = kmeans.assign_to_centre_sets(
            baseline_df, [fit.centres for fit in fits]
        )
        for *index, members in (
            labelled.groupBy("centre_set", "cluster_label", "base_label")
            .sum("members")
            .collect()
        ):
            counts[tuple(index)] = members
    return counts
