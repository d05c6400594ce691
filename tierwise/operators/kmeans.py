"""K-means on scaled R, F and M, with one Spark aggregation per iteration.

MLlib's k-means samples per partition, so its results depend on the file layout, and it does not accept
initial centres. This implementation computes means from exact integer sums and initializes from a grid
summary, so it is independent of row order and partitioning. Multiple fits share each pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from math import dist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.config import DEFAULT_CLUSTERING, ClusterConfig
from tierwise.labels import CLUSTER_NAMES_BY_NUMBER, CLUSTER_NAMES_BY_RANK
from tierwise.operators.scaling import (
    COORDINATES,
    Point,
    RfmScaler,
    as_sql,
    with_nearest_centre,
)
from tierwise.operators.scoring import METRICS
from tierwise.operators.seeding import init_centres
from tierwise.sources.scratch import materialized

# Cells per axis in the grid summary used for initialization. It has at most 262,144 rows regardless of input size.
# Frequency and spend are concentrated near 0, so their cells are finer there.
_GRID = {"r_norm": 256, "sqrt(f_norm)": 32, "sqrt(m_norm)": 32}

# Pads smaller centre sets to a common length; it is never the nearest centre to any point.
_SENTINEL_CENTRE = (1e100, 1e100, 1e100)

_TOTALS = (
    "sum(members) AS members",
    *[f"sum(bigint(rint(100 * {metric})) * members) AS {metric}" for metric in METRICS],
)


@dataclass(frozen=True)
class WeightedPoints:
    """Distinct RFM points, weighted by their customer count in ``members``, and the scaler applied to them."""

    rows: DataFrame
    scaling: RfmScaler


@dataclass(frozen=True)
class Cluster:
    """A cluster centre with the count, sum of squared distances and mean of its assigned points."""

    centre: Point
    members: int
    cost: float
    mean: Point


@dataclass(frozen=True)
class KMeansResult:
    """The fitted clusters, ordered by label, and the number of iterations run over the full dataset."""

    clusters: tuple[Cluster, ...]
    iterations: int

    @property
    def centres(self) -> tuple[Point, ...]:
        return tuple(cluster.centre for cluster in self.clusters)

    @property
    def cost(self) -> float:
        return sum(cluster.cost for cluster in self.clusters)


@contextmanager
def points_of(
    customers: DataFrame,
    scaling: RfmScaler | None = None,
    output_dir: str | None = None,
) -> Iterator[WeightedPoints]:
    """Materialize the customers' distinct RFM points for reuse across iterations and fits in a ``with`` block.

    By default the points are scaled by their own min and max, and stored in scratch space rather than in a job's
    ``output_dir``.
    """
    point_counts = customers.groupBy(*METRICS).agg(sf.expr("count(*) AS members"))
    with materialized(point_counts, "points", output_dir) as points_df:
        scaling = scaling or RfmScaler.fit(points_df)
        yield WeightedPoints(scaling.apply(points_df), scaling)


def merit(centre: Point) -> float:
    """Score a centre by customer value: higher frequency, higher spend and more recent payments score higher."""
    recency, frequency, spend = centre
    return frequency + spend - recency


def fit(
    points: WeightedPoints, config: ClusterConfig = DEFAULT_CLUSTERING
) -> KMeansResult:
    """Fit ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k`` points."""
    return fit_many(points, [config])[0]


def fit_many(
    points: WeightedPoints, configs: Sequence[ClusterConfig]
) -> list[KMeansResult]:
    """Run an independent :func:`fit` for each config, sharing the passes over the points."""
    cell_means, weights = _grid_summary(points)
    if not len(cell_means):
        return [KMeansResult((), 0) for _ in configs]
    active_fits = {
        config: _sort_centres(init_centres(cell_means, weights, config))
        for config in configs
    }
    results = {}
    for iteration in count(1):
        active_fits = {
            config: _fill_missing_centres(points, centres, config.k)
            for config, centres in active_fits.items()
        }
        for config, clusters in zip(
            list(active_fits), compute_cluster_stats(points, list(active_fits.values()))
        ):
            non_empty = tuple(cluster for cluster in clusters if cluster.members)
            active_fits[config] = [cluster.mean for cluster in non_empty]
            if iteration == config.max_iterations or (
                len(non_empty) == len(clusters) and _has_converged(clusters, config)
            ):
                results[config] = KMeansResult(non_empty, iteration)
                del active_fits[config]
        if not active_fits:
            return [results[config] for config in configs]


def refine(
    points: WeightedPoints,
    centres: Sequence[Point],
    config: ClusterConfig = DEFAULT_CLUSTERING,
) -> KMeansResult:
    """Run Lloyd's algorithm from the given centres, preserving their labels. Empty clusters keep their centres."""
    (clusters,) = compute_cluster_stats(points, [centres])
    for iteration in count(1):
        converged = _has_converged(clusters, config)
        (clusters,) = compute_cluster_stats(
            points, [[cluster.mean for cluster in clusters]]
        )
        if converged or iteration == config.max_iterations:
            return KMeansResult(tuple(clusters), iteration)


def assign_to_centre_sets(
    points_df: DataFrame, centre_sets: Sequence[Sequence[Point]]
) -> DataFrame:
    """Assign each point to its nearest centre in every set, returning one row per point and ``centre_set`` index.

    The centres are passed into the query plan as data, so every iteration reuses the code generated for the first.
    """
    k = max(map(len, centre_sets))
    padded = [
        [*centres, *[_SENTINEL_CENTRE] * (k - len(centres))] for centres in centre_sets
    ]
    arrays_sql = ", ".join(
        f"array({', '.join(as_sql(np.ravel(centres)))})" for centres in padded
    )
    centre_exprs = [
        [f"centres[{3 * label + axis}]" for axis in range(3)] for label in range(k)
    ]
    return with_nearest_centre(
        points_df.selectExpr(
            "*", f"posexplode(array({arrays_sql})) AS (centre_set, centres)"
        ),
        centre_exprs,
    )


def compute_cluster_stats(
    points: WeightedPoints, centre_sets: Sequence[Sequence[Point]]
) -> list[list[Cluster]]:
    """Compute cluster statistics for all centre sets in a single pass, collecting at most one row per centre."""
    totals = (
        assign_to_centre_sets(points.rows, centre_sets)
        .groupBy("centre_set", "cluster_label")
        .agg(*map(sf.expr, _TOTALS), sf.expr("sum(squared_distance * members) AS cost"))
    )
    clusters = [
        [Cluster(centre, 0, 0.0, centre) for centre in centres]
        for centres in centre_sets
    ]
    for row in totals.collect():
        centre = centre_sets[row.centre_set][row.cluster_label]
        mean = points.scaling.point(
            [row[metric] / (100 * row.members) for metric in METRICS]
        )
        clusters[row.centre_set][row.cluster_label] = Cluster(
            centre, row.members, row.cost, mean
        )
    return clusters


def _grid_summary(points: WeightedPoints) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean point and customer count of each non-empty grid cell, ordered by cell ID."""
    cell_id_sql = "0"
    for axis, size in _GRID.items():
        cell_id_sql = (
            f"({cell_id_sql}) * {size} + least(int({axis} * {size}), {size - 1})"
        )
    totals = (
        points.rows.groupBy(sf.expr(f"{cell_id_sql} AS cell"))
        .agg(*map(sf.expr, _TOTALS))
        .toArrow()
        .sort_by("cell")
    )
    weights = totals["members"].to_numpy()
    means = points.scaling.point(
        [totals[metric].to_numpy() / (100 * weights) for metric in METRICS]
    )
    return (
        np.column_stack([np.broadcast_to(axis, len(weights)) for axis in means]),
        weights,
    )


def _sort_centres(centres: np.ndarray) -> list[Point]:
    """Sort centres by descending :func:`merit`. With four centres, reorder so each label's name matches its rank."""
    ranked = sorted(map(tuple, centres.tolist()), key=merit, reverse=True)
    if len(ranked) != len(CLUSTER_NAMES_BY_NUMBER):
        return ranked
    return [
        ranked[CLUSTER_NAMES_BY_RANK.index(name)] for name in CLUSTER_NAMES_BY_NUMBER
    ]


def _fill_missing_centres(
    points: WeightedPoints, centres: list[Point], k: int
) -> list[Point]:
    """Add centres by farthest-point selection until there are ``k`` or no distinct points remain.

    This is only needed if a cluster became empty or the points occupy fewer than ``k`` grid cells.
    """
    target_count = k if len(centres) == k else min(k, points.rows.count())
    while len(centres) < target_count:
        distances = with_nearest_centre(points.rows, list(map(as_sql, centres)))
        farthest = (
            distances.orderBy(sf.desc("squared_distance"), *METRICS)
            .select(*COORDINATES)
            .first()
        )
        centres = [*centres, tuple(farthest)]
    return centres


def _has_converged(clusters: Sequence[Cluster], config: ClusterConfig) -> bool:
    return all(
        dist(cluster.centre, cluster.mean) <= config.tolerance for cluster in clusters
    )
