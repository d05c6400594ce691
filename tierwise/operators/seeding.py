"""K-means centre initialization on a small weighted summary of the data."""

from __future__ import annotations

import numpy as np

from tierwise.config import ClusterConfig

_NUM_CANDIDATES = 8


def init_centres(
    points: np.ndarray, weights: np.ndarray, config: ClusterConfig
) -> np.ndarray:
    """Select up to ``k`` centres with greedy k-means++, then refine them with Lloyd's algorithm on the summary.

    The result is deterministic given the weighted points, their order and the seed.
    """
    centres = _greedy_kmeans_plus_plus(
        points, weights, config.k, np.random.default_rng(config.seed)
    )
    for _ in range(config.max_iterations):
        labels = _squared_distances(points, centres).argmin(axis=0)
        cluster_masks = [labels == label for label in np.unique(labels)]
        means = np.array(
            [
                np.average(points[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return centres


def _greedy_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample candidates for each new centre by weighted squared distance, and keep the one with the lowest total cost."""
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    costs = weights * _squared_distances(points, points[centre_indices])[0]
    while len(centre_indices) < k and costs.any():
        candidates = rng.choice(len(points), _NUM_CANDIDATES, p=costs / costs.sum())
        candidate_costs = np.minimum(
            costs, weights * _squared_distances(points, points[candidates])
        )
        best_index = candidate_costs.sum(axis=1).argmin()
        centre_indices.append(candidates[best_index])
        costs = candidate_costs[best_index]
    return points[centre_indices]


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (axis_values - centres[:, [index]]) ** 2
        for index, axis_values in enumerate(points.T)
    )
