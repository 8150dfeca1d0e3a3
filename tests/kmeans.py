"""Reference NumPy implementation of k-means, used to validate the distributed fits."""

from __future__ import annotations

import numpy as np


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def assign_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sq_distances = squared_distances(points, centres)
    return (sq_distances <= sq_distances.min(axis=1, keepdims=True) + 1e-9).argmax(
        axis=1
    )


def lloyd(
    points: np.ndarray, initial_centres: np.ndarray, max_iterations: int = 100
) -> np.ndarray:
    centres, labels = initial_centres.copy(), None
    for _ in range(max_iterations):
        previous_labels = labels
        labels = assign_nearest_centres(points, centres)
        if np.array_equal(previous_labels, labels):
            break
        for label in set(labels):
            centres[label] = points[labels == label].mean(axis=0)
    return labels


def cost(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def find_best_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost across 20 k-means++ initializations."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(20):
        centres = points[[rng.integers(len(points))]]
        while (
            len(centres) < k
            and (weights := squared_distances(points, centres).min(axis=1)).any()
        ):
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        costs.append(cost(points, lloyd(points, centres)))
    return min(costs)


def reference_silhouette(distance_matrix: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean silhouette score from pairwise distances. Singleton clusters score zero."""
    scores = []
    for distances, label in zip(distance_matrix, labels):
        intra_distances = distances[labels == label]
        intra_mean = intra_distances.sum() / max(len(intra_distances) - 1, 1)
        nearest_mean = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (nearest_mean - intra_mean) / max(intra_mean, nearest_mean)
            if len(intra_distances) > 1
            else 0
        )
    return float(np.mean(scores))


def assert_good_clusters(points: np.ndarray, labels: np.ndarray, k: int = 10) -> None:
    unique_labels = np.unique(labels)
    assert set(unique_labels) <= set(range(k))
    centres = np.array(
        [points[labels == label].mean(axis=0) for label in unique_labels]
    )
    assert (
        unique_labels[assign_nearest_centres(points, centres)] == labels
    ).mean() >= 0.99
    assert cost(points, labels) <= 2 * find_best_cost(points, k) + 1e-9
