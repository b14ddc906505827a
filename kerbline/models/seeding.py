"""K-means initialization on a small summary of the data, to reduce iterations over the full dataset."""

import numpy as np

_NUM_RESTARTS = 8
_MAX_ITERATIONS = 100


def compute_initial_labels(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Cluster weighted points and return the labels from the best of several k-means++ runs. The result is deterministic.

    Labels are consecutive from 0. There are fewer than ``num_clusters`` only if there are fewer distinct points.
    """
    unique_points, inverse_indices = np.unique(points, axis=0, return_inverse=True)
    if len(unique_points) <= num_clusters:
        return inverse_indices
    weights = np.bincount(inverse_indices, weights)
    unique_points = unique_points - np.average(unique_points, axis=0, weights=weights)
    rng = np.random.default_rng(0)
    runs = [
        _run_lloyd_iterations(
            unique_points,
            weights,
            _init_kmeans_plus_plus(unique_points, weights, num_clusters, rng),
        )
        for _ in range(_NUM_RESTARTS)
    ]
    _, labels = min(runs, key=lambda run: run[0])
    return labels[inverse_indices]


def compute_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    weighted_sums = np.column_stack(
        [np.bincount(labels, weights * coordinate) for coordinate in points.T]
    )
    return weighted_sums / np.bincount(labels, weights)[:, None]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample initial centroids with weighted k-means++ and label each point by its nearest centroid."""
    labels = np.zeros(len(points), dtype=int)
    min_squared_distances = np.full(len(points), np.inf)
    for label in range(num_clusters):
        sampling_weights = weights * min_squared_distances if label else weights
        squared_distances = np.square(
            points
            - points[
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            ]
        ).sum(axis=1)
        labels[squared_distances < min_squared_distances] = label
        min_squared_distances = np.minimum(min_squared_distances, squared_distances)
    return labels


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm until it converges or a cluster would become empty. Return the squared error and labels."""
    for _ in range(_MAX_ITERATIONS):
        centroids = compute_centroids(points, weights, labels)
        new_labels = (
            np.square(centroids).sum(axis=1) - 2 * points @ centroids.T
        ).argmin(axis=1)
        if (
            np.array_equal(new_labels, labels)
            or not np.bincount(new_labels, minlength=len(centroids)).all()
        ):
            break
        labels = new_labels
    residuals = points - compute_centroids(points, weights, labels)[labels]
    return float(weights @ np.square(residuals).sum(axis=1)), labels
