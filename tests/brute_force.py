"""Brute-force reference implementations of the numeric operators, independent of the code under test."""

import numpy as np
import pandas as pd


def standardise(values) -> np.ndarray:
    values = np.asarray(values, dtype=float)
    std_devs = np.where(np.ptp(values, axis=0) == 0, np.inf, values.std(axis=0))
    return (values - values.mean(axis=0)) / std_devs


def distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            (points[:, [axis]] - other_points[:, axis]) ** 2
            for axis in range(points.shape[1])
        )
    )


def assign_nearest_centroid(points: np.ndarray, centres) -> np.ndarray:
    return distances(points, np.vstack(centres)).argmin(axis=1)


def compute_cluster_centroids(
    points: np.ndarray, labels
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster index of each point and the centroid of each cluster."""
    cluster_ids, unique_labels = pd.factorize(np.asarray(labels), sort=True)
    return cluster_ids, np.array(
        [
            points[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(len(unique_labels))
        ]
    )


def inertia(points: np.ndarray, labels) -> float:
    cluster_ids, centroids = compute_cluster_centroids(points, labels)
    return ((points - centroids[cluster_ids]) ** 2).sum()


def nearest_centroid_accuracy(points: np.ndarray, labels) -> float:
    cluster_ids, centroids = compute_cluster_centroids(points, labels)
    return (assign_nearest_centroid(points, centroids) == cluster_ids).mean()


def best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia reached by Lloyd's algorithm over `n_init` k-means++ initialisations."""
    rng, inertias = np.random.default_rng(7), []
    for _ in range(n_init):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            squared_distances = distances(points, centres).min(axis=1) ** 2
            centres = np.vstack(
                [
                    centres,
                    points[
                        rng.choice(
                            len(points), p=squared_distances / squared_distances.sum()
                        )
                    ],
                ]
            )
        labels = assign_nearest_centroid(points, centres)
        previous_labels = None
        while not np.array_equal(labels, previous_labels):
            labels, previous_labels = (
                assign_nearest_centroid(
                    points, compute_cluster_centroids(points, labels)[1]
                ),
                labels,
            )
        inertias.append(inertia(points, labels))
    return min(inertias)


def silhouette(points: np.ndarray, labels) -> float:
    """Compute the mean silhouette coefficient from all pairwise distances."""
    cluster_ids, _ = compute_cluster_centroids(points, labels)
    cluster_sizes = np.bincount(cluster_ids)
    is_member = np.eye(len(cluster_sizes), dtype=bool)[cluster_ids]
    distance_sums = np.vstack(
        [
            distances(points[start : start + 20], points) @ is_member
            for start in range(0, len(points), 20)
        ]
    )
    intra_dist = distance_sums[is_member] / np.maximum(
        cluster_sizes[cluster_ids] - 1, 1
    )
    inter_dist = np.where(is_member, np.inf, distance_sums / cluster_sizes).min(axis=1)
    is_defined = (cluster_sizes[cluster_ids] > 1) & (
        np.maximum(intra_dist, inter_dist) > 0
    )
    return (
        (inter_dist - intra_dist)[is_defined]
        / np.maximum(intra_dist, inter_dist)[is_defined]
    ).sum() / len(points)


def calinski_harabasz(points: np.ndarray, labels) -> float:
    k = len(set(labels))
    within_ss = inertia(points, labels)
    between_ss = ((points - points.mean(axis=0)) ** 2).sum() - within_ss
    return (between_ss / (k - 1)) / (within_ss / (len(points) - k))


def davies_bouldin(points: np.ndarray, labels) -> float:
    cluster_ids, centroids = compute_cluster_centroids(points, labels)
    dispersions = np.bincount(
        cluster_ids, np.linalg.norm(points - centroids[cluster_ids], axis=1)
    ) / np.bincount(cluster_ids)
    centroid_distances = distances(centroids, centroids)
    return (
        (
            (dispersions[:, None] + dispersions)
            / np.where(centroid_distances < 1e-9, np.inf, centroid_distances)
        )
        .max(axis=1)
        .mean()
    )


def remove_outliers(rows: pd.DataFrame, columns) -> pd.DataFrame:
    for column in columns:
        q1, q3 = np.quantile(rows[column], [0.25, 0.75])
        rows = rows[(rows[column] - (q1 + q3) / 2).abs() <= 2 * (q3 - q1) + 1e-9]
    return rows


def is_near_quantile(
    estimate: float, values, probability: float, relative_error: float = 0.001
) -> bool:
    """Return whether the estimate's rank is within `relative_error` (a fraction of the rows) of the exact quantile."""
    lower_bound = np.quantile(values, probability - relative_error, method="lower")
    return (
        lower_bound
        <= estimate
        <= np.quantile(values, probability + relative_error, method="higher")
    )
