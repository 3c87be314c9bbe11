"""NumPy kernels that clustering tasks apply to a batch of points."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_IN_CACHE = 100_000


def batch_to_points(
    batch: pa.RecordBatch | pa.Table, axes: Sequence[str]
) -> np.ndarray:
    """Convert the `axes` columns of an Arrow batch to a matrix with one point per row."""
    return np.column_stack([batch[axis].to_numpy() for axis in axes])


def group_indices_by_label(labels: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Return each distinct label in a batch with its row indices."""
    encoded = labels.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    row_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(encoded.dictionary.to_pylist(), row_indices)


def distance_sum_bounds(
    centres: np.ndarray, variances: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return lower and upper bounds on each target's total Euclidean distance to the rows in the given grid cells.

    The mean distance to a cell's rows is at least the distance to their centroid and at most the RMS distance.
    """
    cell_terms = np.column_stack(
        [centres, np.einsum("ij,ij->i", centres, centres), np.ones(len(centres))]
    )
    target_terms = np.vstack(
        [-2 * targets.T, np.ones(len(targets)), np.einsum("ij,ij->i", targets, targets)]
    )
    chunk_size = max(_CELLS_IN_CACHE // len(targets), 1)
    bounds = np.zeros((2, len(targets)))
    for start in range(0, len(centres), chunk_size):
        chunk = slice(start, start + chunk_size)
        sq_distances = np.abs(cell_terms[chunk] @ target_terms)
        bounds[0] += weights[chunk] @ np.sqrt(sq_distances)
        sq_distances += variances[chunk, None]
        bounds[1] += weights[chunk] @ np.sqrt(sq_distances, out=sq_distances)
    return bounds


def compute_max_overlaps(
    centres: np.ndarray,
    spreads: np.ndarray,
    other_centres: np.ndarray,
    other_spreads: np.ndarray,
    epsilon: float,
) -> np.ndarray:
    """Return each cluster's maximum (spread + other spread) / centre distance, ignoring centres within `epsilon`."""
    distances = np.sqrt(
        sum(
            np.subtract.outer(left, right) ** 2
            for left, right in zip(centres.T, other_centres.T)
        )
    )
    distances[distances <= epsilon] = np.inf
    return (np.add.outer(spreads, other_spreads) / distances).max(axis=1, initial=0)


def compute_point_moments(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each point's moments: weight, weighted squared norm and weighted coordinates."""
    return (
        np.column_stack(
            [np.ones(len(points)), np.einsum("ij,ij->i", points, points), points]
        )
        * weights[:, None]
    )


def sum_cluster_moments(
    points: np.ndarray, point_moments: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Assign each point to its nearest centre and sum the moments per cluster. Ties go to the first centre."""
    scores = -2 * centres @ points.T
    scores += np.einsum("ij,ij->i", centres, centres)[:, None]
    is_nearest = scores == scores.min(axis=0)
    is_unassigned = np.ones(len(points), bool)
    for cluster_mask in is_nearest:
        cluster_mask &= is_unassigned
        is_unassigned ^= cluster_mask
    return is_nearest @ point_moments


def sum_cluster_distances(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Assign points to the nearest centre and return each cluster's weighted distance sum to its mean, as a column vector."""
    distances = np.linalg.norm(points[:, None] - means, axis=2) * weights[:, None]
    return sum_cluster_moments(points, distances, centres).diagonal()[:, None]


def means_from_moments(totals: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute each cluster's mean from its summed moments. Empty clusters keep their current centre."""
    sizes = totals[:, :1]
    return np.divide(totals[:, 2:], sizes, out=centres.astype(float), where=sizes > 0)


def inertia_from_moments(totals: np.ndarray) -> np.ndarray:
    """Compute each cluster's sum of squared distances to its mean from its summed moments."""
    sizes = totals[:, 0]
    sq_norm_sums = totals[:, 1]
    coord_sums = totals[:, 2:]
    return np.maximum(
        sq_norm_sums - (coord_sums**2).sum(axis=1) / np.maximum(sizes, 1), 0
    )


def kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each centre after the first is the best of a few candidates sampled in proportion to weighted squared distance.
    """
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_sq_dists = ((points - points[centre_indices[0]]) ** 2).sum(axis=1)
    while len(centre_indices) < k:
        sample_weights = weights * min_sq_dists
        candidates = rng.choice(
            len(points), size=3, p=sample_weights / sample_weights.sum()
        )
        candidate_sq_dists = [
            np.minimum(min_sq_dists, ((points - points[candidate]) ** 2).sum(axis=1))
            for candidate in candidates
        ]
        best = np.argmin([weights @ sq_dists for sq_dists in candidate_sq_dists])
        centre_indices.append(candidates[best])
        min_sq_dists = candidate_sq_dists[best]
    return points[centre_indices]


def refine_centres(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    tolerance: float,
    max_iter: int,
) -> np.ndarray:
    """Run Lloyd's algorithm on a sample until the centres converge or `max_iter` is reached."""
    point_moments = compute_point_moments(points, weights)
    for _ in range(max_iter):
        previous = centres
        centres = means_from_moments(
            sum_cluster_moments(points, point_moments, centres), centres
        )
        if ((centres - previous) ** 2).sum() <= tolerance:
            break
    return centres
