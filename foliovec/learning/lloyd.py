"""k-means routines for in-memory arrays, such as a bounded sample or one batch of a table."""

import numpy as np

_DISTANCES_PER_BATCH = 1 << 17


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    # Append a constant 1 to each point so one matrix product computes x.c - |c|^2 / 2.
    weights = np.vstack([centres.T, -0.5 * np.square(centres).sum(axis=1)]).astype(
        points.dtype
    )
    augmented = np.hstack([points, np.ones((len(points), 1), points.dtype)])
    batch_size = max(64, _DISTANCES_PER_BATCH // len(centres))
    batches = np.split(augmented, range(batch_size, len(points), batch_size))
    return np.concatenate([(batch @ weights).argmax(axis=1) for batch in batches])


def sums_by_centre(points: np.ndarray, labels: np.ndarray, centres: int) -> np.ndarray:
    """Sum the points by cluster label."""
    dimension = points.shape[1]
    bins = labels[:, None] * dimension + np.arange(dimension)
    return np.bincount(bins.ravel(), points.ravel(), centres * dimension).reshape(
        centres, dimension
    )


def refine_centres(points: np.ndarray, centres: np.ndarray, steps: int) -> np.ndarray:
    """Run up to `steps` iterations of Lloyd's algorithm, stopping early on convergence."""
    for _ in range(steps):
        labels = nearest_centres(points, centres)
        counts = np.bincount(labels, minlength=len(centres))[:, None]
        means = sums_by_centre(points, labels, len(centres)) / np.maximum(counts, 1)
        previous = centres
        centres = np.where(counts > 0, means, centres)
        if np.array_equal(previous, centres):
            break
    return centres


def init_random_centres(points: np.ndarray, num_centres: int) -> np.ndarray:
    """Sample up to `num_centres` distinct points, independently of the order of `points`."""
    rng = np.random.default_rng(0)
    projections = (points * rng.random(points.shape[1])).sum(axis=1)
    _, unique_indices = np.unique(projections, return_index=True)
    return points[rng.permutation(unique_indices)[:num_centres]]


def init_kmeans_plus_plus(
    points: np.ndarray, num_centres: int, trials: int = 8
) -> np.ndarray:
    """Select up to `num_centres` distinct, well-separated points using greedy k-means++."""
    rng = np.random.default_rng(0)
    squared_norms = np.square(points).sum(axis=1)

    def squared_distances(indices: np.ndarray) -> np.ndarray:
        squared = (
            squared_norms[indices, None]
            + squared_norms
            - 2 * points[indices] @ points.T
        )
        return np.where(squared > 1e-12, squared, 0)

    centre_indices = [rng.integers(len(points))]
    min_distances = squared_distances(np.array(centre_indices))[0]
    while len(centre_indices) < num_centres and min_distances.any():
        candidates = rng.choice(
            len(points), trials, p=min_distances / min_distances.sum()
        )
        candidate_distances = np.minimum(min_distances, squared_distances(candidates))
        best = candidate_distances.sum(axis=1).argmin()
        centre_indices.append(candidates[best])
        min_distances = candidate_distances[best]
    return points[centre_indices]
