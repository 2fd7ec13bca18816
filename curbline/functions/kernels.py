"""NumPy kernels that process one batch of rows inside a Spark task.

These functions are pickled by value, so executors do not need curbline installed.
"""

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_nearest_centers(
    x: np.ndarray, y: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index (the first on ties) and squared distance to it."""
    labels = np.zeros(len(x), dtype=np.intp)
    min_distance = np.full(len(x), np.inf)
    for center_index, (center_x, center_y) in enumerate(centers):
        distance = (x - center_x) ** 2 + (y - center_y) ** 2
        np.putmask(labels, distance < min_distance, center_index)
        np.minimum(min_distance, distance, out=min_distance)
    return labels, min_distance


def cluster_sums(x: np.ndarray, y: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each center's point count and sums of x offsets, y offsets and squared distances."""
    labels, distance = find_nearest_centers(x, y, centers)
    weights = (None, x - centers[:, 0][labels], y - centers[:, 1][labels], distance)
    return np.column_stack(
        [np.bincount(labels, weight, len(centers)) for weight in weights]
    )


def silhouette_score(intra_dist: np.ndarray, inter_dist: np.ndarray) -> np.ndarray:
    """Compute per-point silhouettes from mean intra-cluster and nearest-cluster distances."""
    return np.divide(
        inter_dist - intra_dist,
        np.maximum(intra_dist, inter_dist),
        np.zeros(len(intra_dist)),
        where=intra_dist != inter_dist,
    )


def silhouette_sums(
    x: np.ndarray,
    y: np.ndarray,
    centers: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """Sum the silhouette scores per cluster, using squared Euclidean distances."""
    labels, _ = find_nearest_centers(x, y, centers)
    intra_dist = np.zeros(len(x))
    inter_dist = np.full(len(x), np.inf)
    for cluster in np.flatnonzero(sizes):
        distance = (
            (x - means[cluster, 0]) ** 2
            + (y - means[cluster, 1]) ** 2
            + variances[cluster]
        )
        members = np.flatnonzero(labels == cluster)
        intra_dist[members] = (
            distance[members] * sizes[cluster] / max(sizes[cluster] - 1, 1)
        )
        distance[members] = np.inf
        np.minimum(inter_dist, distance, out=inter_dist)
    return np.bincount(
        labels, silhouette_score(intra_dist, inter_dist), len(centers)
    ) * (sizes > 1)


def interval_sums(
    x: np.ndarray,
    y: np.ndarray,
    centers: np.ndarray,
    zone_of_center: np.ndarray,
    directions: list[tuple[float, float]],
    knots: np.ndarray,
) -> np.ndarray:
    """Count points and sum their offsets from the left knot, per zone, direction and interval."""
    zone_of_point = zone_of_center[find_nearest_centers(x, y, centers)[0]]
    sums = np.zeros((2, *knots.shape))
    for zone in np.unique(zone_of_point):
        zone_x = x[zone_of_point == zone]
        zone_y = y[zone_of_point == zone]
        for dir_index, (dir_x, dir_y) in enumerate(directions):
            projected = zone_x * dir_x + zone_y * dir_y
            dir_knots = knots[zone, dir_index]
            interval = np.searchsorted(dir_knots[1:], projected, side="right")
            for stat_index, weights in enumerate(
                (None, projected - dir_knots[interval])
            ):
                sums[stat_index, zone, dir_index] = np.bincount(
                    interval, weights, len(dir_knots)
                )
    return sums


def plain_silhouette_sums(
    x: np.ndarray,
    y: np.ndarray,
    centers: np.ndarray,
    zone_of_center: np.ndarray,
    directions: list[tuple[float, float]],
    knots: np.ndarray,
    distances: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Sum approximate Euclidean silhouettes per zone, given each knot's summed ``distances``."""
    zone_of_point = zone_of_center[find_nearest_centers(x, y, centers)[0]]
    projections = [x * dir_x + y * dir_y for dir_x, dir_y in directions]
    intra_dist = np.zeros(len(x))
    inter_dist = np.full(len(x), np.inf)
    for zone, size in enumerate(sizes):
        total_dist = np.zeros(len(x))
        for projected, dir_knots, knot_distances in zip(
            projections, knots[zone], distances[zone]
        ):
            dist_to_range = np.abs(
                projected - projected.clip(dir_knots[0], dir_knots[-1])
            )
            total_dist += (
                np.interp(projected, dir_knots, knot_distances) + size * dist_to_range
            )
        in_zone = zone_of_point == zone
        intra_dist[in_zone] = total_dist[in_zone] / max(size - 1, 1)
        np.minimum(inter_dist, total_dist / size, out=inter_dist, where=~in_zone)
    return np.bincount(
        zone_of_point, silhouette_score(intra_dist, inter_dist), len(sizes)
    ) * (sizes > 1)
