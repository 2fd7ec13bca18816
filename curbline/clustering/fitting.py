"""K-means fitting without predefined centers. Fitted centers are numbered west to east."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, lit, min_by, xxhash64

from curbline.clustering.lloyd import (
    Clustering,
    InitialCenters,
    assign,
    run_lloyd_iterations,
)
from curbline.clustering.points import PointBlocks
from curbline.functions.zones import Zones
from curbline.runtime.parallel import (
    run_concurrently,
    get_fit_partition_count,
    repartition_deterministically,
)
from curbline.runtime.workspace import persisted

DEFAULT_CLUSTER_COUNT = 3
DEFAULT_SEED = 1234
# A fit has converged once no center moves farther than this many degrees.
CONVERGENCE_TOLERANCE = 1e-4
SEEDED_MAX_ITERATIONS = 20
RANDOM_INIT_MAX_ITERATIONS = 10
# A randomly initialized fit counts as converged if another iteration would reduce the cost by less
# than this fraction.
CONVERGED_GAIN_THRESHOLD = 0.15


def fit_seeded(
    points: PointBlocks,
    cluster_counts: Sequence[int] = (DEFAULT_CLUSTER_COUNT,),
    seed: int = DEFAULT_SEED,
    max_iterations: int = SEEDED_MAX_ITERATIONS,
    partitions: int | None = None,
) -> list[Clustering]:
    """Fit MLlib k-means|| on all points once per cluster count, reusing the cached vectors."""
    point_count = points.count()
    _require_points(point_count > 0)

    def fit_centers(vectors: DataFrame, k: int) -> InitialCenters:
        if k == 1:
            centers = points.rows.agg(avg("longitude"), avg("latitude")).collect()
        else:
            kmeans = KMeans(
                k=k, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=max_iterations
            )
            centers = kmeans.fit(vectors).clusterCenters()
        # With fewer distinct points than clusters, pad the result by repeating centers.
        return InitialCenters(Zones.west_to_east(np.resize(centers, (k, 2))))

    with persisted(
        build_point_vectors(
            points.rows, partitions or get_fit_partition_count(point_count)
        )
    ) as vectors:
        fit_tasks = [partial(fit_centers, vectors, k) for k in cluster_counts]
        center_sets = run_concurrently(vectors.sparkSession, fit_tasks)
    return assign(points, center_sets)


def fit_restarts(
    points: PointBlocks,
    cluster_count: int = DEFAULT_CLUSTER_COUNT,
    attempts: int = 1,
    seed: int = DEFAULT_SEED,
    max_iterations: int = RANDOM_INIT_MAX_ITERATIONS,
) -> list[Clustering]:
    """Fit k-means once per attempt, each initialized from its own random sample of points."""
    samples = _sample_distinct_points(points.rows, attempts * cluster_count, seed)
    center_sets = [
        InitialCenters(Zones.west_to_east(centers))
        for centers in np.split(samples, attempts)
    ]
    histories = run_lloyd_iterations(
        points, center_sets, max_iterations, CONVERGENCE_TOLERANCE, renumber=True
    )
    return [history[-1] for history in histories]


def fit_with_random_init(
    points: PointBlocks,
    cluster_count: int = DEFAULT_CLUSTER_COUNT,
    seed: int = DEFAULT_SEED,
    max_attempts: int = 4,
) -> Clustering:
    """Fit k-means from a random initialization, for at most ten iterations.

    In rare cases the iteration limit is reached while a center is still far from converging. Only
    then is the fit retried with a new initialization, up to ``max_attempts`` fits in total.
    """
    fits = []
    for attempt in range(max_attempts):
        fits += fit_restarts(points, cluster_count, seed=seed + attempt)
        if fits[-1].pending_gain < CONVERGED_GAIN_THRESHOLD:
            break
    return min(fits, key=lambda fit: fit.pending_gain)


def build_point_vectors(rows: DataFrame, partitions: int) -> DataFrame:
    """Build unscaled (longitude, latitude) ``features`` vectors, partitioned deterministically."""
    points_df = repartition_deterministically(
        rows.select("longitude", "latitude"), partitions
    )
    return points_df.select(
        array_to_vector(array("longitude", "latitude")).alias("features")
    )


def _sample_distinct_points(rows: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    """Pick each sample by minimum hash, so the result is independent of partitioning or retries."""
    sample_exprs = []
    for sample_index in range(sample_size):
        point_hash = xxhash64("longitude", "latitude", lit(seed), lit(sample_index))
        sample_exprs += [
            min_by("longitude", point_hash),
            min_by("latitude", point_hash),
        ]
    coordinates = rows.agg(array(*sample_exprs)).first()[0]
    _require_points(None not in coordinates)
    return np.reshape(coordinates, (sample_size, 2))


def _require_points(has_points: bool) -> None:
    if not has_points:
        raise ValueError("There are no points to cluster")
