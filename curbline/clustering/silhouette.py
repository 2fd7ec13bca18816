"""Silhouette scores: how much closer points are to their own cluster than to the next nearest.

A point's score is (b - a) / max(a, b), where a is its mean distance to the other points in its
cluster and b is its minimum mean distance to another cluster. The score is 0 in a singleton cluster
or when a equals b, and is undefined with fewer than two clusters.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from curbline.clustering.lloyd import Clustering
from curbline.clustering.points import DEFAULT_SEGMENT, PointBlocks
from curbline.functions.geo import Point
from curbline.functions.kernels import (
    interval_sums,
    plain_silhouette_sums,
    silhouette_sums,
)
from curbline.functions.measures import trip_count
from curbline.functions.zones import Zones
from curbline.runtime.frames import create_small_df


class SilhouetteScores(NamedTuple):
    """Mean silhouette score overall and per non-empty cluster, keyed by zone number."""

    overall: float | None
    by_zone: dict[int, float]


def compute_squared_silhouettes(
    points: PointBlocks, clusterings: Sequence[Clustering]
) -> list[SilhouetteScores]:
    """Compute exact squared Euclidean silhouettes for all clusterings in a single pass.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus
    the cluster's variance, so no pairwise distances are needed.
    """
    scorable = [fit for fit in clusterings if fit.zones_used > 1]
    requests = [
        (fit.segment, (fit.zones.centers, fit.sizes, fit.means, fit.variances))
        for fit in scorable
    ]
    scores = {}
    for fit, sums in zip(
        scorable, points.add_up(silhouette_sums, requests), strict=True
    ):
        totals = zip(fit.clusters(), sums.tolist(), strict=True)
        by_zone = {
            zone.number: total / zone.size for zone, total in totals if zone.size
        }
        scores[fit] = SilhouetteScores(float(sums.sum()) / fit.size, by_zone)
    return [scores.get(fit, SilhouetteScores(None, {})) for fit in clusterings]


def estimate_euclidean_silhouette(
    points: PointBlocks, zones: Zones, tolerance: float = 0.01
) -> DataFrame:
    """Return each zone's exact ``trip_count`` and approximate Euclidean ``silhouette``.

    A distance is proportional to the mean length of its projections over all directions, and along
    one direction the sum of distances to a zone's points is a convex function. That function is
    evaluated exactly at the zone's quantiles and interpolated between them. Both steps have bounded
    relative error, so every point's score is within ``tolerance`` regardless of zone size,
    separation or density. Uses three passes and a summary whose size is independent of the number
    of points.
    """
    spark = points.blocks.sparkSession
    schema = "zone_no int, trip_count long, silhouette double"
    # Over n evenly spaced directions, a unit vector's mean projected length varies by a factor of
    # cos(pi / 2n).
    direction_count = math.ceil(math.pi / 2 / math.acos(1 - tolerance / 2))
    angles = (math.pi * i / direction_count for i in range(direction_count))
    directions = [(math.cos(angle), math.sin(angle)) for angle in angles]
    # Interpolating across a fraction m of the points has a relative error of at most 2m / (1 - m).
    summary = _compute_projected_quantiles(
        points.rows, zones, directions, math.ceil(5 / tolerance)
    )
    if len(summary) < 2:
        return create_small_df(
            spark, [(number, size, None) for number, size, _ in summary], schema
        )

    numbers, sizes, knots = (np.array(column) for column in zip(*summary, strict=True))
    kernel_args = (
        zones.centers,
        np.searchsorted(numbers, zones.numbers),
        directions,
        knots,
    )
    ((counts, offsets),) = points.add_up(
        interval_sums, [(DEFAULT_SEGMENT, kernel_args)]
    )
    distances = _sum_knot_distances(knots, counts, offsets)
    (score_sums,) = points.add_up(
        plain_silhouette_sums, [(DEFAULT_SEGMENT, (*kernel_args, distances, sizes))]
    )
    return create_small_df(
        spark, zip(numbers, sizes, score_sums / sizes, strict=True), schema
    )


def _compute_projected_quantiles(
    points_df: DataFrame,
    zones: Zones,
    directions: list[tuple[float, float]],
    interval_count: int,
) -> list:
    """Collect each non-empty zone's number, size and quantiles (0 to 1) along each direction."""
    probs = f"array({', '.join(f'{n / interval_count}D' for n in range(interval_count + 1))})"
    quantiles = (
        expr(
            f"percentile_approx(longitude * {x}D + latitude * {y}D, {probs}, {10 * interval_count})"
        )
        for x, y in directions
    )
    by_zone = points_df.groupBy(zones.zone_of(Point.of()).alias("zone_no"))
    return sorted(by_zone.agg(trip_count(), array(*quantiles).alias("knots")).collect())


def _sum_knot_distances(
    knots: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum distances from each knot to its zone's points, using per-interval counts and offsets."""
    widths = np.diff(knots, append=knots[..., -1:])
    cumulative_counts = counts.cumsum(axis=-1)
    deltas_below = cumulative_counts * widths - offsets
    deltas_above = (cumulative_counts[..., -1:] - cumulative_counts) * widths + offsets
    sums_below = deltas_below.cumsum(axis=-1) - deltas_below
    return sums_below + deltas_above[..., ::-1].cumsum(axis=-1)[..., ::-1]
