"""Lloyd's k-means with explicit initial centers, which MLlib's DataFrame API does not support.

Runs are batched, so each iteration takes a single pass over the points for any number of runs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from curbline.clustering.points import DEFAULT_SEGMENT, PointBlocks
from curbline.functions.kernels import cluster_sums
from curbline.functions.zones import Zones


class InitialCenters(NamedTuple):
    """Initial centers and the segment of points they apply to."""

    zones: Zones
    segment: str = DEFAULT_SEGMENT


class Cluster(NamedTuple):
    """A cluster center and the number of points assigned to it."""

    number: int
    longitude: float
    latitude: float
    size: int


@dataclass(frozen=True, eq=False)
class Clustering:
    """Centers with per-cluster point counts, offset sums and sums of squared distances."""

    zones: Zones
    segment: str
    sizes: np.ndarray
    offsets: np.ndarray
    costs: np.ndarray

    @property
    def size(self) -> int:
        """The total number of points."""
        return int(self.sizes.sum())

    @property
    def cost(self) -> float:
        """The sum of squared distances from each point to its nearest center."""
        return float(self.costs.sum())

    @property
    def zones_used(self) -> int:
        """The number of non-empty clusters."""
        return int(np.count_nonzero(self.sizes))

    @property
    def shifts(self) -> np.ndarray:
        """The vector from each center to its cluster mean; zero for an empty cluster."""
        return self.offsets / np.maximum(self.sizes, 1)[:, None]

    @property
    def means(self) -> np.ndarray:
        """The cluster means, which become the centers in the next iteration."""
        return self.zones.centers + self.shifts

    @property
    def variances(self) -> np.ndarray:
        """Each cluster's mean squared distance to its own mean."""
        mean_costs = self.costs / np.maximum(self.sizes, 1)
        return np.maximum(mean_costs - (self.shifts**2).sum(axis=1), 0)

    @property
    def pending_gain(self) -> float:
        """The relative cost reduction from moving the centers to their cluster means."""
        return 1 - float(self.sizes @ self.variances) / self.cost if self.cost else 0.0

    def clusters(self) -> Iterator[Cluster]:
        """Yield the clusters ordered by number."""
        columns = self.zones.numbers, self.zones.centers.tolist(), self.sizes.tolist()
        for number, center, size in zip(*columns, strict=True):
            yield Cluster(number, *center, size)


def assign(
    points: PointBlocks, center_sets: Sequence[InitialCenters]
) -> list[Clustering]:
    """Assign every point to its nearest center, once for each set of centers."""
    totals = points.add_up(
        cluster_sums, [(segment, (zones.centers,)) for zones, segment in center_sets]
    )
    return [
        Clustering(
            *centers,
            sizes=sums[:, 0].astype(int),
            offsets=sums[:, 1:3],
            costs=sums[:, 3]
        )
        for centers, sums in zip(center_sets, totals, strict=True)
    ]


def run_lloyd_iterations(
    points: PointBlocks,
    center_sets: Sequence[InitialCenters],
    max_iterations: int,
    tolerance: float = 0.0,
    renumber: bool = False,
) -> list[list[Clustering]]:
    """Run k-means and return each run's history: the initial clustering, then one per iteration.

    A run stops after the first iteration in which no center moves farther than ``tolerance``.
    Centers keep their numbers unless ``renumber`` is set, which renumbers them west to east.
    """
    histories = [[clustering] for clustering in assign(points, center_sets)]
    active_runs = histories
    for _ in range(max_iterations):
        updated_centers = [
            _update_centers(history[-1], renumber) for history in active_runs
        ]
        for history, clustering in zip(
            active_runs, assign(points, updated_centers), strict=True
        ):
            history.append(clustering)
        active_runs = [
            run for run in active_runs if np.hypot(*run[-2].shifts.T).max() > tolerance
        ]
    return histories


def _update_centers(clustering: Clustering, renumber: bool) -> InitialCenters:
    means = clustering.means
    zones = (
        Zones.west_to_east(means)
        if renumber
        else Zones(clustering.zones.numbers, means)
    )
    return InitialCenters(zones, clustering.segment)
