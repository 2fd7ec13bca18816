"""Track pickup clusters as demand shifts, using mini-batch k-means with exponential decay."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from curbline.clustering.fitting import DEFAULT_CLUSTER_COUNT, fit_seeded
from curbline.clustering.lloyd import InitialCenters, assign
from curbline.clustering.points import PointBlocks, packed_points
from curbline.functions.zones import Zones
from curbline.runtime.frames import create_small_df
from curbline.schemas import DOUBLE, INT, LONG, build_schema
from curbline.sinks.batch_tables import BatchTable
from curbline.streaming.runner import StreamJob, StreamRunner

HALF_LIFE_TRIPS = 1_000_000
# A cluster is dying once its weight decays below this fraction of the largest cluster's weight.
DYING_CLUSTER_THRESHOLD = 1e-4
# Offset in degrees from the largest cluster's center at which a dying cluster is reinitialized.
_SPLIT_OFFSET = 1e-6

CENTER_SCHEMA = build_schema(
    cluster_no=INT, longitude=DOUBLE, latitude=DOUBLE, trip_count=LONG, weight=DOUBLE
)


class Center(NamedTuple):
    """A cluster center with its cumulative trip count and decayed ``weight``."""

    cluster_no: int
    longitude: float
    latitude: float
    trip_count: int
    weight: float


def track_pickup_centers(
    clean_df: DataFrame,
    runner: StreamRunner,
    cluster_count: int = DEFAULT_CLUSTER_COUNT,
    half_life_trips: float = HALF_LIFE_TRIPS,
) -> StreamJob:
    """Write centers to ``pickup_centers`` after each micro-batch; the result is the latest set.

    The first non-empty batch gets a full fit. After that, each center moves to the weighted mean of
    its previous position and its new pickups, keeping its cluster number. A trip's weight halves
    every ``half_life_trips`` trips, and a dying cluster is reinitialized by splitting the largest
    one. A replayed batch is recomputed from the previous batch's centers.
    """
    spark = runner.output.spark
    history = BatchTable(spark, runner.output.claim("pickup_centers"), CENTER_SCHEMA)

    def read_centers(batch_numbers: list[int]) -> DataFrame:
        return history.read(batch_numbers).drop("batch_no")

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        previous_rows = read_centers([batch_no - 1]).collect() if batch_no else []
        centers = sorted(Center(*row) for row in previous_rows)
        with packed_points(batch_df, "pickup") as pickups:
            if centers:
                centers = _update_centers(centers, pickups, half_life_trips)
            elif not batch_df.isEmpty():
                (fit,) = fit_seeded(pickups, [cluster_count])
                centers = [
                    Center(*cluster, float(cluster.size)) for cluster in fit.clusters()
                ]
        history.write(
            create_small_df(spark, centers, CENTER_SCHEMA).coalesce(1), batch_no
        )

    pickups_df = clean_df.select("pickup_longitude", "pickup_latitude")
    query = runner.for_each_batch("pickup_centers", pickups_df, process_batch)
    return StreamJob(query, lambda: read_centers(history.numbers()[-1:]))


def _update_centers(
    centers: list[Center], pickups: PointBlocks, half_life_trips: float
) -> list[Center]:
    zones = Zones.of(
        (center.cluster_no, center.longitude, center.latitude) for center in centers
    )
    (stats,) = assign(pickups, [InitialCenters(zones)])
    decay_factor = 0.5 ** (stats.size / half_life_trips)
    weights = (
        np.array([center.weight for center in centers]) * decay_factor + stats.sizes
    )
    positions = zones.centers + stats.offsets / np.maximum(weights, 1)[:, None]
    min_idx = weights.argmin()
    max_idx = weights.argmax()
    if weights[min_idx] < DYING_CLUSTER_THRESHOLD * weights[max_idx]:
        positions[min_idx] = positions[max_idx] + _SPLIT_OFFSET
        weights[[min_idx, max_idx]] = weights[max_idx] / 2
    updates = zip(
        centers, positions.tolist(), stats.sizes.tolist(), weights.tolist(), strict=True
    )
    return [
        Center(center.cluster_no, *position, center.trip_count + size, weight)
        for center, position, size, weight in updates
    ]
