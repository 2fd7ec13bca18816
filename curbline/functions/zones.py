"""Numbered zone centers and nearest-center assignment of points to zones."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    get,
    least,
    lit,
    when,
)

from curbline.functions.geo import Point
from curbline.functions.kernels import find_nearest_centers

# Above this many centers the generated Java code is too large to JIT-compile well, and NumPy on
# Arrow batches is faster.
MAX_INLINE_CENTERS = 8


@dataclass(frozen=True, eq=False)
class Zones:
    """Zone numbers in ascending order, each with a (longitude, latitude) row in ``centers``."""

    numbers: tuple[int, ...]
    centers: np.ndarray

    @classmethod
    def of(cls, centers: Iterable[tuple[int, float, float]]) -> "Zones":
        """Build from (number, longitude, latitude) triples. A zone may have several centers."""
        sorted_centers = sorted(set(map(tuple, centers)))
        if not sorted_centers:
            raise ValueError("Zones need at least one center")
        numbers = tuple(number for number, *_ in sorted_centers)
        coordinates = np.array([center for _, *center in sorted_centers], dtype=float)
        if not np.isfinite(coordinates).all():
            raise ValueError("Zones need finite centers")
        return cls(numbers, coordinates)

    @classmethod
    def west_to_east(cls, centers: np.ndarray) -> "Zones":
        """Number fitted centers from 0 by longitude, then latitude, so runs are comparable."""
        return cls.of(
            (number, *center) for number, center in enumerate(sorted(centers.tolist()))
        )

    def __len__(self) -> int:
        return len(self.numbers)

    def zone_of(self, point: Point) -> Column:
        """Return the zone number of the center nearest to a finite point, the lowest on ties.

        Uses planar Euclidean distance in raw degrees.
        """
        if len(self) > MAX_INLINE_CENTERS:
            return self.zone_by_batches(point)
        distances = [
            (point.longitude - x) ** 2 + (point.latitude - y) ** 2
            for x, y in self.centers.tolist()
        ]
        min_distance = least(*distances) if len(self) > 1 else distances[0]
        candidates = zip(distances, self.numbers, strict=True)
        return coalesce(
            *(when(distance == min_distance, number) for distance, number in candidates)
        )

    def zone_by_batches(self, point: Point) -> Column:
        """Compute ``zone_of`` with a vectorized Arrow UDF, for use with many centers."""
        numbers = np.array(self.numbers, dtype=np.int32)
        centers = self.centers

        @arrow_udf("int")
        def nearest_zone(longitude: pa.Array, latitude: pa.Array) -> pa.Array:
            index, _ = find_nearest_centers(
                np.asarray(longitude), np.asarray(latitude), centers
            )
            return pa.array(numbers[index])

        return nearest_zone(*point)

    def center_of(self, zone: Column) -> Point:
        """Look up the center of a zone; null for a null zone."""
        position = array_position(lit(list(self.numbers)), zone).cast("int")
        return Point(
            *(get(lit(axis), position - 1) for axis in self.centers.T.tolist())
        )
