"""Trip endpoints cached for iterative clustering.

A DataFrame expression with the centers inlined as literals would be recompiled on every pass.
The coordinates are therefore cached as packed blocks, 16 bytes per point, and each pass runs a
NumPy kernel over each block. Points are never shuffled: only per-task partial sums leave an
executor, so skew, such as a taxi rank with a third of all pickups, adds no cost.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit

from curbline.functions.geo import End, Point
from curbline.runtime.workspace import persisted

# Segment name used when the points are not split into groups.
DEFAULT_SEGMENT = ""
# Above this many partial sums, aggregate them with a shuffle before collecting to the driver.
MAX_FETCHED_SUMS = 10_000

Kernel = Callable[..., np.ndarray]


def extract_endpoints(
    trips: DataFrame, end: End, segment: Column | None = None
) -> DataFrame:
    """Select one endpoint of each clean trip as ``segment``, ``longitude`` and ``latitude``."""
    longitude, latitude = Point.of(end)
    segment = lit(DEFAULT_SEGMENT) if segment is None else segment
    return trips.select(
        segment.alias("segment"),
        longitude.alias("longitude"),
        latitude.alias("latitude"),
    ).filter(isnotnull("segment"))


class PointBlocks:
    """Cached ``blocks`` of packed points, aggregated by ``add_up`` and unpacked by ``rows``."""

    def __init__(self, blocks: DataFrame, task_count: int):
        self.blocks = blocks
        self._task_count = task_count

    @cached_property
    def rows(self) -> DataFrame:
        """The points as ``longitude`` and ``latitude`` columns, without rescanning the trips."""

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for axes in zip(*batch.columns, strict=True):
                    x, y = (np.frombuffer(axis.as_buffer()) for axis in axes)
                    yield pa.record_batch({"longitude": x, "latitude": y})

        return self.blocks.select("x", "y").mapInArrow(
            unpack_blocks, "longitude double, latitude double"
        )

    def count(self) -> int:
        """Return the number of points."""
        return self.blocks.selectExpr("ifnull(sum(length(x) div 8), 0)").first()[0]

    def add_up(
        self, kernel: Kernel, requests: Sequence[tuple[str, tuple]]
    ) -> list[np.ndarray]:
        """For each (segment, args) request, sum ``kernel(x, y, *args)`` over the segment's blocks.

        All requests are evaluated in a single pass.
        """
        if not requests:
            return []
        templates = [kernel(np.empty(0), np.empty(0), *args) for _, args in requests]
        end_offsets = np.cumsum([template.size for template in templates])

        def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(end_offsets[-1])
            request_sums = np.split(sums, end_offsets[:-1])
            for batch in batches:
                for segment, *axes in zip(*batch.columns, strict=True):
                    x, y = (np.frombuffer(axis.as_buffer()) for axis in axes)
                    for acc, (target_segment, args) in zip(
                        request_sums, requests, strict=True
                    ):
                        if target_segment == segment.as_py():
                            acc += kernel(x, y, *args).ravel()
            yield pa.record_batch({"position": np.arange(len(sums)), "value": sums})

        partial_sums_df = self.blocks.mapInArrow(
            sum_blocks, "position long, value double"
        )
        if self._task_count * end_offsets[-1] > MAX_FETCHED_SUMS:
            partial_sums_df = partial_sums_df.groupBy("position").sum("value")
        totals = np.zeros(end_offsets[-1])
        for position, value in partial_sums_df.collect():
            totals[position] += value
        results = zip(np.split(totals, end_offsets[:-1]), templates, strict=True)
        return [flat_sums.reshape(template.shape) for flat_sums, template in results]


@contextmanager
def packed_points(
    trips: DataFrame, end: End, segment: Column | None = None
) -> Iterator[PointBlocks]:
    """Cache one endpoint of clean trips for clustering, optionally split into named segments."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["segment"].unique():
                group = batch.filter(pc.equal(batch["segment"], name))
                x, y = (
                    group[axis].to_numpy().tobytes()
                    for axis in ("longitude", "latitude")
                )
                yield pa.record_batch({"segment": [name.as_py()], "x": [x], "y": [y]})

    points_df = extract_endpoints(trips, end, segment)
    with persisted(
        points_df.mapInArrow(pack_blocks, "segment string, x binary, y binary")
    ) as blocks:
        yield PointBlocks(blocks, points_df.rdd.getNumPartitions())
