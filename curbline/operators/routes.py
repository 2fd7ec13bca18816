"""Route aggregations. A route is an ordered pair of pickup and dropoff grid cells."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    xxhash64,
)

from curbline.functions.geo import ENDS, Point
from curbline.functions.measures import trip_count
from curbline.operators.maps import MAP_CELL_DEGREES

DISTRICT_CELL_DEGREES = 1 / 64
# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def estimate_distinct_routes(
    trips: DataFrame, cell_size: float = MAP_CELL_DEGREES
) -> DataFrame:
    """Estimate daily and cumulative distinct route counts.

    Each date is aggregated to one sketch of a few kilobytes, which keeps the window input small.
    """
    daily_sketch = hll_sketch_agg(
        xxhash64(*_route_key_columns(cell_size)), SKETCH_PRECISION
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("pickup_date"))
    return (
        trips.filter(isnotnull("pickup_datetime"))
        .groupBy(col("pickup_datetime").cast("date").alias("pickup_date"))
        .agg(trip_count(), daily_sketch.alias("sketch"))
        .select(
            "pickup_date",
            "trip_count",
            hll_sketch_estimate("sketch").alias("routes"),
            hll_sketch_estimate(cumulative_sketch).alias("routes_to_date"),
        )
    )


def find_frequent_routes(
    trips: DataFrame, min_share: float = 0.005, cell_size: float = DISTRICT_CELL_DEGREES
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    The city has fewer than 100,000 routes at the default cell size, so exact counts cost no more
    than a sketch would.
    """
    route_counts = trips.groupBy(*_route_key_columns(cell_size)).agg(trip_count())
    total_trips = route_counts.agg(F.sum("trip_count")).scalar()
    share = col("trip_count") / col("total_trips")
    return route_counts.withColumn("total_trips", total_trips).filter(
        share >= min_share
    )


def _route_key_columns(cell_size: float) -> list[Column]:
    return [
        index.alias(f"{end}_{axis}")
        for end in ENDS
        for axis, index in zip("xy", Point.of(end).cell(cell_size), strict=True)
    ]
