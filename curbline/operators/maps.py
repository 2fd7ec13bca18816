"""Trip endpoint counts per map grid cell. Grid size depends on the city, not on trip volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from curbline.functions.geo import ENDS, End, Point
from curbline.functions.measures import total_trip_count, trip_count
from curbline.operators.flows import ZONE_PAIR_COLUMNS

MAP_CELL_DEGREES = 1 / 256


def count_trips_by_cell(
    zoned_trips: DataFrame, end: End, cell_size: float = MAP_CELL_DEGREES
) -> DataFrame:
    """Count trips per grid cell and zone pair for one endpoint, as input to its maps."""
    x, y = Point.of(end).cell(cell_size)
    return zoned_trips.groupBy(
        x.alias("cell_x"), y.alias("cell_y"), *ZONE_PAIR_COLUMNS
    ).agg(trip_count())


def count_trips_by_endpoint_cell(
    zoned_trips: DataFrame, cell_size: float = MAP_CELL_DEGREES
) -> DataFrame:
    """Compute ``count_trips_by_cell`` for both endpoints in one scan, labeled by ``end``."""

    def build_cell_struct(end: End) -> Column:
        x, y = Point.of(end).cell(cell_size)
        return struct(lit(end).alias("end"), x.alias("cell_x"), y.alias("cell_y"))

    cells = zoned_trips.select(
        inline(array(*map(build_cell_struct, ENDS))), *ZONE_PAIR_COLUMNS
    )
    return cells.groupBy(*cells.columns).agg(trip_count())


def pickup_map(
    zoned_trips: DataFrame, cell_size: float = MAP_CELL_DEGREES
) -> DataFrame:
    """Count pickups per grid cell and zone. A cell on a zone boundary has one row per zone."""
    x, y = Point.of("pickup").cell(cell_size)
    return zoned_trips.groupBy(x.alias("cell_x"), y.alias("cell_y"), "pickup_zone").agg(
        trip_count()
    )


def build_zone_maps(cell_counts: DataFrame) -> DataFrame:
    """Build two maps from ``count_trips_by_cell`` output, ``labeled_by`` pickup or dropoff zone."""
    zone_columns = [col(f"{end}_zone").alias(end) for end in ENDS]
    return (
        cell_counts.unpivot(
            ["cell_x", "cell_y", "trip_count"], zone_columns, "labeled_by", "zone_no"
        )
        .groupBy("labeled_by", "cell_x", "cell_y", "zone_no")
        .agg(total_trip_count())
    )
