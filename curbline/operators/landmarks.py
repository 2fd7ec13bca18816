"""Zone assignment and nearby trip counts for landmarks."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from curbline.functions.calendar import part_of_day
from curbline.functions.geo import EARTH_RADIUS_KM, ENDS, Point, great_circle_km
from curbline.functions.measures import (
    avg_log_duration,
    log_duration,
    trip_count,
    trip_distance_km,
)
from curbline.functions.numeric import bin_index
from curbline.functions.zones import Zones
from curbline.operators.joins import join_lookup
from curbline.runtime.frames import create_small_df
from curbline.runtime.workspace import materialize

# Longitude and latitude of the city's airports.
AIRPORTS = {"JFK": (-73.79, 40.64), "LGA": (-73.87, 40.78)}

_AXES = ("x", "y", "z")
_CUBE_COLUMNS = tuple(f"cube_{axis}" for axis in _AXES)


def locate_landmarks(landmarks: DataFrame, zones: Zones) -> DataFrame:
    """Add each landmark's ``zone_no`` and ``center_km``, both null if its position is unknown."""
    location = Point.of()
    zoned_landmarks = landmarks.withColumn(
        "zone_no", when(location.is_known(), zones.zone_of(location))
    )
    center = zones.center_of(col("zone_no"))
    return zoned_landmarks.withColumn("center_km", great_circle_km(location, center))


def locate_airports(spark: SparkSession, zones: Zones) -> DataFrame:
    """Return each ``airport`` with its coordinates, ``zone_no`` and ``center_km``."""
    rows = [(name, *position) for name, position in AIRPORTS.items()]
    airports = create_small_df(
        spark, rows, "airport string, longitude double, latitude double"
    )
    return locate_landmarks(airports, zones)


def count_trips_near_landmarks(
    trips: DataFrame, landmarks: DataFrame, radius_km: float = 0.5
) -> DataFrame:
    """Count trips with a pickup, a dropoff, or both within ``radius_km`` of each landmark.

    The spatial join uses a 3D grid of cubes as wide as the radius. Each landmark is indexed under
    its own cube and the 26 adjacent ones, so an equi-join matches each trip endpoint only to nearby
    candidates. Chord length increases monotonically with great-circle distance, so the distance
    filter is exact and needs no trigonometry. Landmark coordinates are deduplicated before joining.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    is_pickup = col("is_pickup")
    stats_by_position = (
        join_lookup(
            _explode_trip_endpoints(trips, chord_km),
            _index_landmarks_by_cube(landmarks, chord_km),
            _CUBE_COLUMNS,
            "inner",
        )
        .filter(_is_within_euclidean_distance("here", "place", chord_km))
        .groupBy("longitude", "latitude")
        .agg(
            count_if(is_pickup).alias("pickups"),
            count_if(~is_pickup).alias("dropoffs"),
            count_if(
                is_pickup & _is_within_euclidean_distance("dropoff", "place", chord_km)
            ).alias("both_ends"),
            avg(when(is_pickup, col("log_duration"))).alias("avg_log_duration"),
        )
    )
    count_columns = ["pickups", "dropoffs", "both_ends"]
    return (
        landmarks.join(stats_by_position, ["longitude", "latitude"], "left")
        .select("landmark_id", *count_columns, "avg_log_duration")
        .fillna(0, count_columns)
    )


def count_airport_trips(
    trips: DataFrame,
    airports: Mapping[str, tuple[float, float]] = AIRPORTS,
    radius_km: float = 2.0,
) -> DataFrame:
    """Count trips ``from``, ``to`` and ``within`` each airport per part of day."""
    airport_structs = []
    for name, position in airports.items():
        is_origin, is_destination = (
            _is_within_radius(Point.of(end), position, radius_km) for end in ENDS
        )
        direction = when(
            is_origin, when(is_destination, "within").otherwise("from")
        ).when(is_destination, "to")
        airport_structs.append(
            struct(lit(name).alias("airport"), direction.alias("direction"))
        )
    return (
        trips.filter(isnotnull("pickup_datetime"))
        .select("*", inline(array(*airport_structs)))
        .filter(isnotnull("direction"))
        .groupBy(
            "airport", "direction", part_of_day("pickup_datetime").alias("part_of_day")
        )
        .agg(trip_count(), avg_log_duration(), avg(trip_distance_km()).alias("avg_km"))
    )


def _is_within_radius(
    point: Point, position: tuple[float, float], radius_km: float
) -> Column:
    center = Point.at(*position)
    # A cheap latitude prefilter rejects most points before the great-circle distance is computed.
    max_latitude_delta = 1.001 * math.degrees(radius_km / EARTH_RADIUS_KM)
    in_latitude_band = F.abs(point.latitude - center.latitude) <= max_latitude_delta
    return in_latitude_band & (great_circle_km(point, center) <= radius_km)


def _cartesian_columns(prefix: str, point: Point) -> list[Column]:
    return [
        coord.alias(f"{prefix}_{axis}")
        for axis, coord in zip(_AXES, point.in_space(), strict=True)
    ]


def _is_within_euclidean_distance(
    left_prefix: str, right_prefix: str, max_km: float
) -> Column:
    deltas = [
        col(f"{left_prefix}_{axis}") - col(f"{right_prefix}_{axis}") for axis in _AXES
    ]
    return sum(delta * delta for delta in deltas) <= max_km**2


def _explode_trip_endpoints(trips: DataFrame, cube_size_km: float) -> DataFrame:
    """Explode trips to one row per endpoint, with its ``here_*`` coordinates and grid cube."""
    coord_columns = (
        column for end in ENDS for column in _cartesian_columns(end, Point.of(end))
    )
    endpoints = trips.select(
        *coord_columns, log_duration().alias("log_duration")
    ).withColumn("is_pickup", explode(lit([True, False])))
    columns = {}
    for axis in _AXES:
        pickup = col(f"pickup_{axis}")
        dropoff = col(f"dropoff_{axis}")
        coord = when(col("is_pickup"), pickup).otherwise(dropoff)
        columns |= {
            f"here_{axis}": coord,
            f"cube_{axis}": bin_index(coord, cube_size_km),
        }
    return endpoints.withColumns(columns)


def _index_landmarks_by_cube(landmarks: DataFrame, cube_size_km: float) -> DataFrame:
    location = Point.of()
    positions = landmarks.filter(location.is_known()).select(*location).distinct()
    positions = positions.select("*", *_cartesian_columns("place", location))
    for axis in _AXES:
        index = bin_index(col(f"place_{axis}"), cube_size_km)
        positions = positions.withColumn(
            f"cube_{axis}", explode(array(index - 1, index, index + 1))
        )
    return materialize(positions)
