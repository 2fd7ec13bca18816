"""Per-trip measures and the aggregates shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, ln

from curbline.functions.geo import Point, great_circle_km


def trip_distance_km() -> Column:
    """Return the great-circle distance from pickup to dropoff."""
    return great_circle_km(Point.of("pickup"), Point.of("dropoff"))


def log_km() -> Column:
    """Return the natural log of the distance, or null for a zero-distance trip."""
    return ln(trip_distance_km())


def log_duration() -> Column:
    """Return the natural log of the duration in seconds."""
    return ln("trip_duration")


def trip_count() -> Column:
    """Aggregate: count rows, including duplicates."""
    return count("*").alias("trip_count")


def total_trip_count() -> Column:
    """Aggregate: sum ``trip_count`` over pre-aggregated rows."""
    return coalesce(F.sum("trip_count"), lit(0)).alias("trip_count")


def avg_log_duration() -> Column:
    """Aggregate: compute the mean log duration, which is robust to a few very long trips."""
    return avg(log_duration()).alias("avg_log_duration")
