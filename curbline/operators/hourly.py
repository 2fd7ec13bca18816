"""Trip aggregates with one row per pickup hour.

Calendar labels and weather depend only on the hour, so reports pre-aggregate trips by hour. All
later steps run on 8,760 rows per year, with no skew from busy hours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, try_divide

from curbline.functions.calendar import hour_start
from curbline.functions.measures import log_duration, trip_count, trip_distance_km


def with_pickup_hour(trips: DataFrame) -> DataFrame:
    """Add ``pickup_hour``, the pickup time truncated to the hour."""
    return trips.withColumn("pickup_hour", hour_start("pickup_datetime"))


def compute_hourly_totals(trips: DataFrame) -> DataFrame:
    """Compute the trip count and sums per ``pickup_hour``. Catalyst prunes any unused sums."""
    trips_with_hour = with_pickup_hour(trips.filter(isnotnull("pickup_datetime")))
    return trips_with_hour.groupBy("pickup_hour").agg(
        trip_count(),
        F.sum(log_duration()).alias("total_log_duration"),
        F.sum("trip_duration").alias("total_seconds"),
        F.sum(trip_distance_km()).alias("total_km"),
    )


def pooled_log_duration() -> Column:
    """Aggregate hourly totals into the mean log duration per trip."""
    return try_divide(F.sum("total_log_duration"), F.sum("trip_count")).alias(
        "avg_log_duration"
    )


def pooled_speed() -> Column:
    """Aggregate hourly totals into total distance over total time, not a mean of trip speeds."""
    return (3600 * F.sum("total_km") / F.sum("total_seconds")).alias("speed_kmh")
