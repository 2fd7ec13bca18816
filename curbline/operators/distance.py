"""Log-log analysis of trip duration against distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from curbline.functions.measures import (
    log_duration,
    log_km,
    trip_count,
    trip_distance_km,
)
from curbline.functions.numeric import bin_index, has_multiple_values

LOG_BIN_WIDTH = 0.25


def distance_bin(bin_width: float = LOG_BIN_WIDTH) -> Column:
    """Return the bin index of a trip's log distance; negative below one kilometer."""
    return bin_index(log_km(), bin_width)


def compute_log_distance_duration(trips: DataFrame) -> DataFrame:
    """Return each trip's distance, duration and their logarithms for a log-log scatter plot."""
    return trips.select(
        "id",
        "trip_duration",
        trip_distance_km().alias("km"),
        log_km().alias("log_km"),
        log_duration().alias("log_duration"),
    )


def build_scatter_grid(trips: DataFrame, bin_width: float = LOG_BIN_WIDTH) -> DataFrame:
    """Build a 2D histogram of log distance and log duration that can be plotted at any data volume."""
    return trips.groupBy(
        distance_bin(bin_width).alias("distance_bin"),
        bin_index(log_duration(), bin_width).alias("duration_bin"),
    ).agg(trip_count())


def fit_power_law(trips: DataFrame, *keys: str) -> DataFrame:
    """Fit a least-squares regression of log duration on log distance, overall or per group.

    The slope is the power-law exponent relating duration to distance.
    """
    has_x_variance = has_multiple_values("x")
    return (
        trips.select(*keys, log_km().alias("x"), log_duration().alias("y"))
        .groupBy(*keys)
        .agg(
            trip_count(),
            when(has_x_variance, regr_slope("y", "x")).alias("slope"),
            when(has_x_variance, regr_intercept("y", "x")).alias("intercept"),
            when(has_x_variance & has_multiple_values("y"), regr_r2("y", "x")).alias(
                "r2"
            ),
        )
    )


def compute_lower_envelope(
    trips: DataFrame, bin_width: float = LOG_BIN_WIDTH
) -> DataFrame:
    """Return the minimum-duration trip (lowest id on ties) and maximum speed per distance bin."""
    return (
        compute_log_distance_duration(trips)
        .groupBy(bin_index(col("log_km"), bin_width).alias("distance_bin"))
        .agg(
            trip_count(),
            F.min("trip_duration").alias("min_duration"),
            ln(F.min("trip_duration")).alias("min_log_duration"),
            F.min(struct("trip_duration", "id"))["id"].alias("quickest_id"),
            F.max(col("km") * 3600 / col("trip_duration")).alias("top_speed_kmh"),
        )
    )
