"""Queries on trip routes and the relationship between distance and duration."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators import distance, routes
from curbline.operators.distribution import compute_duration_quantiles
from curbline.operators.sampling import sample_per_group
from curbline.plans.inputs import InputTables
from curbline.schemas import COORDINATES


def trip_log_distance_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log distance and log duration of each clean trip for a scatter plot."""
    return distance.compute_log_distance_duration(
        InputTables(spark, data_dir).clean_trips()
    )


def distance_duration_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per grid cell of log distance and log duration."""
    return distance.build_scatter_grid(InputTables(spark, data_dir).clean_trips())


def distance_duration_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the power-law exponent of duration as a function of distance."""
    return distance.fit_power_law(InputTables(spark, data_dir).clean_trips())


def power_law_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the power-law exponent per part of day, separately for weekdays and weekends."""
    trips = InputTables(spark, data_dir).labeled_trips()
    return distance.fit_power_law(trips, "weekend_or_weekday", "part_of_day")


def duration_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lower envelope of duration by finding the fastest trip at each distance."""
    return distance.compute_lower_envelope(InputTables(spark, data_dir).clean_trips())


def approx_duration_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles per distance bin, giving an envelope robust to outliers."""
    trips = InputTables(spark, data_dir).clean_trips()
    binned_trips = trips.withColumn("distance_bin", distance.distance_bin())
    return compute_duration_quantiles(
        binned_trips, ["distance_bin"], {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    )


def scatter_plot_sample(
    spark: SparkSession, data_dir: str, per_zone: int = 500, seed: int = 1234
) -> DataFrame:
    """Draw a stratified sample for scatter plots, with the same number of trips per pickup region.

    Each sampled trip is weighted by the number of trips it represents, so small regions are
    visible on a plot without being overrepresented.
    """
    zoned_trips = InputTables(spark, data_dir).zoned_trips()
    plot_data = zoned_trips.select("id", "pickup_zone", *COORDINATES, "trip_duration")
    return sample_per_group(plot_data, "pickup_zone", per_zone, seed)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative counts of distinct cell-to-cell routes.

    Cells are 1/256 degree wide. Estimates have a standard error of about 1%.
    """
    return routes.estimate_distinct_routes(InputTables(spark, data_dir).clean_trips())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the routes between districts that account for at least 0.5% of trips.

    A district is a cell 1/64 degree wide. Cardinality is low enough for the counts to be exact.
    """
    frequent_routes = routes.find_frequent_routes(
        InputTables(spark, data_dir).clean_trips()
    )
    return frequent_routes.withColumnRenamed("trip_count", "estimated_trips")
