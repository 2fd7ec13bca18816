"""Queries on trip duration by time and weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from curbline.functions.calendar import CalendarMode, calendar_features, hour_key
from curbline.jobs.charts import write_duration_profiles
from curbline.operators import distribution, profiles
from curbline.plans.inputs import InputTables
from curbline.sinks.outputs import OutputFolder


def trip_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw trip's pickup time features using the actual and day-number calendars."""
    actual_features = calendar_features("pickup_datetime")
    legacy_features = calendar_features("pickup_datetime", CalendarMode.DAY_NUMBER)
    columns = {
        "hour_key": hour_key("pickup_datetime"),
        "day_of_month": actual_features.pop("day_of_month"),
        "hour_of_day": hour("pickup_datetime"),
        **actual_features,
        **{
            f"legacy_{name}": legacy_features[name]
            for name in profiles.CALENDAR_DEPENDENT_FEATURES
        },
    }
    trips = InputTables(spark, data_dir).table("trips")
    return trips.select("id", "pickup_datetime").withColumns(columns)


def duration_profiles_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five charts of mean log duration by calendar period.

    The periods are day of month, weekday, part of day, weekend and rush hour. Averaging on a log
    scale keeps a few very long trips from dominating the mean.
    """
    return write_duration_profiles(
        InputTables(spark, data_dir).clean_trips(), OutputFolder(spark, output_dir)
    )


def legacy_calendar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly profiles using the day-number calendar and count its incorrect labels."""
    return profiles.day_number_profiles(InputTables(spark, data_dir).clean_trips())


def part_of_day_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trip duration and temperature by part of day."""
    inputs = InputTables(spark, data_dir)
    return profiles.part_of_day_weather(inputs.clean_trips(), inputs.table("weather"))


def rain_effect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much rain slows trips, segmented by rush hour."""
    inputs = InputTables(spark, data_dir)
    return profiles.rain_effect(inputs.clean_trips(), inputs.table("weather"))


def weekday_hour_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate duration and speed by day of week, hour of day and rush hour label."""
    trips = InputTables(spark, data_dir).clean_trips()
    return profiles.aggregate_duration_by(
        trips, "day_of_week", "hour_of_day", "weekday_rush_hour"
    )


def weekly_cycle_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date's mean log duration with nearby dates to show weekly seasonality."""
    return profiles.weekly_cycle(InputTables(spark, data_dir).clean_trips())


def log_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips in 30 equal-width bins of log duration."""
    return distribution.duration_histogram(InputTables(spark, data_dir).clean_trips())


def log_duration_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the mean, spread, skewness and peak of log duration to assess log-normality."""
    return distribution.compute_duration_stats(
        InputTables(spark, data_dir).clean_trips()
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 durations by day of week and part of day.

    Each estimate is an observed trip duration within 0.05% of the target rank.
    """
    trips = InputTables(spark, data_dir).labeled_trips()
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return distribution.compute_duration_quantiles(
        trips, ["day_of_week", "part_of_day"], quantiles
    )
