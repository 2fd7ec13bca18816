"""Queries on raw CSV input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, size

from curbline.functions.calendar import hour_key
from curbline.jobs.analysis import analyze
from curbline.jobs.loading import load_trips, load_weather, write_rejected_lines
from curbline.operators.cleaning import clean_trips
from curbline.operators.weather import left_join_weather
from curbline.plans.inputs import InputTables
from curbline.schemas import WEATHER_MEASURES
from curbline.sinks.outputs import OutputFolder
from curbline.sources.plain_text import (
    extract_trip_fields,
    extract_weather_fields,
    split_lines,
)


def trip_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end analysis on the raw files and return a one-row summary.

    The summary has trip counts for loading, cleaning, the weather join and the holdout split, plus
    the silhouette scores for three regions and both models' test errors in seconds.
    """
    trips_path, weather_path = map(
        InputTables(spark, data_dir).delivery, ("trip_lines", "weather_lines")
    )
    return analyze(spark, trips_path, weather_path, output_dir)


def trip_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the trip files into a typed table and quarantine malformed lines.

    A line is valid if it has eleven fields, an id, and only values that parse as their column's
    type. Duplicates are kept, and no cleaning rules are applied yet.
    """
    return load_trips(
        InputTables(spark, data_dir).lines("trip_lines"),
        OutputFolder(spark, output_dir),
    )


def trip_csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the first error in each rejected trip line so that it can be fixed upstream.

    The rejection reason is ``field_count`` or the name of the first invalid column.
    """
    lines = InputTables(spark, data_dir).lines("trip_lines")
    return write_rejected_lines(lines, OutputFolder(spark, output_dir)).drop("line_no")


def weather_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the weather file into typed readings with their source row numbers.

    Non-numeric measurements, such as ``T`` for trace precipitation, become null.
    """
    lines = InputTables(spark, data_dir).lines("weather_lines")
    return load_weather(lines, OutputFolder(spark, output_dir)).drop("file_name")


def trip_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trip lines on commas without applying a schema, to inspect the raw fields."""
    fields_df = split_lines(InputTables(spark, data_dir).lines("trip_lines"))
    return fields_df.select("file_name", size("fields").alias("field_count"), "fields")


def text_filter_join_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips directly from raw text and left join all weather lines for their pickup hour.

    CSV quoting is not handled and no lines are quarantined. Precipitation comes from the station's
    second gauge.
    """
    inputs = InputTables(spark, data_dir)
    trips = extract_trip_fields(inputs.lines("trip_lines")).filter(
        isnotnull("pickup_datetime")
    )
    joined = left_join_weather(
        clean_trips(trips), extract_weather_fields(inputs.lines("weather_lines"))
    )
    pickup_hour = hour_key("pickup_hour").alias("pickup_hour")
    return joined.select("id", pickup_hour, "trip_duration", *WEATHER_MEASURES)
