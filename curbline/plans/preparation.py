"""Queries that clean, validate, enrich and update the trip table."""

from pyspark.sql import DataFrame, SparkSession

from curbline.jobs.loading import enrich_trips
from curbline.operators.cleaning import count_cleaning_outcomes, count_rule_overlap
from curbline.operators.feed_quality import summarize_feed_quality
from curbline.operators.weather import left_join_weather, weather_coverage
from curbline.plans.inputs import InputTables
from curbline.schemas import WEATHER_MEASURES
from curbline.sinks.outputs import OutputFolder
from curbline.sinks.trip_table import DailyProfile, TripTable
from curbline.sources.tables import table_path


def trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a plausible duration, nonzero distance and both endpoints in the city."""
    return InputTables(spark, data_dir).clean_trips()


def trip_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips by cleaning outcome, attributing each rejection to its first failed rule."""
    return count_cleaning_outcomes(InputTables(spark, data_dir).table("trips"))


def cleaning_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips per combination of failed cleaning rules to identify redundant rules."""
    return count_rule_overlap(InputTables(spark, data_dir).table("trips"))


def vendor_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, reused ids, missing data, clock errors and zero-passenger trips by vendor.

    The cleaning rules do not catch these issues, so they must be raised with the vendor.
    """
    return summarize_feed_quality(InputTables(spark, data_dir).table("trips"))


def weather_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather coverage status and trip count for each pickup hour.

    Run this before enrichment: trips in a ``missing`` hour will be quarantined, and those in an
    ``incomplete`` hour cannot be used by the models.
    """
    inputs = InputTables(spark, data_dir)
    return weather_coverage(inputs.clean_trips(), inputs.table("weather"))


def trips_weather_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    require_weather: bool = False,
) -> DataFrame:
    """Write clean trips with their hour's first weather reading and quarantine unmatched trips."""
    inputs = InputTables(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    tables = enrich_trips(
        inputs.clean_trips(), inputs.table("weather"), output, require_weather
    )
    return tables.enriched


def trips_left_join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join clean trips to all weather readings for their pickup hour."""
    inputs = InputTables(spark, data_dir)
    joined = left_join_weather(inputs.clean_trips(), inputs.table("weather"))
    return joined.select(
        "id", "pickup_datetime", "trip_duration", "source_row", *WEATHER_MEASURES
    )


def trip_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the trips, upsert the updates and return the merged table.

    The latest update for an id replaces all trips with that id, or is inserted if there are none.
    Trips already in the output directory are kept, so the job can be rerun with the same input or
    with additional trip files and updates.
    """
    table = TripTable(OutputFolder(spark, output_dir))
    table.take_in(table_path(data_dir, "trips"))
    table.merge(InputTables(spark, data_dir).table("trip_updates"))
    return table.read()


def daily_profile_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily duration profile and incrementally refresh it with the trip updates.

    Replaced trips are subtracted from their date's totals and their new versions added, so only
    changed trips and trips from new files need to be aggregated.
    """
    output = OutputFolder(spark, output_dir)
    table = TripTable(output, copy=False)
    profile = DailyProfile(output)
    table.take_in(table_path(data_dir, "trips"))
    profile.refresh(table)
    table.merge(InputTables(spark, data_dir).table("trip_updates"))
    profile.refresh(table)
    return profile.read()
