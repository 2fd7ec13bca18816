"""Structured Streaming queries.

Each query processes the available files and returns the stored result. Rerunning it with the same
``output_dir`` processes only new files. If ``interval`` is set, the query keeps running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbline.models.features import TEST, build_feature_table
from curbline.models.linear import LeastSquares
from curbline.operators.cleaning import clean_trips
from curbline.plans.inputs import InputTables
from curbline.schemas import TRIP_COLUMNS
from curbline.sinks.outputs import OutputFolder
from curbline.sources.lines import stream_lines
from curbline.sources.tables import stream_table
from curbline.streaming import (
    centers,
    ingest,
    monitors,
    scoring,
    versions,
    weather_match,
)
from curbline.streaming.runner import StreamRunner


def stream_trip_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest and clean trip files as they arrive, and report the outcomes of their lines."""
    lines = stream_lines(spark, InputTables(spark, data_dir).delivery("trip_lines"))
    return ingest.ingest_trip_files(
        lines, _create_runner(spark, output_dir, interval)
    ).finish()


def stream_clean_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean incoming trips and write them enriched with the weather for their pickup hour."""
    trips = stream_table(spark, data_dir, "trips")
    weather = InputTables(spark, data_dir).table("weather")
    return ingest.enrich_trip_stream(
        trips, weather, _create_runner(spark, output_dir, interval)
    ).finish()


def stream_trip_weather_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the trip and weather streams, regardless of arrival order.

    Each reading for a trip's pickup hour produces a row, however late it arrives. A trip is not
    emitted until it has a matching reading.
    """
    trips = _read_clean_trip_stream(spark, data_dir)
    weather = stream_table(spark, data_dir, "weather")
    runner = _create_runner(spark, output_dir, interval)
    return weather_match.match_trips_with_weather(trips, weather, runner).finish()


def stream_rejection_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count cleaning outcomes in one-hour sliding windows to detect a failing meter feed early.

    The slide interval is 15 minutes, so each pickup is counted in four windows.
    """
    trips = stream_table(spark, data_dir, "trips")
    return monitors.monitor_rejections(
        trips, _create_runner(spark, output_dir, interval)
    ).finish()


def stream_hourly_zone_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the hourly origin-destination table for the three regions."""
    trips = _read_clean_trip_stream(spark, data_dir)
    zones = InputTables(spark, data_dir).zones()
    return monitors.track_hourly_flows(
        trips, zones, _create_runner(spark, output_dir, interval)
    ).finish()


def stream_duration_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the weekly trip duration profile."""
    trips = _read_clean_trip_stream(spark, data_dir)
    return monitors.track_duration_profile(
        trips, _create_runner(spark, output_dir, interval)
    ).finish()


def stream_latest_trip_version(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest version of each updated trip, handling out-of-order updates."""
    updates = stream_table(spark, data_dir, "trip_updates")
    job = versions.track_latest_versions(
        updates, _create_runner(spark, output_dir, interval)
    )
    return job.finish().select(*TRIP_COLUMNS, "update_id", "sent_at", "update_count")


def stream_duration_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming test-set trips with the saved linear model and track its hourly error.

    The first run trains and saves the model. Later runs with the same ``output_dir`` reuse it.
    """
    inputs = InputTables(spark, data_dir)
    runner = _create_runner(spark, output_dir, interval)
    model = scoring.load_or_fit_model(
        runner.output, lambda: LeastSquares.of(inputs.features()).fit()
    )
    features = build_feature_table(
        _read_clean_trip_stream(spark, data_dir), inputs.table("weather")
    )
    test_features = features.filter(col("holdout") == TEST)
    return scoring.score_trip_stream(test_features, model, runner).finish()


def stream_online_pickup_centers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the three pickup cluster centers as trips arrive.

    ``trip_count`` is the total number of trips assigned to a center, and ``weight`` is that count
    with decay applied to older trips.
    """
    trips = _read_clean_trip_stream(spark, data_dir)
    return centers.track_pickup_centers(
        trips, _create_runner(spark, output_dir, interval)
    ).finish()


def _read_clean_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(stream_table(spark, data_dir, "trips"))


def _create_runner(
    spark: SparkSession, output_dir: str | None, interval: str | None
) -> StreamRunner:
    return StreamRunner(OutputFolder(spark, output_dir), interval)
