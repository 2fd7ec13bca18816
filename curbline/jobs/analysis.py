"""End-to-end analysis job: read trip and weather CSV files and write all tables and reports."""

from collections import ChainMap
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from curbline.clustering.fitting import (
    DEFAULT_CLUSTER_COUNT,
    DEFAULT_SEED,
    fit_with_random_init,
)
from curbline.clustering.points import packed_points
from curbline.functions.calendar import CalendarMode
from curbline.jobs import charts, loading, modeling, regions
from curbline.models.features import FIRST_TEST_DAY, build_features_from_enriched
from curbline.models.forest import DEFAULT_SIZE, ForestSize, fit_forest
from curbline.models.linear import fit_linear
from curbline.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from curbline.runtime.frames import create_small_df
from curbline.runtime.parallel import run_concurrently
from curbline.schemas import DOUBLE, LONG, build_schema
from curbline.sinks.outputs import OutputFolder
from curbline.sources.lines import read_lines
from curbline.sources.weather_csv import MAIN_GAUGE, WeatherFields, add_source_row

SUMMARY_SCHEMA = build_schema(
    loaded_trips=LONG,
    clean_trips=LONG,
    enriched_trips=LONG,
    flow_trips=LONG,
    avg_log_duration=DOUBLE,
    train_trips=LONG,
    test_trips=LONG,
    pickup_silhouette=DOUBLE,
    dropoff_silhouette=DOUBLE,
    linear_rmse=DOUBLE,
    forest_rmse=DOUBLE,
)

Metrics = dict[str, float | int | None]


@dataclass(frozen=True)
class AnalysisSettings:
    """User-configurable settings for the analysis job."""

    rules: CleaningRules = DEFAULT_RULES
    weather_fields: WeatherFields = MAIN_GAUGE
    require_weather: bool = False
    calendar: CalendarMode = CalendarMode.ACTUAL
    regions: int = DEFAULT_CLUSTER_COUNT
    holdout_cutoff: int | date = FIRST_TEST_DAY
    forest_size: ForestSize = DEFAULT_SIZE
    seed: int = DEFAULT_SEED


DEFAULT_SETTINGS = AnalysisSettings()


def analyze(
    spark: SparkSession,
    trips_path: str,
    weather_path: str,
    output_dir: str | None = None,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run all stages and return a single-row summary. Rerunning overwrites all outputs.

    The CSV input is parsed once and materialized. The region, chart and model stages then run
    concurrently on the materialized enriched trips, so they all use exactly the same data.
    """
    output = OutputFolder(spark, output_dir)
    # An empty summary tells readers that the folder may mix this run's outputs with older ones.
    output.table("summary", create_small_df(spark, [], SUMMARY_SCHEMA))
    trip_lines, weather_lines = (
        read_lines(spark, path) for path in (trips_path, weather_path)
    )
    loaded, readings = run_concurrently(
        spark,
        [
            partial(loading.load_trips, trip_lines, output),
            partial(
                loading.load_weather, weather_lines, output, settings.weather_fields
            ),
        ],
    )
    cleaned = clean_trips(loaded, settings.rules)
    weather = add_source_row(readings)
    trips, quarantined = loading.enrich_trips(
        cleaned, weather, output, settings.require_weather
    )

    stages = [
        partial(_model_durations, trips, output, settings),
        partial(_cluster_pickups, trips, output, settings),
        partial(_cluster_dropoffs, trips, output, settings),
        partial(_chart_durations, trips, output, settings),
        partial(_count_trips, loaded, trips, quarantined),
    ]
    metrics = ChainMap(*run_concurrently(spark, stages))
    summary = create_small_df(
        spark, [[metrics[name] for name in SUMMARY_SCHEMA.names]], SUMMARY_SCHEMA
    )
    return output.table("summary", summary)


def _count_trips(
    loaded: DataFrame, enriched: DataFrame, set_aside: DataFrame
) -> Metrics:
    enriched_count = enriched.count()
    return {
        "loaded_trips": loaded.count(),
        "clean_trips": enriched_count + set_aside.count(),
        "enriched_trips": enriched_count,
    }


def _model_durations(
    trips: DataFrame, output: OutputFolder, settings: AnalysisSettings
) -> Metrics:
    features = build_features_from_enriched(
        trips, settings.calendar, settings.holdout_cutoff
    )
    linear, data = fit_linear(features)

    def fit_and_publish_forest() -> DataFrame:
        forest = fit_forest(data, size=settings.forest_size, seed=settings.seed)
        return modeling.publish_forest(forest, data, output)

    tasks = [
        partial(modeling.publish_linear, linear, data, output),
        fit_and_publish_forest,
    ]
    linear_metrics, forest_metrics = (
        metrics.first() for metrics in run_concurrently(output.spark, tasks)
    )
    return {
        "train_trips": linear_metrics.train_trips,
        "test_trips": linear_metrics.test_trips,
        "linear_rmse": linear_metrics.rmse,
        "forest_rmse": forest_metrics.rmse,
    }


def _cluster_pickups(
    trips: DataFrame, output: OutputFolder, settings: AnalysisSettings
) -> Metrics:
    cluster_counts = sorted({*regions.SWEEP_CLUSTER_COUNTS, settings.regions})
    with packed_points(trips, "pickup") as pickups:
        fit = fit_with_random_init(pickups, settings.regions, seed=settings.seed)
        sweep = regions.write_silhouette_sweep(
            pickups, output, cluster_counts, settings.seed
        )
    flows = regions.write_maps_and_flows(trips, fit.zones, output)
    return {
        "flow_trips": flows.agg(F.sum("trip_count")).first()[0],
        "pickup_silhouette": sweep.filter(col("k") == settings.regions)
        .first()
        .silhouette,
    }


def _cluster_dropoffs(
    trips: DataFrame, output: OutputFolder, settings: AnalysisSettings
) -> Metrics:
    with packed_points(trips, "dropoff") as dropoffs:
        clusters = regions.write_dropoff_silhouette(
            dropoffs, output, settings.regions, settings.seed
        )
    return {"dropoff_silhouette": clusters.first().silhouette}


def _chart_durations(
    trips: DataFrame, output: OutputFolder, settings: AnalysisSettings
) -> Metrics:
    charts.write_duration_histogram(trips, output)
    charts.write_duration_profiles(trips, output, settings.calendar)
    scatter = charts.write_distance_duration_scatter(trips, output)
    return {"avg_log_duration": scatter.agg(avg("log_duration")).first()[0]}
