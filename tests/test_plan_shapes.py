"""Check physical plan properties that affect performance on large inputs."""

import re

import pytest

from curbline.clustering.fitting import fit_with_random_init
from curbline.clustering.points import packed_points
from curbline.functions.zones import MAX_INLINE_CENTERS, Zones
from curbline.jobs.loading import enrich_trips
from curbline.jobs.regions import write_maps_and_flows
from curbline.operators.flows import with_zones
from curbline.plans.catalog import discover_queries
from curbline.plans.inputs import InputTables
from curbline.schemas import TRIPS
from curbline.sinks.outputs import OutputFolder
from curbline.sources.trip_csv import parse_trip_lines
from tests.support import get_query_plan

QUERIES = discover_queries()

PER_TRIP_QUERIES = [
    "trips_clean",
    "trips_left_join_weather",
    "trip_calendar_features",
    "trip_log_distance_duration",
    "trip_zone_pairs",
    "trip_feature_table",
    "model_feature_vectors",
    "trip_text_fields",
]
SUMMARY_QUERIES = [
    "trip_rejection_counts",
    "vendor_feed_quality",
    "weather_coverage_check",
    "part_of_day_weather_profile",
    "weekly_cycle_series",
    "log_duration_histogram",
    "log_duration_shape",
    "duration_envelope",
    "approx_frequent_routes",
    "ranked_zone_flows",
    "dropoff_zone_grids",
    "landmark_catchment_trips",
    "airport_trip_profile",
    "holdout_feature_summary",
]


@pytest.mark.parametrize("name", PER_TRIP_QUERIES)
def test_per_trip_queries_avoid_shuffles_and_python_udfs(spark, small_dir, name):
    plan = get_query_plan(QUERIES[name](spark, small_dir))
    assert not re.search(r"\) Exchange|Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", SUMMARY_QUERIES)
def test_summary_queries_scan_trips_once_without_python_udfs(spark, small_dir, name):
    result_df = QUERIES[name](spark, small_dir)
    result_df.collect()
    plan = get_query_plan(result_df)
    assert not re.search(r"Python|Arrow|Cartesian|NestedLoop", plan)
    scan_ids = re.findall(r"\((\d+)\) Scan parquet ?\n.*\n.*\n.*/trips\.parquet", plan)
    final_plan = "".join(
        re.findall(r"== Final Plan ==.*?== Initial Plan ==", plan, re.DOTALL)
    )
    assert (
        sum(
            len(re.findall(rf"Scan parquet +\({scan_id}\)", final_plan))
            for scan_id in scan_ids
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(QUERIES["distance_duration_grid"](spark, small_dir))
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    read_schema = re.search(r"ReadSchema: (.*)", plan)[1]
    assert "GreaterThanOrEqual(trip_duration,180)" in pushed_filters
    assert "LessThanOrEqual(dropoff_latitude,40.85)" in pushed_filters
    assert read_schema.count(":") == 5


def test_multi_output_jobs_scan_trips_once(spark, small_dir, tmp_path):
    inputs = InputTables(spark, small_dir)
    output = OutputFolder(spark, tmp_path)
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        return batches

    trips = inputs.clean_trips().mapInArrow(count_scans, TRIPS)
    enrich_trips(trips, inputs.table("weather"), output)
    assert scan_count.value == 1
    with packed_points(trips, "pickup") as pickups:
        fit = fit_with_random_init(pickups)
    assert scan_count.value == 2
    write_maps_and_flows(trips, fit.zones, output)
    assert scan_count.value == 3


def test_generated_methods_stay_under_jit_size_limit(spark, small_dir, configure):
    """The JVM interprets methods over 8,000 bytes, which is over 10x slower than JIT-compiled code."""
    configure("spark.sql.adaptive.enabled", "false")
    inputs = InputTables(spark, small_dir)
    max_inline_zones = Zones.west_to_east(
        inputs.zones("fine").centers[:MAX_INLINE_CENTERS]
    )
    for df in (
        parse_trip_lines(inputs.lines("trip_lines")),
        with_zones(inputs.clean_trips(), max_inline_zones),
        QUERIES["wide_feature_vectors"](spark, small_dir),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < 8000
