"""Queries on predefined zones and landmarks."""

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.zones import Zones
from curbline.jobs.regions import report_flows
from curbline.operators import flows, landmarks, maps
from curbline.plans.inputs import FINE_LAYOUT, REGION_LAYOUT, InputTables
from curbline.sinks.outputs import OutputFolder


def trip_zone_pairs(
    spark: SparkSession, data_dir: str, layout: str = REGION_LAYOUT
) -> DataFrame:
    """Return the pickup and dropoff zones of each clean trip."""
    return (
        InputTables(spark, data_dir)
        .zoned_trips(layout)
        .select("id", "vendor_id", *flows.ZONE_PAIR_COLUMNS)
    )


def directed_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination table for each layout."""
    inputs = InputTables(spark, data_dir)
    return flows.count_directed_flows_by_layout(inputs.clean_trips(), inputs.layouts())


def undirected_zone_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: str = REGION_LAYOUT,
) -> DataFrame:
    """Write a report of trip counts within each zone and between each pair, ignoring direction."""
    inputs = InputTables(spark, data_dir)
    flow_counts = _undirected_flows(inputs.clean_trips(), inputs.zones(layout))
    return report_flows(flow_counts, OutputFolder(spark, output_dir))


def zone_flow_totals(
    spark: SparkSession, data_dir: str, layout: str = REGION_LAYOUT
) -> DataFrame:
    """Compute intra-zone and inter-zone totals and reconcile them with the clean trip count."""
    inputs = InputTables(spark, data_dir)
    trips = inputs.clean_trips()
    return flows.compute_flow_totals(
        _undirected_flows(trips, inputs.zones(layout)), trips.count()
    )


def ranked_zone_flows(
    spark: SparkSession, data_dir: str, layout: str = REGION_LAYOUT
) -> DataFrame:
    """Rank zones by intra-zone trip count and zone pairs by inter-zone trip count."""
    inputs = InputTables(spark, data_dir)
    return flows.rank_flows(
        _undirected_flows(inputs.clean_trips(), inputs.zones(layout))
    )


def zone_pair_travel_times(
    spark: SparkSession, data_dir: str, layout: str = REGION_LAYOUT
) -> DataFrame:
    """Summarize travel times by zone pair and rush hour."""
    return flows.summarize_travel_times(
        InputTables(spark, data_dir).zoned_trips(layout)
    )


def zone_hourly_balance(
    spark: SparkSession, data_dir: str, layout: str = FINE_LAYOUT
) -> DataFrame:
    """Compute the hourly net inflow of taxis for each zone.

    The running balance is cumulative arrivals minus departures, based on the recorded timestamps.
    """
    return flows.compute_hourly_balance(
        InputTables(spark, data_dir).zoned_trips(layout)
    )


def top_destinations_per_zone(
    spark: SparkSession, data_dir: str, layout: str = FINE_LAYOUT
) -> DataFrame:
    """Return the top three destination zones for each pickup zone and part of day."""
    return flows.find_top_destinations(InputTables(spark, data_dir).zoned_trips(layout))


def pickup_zone_grid(
    spark: SparkSession, data_dir: str, layout: str = REGION_LAYOUT
) -> DataFrame:
    """Count pickups per grid cell and zone."""
    return maps.pickup_map(InputTables(spark, data_dir).zoned_trips(layout))


def dropoff_zone_grids(
    spark: SparkSession, data_dir: str, layout: str = REGION_LAYOUT
) -> DataFrame:
    """Count dropoffs per grid cell, once by pickup zone and once by dropoff zone."""
    return maps.build_zone_maps(
        maps.count_trips_by_cell(
            InputTables(spark, data_dir).zoned_trips(layout), "dropoff"
        )
    )


def landmark_zones(
    spark: SparkSession, data_dir: str, layout: str = REGION_LAYOUT
) -> DataFrame:
    """Find each landmark's zone and its distance from that zone's center."""
    inputs = InputTables(spark, data_dir)
    zoned_landmarks = landmarks.locate_landmarks(
        inputs.table("landmarks"), inputs.zones(layout)
    )
    return zoned_landmarks.select(
        "landmark_id", "landmark_name", "zone_no", "center_km"
    )


def landmark_catchment_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure taxi demand by counting pickups and dropoffs within 500 m of each landmark.

    A trip is counted for every landmark in range, so the counts overlap.
    """
    inputs = InputTables(spark, data_dir)
    return landmarks.count_trips_near_landmarks(
        inputs.clean_trips(), inputs.table("landmarks")
    )


def airport_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize airport trips by direction and part of day.

    A pickup or dropoff is assigned to an airport if it is within two kilometers of it.
    """
    return landmarks.count_airport_trips(InputTables(spark, data_dir).clean_trips())


def _undirected_flows(trips: DataFrame, zones: Zones) -> DataFrame:
    return flows.count_undirected_flows(
        flows.count_directed_flows(flows.with_zones(trips, zones)), zones
    )
