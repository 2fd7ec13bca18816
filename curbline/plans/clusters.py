"""Queries that fit and evaluate k-means regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbline.clustering import fitting
from curbline.clustering.lloyd import InitialCenters, assign, run_lloyd_iterations
from curbline.clustering.points import packed_points
from curbline.clustering.silhouette import (
    estimate_euclidean_silhouette,
    compute_squared_silhouettes,
)
from curbline.functions.calendar import PARTS_OF_DAY, part_of_day
from curbline.functions.geo import Point
from curbline.jobs import regions
from curbline.operators.flows import with_zones
from curbline.operators.landmarks import locate_airports
from curbline.plans.inputs import REGION_LAYOUT, InputTables
from curbline.runtime.frames import create_small_df
from curbline.schemas import COORDINATES
from curbline.sinks.outputs import OutputFolder

REFINEMENT_ITERATIONS = 10

_CENTER_SCHEMA = "longitude double, latitude double, trip_count long"


def cluster_flow_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit three pickup regions, write their maps and count the trips within and between them.

    Uses k-means with random initialization. Dropoffs are assigned to the nearest pickup center.
    Returns one row per region pair, summed over both directions.
    """
    trips = InputTables(spark, data_dir).clean_trips()
    with packed_points(trips, "pickup") as pickups:
        fit = fitting.fit_with_random_init(pickups)
    flows = regions.write_maps_and_flows(
        trips, fit.zones, OutputFolder(spark, output_dir)
    )
    return flows.select(
        col("zone_a").alias("cluster_a"),
        col("zone_b").alias("cluster_b"),
        *fit.zones.center_of(col("zone_a")).named("a"),
        *fit.zones.center_of(col("zone_b")).named("b"),
        "trip_count",
    )


def silhouette_sweep_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit pickup regions for k = 2 to 5 and compute silhouette scores to help choose k.

    k = 2 tends to score best but is too coarse to be useful, so the choice is left to the
    analyst.
    """
    with packed_points(InputTables(spark, data_dir).clean_trips(), "pickup") as pickups:
        return regions.write_silhouette_sweep(pickups, OutputFolder(spark, output_dir))


def dropoff_refit_silhouette(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit three regions on the dropoffs and compute their silhouette score."""
    with packed_points(
        InputTables(spark, data_dir).clean_trips(), "dropoff"
    ) as dropoffs:
        return regions.write_dropoff_silhouette(
            dropoffs, OutputFolder(spark, output_dir)
        )


def pickup_kmeans_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three seeded pickup regions and label each clean trip with its region and center."""
    trips = InputTables(spark, data_dir).clean_trips()
    with packed_points(trips, "pickup") as pickups:
        (fit,) = fitting.fit_seeded(pickups)
    pickup = Point.of("pickup")
    cluster_no = fit.zones.zone_of(pickup).alias("cluster_no")
    labeled_trips = trips.select("id", "vendor_id", *pickup, cluster_no)
    return labeled_trips.select(
        "*", *fit.zones.center_of(col("cluster_no")).named("center")
    )


def fitted_trip_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign both endpoints of each clean trip to the nearest of three fitted pickup regions."""
    trips = InputTables(spark, data_dir).clean_trips()
    with packed_points(trips, "pickup") as pickups:
        (fit,) = fitting.fit_seeded(pickups)
    return with_zones(trips, fit.zones).select(
        "id",
        "vendor_id",
        *COORDINATES,
        col("pickup_zone").alias("pickup_cluster"),
        col("dropoff_zone").alias("dropoff_cluster"),
    )


def airport_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's fitted pickup region and its distance to the region's center."""
    with packed_points(InputTables(spark, data_dir).clean_trips(), "pickup") as pickups:
        (fit,) = fitting.fit_seeded(pickups)
    region = col("zone_no")
    return locate_airports(spark, fit.zones).select(
        "airport",
        region.alias("cluster_no"),
        *fit.zones.center_of(region).named("center"),
        "center_km",
    )


def fitted_region_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores of the pickup regions on pickups and, with no refit, dropoffs."""
    trips = InputTables(spark, data_dir).clean_trips()
    with packed_points(trips, "pickup") as pickups:
        (fit,) = fitting.fit_seeded(pickups)
        (pickup_score,) = compute_squared_silhouettes(pickups, [fit])
    with packed_points(trips, "dropoff") as dropoffs:
        (dropoff_score,) = compute_squared_silhouettes(
            dropoffs, assign(dropoffs, [InitialCenters(fit.zones)])
        )
    schema = "trip_count long, pickup_silhouette double, dropoff_silhouette double"
    return create_small_df(
        spark, [(fit.size, pickup_score.overall, dropoff_score.overall)], schema
    )


def pickup_kmeans_restarts(
    spark: SparkSession, data_dir: str, attempts: int = 5
) -> DataFrame:
    """Run random restarts to show sensitivity to initialization, flagging the lowest-cost fit."""
    with packed_points(InputTables(spark, data_dir).clean_trips(), "pickup") as pickups:
        fits = fitting.fit_restarts(pickups, attempts=attempts)
    best_fit = min(fits, key=lambda fit: fit.cost)
    rows = [
        (attempt, *cluster, fit.cost, fit is best_fit)
        for attempt, fit in enumerate(fits, start=1)
        for cluster in fit.clusters()
    ]
    schema = (
        f"attempt int, cluster_no int, {_CENTER_SCHEMA}, cost double, is_best boolean"
    )
    return create_small_df(spark, rows, schema)


def refined_pickup_centers(
    spark: SparkSession, data_dir: str, layout: str = REGION_LAYOUT
) -> DataFrame:
    """Refine a layout's centers on the pickups with deterministic Lloyd iterations."""
    inputs = InputTables(spark, data_dir)
    with packed_points(inputs.clean_trips(), "pickup") as pickups:
        (run,) = run_lloyd_iterations(
            pickups, [InitialCenters(inputs.zones(layout))], REFINEMENT_ITERATIONS
        )
    fit = run[-1]
    rows = [
        (*cluster, cost)
        for cluster, cost in zip(fit.clusters(), fit.costs, strict=True)
    ]
    return create_small_df(spark, rows, f"zone_no int, {_CENTER_SCHEMA}, cost double")


def pickup_centers_by_part_of_day(
    spark: SparkSession, data_dir: str, layout: str = REGION_LAYOUT
) -> DataFrame:
    """Refine a layout's centers separately for each part of day to show how demand shifts."""
    inputs = InputTables(spark, data_dir)
    zones = inputs.zones(layout)
    with packed_points(
        inputs.clean_trips(), "pickup", part_of_day("pickup_datetime")
    ) as pickups:
        runs = run_lloyd_iterations(
            pickups,
            [InitialCenters(zones, part) for part in PARTS_OF_DAY],
            REFINEMENT_ITERATIONS,
        )
    rows = [
        (fit.segment, *cluster)
        for *_, fit in runs
        if fit.size
        for cluster in fit.clusters()
    ]
    return create_small_df(
        spark, rows, f"part_of_day string, zone_no int, {_CENTER_SCHEMA}"
    )


def kmeans_cost_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means cost per iteration as each layout is refined to convergence.

    The cost is the sum of squared distances from pickups to their centers, with distances in
    degrees. Iteration 0 is the initial layout.
    """
    inputs = InputTables(spark, data_dir)
    layouts = inputs.layouts()
    initial_centers = [InitialCenters(zones) for zones in layouts.values()]
    with packed_points(inputs.clean_trips(), "pickup") as pickups:
        runs = run_lloyd_iterations(
            pickups,
            initial_centers,
            fitting.SEEDED_MAX_ITERATIONS,
            fitting.CONVERGENCE_TOLERANCE,
        )
    rows = [
        (layout, iteration, fit.cost, fit.zones_used)
        for layout, run in zip(layouts, runs, strict=True)
        for iteration, fit in enumerate(run)
    ]
    return create_small_df(
        spark, rows, "layout string, round_no int, cost double, zones_used int"
    )


def pickup_layout_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each layout's exact silhouette score on the pickups, without refining its centers."""
    inputs = InputTables(spark, data_dir)
    layouts = inputs.layouts()
    with packed_points(inputs.clean_trips(), "pickup") as pickups:
        fits = assign(pickups, [InitialCenters(zones) for zones in layouts.values()])
        scores = compute_squared_silhouettes(pickups, fits)
    rows = [
        (layout, fit.zones_used, fit.size, score.overall)
        for layout, fit, score in zip(layouts, fits, scores, strict=True)
    ]
    schema = "layout string, zones_used int, trip_count long, silhouette double"
    return create_small_df(spark, rows, schema)


def dropoff_transfer_silhouette(
    spark: SparkSession, data_dir: str, layout: str = REGION_LAYOUT
) -> DataFrame:
    """Compute silhouette scores of the pickup zones on the dropoffs, without refitting."""
    inputs = InputTables(spark, data_dir)
    with packed_points(inputs.clean_trips(), "dropoff") as dropoffs:
        (fit,) = assign(dropoffs, [InitialCenters(inputs.zones(layout))])
        (score,) = compute_squared_silhouettes(dropoffs, [fit])
    rows = [
        (zone.number, zone.size, score.by_zone.get(zone.number), score.overall)
        for zone in fit.clusters()
        if zone.size
    ]
    schema = "zone_no int, trip_count long, zone_silhouette double, silhouette double"
    return create_small_df(spark, rows, schema)


def approx_plain_silhouette(
    spark: SparkSession, data_dir: str, layout: str = REGION_LAYOUT
) -> DataFrame:
    """Estimate each pickup zone's Euclidean silhouette, which is stricter than the squared form."""
    inputs = InputTables(spark, data_dir)
    with packed_points(inputs.clean_trips(), "pickup") as pickups:
        return estimate_euclidean_silhouette(pickups, inputs.zones(layout))
