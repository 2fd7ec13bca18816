"""Region reports: clustering quality and trip flows between regions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string

from curbline.clustering.fitting import DEFAULT_CLUSTER_COUNT, DEFAULT_SEED, fit_seeded
from curbline.clustering.points import PointBlocks
from curbline.clustering.silhouette import compute_squared_silhouettes
from curbline.functions.geo import ENDS
from curbline.functions.measures import total_trip_count
from curbline.functions.zones import Zones
from curbline.operators.flows import count_undirected_flows, with_zones
from curbline.operators.landmarks import locate_airports
from curbline.operators.maps import count_trips_by_endpoint_cell, build_zone_maps
from curbline.runtime.frames import create_small_df
from curbline.runtime.parallel import run_concurrently
from curbline.runtime.workspace import materialize
from curbline.sinks.outputs import OutputFolder

SWEEP_CLUSTER_COUNTS = (2, 3, 4, 5)

# Line formats for the flow and silhouette text reports.
FLOW_LINE_FORMAT = "%d-%d : %d"
SILHOUETTE_LINE_FORMAT = "%d : %s"


def report_flows(undirected: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the ``flow_report`` and return the undirected flows with a ``report_line`` column."""
    line = format_string(FLOW_LINE_FORMAT, "zone_a", "zone_b", "trip_count")
    flows = materialize(undirected.withColumn("report_line", line))
    output.report("flow_report", flows, "report_line", order_by=["zone_a", "zone_b"])
    return flows


def write_maps_and_flows(
    trips: DataFrame, zones: Zones, output: OutputFolder
) -> DataFrame:
    """Write the ``flow_report`` and map tables from a single scan, and return the flows.

    The map tables are ``pickup_map`` and ``dropoff_maps`` (two maps, partitioned by
    ``labeled_by``), plus the ``region_centers`` and ``airports`` markers.
    """
    spark = output.spark
    cells = materialize(count_trips_by_endpoint_cell(with_zones(trips, zones)))
    pickups, dropoffs = (cells.filter(col("end") == endpoint) for endpoint in ENDS)
    pickup_map = pickups.groupBy("cell_x", "cell_y", "pickup_zone").agg(
        total_trip_count()
    )
    center_rows = zip(zones.numbers, *zones.centers.T, strict=True)
    centers = create_small_df(
        spark, center_rows, "zone_no int, longitude double, latitude double"
    )
    flows, *_ = run_concurrently(
        spark,
        [
            partial(report_flows, count_undirected_flows(dropoffs, zones), output),
            partial(output.table, "pickup_map", pickup_map),
            partial(
                output.table,
                "dropoff_maps",
                build_zone_maps(dropoffs),
                partition_by=["labeled_by"],
            ),
            partial(output.table, "region_centers", centers.coalesce(1)),
            partial(
                output.table, "airports", locate_airports(spark, zones).coalesce(1)
            ),
        ],
    )
    return flows


def write_silhouette_sweep(
    pickups: PointBlocks,
    output: OutputFolder,
    cluster_counts: Sequence[int] = SWEEP_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the silhouette score for each cluster count to ``silhouette_sweep``.

    No count is selected automatically because the highest-scoring clustering is often too coarse.
    """
    clusters = fit_and_score_clusters(pickups, cluster_counts, seed)
    line = format_string(SILHOUETTE_LINE_FORMAT, "k", "silhouette")
    output.report(
        "silhouette_sweep", _select_one_row_per_fit(clusters), line, order_by=["k"]
    )
    return clusters


def write_dropoff_silhouette(
    dropoffs: PointBlocks,
    output: OutputFolder,
    cluster_count: int = DEFAULT_CLUSTER_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the dropoff points and write their silhouette score to ``dropoff_silhouette``."""
    clusters = fit_and_score_clusters(dropoffs, [cluster_count], seed)
    output.report(
        "dropoff_silhouette",
        _select_one_row_per_fit(clusters),
        col("silhouette").cast("string"),
    )
    return clusters.drop("k")


def fit_and_score_clusters(
    points: PointBlocks, cluster_counts: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit and score a seeded clustering for each cluster count.

    Returns one row per fit and center, with the cluster's trip count and the fit's silhouette.
    """
    fits = fit_seeded(points, cluster_counts, seed)
    rows = [
        (len(fit.zones), *cluster, score.overall)
        for fit, score in zip(
            fits, compute_squared_silhouettes(points, fits), strict=True
        )
        for cluster in fit.clusters()
    ]
    return create_small_df(
        points.rows.sparkSession,
        rows,
        "k int, cluster_no int, longitude double, latitude double, trip_count long, "
        "silhouette double",
    )


def _select_one_row_per_fit(clusters: DataFrame) -> DataFrame:
    return clusters.filter(col("cluster_no") == 0)
