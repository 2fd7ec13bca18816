"""Compare clustering queries with brute-force results computed over all points."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array

from curbline.clustering import fitting, points
from curbline.clustering.lloyd import InitialCenters, assign
from curbline.clustering.points import packed_points
from curbline.clustering.silhouette import (
    estimate_euclidean_silhouette,
    compute_squared_silhouettes,
)
from curbline.functions.geo import Point
from curbline.functions.zones import Zones
from curbline.plans import clusters
from curbline.plans.inputs import InputTables
from curbline.schemas import COORDINATES
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    append_table_file,
    run_reference_sql_as_pandas,
    read_report_lines,
    make_trip,
    make_trips_df,
)


@pytest.fixture(params=["small", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def pickups(data_dir):
    return brute_force.load_points(data_dir, "pickup")


def make_trips_with_pickups(spark, coords):
    return make_trips_df(
        spark, [make_trip(pickup_longitude=x, pickup_latitude=y) for x, y in coords]
    )


def validate_and_get_centers(fit: pd.DataFrame, coords: np.ndarray) -> np.ndarray:
    """Validate a fit's cluster numbering and trip counts, then return its centers."""
    fit = fit.sort_values("cluster_no")
    centers = fit[["longitude", "latitude"]].to_numpy()
    assert fit.cluster_no.tolist() == list(range(len(fit)))
    assert centers.tolist() == sorted(centers.tolist())
    assert fit.trip_count.tolist() == brute_force.sizes(coords, centers)
    return centers


def test_cluster_flows_and_outputs_match_brute_force(
    spark, data_dir, pickups, tmp_path
):
    rows = sorted(clusters.cluster_flow_run(spark, data_dir, tmp_path).collect())
    centers = np.array([row[2:4] for row in rows if row.cluster_a == row.cluster_b])
    trips = run_reference_sql_as_pandas("trips_clean", data_dir)
    pickup_labels = brute_force.assign_clusters(
        trips[["pickup_longitude", "pickup_latitude"]].to_numpy(), centers
    )
    dropoff_labels = brute_force.assign_clusters(
        trips[["dropoff_longitude", "dropoff_latitude"]].to_numpy(), centers
    )
    low = np.minimum(pickup_labels, dropoff_labels)
    high = np.maximum(pickup_labels, dropoff_labels)
    expected = [
        (a, b, *centers[a], *centers[b], int(((low == a) & (high == b)).sum()))
        for a in range(3)
        for b in range(a, 3)
    ]
    assert_rows_equal(rows, expected)
    assert centers.tolist() == sorted(centers.tolist())
    assert brute_force.next_iteration_cost_reduction(pickups, centers) < 0.05
    assert read_report_lines(tmp_path / "flow_report") == [
        f"{a}-{b} : {n}" for a, b, *_, n in expected
    ]
    pickup_counts = (
        pd.read_parquet(tmp_path / "pickup_map").groupby("pickup_zone").trip_count.sum()
    )
    assert pickup_counts.tolist() == np.bincount(pickup_labels).tolist()
    for endpoint, labels in (("pickup", pickup_labels), ("dropoff", dropoff_labels)):
        cells = pd.read_parquet(tmp_path / "dropoff_maps" / f"labeled_by={endpoint}")
        assert (
            cells.groupby("zone_no").trip_count.sum().tolist()
            == np.bincount(labels).tolist()
        )
    saved_centers = pd.read_parquet(tmp_path / "region_centers").itertuples(index=False)
    assert_rows_equal(
        saved_centers,
        [(cluster_no, *center) for cluster_no, center in enumerate(centers)],
    )
    airports = pd.read_parquet(tmp_path / "airports").drop(columns="center_km")
    jfk, lga = brute_force.assign_clusters(
        np.array([[-73.79, 40.64], [-73.87, 40.78]]), centers
    )
    expected_airports = [("JFK", -73.79, 40.64, jfk), ("LGA", -73.87, 40.78, lga)]
    assert_rows_equal(airports.itertuples(index=False), expected_airports)


def test_silhouette_sweep(spark, data_dir, pickups, tmp_path):
    fits = (
        clusters.silhouette_sweep_run(spark, data_dir, tmp_path).toPandas().groupby("k")
    )
    report = [
        line.split(" : ") for line in read_report_lines(tmp_path / "silhouette_sweep")
    ]
    assert [k for k, _ in report] == ["2", "3", "4", "5"]
    for (k, fit), (_, reported) in zip(fits, report, strict=True):
        centers = validate_and_get_centers(fit, pickups)
        expected = brute_force.silhouette_scores(pickups, centers).mean()
        assert [*fit.silhouette, float(reported)] == pytest.approx(
            [expected] * (k + 1), rel=1e-9
        )
        assert brute_force.next_iteration_cost_reduction(pickups, centers) < 0.01


def test_dropoff_refit_matches_brute_force(spark, data_dir, tmp_path):
    dropoffs = brute_force.load_points(data_dir, "dropoff")
    fit = clusters.dropoff_refit_silhouette(spark, data_dir, tmp_path).toPandas()
    centers = validate_and_get_centers(fit, dropoffs)
    expected = brute_force.silhouette_scores(dropoffs, centers).mean()
    (reported,) = read_report_lines(tmp_path / "dropoff_silhouette")
    assert [*fit.silhouette, float(reported)] == pytest.approx([expected] * 4, rel=1e-9)
    assert brute_force.next_iteration_cost_reduction(dropoffs, centers) < 0.01


def test_every_trip_is_labeled_with_its_nearest_center(spark, data_dir, pickups):
    rows = clusters.pickup_kmeans_labels(spark, data_dir).toPandas()
    fit = rows[["cluster_no", "center_longitude", "center_latitude"]].drop_duplicates()
    centers = fit.sort_values("cluster_no").to_numpy()[:, 1:]
    coords = rows[["pickup_longitude", "pickup_latitude"]].to_numpy()
    assert (len(rows), len(centers)) == (len(pickups), 3)
    assert (
        rows.cluster_no.tolist()
        == brute_force.assign_clusters(coords, centers).tolist()
    )
    assert brute_force.next_iteration_cost_reduction(pickups, centers) < 0.01


@pytest.mark.parametrize("k", [3, 4])
def test_seeded_fit_matches_mllib_kmeans_on_all_points(spark, small_dir, k):
    coords = brute_force.load_points(small_dir, "pickup")
    with packed_points(InputTables(spark, small_dir).clean_trips(), "pickup") as packed:
        (fit,) = fitting.fit_seeded(packed, [k])
        vectors = fitting.build_point_vectors(packed.rows, partitions=8)
        assert_rows_equal(
            [row.features.tolist() for row in vectors.collect()], coords.tolist()
        )
        mllib_model = KMeans(k=k, seed=1234).fit(vectors)
    assert_rows_equal(fit.zones.centers.tolist(), mllib_model.clusterCenters())
    center_shifts = np.hypot(
        *(
            brute_force.run_lloyd_iterations(coords, fit.zones.centers)
            - fit.zones.centers
        ).T
    )
    assert mllib_model.summary.numIter == 20 or center_shifts.max() <= 1e-4


def test_assigns_airport_and_trip_regions_with_three_pickup_points(spark, tmp_path):
    west = (-74.0, 40.7)
    north = (-73.87, 40.8)
    south = (-73.79, 40.65)
    routes = {
        "a": (*west, -73.8, 40.66),
        "b": (*north, -73.99, 40.7),
        "c": (*south, -73.8, 40.64),
    }
    trips = [
        make_trip(id=trip_id, **dict(zip(COORDINATES, coords)))
        for trip_id, coords in routes.items()
    ]
    append_table_file(tmp_path, "trips", trips)
    # 0.01 degrees of latitude is 1.111949 km.
    expected_airports = [("JFK", 2, *south, 1.111949), ("LGA", 1, *north, 2.223899)]
    assert_rows_equal(
        clusters.airport_regions(spark, str(tmp_path)), expected_airports, rel=1e-6
    )
    regions = {"a": (0, 2), "b": (1, 0), "c": (2, 2)}
    expected_trips = [
        (trip_id, 1, *routes[trip_id], *regions[trip_id]) for trip_id in routes
    ]
    assert_rows_equal(
        clusters.fitted_trip_regions(spark, str(tmp_path)), expected_trips
    )


def test_region_silhouettes_use_centers_fitted_on_pickups(spark, data_dir, pickups):
    with packed_points(InputTables(spark, data_dir).clean_trips(), "pickup") as packed:
        mllib_model = KMeans(k=3, seed=1234).fit(
            fitting.build_point_vectors(packed.rows, partitions=8)
        )
        centers = np.array(mllib_model.clusterCenters())
    endpoints = (pickups, brute_force.load_points(data_dir, "dropoff"))
    scores = [
        brute_force.silhouette_scores(coords, centers).mean() for coords in endpoints
    ]
    assert_rows_equal(
        clusters.fitted_region_silhouettes(spark, data_dir), [(len(pickups), *scores)]
    )


def test_restarts_flag_lowest_cost_attempt(spark, data_dir, pickups):
    rows = clusters.pickup_kmeans_restarts(spark, data_dir).toPandas()
    assert sorted(rows.attempt) == sorted([1, 2, 3, 4, 5] * 3)
    for _, fit in rows.groupby("attempt"):
        expected_cost = brute_force.cost(
            pickups, validate_and_get_centers(fit, pickups)
        )
        assert fit.cost.tolist() == pytest.approx([expected_cost] * 3, rel=1e-9)
    best = rows[rows.is_best]
    assert (
        best.attempt.tolist()
        == [rows.sort_values(["cost", "attempt"]).attempt.iloc[0]] * 3
    )
    assert (
        brute_force.next_iteration_cost_reduction(
            pickups, validate_and_get_centers(best, pickups)
        )
        < 0.05
    )


def test_unconverged_fit_is_retried_with_next_seed(spark, small_dir, monkeypatch):
    original_fit_restarts = fitting.fit_restarts
    seeds = []

    def stall_first_attempt(packed, count, seed):
        seeds.append(seed)
        if len(seeds) > 1:
            return original_fit_restarts(packed, count, seed=seed, max_iterations=30)
        return assign(
            packed,
            [
                InitialCenters(
                    Zones.of((n, -73.75, 40.63 + n / 100) for n in range(count))
                )
            ],
        )

    monkeypatch.setattr(fitting, "fit_restarts", stall_first_attempt)
    with packed_points(InputTables(spark, small_dir).clean_trips(), "pickup") as packed:
        fit = fitting.fit_with_random_init(packed, seed=5)
    assert seeds == [5, 6]
    pickups = brute_force.load_points(small_dir, "pickup")
    assert brute_force.next_iteration_cost_reduction(pickups, fit.zones.centers) < 0.01


def test_initial_centers_are_refined_for_ten_iterations(spark, data_dir, pickups):
    centers = brute_force.run_lloyd_iterations(
        pickups, brute_force.load_layout_centers(data_dir, "k3"), times=10
    )
    labels = brute_force.assign_clusters(pickups, centers)
    expected = [
        (
            n,
            *center,
            int((labels == n).sum()),
            brute_force.cost(pickups[labels == n], centers),
        )
        for n, center in enumerate(centers)
    ]
    assert_rows_equal(clusters.refined_pickup_centers(spark, data_dir), expected)


def test_centers_are_refined_independently_per_part_of_day(spark, data_dir):
    trips = run_reference_sql_as_pandas("trips_clean", data_dir).dropna(
        subset="pickup_datetime"
    )
    expected = []
    for part_of_day, group in trips.groupby(brute_force.parts_of_day(trips)):
        coords = group[["pickup_longitude", "pickup_latitude"]].to_numpy()
        centers = brute_force.run_lloyd_iterations(
            coords, brute_force.load_layout_centers(data_dir, "k3"), times=10
        )
        sizes = brute_force.sizes(coords, centers)
        expected += [(part_of_day, n, *centers[n], sizes[n]) for n in range(3)]
    assert_rows_equal(clusters.pickup_centers_by_part_of_day(spark, data_dir), expected)


def test_cost_curves_stop_at_convergence(spark, data_dir, pickups):
    expected = []
    for layout in pd.read_parquet(f"{data_dir}/zone_centers.parquet").layout.unique():
        center_history = [brute_force.load_layout_centers(data_dir, layout)]
        for _ in range(20):
            center_history.append(
                brute_force.run_lloyd_iterations(pickups, center_history[-1])
            )
            if (
                np.linalg.norm(center_history[-1] - center_history[-2], axis=1).max()
                <= 1e-4
            ):
                break
        for iteration, centers in enumerate(center_history):
            num_nonempty_clusters = len(
                set(brute_force.assign_clusters(pickups, centers))
            )
            expected.append(
                (
                    layout,
                    iteration,
                    brute_force.cost(pickups, centers),
                    num_nonempty_clusters,
                )
            )
    assert_rows_equal(clusters.kmeans_cost_curves(spark, data_dir), expected)


def test_euclidean_silhouette_approximates_pairwise_result(spark, data_dir, pickups):
    centers = brute_force.load_layout_centers(data_dir, "k3")
    scores = brute_force.silhouette_scores(pickups, centers, power=1)
    labels = brute_force.assign_clusters(pickups, centers)
    rows = sorted(clusters.approx_plain_silhouette(spark, data_dir).collect())
    assert [row.trip_count for row in rows] == brute_force.sizes(pickups, centers)
    for row in rows:
        assert row.silhouette == pytest.approx(
            scores[labels == row.zone_no].mean(), abs=0.005
        )


def test_euclidean_silhouette_with_small_zones(spark):
    coords = np.random.default_rng(1).normal([-73.9, 40.7], 0.0004, (500, 2))
    coords = np.vstack([coords, [[-73.76, 40.84]]])
    zones = Zones.of([(0, -73.91, 40.7), (1, -73.89, 40.7), (2, -73.76, 40.84)])
    scores = brute_force.silhouette_scores(coords, zones.centers, power=1)
    labels = brute_force.assign_clusters(coords, zones.centers)
    with packed_points(make_trips_with_pickups(spark, coords), "pickup") as packed:
        rows = estimate_euclidean_silhouette(packed, zones).collect()
    assert len(rows) == 3
    for row in rows:
        assert row.silhouette == pytest.approx(
            scores[labels == row.zone_no].mean(), abs=0.01
        )


def test_euclidean_silhouette_with_boundary_hotspot_and_large_zone(spark):
    rng = np.random.default_rng(2)
    hotspot_coords = np.vstack(
        [rng.normal([-74.0, 40.7], 0.0002, (1400, 2)), [[-74.0001, 40.7]] * 600]
    )
    large_zone_coords = rng.uniform([-73.87, 40.63], [-73.75, 40.85], (300_000, 2))
    zones = Zones.of(
        [(0, -74.01, 40.7), (1, -73.99, 40.7), (2, -73.8, 40.7), (3, -70.0, 40.0)]
    )
    trips = pd.DataFrame(
        np.vstack([hotspot_coords, large_zone_coords]), columns=COORDINATES[:2]
    )
    with packed_points(
        spark.createDataFrame(pa.Table.from_pandas(trips)), "pickup"
    ) as packed:
        *hotspot_rows, large_zone_row = sorted(
            estimate_euclidean_silhouette(packed, zones).collect()
        )
    scores = brute_force.silhouette_scores(hotspot_coords, zones.centers, power=1)
    labels = brute_force.assign_clusters(hotspot_coords, zones.centers)
    expected = [scores[labels == zone].mean() for zone in (0, 1)]
    assert [row.silhouette for row in hotspot_rows] == pytest.approx(expected, abs=0.01)
    assert (large_zone_row.zone_no, large_zone_row.trip_count) == (2, 300_000)


def test_squared_silhouette_matches_mllib(spark, small_dir):
    inputs = InputTables(spark, small_dir)
    pickup_vector = array_to_vector(array(*Point.of("pickup")))
    vectors = inputs.zoned_trips().withColumn("features", pickup_vector)
    expected = ClusteringEvaluator(predictionCol="pickup_zone").evaluate(vectors)
    with packed_points(inputs.clean_trips(), "pickup") as packed:
        (score,) = compute_squared_silhouettes(
            packed, assign(packed, [InitialCenters(inputs.zones())])
        )
    assert score.overall == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("fit", [fitting.fit_seeded, fitting.fit_restarts])
def test_fits_do_not_depend_on_partitioning(spark, small_dir, monkeypatch, fit):
    trips = InputTables(spark, small_dir).clean_trips()
    with packed_points(trips, "pickup") as packed:
        (baseline,) = fit(packed)
    monkeypatch.setattr(points, "MAX_FETCHED_SUMS", 0)
    with packed_points(trips.repartition(5), "pickup") as packed:
        (repartitioned,) = fit(packed)
    assert baseline.sizes.tolist() == repartitioned.sizes.tolist()
    assert baseline.zones.centers == pytest.approx(
        repartitioned.zones.centers, abs=1e-10
    )


@pytest.mark.parametrize("fit", [fitting.fit_seeded, fitting.fit_restarts])
def test_fewer_distinct_points_than_clusters(spark, fit):
    with packed_points(
        make_trips_with_pickups(spark, [(-73.9, 40.7)] * 9), "pickup"
    ) as packed:
        (clustering,) = fit(packed)
        (score,) = compute_squared_silhouettes(packed, [clustering])
        assert_rows_equal(
            estimate_euclidean_silhouette(packed, clustering.zones).drop("zone_no"),
            [(9, None)],
        )
    assert sorted(clustering.sizes) == [0, 0, 9]
    assert score.overall is None


def test_empty_input_preserves_initial_centers_and_raises_on_fit(spark, empty_dir):
    centers = brute_force.load_layout_centers(empty_dir, "k3")
    expected = [(n, *center, 0, 0.0) for n, center in enumerate(centers)]
    assert_rows_equal(clusters.refined_pickup_centers(spark, empty_dir), expected)
    assert clusters.pickup_centers_by_part_of_day(spark, empty_dir).collect() == []
    assert clusters.approx_plain_silhouette(spark, empty_dir).collect() == []
    for query in (clusters.cluster_flow_run, clusters.silhouette_sweep_run):
        with pytest.raises(ValueError, match="no points"):
            query(spark, empty_dir)
