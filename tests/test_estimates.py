"""Check that estimates and samples are within their stated error bounds of the exact results."""

from collections import Counter

import numpy as np
import pytest

from curbline.plans import distances, durations
from curbline.schemas import COORDINATES
from tests import brute_force
from tests.support import run_reference_sql_as_pandas


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def assert_quantiles(row, values, quantiles):
    count = len(values)
    assert row.trip_count == count
    for column, probability in quantiles.items():
        assert row[column] in values
        assert (values < row[column]).sum() <= (probability + 0.001) * count + 1
        assert (values <= row[column]).sum() >= (probability - 0.001) * count - 1


def test_duration_quantiles(spark, data_dir):
    trips = run_reference_sql_as_pandas("trips_clean", data_dir).dropna(
        subset="pickup_datetime"
    )
    pickup_times = trips.pickup_datetime.dt
    groups = trips.trip_duration.groupby(
        [pickup_times.day_name(), brute_force.parts_of_day(trips)]
    )
    rows = durations.approx_duration_quantiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group((row.day_of_week, row.part_of_day)).to_numpy()
        assert_quantiles(row, values, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def test_duration_envelope(spark, data_dir):
    trips = run_reference_sql_as_pandas("trip_log_distance_duration", data_dir)
    groups = trips.trip_duration.groupby(np.floor(trips.log_km / 0.25))
    rows = distances.approx_duration_envelope(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group(row.distance_bin).to_numpy()
        assert_quantiles(row, values, {"p01": 0.01, "p50": 0.5, "p99": 0.99})


def test_distinct_routes(spark, data_dir):
    trips = run_reference_sql_as_pandas("trips_clean", data_dir).dropna(
        subset="pickup_datetime"
    )
    cells_by_day = np.floor(trips[list(COORDINATES)] * 256).groupby(
        trips.pickup_datetime.dt.date
    )
    rows = sorted(distances.approx_distinct_routes(spark, data_dir).collect())
    cumulative_routes = set()
    for row, (day, cells) in zip(rows, cells_by_day, strict=True):
        routes = set(cells.itertuples(index=False))
        cumulative_routes |= routes
        assert (row.pickup_date, row.trip_count) == (day, len(cells))
        assert row.routes == pytest.approx(len(routes), rel=0.03, abs=1)
        assert row.routes_to_date == pytest.approx(
            len(cumulative_routes), rel=0.03, abs=1
        )


def test_scatter_sample_is_stratified_by_pickup_zone(spark, data_dir):
    trips = run_reference_sql_as_pandas("trips_clean", data_dir)[
        ["id", *COORDINATES, "trip_duration"]
    ]
    pickups = trips[list(COORDINATES[:2])].to_numpy()
    zones = brute_force.assign_clusters(
        pickups, brute_force.load_layout_centers(data_dir, "k3")
    )
    sample = distances.scatter_plot_sample(spark, data_dir).toPandas()
    assert sample.weight.sum() == pytest.approx(len(trips))
    for zone, zone_trips in trips.groupby(zones):
        zone_sample = sample.loc[sample.pickup_zone == zone, zone_trips.columns]
        assert len(zone_sample) == min(500, len(zone_trips))
        assert Counter(zone_sample.itertuples(index=False)) <= Counter(
            zone_trips.itertuples(index=False)
        )
        log_durations = np.log(zone_trips.trip_duration)
        assert (
            abs(np.log(zone_sample.trip_duration).mean() - log_durations.mean())
            < log_durations.std() / 4
        )
