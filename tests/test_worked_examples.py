"""Test named queries on small synthetic datasets against hand-calculated results.

All locations lie on the meridian through LaGuardia, where 0.01 degrees of latitude is ``KM``
kilometers.
"""

from math import log

import pytest

from curbline.plans.catalog import discover_queries
from tests.support import (
    NAN,
    assert_rows_equal,
    append_table_file,
    june_datetime,
    make_trip,
)

MERIDIAN = -73.87
KM = 1.1119492664
# Center latitudes of zones 0 to 3. Exactly representable as floats, so midpoints are exact ties.
A = 40.65625
B = 40.71875
C = 40.78125
D = 40.84375


def make_trip_between(
    pickup_lat: float, dropoff_lat: float, duration: int | None = 600, **overrides
) -> dict:
    coordinates = {"pickup_longitude": MERIDIAN, "dropoff_longitude": MERIDIAN}
    coordinates |= {"pickup_latitude": pickup_lat, "dropoff_latitude": dropoff_lat}
    return make_trip(**coordinates, trip_duration=duration, **overrides)


def make_weather_reading(
    source_row: int,
    obs_hour: str,
    precipitation: float | None = 0.0,
    temperature: float = 20.0,
) -> dict:
    measurements = {
        "temperature": temperature,
        "pressure": 1000.0,
        "precipitation": precipitation,
    }
    return {"source_row": source_row, "obs_hour": obs_hour, **measurements}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, **tables: list):
        centers = [
            (layout, zone_id, MERIDIAN, latitude)
            for layout, latitudes in (("k3", (A, B, C)), ("fine", (A, B, C, D)))
            for zone_id, latitude in enumerate(latitudes)
        ]
        for table, rows in {"zone_centers": centers, **tables}.items():
            append_table_file(tmp_path, table, rows)
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_catchment_radius_is_500_meters(run):
    inside_lat = 40.7 + 0.0049999 / KM
    outside_lat = 40.7 + 0.0050001 / KM
    trips = [
        make_trip_between(inside_lat, 40.8, 200),
        make_trip_between(40.7, inside_lat, 800),
    ]
    trips += [
        make_trip_between(outside_lat, 40.7),
        make_trip_between(outside_lat, 40.8),
    ]
    landmarks = [
        (1, "Hall", "park", MERIDIAN, 40.7),
        (2, "Hall", "park", MERIDIAN, 40.7),
    ]
    landmarks += [(3, "Pier", "park", MERIDIAN, 40.8), (4, "Lost", "park", NAN, 40.7)]
    expected = [(1, 2, 2, 1, log(400)), (2, 2, 2, 1, log(400))]
    expected += [(3, 0, 2, 0, None), (4, 0, 0, 0, None)]
    assert_rows_equal(
        run("landmark_catchment_trips", trips=trips, landmarks=landmarks), expected
    )


def test_equidistant_landmark_is_assigned_lower_zone_id(run):
    landmarks = [
        (1, "Tie", "park", MERIDIAN, 40.75),
        (2, None, "park", MERIDIAN, C + 1),
    ]
    landmarks += [(3, "Lost", "park", None, 40.7)]
    expected = [
        (1, "Tie", 1, 3.125 * KM),
        (2, None, 2, 100 * KM),
        (3, "Lost", None, None),
    ]
    assert_rows_equal(run("landmark_zones", landmarks=landmarks), expected)


def test_airport_trips_by_direction(run):
    trips = [
        make_trip_between(40.78, 40.7, 200),
        make_trip_between(40.797, 40.697, 800),
        make_trip_between(40.799, 40.78, pickup_datetime=june_datetime(1, 6, 59)),
        make_trip_between(40.77, 40.79, pickup_datetime=june_datetime(1, 17)),
        make_trip_between(40.78, 40.7, pickup_datetime=None),
        make_trip_between(40.7, 40.72),
    ]
    expected = [
        ("LGA", "from", "afternoon", 2, log(400), 9 * KM),
        ("LGA", "to", "night", 1, log(600), 1.9 * KM),
        ("LGA", "within", "evening", 1, log(600), 2 * KM),
    ]
    assert_rows_equal(run("airport_trip_profile", trips=trips), expected)


def test_feed_quality_metrics_include_null_vendor(run):
    trips = [
        make_trip(),
        make_trip(),
        make_trip(passenger_count=0),
        make_trip(id="ID1", trip_duration=601),
    ]
    trips += [make_trip(vendor_id=None, pickup_latitude=NAN)] * 3
    expected = [(1, 4, 1, 1, 0, 1, 1), (None, 3, 2, 0, 3, 0, 0)]
    assert_rows_equal(run("vendor_feed_quality", trips=trips), expected)


def test_weather_coverage_flags_missing_duplicate_and_incomplete_hours(run):
    trips = [
        make_trip(pickup_datetime=june_datetime(1, hour, 59))
        for hour in (8, 8, 9, 10, 11)
    ]
    weather = [
        make_weather_reading(7, "6/1/2016 8:00"),
        make_weather_reading(2, "6/1/2016 8:00"),
    ]
    weather += [
        make_weather_reading(4, "6/1/2016 10:00", NAN),
        make_weather_reading(5, "6/1/2016 10:00"),
    ]
    weather += [
        make_weather_reading(3, "6/1/2016 09:00"),
        make_weather_reading(6, "6/1/2016 11:00"),
    ]
    expected = [
        (june_datetime(1, 8), 2, 2, 2, "repeated"),
        (june_datetime(1, 9), 1, 0, None, "missing"),
        (june_datetime(1, 10), 1, 2, 4, "incomplete"),
        (june_datetime(1, 11), 1, 1, 6, "ok"),
    ]
    assert_rows_equal(
        run("weather_coverage_check", trips=trips, weather=weather), expected
    )


def test_rain_profile_uses_first_reading_per_hour(run):
    trips = [
        make_trip_between(40.7, 40.71, 200, pickup_datetime=june_datetime(1, 8)),
        make_trip_between(40.7, 40.79, 800, pickup_datetime=june_datetime(1, 8, 30)),
        make_trip_between(40.7, 40.72, pickup_datetime=june_datetime(4, 8)),
        make_trip_between(40.7, 40.73, pickup_datetime=june_datetime(1, 10)),
    ]
    weather = [
        make_weather_reading(1, "6/1/2016 8:00", 0.1),
        make_weather_reading(2, "6/1/2016 8:00"),
    ]
    weather += [
        make_weather_reading(3, "6/4/2016 8:00"),
        make_weather_reading(4, "6/1/2016 10:00", NAN),
    ]
    expected = [
        ("wet", "Rush Hour", 2, log(400), 36 * KM),
        ("dry", "Normal", 1, log(600), 12 * KM),
        ("unknown", "Normal", 1, log(600), 18 * KM),
    ]
    assert_rows_equal(
        run("rain_effect_profile", trips=trips, weather=weather), expected
    )


def test_zone_balances_accumulate_across_hours(run):
    trips = [
        make_trip_between(
            A,
            B,
            pickup_datetime=june_datetime(1, 8, 55),
            dropoff_datetime=june_datetime(1, 9, 5),
        ),
        make_trip_between(
            A,
            B,
            pickup_datetime=june_datetime(1, 9),
            dropoff_datetime=june_datetime(1, 9, 10),
        ),
        make_trip_between(
            B,
            A,
            pickup_datetime=june_datetime(1, 9, 30),
            dropoff_datetime=june_datetime(1, 11),
        ),
        make_trip_between(B, A, dropoff_datetime=None),
    ]
    expected = [
        (0, june_datetime(1, 8), 1, 0, -1),
        (0, june_datetime(1, 9), 1, 0, -2),
        (0, june_datetime(1, 11), 0, 1, -1),
        (1, june_datetime(1, 9), 1, 2, 1),
    ]
    assert_rows_equal(run("zone_hourly_balance", trips=trips), expected)


def test_median_is_interpolated_for_even_counts(run):
    trips = [make_trip_between(A, B, duration) for duration in (200, 200, 400, 1600)]
    trips += [
        make_trip_between(B, A, duration, pickup_datetime=june_datetime(1, 19))
        for duration in (300, 600, 1200)
    ]
    expected = [
        (0, 1, "Normal", 4, log(400), 6.25 * KM, 300.0),
        (1, 0, "Rush Hour", 3, log(600), 6.25 * KM, 600.0),
    ]
    assert_rows_equal(run("zone_pair_travel_times", trips=trips), expected)


def test_top_destinations_break_ties_by_zone_and_compute_share_of_all_trips(run):
    trips = [
        make_trip_between(A, dropoff_lat) for dropoff_lat in (D, D, C, B, A + 0.001)
    ]
    expected = [(1, 3, 2, 0.4), (2, 0, 1, 0.2), (3, 1, 1, 0.2)]
    result_df = run("top_destinations_per_zone", trips=trips)
    assert_rows_equal(result_df, [(0, "afternoon", *row) for row in expected])


def test_tied_and_zero_count_flows_are_ranked(run):
    trips = [
        make_trip_between(B, C),
        make_trip_between(C, B),
        make_trip_between(C, A),
        make_trip_between(A, B),
        make_trip_between(C, D),
    ]
    expected_intra = [
        (2, 2, "intra", 1, 1),
        (0, 0, "intra", 0, 2),
        (1, 1, "intra", 0, 3),
    ]
    expected_inter = [
        (1, 2, "inter", 2, 1),
        (0, 1, "inter", 1, 2),
        (0, 2, "inter", 1, 3),
    ]
    assert_rows_equal(
        run("ranked_zone_flows", trips=trips), expected_intra + expected_inter
    )


def test_rejection_reason_is_first_failed_rule(run):
    trips = [
        make_trip_between(A, A, 179),
        make_trip_between(A, B, None),
        make_trip_between(A, B, 21601),
        make_trip_between(0.0, 0.0),
    ]
    trips += [
        make_trip_between(NAN, NAN),
        make_trip_between(A, 40.8501),
        make_trip_between(40.63, 40.85, 180),
        make_trip_between(A, B, 21600),
    ]
    expected = [("duration", 3, 0.375), ("stationary", 1, 0.125)]
    expected += [("outside_box", 2, 0.25), ("kept", 2, 0.25)]
    assert_rows_equal(run("trip_rejection_counts", trips=trips), expected)


def test_duration_envelope_selects_min_duration_not_max_speed(run):
    trips = [
        make_trip_between(40.7, 40.71, 200, id="a"),
        make_trip_between(40.7, 40.71, 200, id="Z"),
    ]
    trips += [
        make_trip_between(40.7, 40.7115, 207, id="b"),
        make_trip_between(40.7, 40.708, 360, id="c"),
    ]
    expected = [
        (0, 3, 200, log(200), "Z", 20 * KM),
        (-1, 1, 360, log(360), "c", 8 * KM),
    ]
    assert_rows_equal(run("duration_envelope", trips=trips), expected)


def test_features_are_summarized_for_train_and_test_splits(run):
    day_durations = ((23, 200), (23, 800), (24, 700), (25, 9000))
    trips = [
        make_trip_between(A, B, duration, pickup_datetime=june_datetime(day))
        for day, duration in day_durations
    ]
    weather = [
        make_weather_reading(1, "6/23/2016 12:00"),
        make_weather_reading(2, "6/24/2016 12:00", temperature=25.0),
    ]
    summary_df = run("holdout_feature_summary", trips=trips, weather=weather)
    expected = [
        ("train", "trip_duration", 2, 500.0, 300.0, 200.0, 800.0),
        ("train", "temperature", 2, 20.0, 0.0, 20.0, 20.0),
        ("test", "trip_duration", 1, 700.0, 0.0, 700.0, 700.0),
        ("test", "temperature", 1, 25.0, 0.0, 25.0, 25.0),
    ]
    assert summary_df.count() == 20
    assert_rows_equal(
        summary_df.filter("feature IN ('trip_duration', 'temperature')"), expected
    )


def test_pickup_cell_on_zone_boundary_has_one_row_per_zone(run):
    trips = [
        make_trip_between(40.75, A),
        make_trip_between(40.751, A),
        make_trip_between(40.752, A),
        make_trip_between(40.749, A),
    ]
    expected = [(-18911, 10432, 1, 1), (-18911, 10432, 2, 2), (-18911, 10431, 1, 1)]
    assert_rows_equal(run("pickup_zone_grid", trips=trips), expected)


def test_dropoff_grids_group_by_pickup_and_dropoff_zone_separately(run):
    expected = [("pickup", -18911, 10424, 0, 2), ("pickup", -18911, 10424, 2, 1)]
    expected += [("dropoff", -18911, 10424, 1, 3)]
    assert_rows_equal(
        run(
            "dropoff_zone_grids",
            trips=[
                make_trip_between(A, B),
                make_trip_between(A, B),
                make_trip_between(C, B),
            ],
        ),
        expected,
    )


def test_distance_bins_are_negative_below_one_kilometer(run):
    trips = [
        make_trip_between(40.7, 40.708, 403),
        make_trip_between(40.7, 40.708, 404),
        make_trip_between(40.7, 40.71, 404),
    ] * 2
    assert_rows_equal(
        run("distance_duration_grid", trips=trips),
        [(-1, 23, 2), (-1, 24, 2), (0, 24, 2)],
    )
