import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id

from curbline.functions.zones import Zones
from curbline.operators import cleaning, distance, distribution, flows, joins, profiles
from curbline.operators.weather import attach_weather, left_join_weather
from curbline.runtime.frames import create_small_df
from curbline.sources import layouts
from tests.support import (
    NAN,
    assert_rows_equal,
    make_table_df,
    june_datetime,
    get_query_plan,
    make_trip,
    make_trips_df,
)

THREE_ZONES = Zones.of([(0, 0.0, 0.0), (1, 1.0, 0.0), (2, 2.0, 0.0)])


def ids(df):
    return sorted(row.id for row in df.collect())


def make_trips_with_durations(spark, *durations):
    return make_trips_df(
        spark, [make_trip(trip_duration=duration) for duration in durations]
    )


def test_cleaning_rules_individually_and_combined(spark):
    trips = make_trips_df(
        spark,
        [
            make_trip(
                id="edge",
                trip_duration=180,
                pickup_longitude=-74.03,
                dropoff_latitude=40.85,
            ),
            make_trip(id="far", pickup_latitude=NAN),
            make_trip(id="long", trip_duration=21601),
            make_trip(id="north", dropoff_longitude=-73.99, passenger_count=0),
            make_trip(id="still", dropoff_longitude=-73.99, dropoff_latitude=40.73),
        ],
    )
    assert ids(cleaning.filter_duration(trips)) == ["edge", "far", "north", "still"]
    assert ids(cleaning.filter_non_stationary(trips)) == [
        "edge",
        "far",
        "long",
        "north",
    ]
    assert ids(cleaning.filter_bounding_box(trips)) == [
        "edge",
        "long",
        "north",
        "still",
    ]
    assert ids(cleaning.clean_trips(trips)) == ["edge", "north"]
    custom_rules = cleaning.CleaningRules(min_duration=200, max_duration=30000)
    assert ids(trips.transform(cleaning.clean_trips, custom_rules)) == ["long", "north"]


@pytest.fixture
def trips_and_weather(spark):
    trips = [
        make_trip(id="noon"),
        make_trip(id="night", pickup_datetime=june_datetime(1, 3)),
    ]
    weather = [
        (9, "6/1/2016 12:00", 25.0, 1010.0, 0.0),
        (4, "6/1/2016 12:00", None, None, None),
    ]
    return make_trips_df(spark, trips), make_table_df(spark, "weather", weather)


def test_attach_weather_uses_first_reading_even_if_null(trips_and_weather):
    enriched_df = attach_weather(*trips_and_weather).select(
        "id", "temperature", "has_weather"
    )
    assert_rows_equal(enriched_df, [("noon", None, True), ("night", None, False)])
    assert ids(attach_weather(*trips_and_weather, on_missing="drop")) == ["noon"]
    assert ids(left_join_weather(*trips_and_weather)) == ["night", "noon", "noon"]


def test_attach_weather_raises_on_missing_reading_in_fail_mode(trips_and_weather):
    trips, weather = trips_and_weather
    assert (
        attach_weather(trips.filter("id = 'noon'"), weather, on_missing="fail").count()
        == 1
    )
    with pytest.raises(PySparkException, match="No weather reading for trip night"):
        attach_weather(trips, weather, on_missing="fail").count()


def test_constant_durations_fall_in_middle_bin(spark):
    trips = make_trips_with_durations(spark, *[2900] * 7)
    histogram = distribution.duration_histogram(trips).orderBy("bin_no").collect()
    assert [row.trip_count for row in histogram] == [0] * 15 + [7] + [0] * 14
    assert histogram[0].lower_edge == pytest.approx(math.log(2900) - 0.5)
    expected_stats = (7, math.log(2900), 0.0, None, 15, 2900 * math.exp(1 / 60))
    assert_rows_equal(distribution.compute_duration_stats(trips), [expected_stats])


def test_duration_on_bin_edge_falls_in_upper_bin(spark):
    histogram = distribution.duration_histogram(
        make_trips_with_durations(spark, 200, 400, 800, 1600)
    )
    assert sorted(row.bin_no for row in histogram.collect() if row.trip_count) == [
        0,
        10,
        20,
        29,
    ]


def test_weekly_cycle_has_no_dips_for_constant_durations(spark):
    trips = [
        make_trip(pickup_datetime=june_datetime(day))
        for day in range(1, 31)
        for _ in range(day * 7 % 31)
    ]
    days = profiles.weekly_cycle(make_trips_df(spark, trips)).collect()
    assert [day.is_dip for day in days] == [False] * 30


def test_power_law_fit_requires_two_distinct_distances(spark):
    constant_distance_df = make_trips_with_durations(spark, *range(300, 337))
    assert_rows_equal(
        distance.fit_power_law(constant_distance_df), [(37, None, None, None)]
    )
    constant_duration_df = make_trips_df(
        spark, [make_trip(), make_trip(dropoff_latitude=40.8)]
    )
    assert_rows_equal(
        distance.fit_power_law(constant_duration_df), [(2, 0.0, math.log(600), None)]
    )


@pytest.fixture
def few_flows(spark):
    pairs = create_small_df(
        spark, [(0, 1), (1, 0), (0, 0)], "pickup_zone int, dropoff_zone int"
    )
    return flows.count_undirected_flows(flows.count_directed_flows(pairs), THREE_ZONES)


def test_undirected_flows_sum_both_directions_and_include_zero_counts(few_flows):
    assert_rows_equal(
        few_flows, [(0, 0, 1), (0, 1, 2), (0, 2, 0), (1, 1, 0), (1, 2, 0), (2, 2, 0)]
    )


def test_flow_totals_raise_on_trip_count_mismatch(few_flows):
    with pytest.raises(PySparkException, match="hold 3 trips, not 4"):
        flows.compute_flow_totals(few_flows, expected_trips=4).collect()


def test_load_layout_rejects_missing_or_oversized_layouts(spark):
    centers = make_table_df(
        spark, "zone_centers", [("a", n, 1.0, 2.0) for n in range(3)]
    )
    with pytest.raises(ValueError, match="'b' has no centers"):
        layouts.load_layout(centers, "b")
    with pytest.raises(ValueError, match="More than 2"):
        layouts.load_layout(centers, "a", max_centers=2)


def test_flows_are_empty_without_layouts(spark):
    assert (
        flows.count_directed_flows_by_layout(
            make_trips_with_durations(spark, 600), {}
        ).collect()
        == []
    )


def test_broadcast_limit_accounts_for_string_length(spark, configure):
    configure(joins.BROADCAST_LIMIT_CONFIG_KEY, 1000)
    assert joins.fits_broadcast(create_small_df(spark, [("a",)] * 5, "key string"))
    assert not joins.fits_broadcast(
        create_small_df(spark, [("a" * 500,)] * 5, "key string")
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.range(3000).selectExpr(
        "id", "if(id < 1000, 7, if(id < 2000, null, id)) AS key"
    )
    lookup_rows = [(7, "a"), (7, "b"), (2500, "c"), (None, "d")]
    lookup_df = create_small_df(spark, lookup_rows, "key long, value string")
    joined_df = joins.join_lookup(facts_df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_rows_equal(joined_df, facts_df.join(lookup_df, "key", how).collect())


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_distributes_duplicate_rows_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    duplicates_df = spark.range(0, 6400, numPartitions=64).select(
        (col("id") * 0).alias("key")
    )
    joined_df = joins.join_lookup(duplicates_df, spark.range(1).toDF("key"), ["key"])
    rows_per_partition = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 6400
    assert max(rows_per_partition) < 6400 / 3
