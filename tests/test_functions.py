import csv
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from curbline.functions import calendar, text
from curbline.functions.calendar import CalendarMode
from curbline.functions.geo import Point, great_circle_km
from curbline.functions.zones import MAX_INLINE_CENTERS, Zones
from curbline.runtime.frames import create_small_df
from curbline.schemas import INT
from tests import brute_force
from tests.support import NAN, june_datetime


def apply_to_values(spark, column_fn, values, data_type):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def apply_to_timestamps(spark, column_fn, timestamps):
    return apply_to_values(spark, column_fn, timestamps, "timestamp_ntz")


def test_hour_key_truncates_to_hour_without_zero_padding(spark):
    timestamps = [june_datetime(4, 8, 59, 59), june_datetime(10, 0), None]
    assert apply_to_timestamps(spark, calendar.hour_key, timestamps) == [
        "6/4/2016 8:00",
        "6/10/2016 0:00",
        None,
    ]


def test_hour_start_preserves_null_timestamps(spark):
    timestamps = [june_datetime(4, 8, 59, 59), None, datetime(1969, 12, 31, 23, 30)]
    expected = [june_datetime(4, 8), None, datetime(1969, 12, 31, 23)]
    assert apply_to_timestamps(spark, calendar.hour_start, timestamps) == expected


def test_part_of_day_boundaries(spark):
    labels = apply_to_timestamps(
        spark,
        calendar.part_of_day,
        [june_datetime(1, h) for h in (6, 7, 11, 12, 16, 17)],
    )
    assert labels == [
        "night",
        "morning",
        "morning",
        "afternoon",
        "afternoon",
        "evening",
    ]


@pytest.mark.parametrize(
    ("kind", "weekend_hours", "rush_hours"),
    [(CalendarMode.ACTUAL, 192, 154), (CalendarMode.DAY_NUMBER, 48, 196)],
)
def test_calendar_modes_over_full_month(spark, kind, weekend_hours, rush_hours):
    timestamps = [
        june_datetime(day, hour) for day in range(1, 31) for hour in range(24)
    ]
    weekend_labels = apply_to_timestamps(
        spark, lambda ts: calendar.weekend_or_weekday(ts, kind), timestamps
    )
    rush_hour_labels = apply_to_timestamps(
        spark, lambda ts: calendar.weekday_rush_hour(ts, kind), timestamps
    )
    day_names = apply_to_timestamps(
        spark, lambda ts: calendar.day_of_week(ts, kind), timestamps
    )
    assert (weekend_labels.count("weekend"), rush_hour_labels.count("Rush Hour")) == (
        weekend_hours,
        rush_hours,
    )
    assert day_names == [ts.strftime("%A") for ts in timestamps]


@pytest.mark.parametrize(
    ("start", "end", "km"),
    [
        ((0.0, 0.0), (0.0, 1.0), 111.194927),
        ((0.0, 0.0), (180.0, 0.0), 20015.086796),
        ((-73.87, 40.78), (-73.79, 40.64), 16.964936),
        ((None, 40.78), (-73.79, 40.64), None),
        ((NAN, 40.78), (-73.79, 40.64), NAN),
    ],
)
def test_great_circle_distance_in_both_directions(spark, start, end, km):
    origin = Point.at(*start)
    destination = Point.at(*end)
    row = (
        spark.range(1)
        .select(
            great_circle_km(origin, destination), great_circle_km(destination, origin)
        )
        .first()
    )
    assert list(row) == pytest.approx([km, km], abs=1e-6, nan_ok=True)


@settings(max_examples=25, deadline=None, database=None)
@given(
    lines=st.lists(st.text('a ,"é', min_size=1, max_size=12), min_size=40, max_size=80)
)
def test_split_csv_matches_stdlib_reader(spark, lines):
    expected = [next(csv.reader([line])) for line in lines]
    assert apply_to_values(spark, text.split_csv, lines, "string") == expected


def test_parse_decimal_accepts_only_finite_decimal_literals(spark):
    valid = {"1": 1.0, "-.5": -0.5, "+7.": 7.0, "2e-3": 0.002}
    invalid = ["", ".", "-", "e", "1e", "1-2", "1.2.3", None]
    invalid += ["1d", "0x1p3", "NaN", "inf", "1e999", "1\n"]
    parsed = apply_to_values(spark, text.parse_decimal, [*valid, *invalid], "string")
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_integer_returns_null_on_overflow_or_malformed_input(spark):
    values = ["+007", "-2147483648", "2147483648", "1.0", "1e2", "\t1"]
    parsed = apply_to_values(
        spark, lambda value: text.parse_integer(value, INT), values, "string"
    )
    assert parsed == [7, -(2**31), None, None, None, None]


def test_parse_hour_key_requires_exact_format(spark):
    values = ["6/4/2016 8:00", "06/04/2016 08:00", "6/4/2016 8:51"]
    values += ["6/4/2016 8:00 ", "2/30/2016 8:00"]
    assert apply_to_values(spark, text.parse_hour_key, values, "string") == [
        june_datetime(4, 8),
        *[None] * 4,
    ]
    timestamps = apply_to_values(spark, text.parse_month_first_time, values, "string")
    assert timestamps == [
        june_datetime(4, 8),
        june_datetime(4, 8),
        june_datetime(4, 8, 51),
        None,
        None,
    ]


@pytest.mark.parametrize(
    "count", [1, 3, MAX_INLINE_CENTERS, MAX_INLINE_CENTERS + 1, 300]
)
def test_nearest_zone_with_many_ties(spark, count):
    rng = np.random.default_rng(count)
    centers = rng.integers(0, 9, (count, 2)) / 4
    points = rng.integers(0, 9, (400, 2)) / 4
    zones = Zones.of((10 * index - 5, *center) for index, center in enumerate(centers))
    points_df = create_small_df(
        spark, points.tolist(), "longitude double, latitude double"
    )
    actual = [row[0] for row in points_df.select(zones.zone_of(Point.of())).collect()]
    assert actual == (10 * brute_force.assign_clusters(points, centers) - 5).tolist()


def test_zone_can_have_multiple_centers(spark):
    zones = Zones.of([(1, 0.0, 0.0), (2, 1.0, 0.0), (1, 2.0, 0.0), (2, 1.0, 0.0)])
    result_df = spark.range(1).select(
        *(zones.zone_of(Point.at(x, 0.0)) for x in (0.0, 1.0, 2.0))
    )
    assert (len(zones), list(result_df.first())) == (3, [1, 2, 1])


@pytest.mark.parametrize("centers", [[], [(1, NAN, 0.0)]])
def test_zones_reject_empty_or_nan_centers(centers):
    with pytest.raises(ValueError, match="Zones need"):
        Zones.of(centers)
