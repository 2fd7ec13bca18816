"""Joins between trips and weather readings on the pickup hour.

A weather row matches an hour only if its ``obs_hour`` is exactly that hour's key, such as
``6/4/2016 8:00``. The join key is parsed to a timestamp on the smaller weather table to avoid
formatting a string for every trip.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from curbline.functions.numeric import is_finite
from curbline.functions.text import parse_hour_key
from curbline.operators.hourly import compute_hourly_totals, with_pickup_hour
from curbline.operators.joins import join_lookup
from curbline.schemas import WEATHER_MEASURES

OnMissing = Literal["flag", "drop", "fail"]


def hourly_readings(weather: DataFrame) -> DataFrame:
    """Parse ``obs_hour`` into the ``pickup_hour`` join key, dropping rows with an invalid key."""
    pickup_hour = parse_hour_key(col("obs_hour")).alias("pickup_hour")
    return weather.select(pickup_hour, "source_row", *WEATHER_MEASURES).filter(
        isnotnull("pickup_hour")
    )


def first_reading_per_hour(weather: DataFrame) -> DataFrame:
    """Return each hour's ``reading_count`` and first reading by ``source_row``, keeping nulls."""
    first_reading = F.min(struct("source_row", *WEATHER_MEASURES)).alias("first")
    return (
        hourly_readings(weather)
        .groupBy("pickup_hour")
        .agg(first_reading, count("*").alias("reading_count"))
        .select("pickup_hour", "first.*", "reading_count")
    )


def is_complete_reading() -> Column:
    """Return whether all three weather measures are finite."""
    has_temperature, has_pressure, has_precipitation = map(is_finite, WEATHER_MEASURES)
    return has_temperature & has_pressure & has_precipitation


def attach_weather(
    trips: DataFrame, weather: DataFrame, on_missing: OnMissing = "flag"
) -> DataFrame:
    """Add the pickup hour's first weather reading and ``has_weather`` without duplicating trips.

    ``on_missing`` controls whether an unmatched trip is flagged, is dropped or fails the job.
    """
    has_weather = isnotnull("reading_count")
    error_message = format_string(
        "No weather reading for trip %s in hour %s", "id", _pickup_hour_string()
    )
    filters = {
        "flag": lit(True),
        "drop": has_weather,
        # Assert inside a filter because Catalyst would prune an unused column.
        "fail": assert_true(has_weather, error_message).isNull(),
    }
    if on_missing not in filters:
        raise ValueError(
            f"on_missing must be one of {sorted(filters)}, not {on_missing!r}"
        )
    readings = first_reading_per_hour(weather).drop("source_row")
    return (
        join_lookup(with_pickup_hour(trips), readings, ["pickup_hour"])
        .filter(filters[on_missing])
        .select(*trips.columns, *WEATHER_MEASURES, has_weather.alias("has_weather"))
    )


def left_join_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join trips to all readings for their ``pickup_hour``. Unmatched trips appear once."""
    return join_lookup(
        with_pickup_hour(trips), hourly_readings(weather), ["pickup_hour"]
    )


def hourly_totals_with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join hourly trip totals to each hour's first weather reading."""
    return compute_hourly_totals(trips).join(
        first_reading_per_hour(weather), "pickup_hour", "left"
    )


def weather_coverage(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Count trips per pickup hour and flag missing, incomplete or duplicate weather readings."""
    status = (
        when(isnull("reading_count"), "missing")
        .when(~is_complete_reading(), "incomplete")
        .when(col("reading_count") > 1, "repeated")
        .otherwise("ok")
    )
    return hourly_totals_with_weather(trips, weather).select(
        "pickup_hour",
        "trip_count",
        coalesce("reading_count", lit(0)).alias("reading_count"),
        col("source_row").alias("first_source_row"),
        status.alias("status"),
    )


def _pickup_hour_string() -> Column:
    return col("pickup_hour").cast("string")
