"""Build the feature table for the trip duration models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    dayofmonth,
    inline,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    when,
)

from curbline.functions.calendar import (
    CALENDAR_FEATURES,
    CalendarMode,
    calendar_features,
)
from curbline.functions.measures import log_km, trip_count
from curbline.operators.hourly import with_pickup_hour
from curbline.operators.joins import join_lookup
from curbline.operators.weather import first_reading_per_hour, is_complete_reading
from curbline.runtime.workspace import materialize
from curbline.schemas import COORDINATES, TRIP_COLUMNS, WEATHER_MEASURES

TRAIN = "train"
TEST = "test"
FIRST_TEST_DAY = 24

NUMERIC_FEATURES = ("passenger_count", *COORDINATES, *WEATHER_MEASURES)
WEEKLY_FEATURES = (
    "day_of_week",
    "part_of_day",
    "weekend_or_weekday",
    "weekday_rush_hour",
)
# Features used by both models. Day of month is excluded because test days never occur in training.
MODEL_FEATURES = (*NUMERIC_FEATURES, *WEEKLY_FEATURES)
DISTANCE_FEATURES = (*MODEL_FEATURES, "log_great_circle")
WIDE_FEATURES = (
    *NUMERIC_FEATURES,
    "day_of_month",
    *WEEKLY_FEATURES,
    "log_great_circle",
)


def holdout(pickup_time: Column, cutoff: int | date = FIRST_TEST_DAY) -> Column:
    """Assign pickups before the cutoff to ``train`` and the rest to ``test``.

    The cutoff is a day of the month, or a date if the trips span several months.
    """
    day = (
        pickup_time.cast("date")
        if isinstance(cutoff, date)
        else dayofmonth(pickup_time)
    )
    return when(day < lit(cutoff), TRAIN).otherwise(TEST)


def build_feature_table(
    cleaned_trips: DataFrame,
    weather: DataFrame,
    calendar: CalendarMode = CalendarMode.ACTUAL,
    cutoff: int | date = FIRST_TEST_DAY,
) -> DataFrame:
    """Return the features, target and split for each cleaned trip with complete model inputs.

    Weather, calendar features and the split are computed once per hour, then joined to the trips.
    """
    hour = col("pickup_hour")
    readings = first_reading_per_hour(weather).filter(is_complete_reading())
    hourly_features = readings.select(hour, *WEATHER_MEASURES).withColumns(
        _calendar_and_holdout_columns(hour, calendar, cutoff)
    )
    trips = with_pickup_hour(cleaned_trips.select(*TRIP_COLUMNS))
    return _select_feature_columns(
        join_lookup(trips, materialize(hourly_features), ["pickup_hour"], "inner")
    )


def build_features_from_enriched(
    enriched: DataFrame,
    calendar: CalendarMode = CalendarMode.ACTUAL,
    cutoff: int | date = FIRST_TEST_DAY,
) -> DataFrame:
    """Build the feature table from cleaned trips that are already enriched with weather."""
    derived_cols = _calendar_and_holdout_columns(
        col("pickup_datetime"), calendar, cutoff
    )
    return _select_feature_columns(
        enriched.filter(is_complete_reading()).withColumns(derived_cols)
    )


def _calendar_and_holdout_columns(
    timestamp: Column, calendar: CalendarMode, cutoff: int | date
) -> dict[str, Column]:
    return {
        **calendar_features(timestamp, calendar),
        "holdout": holdout(timestamp, cutoff),
    }


def _select_feature_columns(trips: DataFrame) -> DataFrame:
    return trips.filter(isnotnull("passenger_count")).select(
        "id",
        "pickup_datetime",
        "passenger_count",
        *COORDINATES,
        "trip_duration",
        *WEATHER_MEASURES,
        *CALENDAR_FEATURES,
        log_km().alias("log_great_circle"),
        "holdout",
    )


def summarize_holdout_split(features: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and range of the target and numeric features per split."""
    summaries = (
        struct(
            lit(name).alias("feature"),
            trip_count(),
            avg(name).alias("mean_value"),
            stddev_pop(name).alias("stddev_value"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in ("trip_duration", "log_great_circle", *NUMERIC_FEATURES)
    )
    split_stats = features.groupBy("holdout").agg(array(*summaries).alias("summaries"))
    return split_stats.select("holdout", inline("summaries"))
