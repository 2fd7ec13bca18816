"""Streaming trip aggregations. Late-arriving trips update the event-time window they belong to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, window

from curbline.functions.calendar import calendar_features, hour_start
from curbline.functions.measures import avg_log_duration, trip_count
from curbline.functions.zones import Zones
from curbline.operators.cleaning import DEFAULT_RULES, CleaningRules, outcome_counts
from curbline.operators.flows import ZONE_PAIR_COLUMNS, with_zones
from curbline.streaming.runner import StreamJob, StreamRunner


def monitor_rejections(
    trips: DataFrame, runner: StreamRunner, rules: CleaningRules = DEFAULT_RULES
) -> StreamJob:
    """Upsert raw trip counts per cleaning outcome into ``rejection_windows``.

    Counts cover one-hour windows that slide every 15 minutes.
    """
    counts = (
        trips.select("pickup_datetime", rules.outcome().alias("outcome"))
        .withColumn(
            "window_start", window("pickup_datetime", "1 hour", "15 minutes")["start"]
        )
        .groupBy("window_start")
        .agg(*outcome_counts())
        .withColumnRenamed("duration", "bad_duration")
    )
    return runner.upsert("rejection_windows", counts, ["window_start"])


def track_hourly_flows(
    clean_df: DataFrame, zones: Zones, runner: StreamRunner
) -> StreamJob:
    """Upsert trip counts per pickup hour and origin-destination zone pair into ``hourly_flows``."""
    keys = ["hour_start", *ZONE_PAIR_COLUMNS]
    flows = (
        with_zones(clean_df.filter(isnotnull("pickup_datetime")), zones)
        .withColumn("hour_start", hour_start("pickup_datetime"))
        .groupBy(*keys)
        .agg(trip_count())
    )
    return runner.upsert("hourly_flows", flows, keys)


def track_duration_profile(clean_df: DataFrame, runner: StreamRunner) -> StreamJob:
    """Upsert mean log duration per weekday, part of day and rush hour into ``duration_profile``."""
    keys = ["day_of_week", "part_of_day", "weekday_rush_hour"]
    profile = (
        clean_df.filter(isnotnull("pickup_datetime"))
        .withColumns(calendar_features("pickup_datetime"))
        .groupBy(*keys)
        .agg(
            trip_count(),
            avg_log_duration(),
            F.max("pickup_datetime").alias("latest_pickup"),
        )
    )
    return runner.upsert("duration_profile", profile, keys)
