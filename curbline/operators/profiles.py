"""Trip duration by calendar period and weather. Trips without a pickup time are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_sub,
    dayofmonth,
    explode,
    hour,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from curbline.functions.calendar import CalendarMode, calendar_features, weekday_index
from curbline.functions.measures import total_trip_count
from curbline.functions.numeric import is_finite
from curbline.operators.hourly import (
    compute_hourly_totals,
    pooled_log_duration,
    pooled_speed,
)
from curbline.operators.weather import hourly_totals_with_weather

# Features whose values can differ between the two calendar modes.
CALENDAR_DEPENDENT_FEATURES = ("day_of_week", "weekend_or_weekday", "weekday_rush_hour")
# Tolerance for comparing means, since floating-point sums depend on summation order.
_FLOAT_TOLERANCE = 1e-11


def aggregate_duration_by(
    trips: DataFrame, *features: str, calendar: CalendarMode = CalendarMode.ACTUAL
) -> DataFrame:
    """Compute trip count, mean log duration and speed by calendar features or ``hour_of_day``."""
    return _aggregate_hourly_totals(
        _with_calendar_labels(compute_hourly_totals(trips), calendar), *features
    )


def duration_profiles(
    trips: DataFrame, calendar: CalendarMode = CalendarMode.ACTUAL
) -> DataFrame:
    """Compute a duration profile for each calendar feature in a single scan.

    ``sort_order`` is the chart order: days by number, weekdays from Tuesday, the rest by name.
    """
    sort_keys = {
        "day_of_month": dayofmonth("pickup_hour"),
        "day_of_week": weekday_index("pickup_hour", calendar),
    }
    profile_structs = [
        _profile_struct(name, label, sort_keys.get(name, lit(0)).alias("position"))
        for name, label in calendar_features("pickup_hour", calendar).items()
    ]
    sort_window = Window.partitionBy("profile").orderBy("position", "label")
    return (
        compute_hourly_totals(trips)
        .select("*", inline(array(*profile_structs)))
        .groupBy("profile", "label", "position")
        .agg(total_trip_count(), pooled_log_duration())
        .withColumn("sort_order", row_number().over(sort_window))
        .select("profile", "label", "sort_order", "trip_count", "avg_log_duration")
    )


def day_number_profiles(trips: DataFrame) -> DataFrame:
    """Compute duration profiles using the day-number calendar and count the trips it mislabels."""
    day_number_labels = calendar_features("pickup_hour", CalendarMode.DAY_NUMBER)
    actual_labels = calendar_features("pickup_hour", CalendarMode.ACTUAL)
    profile_structs = [
        _profile_struct(
            name,
            day_number_labels[name],
            (day_number_labels[name] != actual_labels[name]).alias("is_wrong"),
        )
        for name in CALENDAR_DEPENDENT_FEATURES
    ]
    mislabeled_count = F.sum(when(col("is_wrong"), col("trip_count")).otherwise(0))
    return (
        compute_hourly_totals(trips)
        .select("*", inline(array(*profile_structs)))
        .groupBy("profile", "label")
        .agg(
            total_trip_count(),
            pooled_log_duration(),
            mislabeled_count.alias("mislabeled_trips"),
        )
    )


def part_of_day_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Average log duration and temperature by part of day for trips with a weather reading."""
    trip_weight = when(is_finite("temperature"), col("trip_count"))
    avg_temperature = F.sum(trip_weight * col("temperature")) / F.sum(trip_weight)
    summary = (
        _with_calendar_labels(
            hourly_totals_with_weather(trips, weather).filter(
                isnotnull("reading_count")
            )
        )
        .groupBy("part_of_day")
        .agg(
            total_trip_count(),
            pooled_log_duration(),
            avg_temperature.alias("avg_temperature"),
        )
    )
    # An unpartitioned window is safe here because there are at most four rows.
    sort_order = row_number().over(Window.orderBy("part_of_day")).alias("sort_order")
    return summary.select("part_of_day", sort_order, *summary.columns[1:])


def rain_effect(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute duration and speed for ``wet``, ``dry`` and ``unknown`` hours by rush-hour flag."""
    rain_status = (
        when(~is_finite("precipitation"), "unknown")
        .when(col("precipitation") > 0, "wet")
        .otherwise("dry")
    )
    hourly_totals = _with_calendar_labels(
        hourly_totals_with_weather(trips, weather)
    ).withColumn("rain", rain_status)
    return _aggregate_hourly_totals(hourly_totals, "rain", "weekday_rush_hour")


def weekly_cycle(trips: DataFrame) -> DataFrame:
    """Compute daily mean log duration with its centered 7-day moving average and 7-day lag.

    ``is_dip`` flags a date whose value is below both adjacent dates. Rows are exploded by date
    offset and regrouped, which preserves gaps in the dates and avoids a global sort.
    """
    daily_stats = (
        compute_hourly_totals(trips)
        .groupBy(col("pickup_hour").cast("date").alias("date"))
        .agg(total_trip_count(), pooled_log_duration())
    )
    offset = col("offset")
    daily_mean = col("avg_log_duration")

    def get_value_at(day_offset: int, column: Column = daily_mean) -> Column:
        return F.max(when(offset == day_offset, column))

    def is_below_value_at(day_offset: int) -> Column:
        return (
            get_value_at(0) + _FLOAT_TOLERANCE < get_value_at(day_offset)
        ).eqNullSafe(True)

    return (
        daily_stats.withColumn("offset", explode(lit([-7, *range(-3, 4)])))
        .groupBy(date_sub("date", offset).alias("pickup_date"))
        .agg(
            get_value_at(0, col("trip_count")).alias("trip_count"),
            get_value_at(0).alias("avg_log_duration"),
            avg(when(offset.between(-3, 3), daily_mean)).alias("week_avg"),
            get_value_at(-7).alias("previous_week"),
            (is_below_value_at(-1) & is_below_value_at(1)).alias("is_dip"),
        )
        .filter(isnotnull("trip_count"))
    )


def _with_calendar_labels(
    hourly_totals: DataFrame, calendar: CalendarMode = CalendarMode.ACTUAL
) -> DataFrame:
    labels = calendar_features("pickup_hour", calendar)
    return hourly_totals.withColumns({**labels, "hour_of_day": hour("pickup_hour")})


def _aggregate_hourly_totals(hourly_totals: DataFrame, *keys: str) -> DataFrame:
    return hourly_totals.groupBy(*keys).agg(
        total_trip_count(), pooled_log_duration(), pooled_speed()
    )


def _profile_struct(name: str, label: Column, extra_field: Column) -> Column:
    return struct(
        lit(name).alias("profile"), label.cast("string").alias("label"), extra_field
    )
