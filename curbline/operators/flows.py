"""Trip flow aggregations within and between zones.

Pickup and dropoff zones are computed per row, so no join is needed. All rankings and running sums
operate on aggregates, whose row count depends on the zones and date range, not on trip volume.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    count_if,
    desc,
    explode,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    percentile,
    row_number,
    struct,
    try_divide,
    when,
)

from curbline.functions.calendar import hour_start, part_of_day, weekday_rush_hour
from curbline.functions.geo import ENDS, Point
from curbline.functions.measures import (
    log_duration,
    total_trip_count,
    trip_count,
    trip_distance_km,
)
from curbline.functions.zones import Zones

ZONE_PAIR_COLUMNS = ("pickup_zone", "dropoff_zone")


def with_zones(trips: DataFrame, zones: Zones) -> DataFrame:
    """Add ``pickup_zone`` and ``dropoff_zone`` to clean trips, using the same centers for both."""
    return trips.withColumns(
        {f"{end}_zone": zones.zone_of(Point.of(end)) for end in ENDS}
    )


def count_directed_flows(zoned_trips: DataFrame) -> DataFrame:
    """Count trips per ordered zone pair. Pairs without trips are omitted."""
    return zoned_trips.groupBy(*ZONE_PAIR_COLUMNS).agg(trip_count())


def count_directed_flows_by_layout(
    trips: DataFrame, layouts: Mapping[str, Zones]
) -> DataFrame:
    """Count directed flows per layout in one scan, with each flow's share of its origin's trips."""
    zone_columns = {
        f"{end}_zone_{index}": zones.zone_by_batches(Point.of(end))
        for index, zones in enumerate(layouts.values())
        for end in ENDS
    }
    flow_schema = "struct<layout: string, pickup_zone: int, dropoff_zone: int>"
    flow_structs = (
        struct(lit(layout), f"pickup_zone_{index}", f"dropoff_zone_{index}").cast(
            flow_schema
        )
        for index, layout in enumerate(layouts)
    )
    origin_total = F.sum("trip_count").over(Window.partitionBy("layout", "pickup_zone"))
    # Pre-aggregate on the zone columns of all layouts before exploding to one row per layout.
    return (
        trips.withColumns(zone_columns)
        .groupBy(*zone_columns)
        .agg(trip_count())
        .select(
            "trip_count", inline(array(*flow_structs).cast(f"array<{flow_schema}>"))
        )
        .groupBy("layout", *ZONE_PAIR_COLUMNS)
        .agg(total_trip_count())
        .withColumn("origin_share", col("trip_count") / origin_total)
    )


def count_undirected_flows(directed_flows: DataFrame, zones: Zones) -> DataFrame:
    """Sum both directions for every pair ``zone_a <= zone_b``, zero-filling pairs without trips."""
    zone_numbers = lit(list(zones.numbers))
    zero_counts = (
        directed_flows.sparkSession.range(0, len(zones), numPartitions=1)
        .select(
            F.slice(zone_numbers, col("id").cast("int") + 1, len(zones)).alias("upward")
        )
        .select(get("upward", 0), explode("upward"), lit(0))
    )
    pair_counts = directed_flows.select(
        least(*ZONE_PAIR_COLUMNS).alias("zone_a"),
        greatest(*ZONE_PAIR_COLUMNS).alias("zone_b"),
        "trip_count",
    )
    return (
        pair_counts.union(zero_counts)
        .groupBy("zone_a", "zone_b")
        .agg(total_trip_count())
    )


def rank_flows(flows: DataFrame) -> DataFrame:
    """Rank undirected flows by descending trip count, separately for ``intra`` and ``inter``."""
    rank_window = Window.partitionBy("kind").orderBy(
        desc("trip_count"), "zone_a", "zone_b"
    )
    classified_flows = flows.select(
        "zone_a", "zone_b", _flow_kind().alias("kind"), "trip_count"
    )
    return classified_flows.withColumn("flow_rank", row_number().over(rank_window))


def compute_flow_totals(flows: DataFrame, expected_trips: int) -> DataFrame:
    """Sum ``intra``, ``inter`` and ``total`` trips, asserting the total is ``expected_trips``."""
    subtotals = (
        F.sum(when(_flow_kind() == kind, col("trip_count")).otherwise(0)).alias(kind)
        for kind in ("intra", "inter")
    )
    error_message = format_string(
        f"The flows hold %d trips, not {expected_trips}", "total"
    )
    return (
        flows.agg(*subtotals, F.sum("trip_count").alias("total"))
        .filter(assert_true(col("total") == expected_trips, error_message).isNull())
        .unpivot([], ["intra", "inter", "total"], "kind", "trip_count")
        .withColumn("share", try_divide("trip_count", lit(expected_trips)))
    )


def summarize_travel_times(zoned_trips: DataFrame) -> DataFrame:
    """Compute duration and distance statistics per zone pair and rush-hour flag.

    The median is exact. It is computed from a histogram of durations in whole seconds, with at most
    about 20,000 rows per group, so a hot zone pair never shuffles all its trips to one task.
    """
    group_keys = (*ZONE_PAIR_COLUMNS, "weekday_rush_hour")
    total_trips = F.sum("trip_count")
    return (
        zoned_trips.filter(isnotnull("pickup_datetime"))
        .withColumn("weekday_rush_hour", weekday_rush_hour("pickup_datetime"))
        .groupBy(*group_keys, "trip_duration")
        .agg(trip_count(), F.sum(trip_distance_km()).alias("total_km"))
        .groupBy(*group_keys)
        .agg(
            total_trip_count(),
            (F.sum(log_duration() * col("trip_count")) / total_trips).alias(
                "avg_log_duration"
            ),
            (F.sum("total_km") / total_trips).alias("avg_km"),
            percentile("trip_duration", 0.5, col("trip_count")).alias(
                "median_duration"
            ),
        )
    )


def compute_hourly_balance(zoned_trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per zone and hour, with cumulative net arrivals."""
    event_structs = (
        struct(
            col(f"{end}_zone").alias("zone_no"),
            col(f"{end}_datetime").alias("time"),
            lit(end == "dropoff").alias("arrives"),
        )
        for end in ENDS
    )
    is_arrival = col("arrives")
    cumulative_window = Window.partitionBy("zone_no").orderBy("hour_start")
    return (
        zoned_trips.filter(isnotnull("pickup_datetime") & isnotnull("dropoff_datetime"))
        .select(inline(array(*event_structs)))
        .withColumn("hour_start", hour_start("time"))
        .groupBy("zone_no", "hour_start")
        .agg(
            count_if(~is_arrival).alias("departures"),
            count_if(is_arrival).alias("arrivals"),
        )
        .withColumn(
            "running_balance",
            F.sum(col("arrivals") - col("departures")).over(cumulative_window),
        )
    )


def find_top_destinations(zoned_trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top destinations per pickup zone and part of day, with their share of trips."""
    origin_window = Window.partitionBy("pickup_zone", "part_of_day")
    rank = row_number().over(origin_window.orderBy(desc("trip_count"), "dropoff_zone"))
    return (
        zoned_trips.filter(isnotnull("pickup_datetime"))
        .groupBy(
            *ZONE_PAIR_COLUMNS, part_of_day("pickup_datetime").alias("part_of_day")
        )
        .agg(trip_count())
        .select(
            "pickup_zone",
            "part_of_day",
            rank.alias("destination_rank"),
            "dropoff_zone",
            "trip_count",
            (col("trip_count") / F.sum("trip_count").over(origin_window)).alias(
                "share"
            ),
        )
        .filter(col("destination_rank") <= top_n)
    )


def _flow_kind() -> Column:
    return when(col("zone_a") == col("zone_b"), "intra").otherwise("inter")
