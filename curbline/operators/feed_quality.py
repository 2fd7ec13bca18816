"""Data quality checks on the raw meter feed for issues that the cleaning rules do not cover."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnan,
    isnotnull,
    isnull,
    lit,
    timestamp_diff,
    try_multiply,
    when,
)

from curbline.schemas import COORDINATES, TRIP_COLUMNS


def summarize_feed_quality(trips: DataFrame) -> DataFrame:
    """Count rows, exact duplicates, conflicting ids and failures of each quality check per vendor.

    Aggregates by distinct row, then by id, then by vendor. Each step partially aggregates before
    its shuffle, so a record or id repeated millions of times does not cause task skew.
    """
    checks = _row_quality_checks()
    copies = col("copies")
    distinct_rows = trips.groupBy(*TRIP_COLUMNS).agg(count("*").alias("copies"))
    id_stats = distinct_rows.groupBy("vendor_id", "id").agg(
        F.sum(copies).alias("row_count"),
        count("*").alias("versions"),
        *(
            F.sum(when(failed, copies).otherwise(0)).alias(name)
            for name, failed in checks.items()
        ),
    )
    return id_stats.groupBy("vendor_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(col("row_count") - col("versions")).alias("resent_rows"),
        count_if(col("versions") > 1).alias("conflicting_ids"),
        *(F.sum(name).alias(name) for name in checks),
    )


def _row_quality_checks() -> dict[str, Column]:
    missing_flags = [*map(isnull, TRIP_COLUMNS), *map(isnan, COORDINATES)]
    elapsed_micros = timestamp_diff(
        "MICROSECOND", "pickup_datetime", "dropoff_datetime"
    )
    # A duration that overflows when converted to microseconds becomes null and counts as a mismatch.
    reported_micros = try_multiply("trip_duration", lit(1_000_000))
    is_comparable = elapsed_micros.isNotNull() & isnotnull("trip_duration")
    return {
        "incomplete_rows": reduce(or_, missing_flags),
        "clock_mismatches": is_comparable & ~elapsed_micros.eqNullSafe(reported_micros),
        "empty_rides": col("passenger_count") <= 0,
    }
