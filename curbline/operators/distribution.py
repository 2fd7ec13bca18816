"""Histograms, summary statistics and quantiles of trip duration.

Cleaned durations are whole seconds within fixed bounds, so one scan reduces any number of trips to
a frequency table of about twenty thousand rows, from which exact statistics are computed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_entries,
    max_by,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
)

from curbline.functions.measures import log_duration, total_trip_count, trip_count
from curbline.functions.numeric import has_multiple_values

HISTOGRAM_BINS = 30
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY per group.
QUANTILE_ACCURACY = 2000
# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
_BIN_EDGE_TOLERANCE = 1e-11


def duration_histogram(trips: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram over the range of log duration, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If all durations
    are equal, the range is padded by 0.5 on each side.
    """
    bin_counts = (
        _bin_durations(trips, num_bins)
        .groupBy("overall", "bin_no")
        .agg(total_trip_count())
    )
    count_map = map_from_entries(collect_list(struct("bin_no", "trip_count")))
    bin_no = col("bin_no")
    return (
        bin_counts.groupBy("overall")
        .agg(count_map.alias("counts"))
        .withColumn("bin_no", explode(sequence(lit(0), lit(num_bins - 1))))
        .select(
            bin_no,
            _bin_edge(bin_no, num_bins).alias("lower_edge"),
            _bin_edge(bin_no + 1, num_bins).alias("upper_edge"),
            coalesce(try_element_at("counts", bin_no), lit(0)).alias("trip_count"),
        )
    )


def compute_duration_stats(
    trips: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute the population mean, standard deviation, skewness and modal bin of log duration."""
    deviation = log_duration() - col("overall.mean")
    bin_stats = (
        _bin_durations(trips, num_bins)
        .groupBy("overall", "bin_no")
        .agg(
            total_trip_count(),
            F.sum(col("trip_count") * deviation**2).alias("squares"),
            F.sum(col("trip_count") * deviation**3).alias("cubes"),
        )
    )
    has_variance = F.max("overall.varies")
    stddev = sqrt(F.sum("squares") / F.sum("trip_count"))
    peak_sort_key = struct("trip_count", -col("bin_no"))
    midpoint = _bin_edge(col("bin_no") + 0.5, num_bins)
    return bin_stats.agg(
        total_trip_count(),
        F.max("overall.mean").alias("mean_log"),
        when(~has_variance, 0.0).otherwise(stddev).alias("stddev_log"),
        when(has_variance, F.sum("cubes") / F.sum("trip_count") / stddev**3).alias(
            "skew_log"
        ),
        max_by("bin_no", peak_sort_key).alias("peak_bin"),
        exp(max_by(midpoint, peak_sort_key)).alias("peak_seconds"),
    )


def compute_duration_quantiles(
    trips: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Count trips exactly per group and estimate named duration quantiles with a mergeable sketch."""
    estimates = percentile_approx(
        "trip_duration", list(quantiles.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (
        get("estimates", index).alias(name) for index, name in enumerate(quantiles)
    )
    return (
        trips.groupBy(*keys)
        .agg(trip_count(), estimates.alias("estimates"))
        .select(*keys, "trip_count", *quantile_cols)
    )


def _bin_durations(trips: DataFrame, num_bins: int) -> DataFrame:
    """Return the duration frequency table with ``bin_no`` and the ``overall`` range and mean."""
    frequencies = trips.groupBy("trip_duration").agg(trip_count())
    value = log_duration()
    padding = when(has_multiple_values(value), 0.0).otherwise(0.5)
    overall_stats = struct(
        (F.min(value) - padding).alias("low"),
        (F.max(value) + padding).alias("high"),
        (F.sum(value * col("trip_count")) / F.sum("trip_count")).alias("mean"),
        has_multiple_values(value).alias("varies"),
    )
    low = col("overall.low")
    high = col("overall.high")
    bin_no = floor((value - low) / (high - low) * num_bins + _BIN_EDGE_TOLERANCE).cast(
        "int"
    )
    return frequencies.withColumn(
        "overall", frequencies.agg(overall_stats).scalar()
    ).withColumn("bin_no", least(bin_no, lit(num_bins - 1)))


def _bin_edge(position: Column, num_bins: int) -> Column:
    fraction = position / num_bins
    return col("overall.low") * (1 - fraction) + col("overall.high") * fraction
