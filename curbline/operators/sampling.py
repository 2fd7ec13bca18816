"""Stratified sampling for scatter plots."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, rand, row_number

from curbline.operators.joins import join_lookup
from curbline.runtime.workspace import materialize

# Upper bound on the probability that prefiltering leaves a group with fewer rows than requested.
_UNDERSAMPLING_PROBABILITY = 1e-15


def sample_per_group(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows per non-null key and add a sampling ``weight``.

    Each row gets a random sort key, and the rows with the lowest values are selected. Rows very
    unlikely to be selected are filtered out before the shuffle (Meng, "Scalable Simple Random
    Sampling and Stratified Sampling", 2013), so only slightly more than ``sample_size`` rows per
    group are sorted.
    """
    margin = -math.log(_UNDERSAMPLING_PROBABILITY)
    expected_candidates = (
        sample_size + margin + math.sqrt(margin**2 + 2 * margin * sample_size)
    )
    group_sizes = materialize(df.groupBy(key).agg(count("*").alias("group_size")))
    group_window = Window.partitionBy(key)
    return (
        join_lookup(df.withColumn("ticket", rand(seed)), group_sizes, [key], "inner")
        .filter(col("ticket") * col("group_size") <= expected_candidates)
        .withColumn("place", row_number().over(group_window.orderBy("ticket")))
        .filter(col("place") <= sample_size)
        .select(
            *df.columns,
            (col("group_size") / count("*").over(group_window)).alias("weight")
        )
    )
