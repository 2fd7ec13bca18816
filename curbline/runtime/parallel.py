"""Concurrency and partitioning utilities."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod

T = TypeVar("T")

MIN_FIT_PARTITIONS = 8
ROWS_PER_FIT_PARTITION = 500_000


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(thread_name_prefix="curbline") as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def spread(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core for costly per-row work, shuffling only if needed."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory of the driver and executors, in bytes."""
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return sum(info.totalOnHeapStorageMemory() for info in executor_infos)


def get_fit_partition_count(row_count: int) -> int:
    """Return the default partition count for a seeded fit, independent of core and file counts."""
    return max(MIN_FIT_PARTITIONS, math.ceil(row_count / ROWS_PER_FIT_PARTITION))


def repartition_deterministically(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and sort so that row placement depends only on values and ``num_partitions``.

    MLlib generates random numbers by partition and row position. This layout makes seeded results
    reproducible regardless of how the input is stored, and lost partitions are recomputed
    identically. Duplicate rows are shuffled as counts and distributed round-robin, which avoids
    skew even if a third of all rows are identical.
    """
    salted_counts = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .selectExpr(
            "*", f"explode(sequence(0, least(_copies, {num_partitions}) - 1)) AS _turn"
        )
    )
    partition_id = pmod(F.hash(*df.columns) + col("_turn"), lit(num_partitions)).cast(
        "int"
    )
    explode_copies = expr(f"explode(sequence(_turn, _copies - 1, {num_partitions}L))")
    return (
        salted_counts.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions(*df.columns)
        .select("*", explode_copies)
        .select(*df.columns)
    )
