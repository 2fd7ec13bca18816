"""Count word n-grams that occur more than once, using only built-in SQL functions.

A corpus has an n-gram per word, and a shuffled row costs far more than the hash it contains. So
each n-gram hash is packed with its line id into one long, and these are shuffled as arrays, one per
hash bucket. Sorting a bucket makes equal n-grams adjacent. Collisions between truncated hashes can
only increase a count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
    zeroifnull,
)

from curbline.llm.rows import uniform_hash
from curbline.runtime.session import temporary_settings
from curbline.runtime.workspace import Scratch

# Arrays are built in memory, so size tasks by n-gram count and its rough equivalent in stored text.
GRAMS_PER_TASK = 1_000_000
BYTES_PER_TASK = 4 * 1024 * 1024
_MAX_SKEW_FACTOR = 4
_MIN_BUCKETS = 1024
_BUCKETS_PER_TASK = 4
# N-grams frequent in a sample of this size could skew a bucket, so they are salted across all.
_NGRAM_SAMPLE_SIZE = 200_000
_FREQUENT_NGRAM_THRESHOLD = 3


def explode_ngrams(lines: DataFrame, width: int) -> DataFrame:
    """Return one row per n-gram hash (``gram``), including partial n-grams at both line ends."""
    word_exprs = ", ".join(f"get(words, at + {offset})" for offset in range(width))
    return (
        lines.withColumn("words", split("line", " "))
        .withColumn("at", expr(f"explode(sequence({1 - width}, size(words) - 1))"))
        .withColumn("gram", expr(f"xxhash64(at < 0, {word_exprs})"))
        .drop("line", "words", "at")
    )


def assign_node_ids(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize the lines and add a ``node`` id small enough to pack into a long with a hash."""
    lines = scratch.store(lines.withColumn("node", monotonically_increasing_id()))
    partition_id = shiftright("node", 33)
    row_index = col("node") % 2**33
    (max_row_index,) = lines.agg(zeroifnull(F.max(row_index))).first()
    return lines.withColumn("node", partition_id * (max_row_index + 1) + row_index)


def count_recurring_ngrams(lines: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """Return the ``count`` of recurring n-grams for each ``node`` that has any.

    ``lines`` must come from ``assign_node_ids``, with the words in ``line`` and the word count in
    ``length``.
    """
    spark = scratch.spark
    ngram_count = F.sum(col("length") + (width - 1)).alias("grams")
    # File splits follow the settings of the session that opened the files.
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(BYTES_PER_TASK)}
    ):
        partition_stats = lines.groupBy(spark_partition_id()).agg(
            ngram_count, F.max("node").alias("node")
        )
        aggs = F.sum("grams"), F.max("grams"), F.max("node")
        total_ngrams, max_partition_ngrams, max_node_id = partition_stats.agg(
            *map(zeroifnull, aggs)
        ).first()
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_ngrams / GRAMS_PER_TASK),
        )
        num_buckets = max(_MIN_BUCKETS, _BUCKETS_PER_TASK * num_tasks)
        frequent_ngrams = scratch.store(
            _sample_frequent_ngrams(lines, width, total_ngrams)
        )
        if max_partition_ngrams > _MAX_SKEW_FACTOR * GRAMS_PER_TASK:
            lines = lines.repartition(num_tasks, "node")
        flagged_ngrams = explode_ngrams(lines, width).join(
            broadcast(frequent_ngrams), "gram", "left"
        )
        recurring = _find_recurring_ngram_nodes(
            flagged_ngrams, num_buckets, max_node_id.bit_length()
        )
        settings = {
            "spark.sql.shuffle.partitions": str(num_tasks),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
                num_buckets + 1
            ),
        }
        return scratch.store(_count_by_node(recurring, num_buckets), settings)


def _sample_frequent_ngrams(
    lines: DataFrame, width: int, total_ngrams: int
) -> DataFrame:
    """Sample frequent n-grams to balance the buckets. N-grams missed here are still counted."""
    sampled_lines = lines.filter(
        uniform_hash(0, "node") * total_ngrams < _NGRAM_SAMPLE_SIZE
    )
    counts = explode_ngrams(sampled_lines, width).groupBy("gram").count()
    return counts.filter(col("count") >= _FREQUENT_NGRAM_THRESHOLD).selectExpr(
        "gram", "true AS common"
    )


def _find_recurring_ngram_nodes(
    ngrams: DataFrame, num_buckets: int, node_bits: int
) -> DataFrame:
    """Return each recurring n-gram's ``node``. ``common`` n-grams always recur, so need no hash."""
    packed = ngrams.selectExpr(
        f"pmod(if(common, xxhash64(gram, node), gram), {num_buckets}) AS pile",
        f"if(common, 0L, gram & {-1 << node_bits}L) | node AS item",
    )
    comparison_exprs = "0L", "get(items, at - 1)", "get(items, at + 1)"
    return (
        _piled(packed)
        # The generators ensure each array is sorted once, as primitive longs rather than objects.
        .selectExpr("explode(array(items)) AS items")
        .selectExpr("explode(array(sort_array(items))) AS items")
        .selectExpr("items", "posexplode(items) AS (at, item)")
        .filter(
            " OR ".join(
                f"shiftright(item ^ {other}, {node_bits}) = 0"
                for other in comparison_exprs
            )
        )
        .selectExpr(f"item & {(1 << node_bits) - 1}L AS node")
    )


def _count_by_node(nodes: DataFrame, num_buckets: int) -> DataFrame:
    """Count rows per node. A line's n-grams span many tasks, so map-side counts save few rows."""
    packed = nodes.selectExpr(
        f"node % {num_buckets} AS pile", f"int(node div {num_buckets}) AS item"
    )
    grouped = (
        _piled(packed)
        .selectExpr("pile", "explode(items) AS item")
        .groupBy("pile", "item")
    )
    return grouped.count().selectExpr(f"item * {num_buckets}L + pile AS node", "count")


def _piled(packed: DataFrame) -> DataFrame:
    return packed.groupBy("pile").agg(collect_list("item").alias("items"))
