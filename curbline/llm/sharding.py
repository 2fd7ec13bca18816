"""Shuffle a corpus into shards of equal row counts using a two-pass external shuffle.

The first pass assigns rows to buckets by a seeded hash, with enough buckets for each to fit in
memory. The second pass applies a Fisher-Yates shuffle to each bucket and writes it. Concatenated,
the buckets form a uniform permutation of the corpus, which is split into shards.

The output depends only on the rows and settings, not on partitioning or task retries. Rows with
nulls get no special handling. Duplicate rows are preserved and shuffled independently. If there are
fewer rows than shards, the last shards are empty. Empty input produces an empty table.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from curbline.llm.rows import (
    row_hash,
    text_or_empty,
    unpack_row,
    pack_row,
    with_offsets,
)
from curbline.runtime.workspace import Scratch
from curbline.sinks.outputs import OutputFolder

RECORD_OVERHEAD_BYTES = 16
# Use several buckets per shard even for a small corpus, to maintain parallelism.
MIN_BUCKETS_PER_SHARD = 8
# Heavily duplicated rows are expanded across tasks in runs of this size to avoid skew.
COPIES_PER_RUN = 4096


def record_size() -> Column:
    """Estimate a document's size in bytes as its UTF-8 text length plus a fixed overhead."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    output_dir: str | None = None,
    seed: int = 0,
    bucket_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Write shuffled rows to ``shards/shard=N`` under ``output_dir`` and return the written table.

    Adds ``shard`` and ``slot``, the row's consecutive zero-based index within its shard. Shard row
    counts differ by at most one.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    fingerprint = struct(
        row_hash(docs, seed).alias("high"), row_hash(docs, ~seed).alias("low")
    )
    rows = docs.select(
        pack_row(), fingerprint.alias("identity"), record_size().alias("size")
    )
    with Scratch(docs.sparkSession, "shards") as scratch:
        copy_counts = scratch.store(
            rows.groupBy("identity", "size").agg(count("*").alias("copies"))
        )
        totals = copy_counts.selectExpr(
            "sum(copies)", "sum(copies * size)", "max(copies)"
        ).first()
        total_rows, total_bytes, max_copies = (value or 0 for value in totals)
        buckets = max(
            math.ceil(total_bytes / bucket_bytes), MIN_BUCKETS_PER_SHARD * num_shards
        )
        bucket_counts = (
            _assign_buckets(_explode_copies(copy_counts), buckets)
            .groupBy("bucket")
            .count()
        )
        offsets = with_offsets(
            scratch.store(bucket_counts), col("bucket"), col("count"), scratch
        )
        offsets = scratch.keep(offsets)

    if max_copies > 1:
        dedup_aggs = [any_value("row").alias("row"), count("*").alias("copies")]
        rows = _explode_copies(rows.groupBy("identity").agg(*dedup_aggs))
    else:
        rows = rows.withColumn("copy", lit(0).cast("long"))
    shuffled = _shuffle_buckets(_assign_buckets(rows, buckets), offsets, seed)
    sharded = unpack_row(shuffled, **_shard_and_slot(total_rows, num_shards))
    sorted_rows = sharded.sortWithinPartitions("shard", "slot")
    return OutputFolder(docs.sparkSession, output_dir).table(
        "shards", sorted_rows, ["shard"]
    )


def _explode_copies(copy_counts: DataFrame) -> DataFrame:
    """Expand each row into ``copies`` rows, indexed by ``copy``."""
    runs = copy_counts.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {COPIES_PER_RUN}L)) AS run"
    )
    rebalanced = runs.filter("run = 0").union(
        runs.filter("run > 0").repartition("identity", "run")
    )
    run_end_sql = f"least(run + {COPIES_PER_RUN}, copies) - 1"
    return rebalanced.selectExpr("*", f"explode(sequence(run, {run_end_sql})) AS copy")


def _assign_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    shuffle_key = xxhash64("identity", "copy")
    return rows.withColumns(
        {"lot": shuffle_key, "bucket": pmod(shuffle_key, lit(buckets))}
    )


def _shuffle_buckets(bucketed: DataFrame, offsets: DataFrame, seed: int) -> DataFrame:
    """Shuffle each bucket and assign every row its ``position`` in the global permutation."""

    def shuffle_bucket(bucket: pa.Table, bucket_offset: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed % 2**64, bucket_offset["bucket"][0].as_py()])
        # Input order is nondeterministic, so sort before the Fisher-Yates shuffle.
        indices = np.argsort(bucket["lot"].to_numpy())
        rng.shuffle(indices)
        positions = bucket_offset["offset"][0].as_py() + np.arange(len(indices))
        return pa.table({"row": bucket["row"].take(indices), "position": positions})

    schema = StructType([bucketed.schema["row"], StructField("position", LongType())])
    buckets = bucketed.select("bucket", "lot", "row").groupBy("bucket")
    return buckets.cogroup(offsets.groupBy("bucket")).applyInArrow(
        shuffle_bucket, schema
    )


def _shard_and_slot(rows: int, num_shards: int) -> dict[str, Column]:
    """Split positions into contiguous shards. The first ``remainder`` shards get one extra row."""
    base_size, remainder = divmod(rows, num_shards)
    shard_sql = (
        f"if(position < {remainder * (base_size + 1)}, position div {base_size + 1},"
        f" (position - {remainder}) div {max(base_size, 1)})"
    )
    slot_sql = f"position - {shard_sql} * {base_size} - least({shard_sql}, {remainder})"
    return {"shard": expr(shard_sql).cast("int"), "slot": expr(slot_sql)}
