"""Mix sources to target weights by upsampling and downsampling their documents.

Document sizes are summed per source to derive a target size and a sampling rate. Each document is
emitted ``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``. Sampling uses
a hash of the seed, id and text, so it is deterministic across reruns and task retries. Documents
are not shuffled unless there are too many sources to broadcast; then skewed sources are salted.

A null source is treated as its own source. A null text has size 0. Sources with size 0 or without a
positive weight produce no rows. Duplicate rows are all counted and get the same sampling decision.
Empty input gives empty output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from curbline.llm.rows import (
    text_or_empty,
    uniform_hash,
    unpack_row,
    pack_row,
    with_offsets,
)
from curbline.operators.joins import join_lookup
from curbline.runtime.workspace import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count() -> Column:
    """Count the words in ``text``."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def sampling_hash(seed: int = 0) -> Column:
    """Return the hash in [0, 1) that decides whether a document gets an extra copy."""
    return uniform_hash(seed, "doc_id", "text")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float = 1.0,
    max_repeats: float = 4.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute ``source_size``, ``target`` size and sampling ``rate`` for each ``source``.

    ``weights`` is a table of ``source`` and ``weight``, or numbers assigned round-robin to the
    sources in code point order, nulls last. A total of ``budget`` times the corpus size is
    allocated by weight. Each source is capped at ``max_repeats`` times its own size, and the excess
    is redistributed to the others by weight. ``size`` measures a document, in words by default.
    """
    size = word_count() if size is None else size
    with Scratch(docs.sparkSession, "mix") as scratch:
        source_sizes = docs.groupBy("source").agg(
            zeroifnull(F.sum(size)).alias("source_size")
        )
        sources = scratch.store(
            _with_weights(scratch.store(source_sizes), weights, scratch)
        )
        size_cap = col("source_size") * float(max_repeats)
        weighted_size = col("weight") * _solve_size_per_weight(
            sources, budget, size_cap
        )
        target = when(col("weight") > 0, least(size_cap, weighted_size)).otherwise(0.0)
        rate = zeroifnull(try_divide(target, "source_size"))
        return scratch.keep(
            sources.select(
                "source", "source_size", target.alias("target"), rate.alias("rate")
            )
        )


def allocate_copies(
    docs: DataFrame, plan: DataFrame, sample_value: Column | None = None
) -> DataFrame:
    """Annotate each document with ``copies`` and its source's ``source_size`` and ``target``."""
    output_columns = {name: col(name) for name in ("source_size", "target", "copies")}
    return unpack_row(_with_copy_counts(docs, plan, sample_value), **output_columns)


def mix_sources(
    docs: DataFrame, plan: DataFrame, sample_value: Column | None = None
) -> DataFrame:
    """Resample the documents at the plan's rates, leaving their columns unchanged."""
    allocated = _with_copy_counts(docs, plan, sample_value)
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unpack_row(allocated.select("row", exploded_copies))


def _with_copy_counts(
    docs: DataFrame, plan: DataFrame, sample_value: Column | None
) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("source").alias("key")
    keyed_docs = docs.select(
        pack_row(),
        join_key,
        (sampling_hash() if sample_value is None else sample_value).alias("draw"),
    )
    rates = plan.select(join_key, "source_size", "target", "rate")
    copies = expr("ifnull(floor(rate) + int(draw < rate - floor(rate)), 0)")
    return join_lookup(keyed_docs, rates, ["key"], salt_by=["draw"]).withColumn(
        "copies", copies
    )


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float], scratch: Scratch
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(col("source").alias("named")).agg(
            F.sum("weight").alias("weight")
        )
        joined = sources.join(
            source_weights, col("source").eqNullSafe(col("named")), "left"
        )
        return joined.withColumn("weight", col("weight").cast("double"))
    ranked = with_offsets(sources, asc_nulls_last("source"), lit(1), scratch)
    weight_index = (col("offset") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _solve_size_per_weight(
    sources: DataFrame, budget: float, size_cap: Column
) -> float:
    """Find the size per unit of weight by water-filling until no more sources reach their cap."""
    size_per_weight, prev_uncapped_count = 0.0, None
    while True:
        has_weight = col("weight") > 0
        is_uncapped = has_weight & (size_cap > col("weight") * size_per_weight)
        totals = sources.agg(
            F.sum("source_size").alias("corpus"),
            F.sum(when(has_weight & ~is_uncapped, size_cap).otherwise(0.0)).alias(
                "capped"
            ),
            F.sum(when(is_uncapped, col("weight"))).alias("open_weight"),
            count_if(is_uncapped).alias("open_sources"),
        ).first()
        if totals.open_sources in (0, prev_uncapped_count):
            return size_per_weight
        prev_uncapped_count = totals.open_sources
        size_per_weight = max(
            size_per_weight,
            (budget * totals.corpus - totals.capped) / totals.open_weight,
        )
