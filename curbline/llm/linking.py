"""Cluster similar items from candidate buckets without generating all pairs in large buckets.

The connected components are identical to those from comparing every pair in every bucket. Pairs
that are already connected can be skipped, so the algorithm runs in passes. Each pass selects pivots
in every bucket, compares them with the bucket's members from other components, and drops them from
later passes. If few members lie outside a bucket's largest component, they all become pivots and
the bucket is resolved. Otherwise only a few are sampled, which is usually enough to merge a large
cluster of near duplicates. The number of pivots grows each pass until all buckets are resolved.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit, max_by, struct

from curbline.llm.components import Components
from curbline.llm.rows import uniform_hash
from curbline.operators.joins import broadcast_if_small
from curbline.runtime.workspace import Scratch

# The first pass resolves buckets with at most this many members outside their largest component.
# Each later pass multiplies the limit by the growth factor.
INITIAL_PIVOT_LIMIT = 6
PIVOT_LIMIT_GROWTH_FACTOR = 32
# Large buckets are salted into slices of about this size to spread the pivot join across tasks.
MEMBERS_PER_SLICE = 128


class CandidateFilter(NamedTuple):
    """A more selective prefilter whose feature columns are only worth computing for large buckets.

    ``describe`` computes those columns for the given nodes. ``passes`` must be true for every
    matching pair ``a`` and ``b``.
    """

    describe: Callable[[DataFrame], DataFrame]
    passes: Column


def find_components_in_buckets(
    members: DataFrame,
    may_link: Column,
    load_content: Callable[[DataFrame], DataFrame],
    is_match: Callable[[Column, Column], Column],
    scratch: Scratch,
    bucket_filter: Column | None = None,
    pair_filter: CandidateFilter | None = None,
) -> Components:
    """Find components by linking nodes that share a bucket and pass ``may_link`` and ``is_match``.

    ``members`` must have ``bucket``, ``node``, ``priority`` (highest for the most likely original)
    and any columns used by ``may_link``, a cheap predicate on two members aliased ``a`` and ``b``.
    ``load_content`` returns ``node`` and ``content`` for the given nodes, and ``is_match`` compares
    two ``content`` values. ``bucket_filter`` is an optional aggregate predicate that may prune
    buckets in which no pair satisfies ``may_link``.
    """
    components = Components(scratch)
    limit = INITIAL_PIVOT_LIMIT
    buckets = members.groupBy("bucket").agg(
        count("*").alias("total"),
        max_by("node", "priority").alias("lead"),
        (lit(True) if bucket_filter is None else bucket_filter).alias("promising"),
    )
    buckets = buckets.filter("total > 1 AND promising").selectExpr(
        "bucket", "total", "lead", "lead AS main", "total - 1 AS outsiders"
    )
    members = _with_pivots(
        components.label(members), scratch.store(buckets), limit, scratch
    )
    pairs = scratch.store(_pairs(members, may_link))
    paired_nodes = pairs.selectExpr("explode(array(a, b)) AS node")
    content = scratch.store(
        load_content(
            paired_nodes.union(
                _filter_pending_members(members).select("node")
            ).distinct()
        )
    )
    # Force a sort-merge join: near duplicates compress so well that Spark would underestimate
    # their size and broadcast them.
    content = content.hint("merge")
    while True:
        joined = pairs.join(content.toDF("a", "left"), "a").join(
            content.toDF("b", "right"), "b"
        )
        components.link(
            joined.filter(is_match(col("left"), col("right"))).select("a", "b")
        )
        pending = components.label(_filter_pending_members(members))
        buckets = scratch.store(_find_unresolved_buckets(pending))
        if buckets.isEmpty():
            return components
        limit *= PIVOT_LIMIT_GROWTH_FACTOR
        members = _with_pivots(pending, buckets, limit, scratch)
        if pair_filter is not None:
            features = scratch.store(
                pair_filter.describe(members.select("node").distinct())
            )
            # Later passes inherit the feature columns, so they only need to be joined once.
            members = members.join(broadcast_if_small(features), "node")
            may_link = may_link & pair_filter.passes
            pair_filter = None
        pairs = scratch.store(_pairs(members, may_link))


def select_group_representatives(
    items: DataFrame, keys: Sequence[str], components: Components, scratch: Scratch
) -> DataFrame:
    """Return ``keys`` and ``keeper`` (the component's minimum ``first``) for items with duplicates.

    Each row of ``items`` is a ``node`` that represents ``copies`` identical records.
    """
    labeled = components.label(items.select(*keys, "node", "first", "copies"))
    groups = labeled.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("total")
    )
    duplicate_groups = broadcast_if_small(
        scratch.store(groups.filter("total > 1").drop("total"))
    )
    representatives = labeled.join(duplicate_groups, "component").select(
        *keys, "keeper"
    )
    return broadcast_if_small(scratch.store(representatives))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that still contain more than one component."""
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("members"), F.max(struct("priority", "node")).alias("best")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.sum("members").alias("total"),
        F.max("best").node.alias("lead"),
        F.max(struct("members", "component")).component.alias("main"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
    )
    return buckets.filter("outsiders > 0")


def _with_pivots(
    members: DataFrame, buckets: DataFrame, limit: int, scratch: Scratch
) -> DataFrame:
    is_resolved = col("outsiders") <= limit
    # Sample by node hash so that buckets covering the same cluster mostly generate the same pairs.
    is_sampled = (
        uniform_hash(0, "node") * col("outsiders") < limit / INITIAL_PIVOT_LIMIT
    )
    is_pivot = expr("node = lead") | (
        expr("component != main") & (is_resolved | is_sampled)
    )
    flagged = members.join(broadcast_if_small(buckets), "bucket").withColumns(
        {
            "settled": is_resolved,
            "pivot": is_pivot,
            "slices": ceil(col("total") / MEMBERS_PER_SLICE),
        }
    )
    return scratch.store(flagged.drop("total", "lead", "main", "outsiders"))


def _filter_pending_members(members: DataFrame) -> DataFrame:
    return members.filter(~col("settled") & ~col("pivot"))


def _pairs(members: DataFrame, may_link: Column) -> DataFrame:
    explode_slices_expr = "explode(sequence(0, slices - 1)) AS slice"
    pivots = members.filter(col("pivot")).selectExpr("*", explode_slices_expr)
    salted = members.selectExpr("*", "pmod(xxhash64(node), slices) AS slice")
    needs_comparison = expr(
        "a.component != b.component AND (NOT b.pivot OR a.node < b.node)"
    )
    return (
        pivots.alias("a")
        .join(salted.alias("b"), ["bucket", "slice"])
        .filter(needs_comparison & may_link)
        .selectExpr("least(a.node, b.node) AS a", "greatest(a.node, b.node) AS b")
        .distinct()
    )
