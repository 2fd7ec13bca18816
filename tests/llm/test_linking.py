"""Test connected components and bucketed linking against brute-force implementations."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from curbline.llm import linking
from curbline.llm.components import Components
from curbline.llm.rows import with_offsets
from curbline.runtime.frames import create_small_df
from curbline.runtime.workspace import Scratch
from tests.llm.support import brute_force_groups, reference_connected_components


@pytest.fixture
def scratch(spark):
    with Scratch(spark, "test") as scratch_dir:
        yield scratch_dir


def link_by_value(spark, scratch, members, reach):
    """Link (bucket, node, value) rows in a bucket whose values differ by at most ``reach``."""
    df = create_small_df(spark, members, "bucket long, node long, value long")
    components = linking.find_components_in_buckets(
        df.withColumn("priority", lit(0)),
        lit(True),
        lambda nodes: df.join(nodes, "node").select("node", "value"),
        lambda left, right: F.abs(left - right) <= reach,
        scratch,
    )
    return dict(components.label(df.select("node")).collect())


@pytest.mark.usefixtures("no_broadcast")
def test_incremental_components_handle_paths_stars_cycles_and_nulls(spark, scratch):
    shuffled = random.Random(1).sample(range(100, 160), 60)
    edges = [(n, n + 1) for n in range(60)] + list(zip(shuffled, shuffled[1:]))
    edges += [(250, n) for n in range(200, 300)]
    bridges = [(299, 130), (70, 71), (71, 70)]
    components = Components(scratch)
    for edge_batch in (edges + [(None, 5), (None, 99)], bridges):
        components.link(create_small_df(spark, edge_batch, "a long, b long"))
    actual = dict(components.label(spark.range(300), "id").collect())
    assert actual == reference_connected_components(range(300), edges + bridges)


def test_skewed_buckets_match_brute_force(spark, scratch):
    rng = random.Random(2)
    members = [(min(node // 4, 5), node, rng.randrange(2000)) for node in range(300)]
    expected = brute_force_groups(
        dict(enumerate(members)), lambda a, b: a[0] == b[0] and abs(a[2] - b[2]) <= 4
    )
    assert link_by_value(spark, scratch, members, reach=4) == expected


def test_large_bucket_of_near_duplicates_needs_few_comparisons(
    spark, scratch, monkeypatch
):
    original_pairs, pair_counts = linking._pairs, []

    def pairs_spy(*args):
        pairs = original_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(linking, "_pairs", pairs_spy)
    components = link_by_value(
        spark, scratch, [(0, node, 0) for node in range(5000)], reach=0
    )
    assert set(components.values()) == {0}
    assert sum(pair_counts) < 6 * 5000


def test_offsets_accumulate_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with Scratch(spark, "test") as uncoalesced_scratch:
        offsets = with_offsets(
            spark.range(100), desc("id"), col("id"), uncoalesced_scratch
        ).collect()
    assert dict(offsets) == {n: sum(range(n + 1, 100)) for n in range(100)}
