from collections import Counter

import pytest

from curbline.llm.mixing import allocate_copies, mix_sources, plan_mix
from curbline.runtime.frames import create_small_df
from tests.llm.support import assert_columns_preserved, make_documents_df
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, source string"


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 500, "é": 200, "￮": 0, "😀": 190, None: 100}
    docs = make_documents_df(
        spark, [(0, "w " * size, source) for source, size in sizes.items()], SCHEMA
    )
    # A budget of 1500 is split by weights 3, 1, 2, 3, 1, 2. Applying the caps 20, 0, 200 and then
    # 400 leaves 880 for the last two sources, where an even split would exceed the cap of 380.
    targets = {"B": 20.0, "a": 500.0, "é": 400.0, "￮": 0.0, "😀": 380.0, None: 200.0}
    plan = plan_mix(docs, (3, 1, 2), budget=1.5, max_repeats=2)
    assert_rows_equal(
        plan.drop("rate"),
        [(source, sizes[source], targets[source]) for source in sizes],
    )
    uncapped = plan_mix(docs, (3, 1, 2), budget=0.009).select("source", "target")
    assert_rows_equal(uncapped, zip(sizes, (3.0, 1.0, 2.0, 0.0, 1.0, 2.0)))


@pytest.mark.usefixtures("no_broadcast")
def test_copy_counts_match_sampling_rates_regardless_of_partitioning(spark):
    rows = [
        (n, "one two", ("web", "web", "web", "books", "spam")[n % 5])
        for n in range(10_000)
    ]
    docs = make_documents_df(spark, rows, SCHEMA)
    weights = create_small_df(
        spark, [("web", 9), ("books", 11)], "source string, weight int"
    )
    plan = plan_mix(docs, weights)
    assert_rows_equal(
        plan.select("source", "rate"), [("web", 0.75), ("books", 2.75), ("spam", 0.0)]
    )
    mixed = mix_sources(docs, plan)
    copy_counts = Counter(mixed.select("source", "doc_id").collect())
    repeats = {(source, n) for (source, _), n in copy_counts.items()}
    assert repeats == {("web", 1), ("books", 2), ("books", 3)}
    source_counts = Counter(source for source, _ in copy_counts.elements())
    assert dict(source_counts) == pytest.approx({"web": 4500, "books": 5500}, abs=120)
    repartitioned_mix = mix_sources(docs.repartition(3), plan)
    assert (
        Counter(repartitioned_mix.select("source", "doc_id").collect()) == copy_counts
    )
    assert_columns_preserved(mixed, docs)


def test_edge_case_rows(spark):
    rows = [(None, "a\xa0b c", None), (1, None, None), (2, "", "empty")]
    docs = make_documents_df(spark, rows + [(3, "w\n" * 200_000, "long")] * 2, SCHEMA)
    allocations = allocate_copies(docs, plan_mix(docs, [1], budget=5, max_repeats=2))
    expected = [(None, 2, 4.0, 2), (1, 2, 4.0, 2), (2, 0, 0.0, 0)]
    expected += [(3, 400_000, 800_000.0, 2)] * 2
    assert_rows_equal(
        allocations.select("doc_id", "source_size", "target", "copies"), expected
    )


def test_empty_input(spark):
    docs = make_documents_df(spark, [], SCHEMA)
    assert mix_sources(docs, plan_mix(docs, (3, 1, 2))).collect() == []
