import pandas as pd

from curbline.llm import sharding
from curbline.llm.sharding import shuffle_into_shards
from tests.llm.support import assert_columns_preserved, make_documents_df
from tests.support import assert_rows_equal

EDGE_CASE_ROWS = [(None, None), (None, ""), (1, "x" * 3_000_000)]


def collect_shard_assignments(docs_df, num_shards, **kwargs) -> pd.DataFrame:
    sharded_df = shuffle_into_shards(docs_df, num_shards, **kwargs).select(
        "shard", "slot", "doc_id", "text"
    )
    return sharded_df.toPandas().sort_values(["shard", "slot"], ignore_index=True)


def test_writes_each_row_once_to_balanced_shards_with_contiguous_slots(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(500)] + EDGE_CASE_ROWS * 2
    docs_df = make_documents_df(spark, rows)
    sharded_df = shuffle_into_shards(docs_df, 7, tmp_path, bucket_bytes=50_000)
    assert_rows_equal(sharded_df.select("doc_id", "text"), rows)
    assert_columns_preserved(sharded_df, docs_df, ["shard", "slot"])
    for shard, size in enumerate([73, 73, 72, 72, 72, 72, 72]):
        slots = pd.read_parquet(
            tmp_path / "shards" / f"shard={shard}", columns=["slot"]
        ).slot
        assert sorted(slots) == list(range(size))


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, monkeypatch):
    monkeypatch.setattr(sharding, "COPIES_PER_RUN", 300)
    docs_df = make_documents_df(
        spark, [(n, "unique") for n in range(2000)] + [(-1, "copy")] * 1000
    )
    assignments = collect_shard_assignments(docs_df, 4)
    assert assignments.equals(collect_shard_assignments(docs_df.repartition(5), 4))
    assert not assignments.equals(collect_shard_assignments(docs_df, 4, seed=1))
    assert (
        abs(
            assignments[assignments.text == "unique"]
            .doc_id.reset_index()
            .corr()
            .iloc[0, 1]
        )
        < 0.08
    )
    assert (
        (assignments.text == "copy")
        .groupby(assignments.index // 300)
        .sum()
        .between(70, 130)
        .all()
    )


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert collect_shard_assignments(
        make_documents_df(spark, EDGE_CASE_ROWS[:2]), 5
    ).iloc[:, :2].values.tolist() == [[0, 0], [1, 0]]
    assert collect_shard_assignments(make_documents_df(spark, []), 5).empty
