from hashlib import sha256

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from curbline.llm.exact_dedup import deduplicate_stream
from tests.llm.support import make_documents_df
from tests.support import assert_rows_equal
from tests.test_streaming import simulate_crash_before_commit


@pytest.fixture
def take_in(spark, tmp_path):
    input_dir = str(tmp_path / "in box")

    def append_and_run(rows, **options):
        make_documents_df(spark, rows).coalesce(2).write.mode("append").parquet(
            input_dir
        )
        job = deduplicate_stream(spark, input_dir, tmp_path / "output", **options)
        return job.finish()

    return append_and_run


def select_dedup_columns(result):
    return result.select("doc_id", "keep_id", "group_size", "kept")


def test_state_persists_across_restarts_and_batch_replay(spark, tmp_path, take_in):
    original_conf = spark.conf.getAll
    take_in([(5, "a b"), (6, "a\t\r\nb"), (7, " a b")])
    take_in([(2, "a  b"), (8, "A b")])
    simulate_crash_before_commit(tmp_path / "output")
    result = take_in([(9, "\na b")])
    expected = [(2, 2, 3, True), (5, 2, 3, False), (6, 2, 3, False), (8, 8, 1, True)]
    assert_rows_equal(
        select_dedup_columns(result), expected + [(7, 7, 2, True), (9, 7, 2, False)]
    )
    assert result.filter("doc_id = 6").first().digest == sha256(b"a b").digest()

    occurrences = spark.read.parquet(str(tmp_path / "output" / "sightings"))
    first_seen = dict(occurrences.select("doc_id", "first.doc_id").collect())
    assert first_seen == {5: 5, 6: 5, 2: 5, 7: 7, 9: 7, 8: 8}
    assert "RocksDB" in (tmp_path / "output/sightings_checkpoint/offsets/0").read_text()
    assert spark.conf.getAll == original_conf


@pytest.mark.usefixtures("no_broadcast")
def test_hash_collisions_do_not_merge_distinct_documents(take_in):
    def length_digest(text):
        return length(text).cast("string").cast("binary")

    take_in([(3, "aa"), (4, "bb"), (5, "bb")], digest=length_digest)
    result = take_in([(1, "bb"), (2, "cc"), (6, "aa")], digest=length_digest)
    expected = [(1, 1, 3, True), (4, 1, 3, False), (5, 1, 3, False), (2, 2, 1, True)]
    assert_rows_equal(
        select_dedup_columns(result), expected + [(3, 3, 2, True), (6, 3, 2, False)]
    )


def test_fails_when_hash_match_cannot_be_verified(tmp_path, take_in):
    take_in([(1, "text")])
    for file in (tmp_path / "in box").glob("part-*"):
        file.unlink()
    with pytest.raises(StreamingQueryException, match="no longer where"):
        take_in([(2, "text")])


def test_edge_case_rows(take_in):
    long_text = "word " * 500_000
    rows = [
        (None, None),
        (1, ""),
        (2, "\xa0"),
        (3, long_text),
        (3, long_text),
        (4, long_text + "!"),
        (None, "x"),
    ]
    expected = [(None, 1, 2, False), (1, 1, 2, True), (2, 2, 1, True), (3, 3, 2, True)]
    expected += [(3, 3, 2, False), (4, 4, 1, True), (None, None, 1, True)]
    assert_rows_equal(select_dedup_columns(take_in(rows)), expected)


def test_empty_input_and_empty_directory(spark, tmp_path, take_in):
    assert take_in([]).collect() == []
    (tmp_path / "bare").mkdir()
    job = deduplicate_stream(
        spark, str(tmp_path / "bare"), schema="doc_id long, text string"
    )
    assert job.finish().collect() == []
