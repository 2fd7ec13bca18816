"""Tests for the corpus queries and pipeline against the provided datasets."""

import re
import zlib
from hashlib import sha256

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from curbline.llm import queries
from curbline.llm.sql import get_query_sql
from curbline.runtime.workspace import Scratch
from tests.llm.support import make_documents_df, random_text, split_words
from tests.llm.test_pii import REFERENCE_PII_FORMATS, plain_spans
from tests.support import assert_rows_equal, get_query_plan


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def corpus(data_dir) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture
def without_python(monkeypatch):
    """Return a plan check that rejects Python UDFs and Cartesian or nested loop joins.

    The check also runs on every intermediate DataFrame written to scratch storage.
    """
    original_write = Scratch._write

    def check_plan(df):
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(df, "simple")
        )
        return df

    monkeypatch.setattr(
        Scratch,
        "_write",
        lambda self, df, path: original_write(self, check_plan(df), path),
    )
    return check_plan


def assert_matches_sql(
    result_df, query_name: str, data_dir, table: str = "documents"
) -> None:
    with duckdb.connect() as conn:
        conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        expected = conn.sql(get_query_sql(query_name))
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def collect_by_doc_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("doc_id").sort_index()


def test_exact_dedup_matches_reference_sql(spark, data_dir, without_python):
    result_df = without_python(queries.exact_dedup(spark, data_dir))
    assert_matches_sql(result_df, "exact_dedup", data_dir)


def test_minhash_dedup_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.minhash_dedup(spark, data_dir), "minhash_dedup", data_dir
    )


def test_embedding_dedup_matches_reference_sql(spark, data_dir, tmp_path):
    original = pd.read_parquet(f"{data_dir}/embeddings.parquet")
    # The dataset has no near-duplicates, so add a synthetic one per vector, close to the threshold.
    perturbed = original.embedding.map(lambda vector: vector + 0.2 * vector[::-1])
    combined = pd.concat(
        [
            original,
            original.assign(
                vec_id=original.vec_id + len(original), embedding=perturbed
            ),
        ]
    )
    combined.to_parquet(tmp_path / "embeddings.parquet", index=False)
    result_df = queries.embedding_dedup(spark, str(tmp_path))
    assert_matches_sql(result_df, "embedding_dedup", tmp_path, "embeddings")
    assert 0 < result_df.filter("NOT kept").count() < len(original)


def test_line_dedup_removes_duplicate_lines(spark, data_dir, corpus, without_python):
    result = collect_by_doc_id(without_python(queries.line_dedup(spark, data_dir)))
    lines = result.text.str.split("\n").explode()
    assert lines[lines.str.contains(r"\w")].is_unique
    for original_text, row in zip(corpus.text, result.itertuples(), strict=True):
        retained_lines = [
            line
            for n, line in enumerate(original_text.split("\n"))
            if n not in row.removed_lines
        ]
        assert row.text == "\n".join(retained_lines)


def test_source_mixing_meets_targets_within_tolerance(
    spark, data_dir, corpus, without_python
):
    result = collect_by_doc_id(without_python(queries.source_mixing(spark, data_dir)))
    assert result["size"].tolist() == [len(split_words(text)) for text in corpus.text]
    assert (result.taken <= 2 * result["size"]).all()
    by_source = result.groupby("source")
    assert by_source.target.first().sum() == pytest.approx(1.5 * result["size"].sum())
    max_stddev = by_source["size"].agg(lambda sizes: (sizes**2).sum() ** 0.5 / 2)
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs() < 3 * max_stddev
    ).all()


def test_shards_include_all_documents(spark, data_dir, corpus):
    result = collect_by_doc_id(queries.shuffled_shards(spark, data_dir))
    assert result.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in corpus.text
    ]
    assert result["size"].tolist() == [len(text.encode()) + 16 for text in corpus.text]
    assert sorted(zip(result.shard, result.slot)) == [
        divmod(n, 25) for n in range(1000)
    ]


def test_url_filter_applies_longest_matching_rule(spark, data_dir, without_python):
    expected = []
    for page in pd.read_parquet(f"{data_dir}/pages.parquet").itertuples():
        host, path = re.search("://([^/?#]*)([^?#]*)", page.url).groups()
        matching_rules = [
            (domain + prefix, action)
            for action, domain, prefix in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page.page_id, host.lower(), path, *longest_match, None))
    assert_rows_equal(without_python(queries.url_filter(spark, data_dir)), expected)


def test_random_contexts_yield_no_additional_pii(
    spark, data_dir, corpus, without_python
):
    expected = []
    for doc_id, spans in corpus.text.map(plain_spans).items():
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = [serialized.count(kind) for kind in REFERENCE_PII_FORMATS]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized, 0)
        )
    assert_rows_equal(without_python(queries.personal_data(spark, data_dir)), expected)


def test_toxicity_recall_and_false_positive_rate_on_holdout(spark, data_root):
    dataset_dir = data_root / "sf0.1"
    scored = (
        queries.toxicity_scores(spark, str(dataset_dir)).filter("held_out").toPandas()
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id)
    scored = scored.merge(pd.read_parquet(dataset_dir / "labels.parquet"))
    for flagged in (scored.predicted, scored.rejected):
        assert flagged[scored.toxic == 1].mean() > 0.85
        assert flagged[scored.toxic == 0].mean() < 0.02


def test_holdout_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic.mask(held_out, 1)).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.read_parquet(f"{small_dir}/documents.parquet").to_parquet(
        tmp_path / "documents.parquet"
    )
    baseline_df, relabeled_df = (
        queries.toxicity_scores(spark, str(path)) for path in (small_dir, tmp_path)
    )
    assert_rows_equal(baseline_df, relabeled_df.collect())


def test_pipeline_applies_every_stage(spark, data_dir, corpus, tmp_path):
    chunks = corpus_pipeline.run_pipeline(spark, data_dir, tmp_path).toPandas()
    *stages, _ = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES
    )
    assert all(list(stage) == ["doc_id", *corpus] for stage in stages)
    clean, line_deduped, doc_deduped, mixed = stages
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    retention_by_label = labels.doc_id.isin(clean.doc_id).groupby(labels.toxic).mean()
    assert retention_by_label[0] > 0.97 and retention_by_label[1] < 0.25
    assert line_deduped.n_chars.sum() < clean.n_chars.sum()
    assert line_deduped.n_chars.tolist() == line_deduped.text.str.len().tolist()
    assert (
        set(mixed.doc_id)
        <= set(doc_deduped.doc_id)
        <= set(line_deduped.doc_id)
        < set(clean.doc_id)
    )
    assert mixed.n_chars.sum() == pytest.approx(
        1.5 * doc_deduped.n_chars.sum(), rel=0.05
    )
    assert sorted(chunks[chunks.piece == 0].doc_id) == sorted(mixed.doc_id)


def test_pipeline_removes_all_lines_of_near_duplicates(spark, tmp_path):
    # Synthetic data: ten originals, plus near-duplicates with one or two words changed per line.
    def make_text(cluster_id: int, num_edits: int) -> str:
        replacements = {f"w{2 + 5 * n}": f"edit{num_edits}" for n in range(num_edits)}
        return "\n".join(
            random_text((cluster_id, size), size, **replacements)
            for size in (10, 15, 25, 40, 60)
        )

    rows = [(n, make_text(n % 10, n // 10), "xx", "web") for n in range(30)]
    schema = "doc_id long, text string, lang string, source string"
    make_documents_df(spark, rows, schema).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_documents_df(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    chunks_df = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "stages")
    )
    line_deduped_df = spark.read.parquet(str(tmp_path / "stages" / "line_dedup"))
    assert_rows_equal(
        line_deduped_df.select("doc_id", "text"), [row[:2] for row in rows[:10]]
    )
    assert {chunk.doc_id for chunk in chunks_df.collect()} == set(range(10))


EDGE_CASE_DOCUMENTS = [
    (None, None, None, None, None),
    (1, "", "xx", "web", 0),
    (2, random_text("long", 20_000), "xx", "web", 0),
    *[(3, "said twice", "xx", "web", 10)] * 2,
    (4, "Said twice!", "xx", "web", 11),
    (5, random_text("wrapped", 40), "xx", None, 0),
    (6, random_text("wrapped", 40).replace(" ", "\n"), "xx", None, 0),
]


@pytest.mark.parametrize(
    ("rows", "packed"), [(EDGE_CASE_DOCUMENTS, {None, 1, 2, 3, 5}), ([], set())]
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, packed):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    make_documents_df(spark, rows, schema).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_documents_df(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert {
        chunk.doc_id
        for chunk in corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    } == packed
