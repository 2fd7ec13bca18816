import random
from collections import Counter

import pytest

from curbline.llm import recurrence
from curbline.runtime.frames import create_small_df
from curbline.runtime.workspace import Scratch
from tests.llm.support import random_words, random_text
from tests.support import assert_rows_equal


def reference_recurrence_counts(texts, ngram_size) -> list[tuple[str, int]]:
    def extract_ngrams(text):
        words = text.split()
        return [
            (i < 0, *words[max(i, 0) : i + ngram_size])
            for i in range(1 - ngram_size, len(words))
        ]

    frequencies = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    counts = (
        (text, sum(frequencies[ngram] > 1 for ngram in extract_ngrams(text)))
        for text in texts
    )
    return [(text, count) for text, count in counts if count]


def spark_recurrence_counts(spark, texts, ngram_size) -> list:
    rows = [(text, len(text.split())) for text in texts]
    with Scratch(spark, "test") as scratch:
        lines_df = recurrence.assign_node_ids(
            create_small_df(spark, rows, "line string, length int"), scratch
        )
        counts_df = recurrence.count_recurring_ngrams(lines_df, ngram_size, scratch)
        return lines_df.join(counts_df, "node").select("line", "count").collect()


@pytest.mark.parametrize("grams_per_task", [50, recurrence.GRAMS_PER_TASK])
def test_packed_ngram_counts_match_reference(spark, monkeypatch, grams_per_task):
    monkeypatch.setattr(recurrence, "GRAMS_PER_TASK", grams_per_task)
    rng = random.Random(1)
    vocabulary = random_words("few", 8)
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 20))) for _ in range(200)
    ]
    texts += [random_text("alone", 30), " ".join(["echo"] * 6)]
    original_conf = spark.conf.getAll
    assert_rows_equal(
        spark_recurrence_counts(spark, texts, 4), reference_recurrence_counts(texts, 4)
    )
    assert spark.conf.getAll == original_conf


def test_hot_ngram_does_not_skew_buckets(spark, monkeypatch):
    texts = [f"{random_text(n, 1)} {random_text('passage', 4)}" for n in range(2000)]
    group_into_buckets = recurrence._piled
    max_bucket_sizes = []

    def record_max_bucket_size(packed_df):
        max_bucket_sizes.append(
            group_into_buckets(packed_df).selectExpr("max(size(items))").first()[0]
        )
        return group_into_buckets(packed_df)

    monkeypatch.setattr(recurrence, "_piled", record_max_bucket_size)
    assert_rows_equal(
        spark_recurrence_counts(spark, texts, 4), reference_recurrence_counts(texts, 4)
    )
    assert 0 < max(max_bucket_sizes) < len(texts) / 20
