"""Toxicity classifier tests. All toxic examples are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm import toxicity
from curbline.llm.kernels.text_cnn import HashedTexts, NetworkConfig, TextCnn
from curbline.llm.toxicity import TrainingConfig, fit_toxicity
from curbline.runtime.frames import create_small_df
from tests.llm.support import assert_columns_preserved, make_documents_df, random_words
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, toxic int"
HISTOGRAM_SCHEMA = "lang string, step long, label int, count long"
VOCABULARY = random_words("plain", 40)


def make_text(seed: int, *phrases: str) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=12)
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def make_labeled_documents(spark, num_docs: int = 400):
    rows = [
        (n, make_text(n, *["grumblewit"][: n % 4 == 0]), "xx") for n in range(num_docs)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(num_docs)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    return make_documents_df(spark, rows, SCHEMA), make_documents_df(
        spark, labels, LABEL_SCHEMA
    )


def test_wide_conv_filters_learn_word_order():
    def make_examples(seeds):
        texts = [make_text(n, "get lost" if n % 2 else "lost get") for n in seeds]
        return HashedTexts.of(pa.array(texts)), np.array(seeds) % 2

    model = TextCnn(NetworkConfig(min_steps=20_000)).fit(*make_examples(range(600)))
    texts, labels = make_examples(range(600, 800))
    assert ((model.logits(texts) > 0) == labels).mean() > 0.95


@pytest.mark.usefixtures("no_broadcast")
def test_edge_case_scores_depend_only_on_full_text(spark):
    model = fit_toxicity(*make_labeled_documents(spark))
    long_text = f"{make_text(0)} " * 30_000
    rows = [
        (None, "Grumblewit!", None),
        (1, None, "xx"),
        (2, "", "yy"),
        (3, long_text, "xx"),
    ]
    rows += [
        (4, long_text + "grumblewit", "xx"),
        (5, "Grumblewit!", "xx"),
        (5, "Grumblewit!", "xx"),
    ]
    docs_df = make_documents_df(spark, rows, SCHEMA)
    predictions = model.judge(docs_df).select("doc_id", "rejected", "score").collect()
    expected = [
        (None, True),
        (1, False),
        (2, False),
        (3, False),
        (4, True),
        (5, True),
        (5, True),
    ]
    assert_rows_equal([row[:2] for row in predictions], expected)
    scores = {doc_id: score for doc_id, _, score in predictions}
    assert scores[None] == scores[5] <= 1 and 0 <= scores[1] == scores[2]
    clean_df = model.keep_clean(docs_df)
    assert clean_df.count() == 3
    assert_columns_preserved(clean_df, docs_df)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    original_train, samples = toxicity._train, []

    def train_spy(sample_df, *args):
        samples.append(sorted(sample_df.collect()))
        return original_train(sample_df, *args)

    monkeypatch.setattr(toxicity, "_train", train_spy)
    docs_df, labels_df = make_labeled_documents(spark)
    for input_df in (docs_df, docs_df.repartition(3)):
        fit_toxicity(
            input_df,
            labels_df,
            TrainingConfig(sample_bytes=7200, network=NetworkConfig(min_steps=10)),
        )
    assert samples[0] == samples[1]
    assert sorted(row.label for row in samples[0]) == [0] * 10 + [1] * 10


def test_per_language_thresholds_separate_classes(spark):
    score_bins = [("shy", 20, 0), ("shy", 60, 1), (None, 150, 0), (None, 190, 1)]
    histogram = [(*score_bin, 1000) for score_bin in score_bins]
    histogram += [("usual", 10, 0, 9000), ("usual", 180, 1, 9000)]
    histogram_df = create_small_df(spark, histogram, HISTOGRAM_SCHEMA)
    thresholds_df, default_threshold = toxicity._calibrate_thresholds(
        histogram_df, pooled_documents=0
    )
    assert_rows_equal(thresholds_df, [("shy", 0.3), (None, 0.755), ("usual", 0.5)])
    assert default_threshold == 0.3


def test_single_mislabeled_document_does_not_change_thresholds(spark):
    histogram_df = create_small_df(spark, [("xx", 2, 1, 1)], HISTOGRAM_SCHEMA)
    thresholds_df, default_threshold = toxicity._calibrate_thresholds(
        histogram_df, pooled_documents=200
    )
    assert (thresholds_df.first().threshold, default_threshold) == (0.5, 0.5)


def test_empty_labels_and_documents(spark):
    empty_df = make_documents_df(spark, [], SCHEMA)
    model = fit_toxicity(empty_df, make_documents_df(spark, [], LABEL_SCHEMA))
    assert model.judge(empty_df).collect() == []
    assert model.keep_clean(make_labeled_documents(spark, 8)[0]).count() == 8
