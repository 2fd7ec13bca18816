"""Toxicity scoring with a convolutional classifier and per-language threshold calibration.

The network is trained on a bounded sample of the labelled documents, using only their text. Spark
then scores the remaining labelled documents, and each language gets the threshold that minimizes
its misclassifications. Scoring uses the full text and requires no shuffle.

Null text is scored as an empty string. Null labels and labels with a null id are ignored, and an id
or text with conflicting labels is treated as toxic. A null language forms its own group, and a
language with no labelled documents falls back to the global threshold. With no labels, or only one
class, every text gets the same score. Duplicate rows are all scored, and empty input produces empty
output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    expr,
    floor,
    least,
    lit,
    octet_length,
    posexplode,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from curbline.llm.kernels import broadcast_model
from curbline.llm.kernels.text_cnn import HashedTexts, NetworkConfig, TextCnn, sigmoid
from curbline.llm.kernels.words import rebatch_by_text_size
from curbline.llm.rows import (
    text_or_empty,
    uniform_hash,
    unpack_row,
    pack_row,
    with_offsets,
)
from curbline.operators.joins import broadcast_if_small, join_lookup
from curbline.runtime.workspace import Scratch

# Thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 200
# Per-text overhead counted against the sample's byte budget, which also caps the number of texts.
_BYTES_PER_EXAMPLE = 256
# Weight, in documents, of the prior that scores are calibrated probabilities. Prevents a few noisy
# labels from moving a threshold far from 0.5.
_MIN_TRUSTED_DOCUMENTS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training and threshold calibration.

    The network is trained on distinct, untruncated texts totalling at most ``sample_bytes``, split
    evenly between the classes. A ``calibration_share`` of the texts is held out even if all would
    fit. Each language's errors are smoothed with the pooled errors of all languages, weighted as
    ``pooled_documents`` documents, which stabilizes thresholds for languages with few labels.
    """

    sample_bytes: int = 16 * 1024 * 1024
    calibration_share: float = 0.1
    pooled_documents: int = 200
    network: NetworkConfig = NetworkConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with the ``threshold`` for each ``lang``."""

    network: Broadcast
    thresholds: DataFrame
    default_threshold: float

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, the language's ``threshold`` and a ``rejected`` flag."""
        output_cols = ("score", "threshold", "rejected")
        return unpack_row(
            self._judged(docs), **{name: col(name) for name in output_cols}
        )

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Filter out documents classified as toxic, leaving the columns unchanged."""
        return unpack_row(self._judged(docs).filter("NOT rejected"))

    def _judged(self, docs: DataFrame) -> DataFrame:
        language_key = struct("lang").alias("language")
        packed = docs.select(pack_row(), language_key, "text")
        joined = join_lookup(
            packed,
            self.thresholds.select(language_key, "threshold"),
            ["language"],
            salt_by=["text"],
        )
        scored = joined.fillna(self.default_threshold, "threshold").withColumn(
            "score", _toxicity_score(self.network)
        )
        return scored.withColumn("rejected", expr("score >= threshold"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``docs`` with ``lang`` and ``labels`` with ``doc_id`` and ``toxic`` (0 or 1)."""
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        labels = (
            labels.groupBy("doc_id")
            .agg(expr("max(int(int(toxic) > 0)) AS label"))
            .dropna()
        )
        labelled = scratch.store(
            docs.select("doc_id", "lang", text_or_empty().alias("text"))
            .join(broadcast_if_small(scratch.store(labels)), "doc_id")
            .withColumn("draw", uniform_hash(config.network.seed, "text"))
        )
        sample_keys = broadcast_if_small(
            scratch.store(_select_training_sample(labelled, config, scratch))
        )
        sample = labelled.select("draw", "text").join(sample_keys, "draw").distinct()
        (toxic_share,) = labelled.agg(avg("label")).first()
        network = _train(sample, toxic_share, config.network)

        held_out = labelled.join(sample_keys, "draw", "left_anti")
        score_bin = least(
            floor(_toxicity_score(network) * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1)
        )
        histogram = scratch.store(
            held_out.groupBy("lang", score_bin.alias("step"), "label").count()
        )
        thresholds, default_threshold = _calibrate_thresholds(
            histogram, config.pooled_documents
        )
        return ToxicityModel(network, scratch.keep(thresholds), default_threshold)


def _toxicity_score(network: Broadcast) -> Column:
    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = rebatch_by_text_size([pa.record_batch({"text": texts})])
            logits = [
                network.value.logits(HashedTexts.of(chunk["text"])) for chunk in chunks
            ]
            yield pa.array(sigmoid(np.concatenate([[], *logits])))

    return score("text")


def _select_training_sample(
    labelled: DataFrame, config: TrainingConfig, scratch: Scratch
) -> DataFrame:
    """Return ``draw`` and ``label`` of texts taken in ``draw`` order, up to each class's byte budget."""
    bytes_per_class = config.sample_bytes // 2
    candidates = scratch.store(
        labelled.filter(col("draw") < 1 - config.calibration_share)
        .groupBy(
            "draw",
            (octet_length("text").cast("long") + _BYTES_PER_EXAMPLE).alias("size"),
        )
        .agg(F.max("label").alias("label"))
        .filter(col("size") <= bytes_per_class)
    )
    (non_toxic_bytes,) = (
        candidates.filter("label = 0").agg(zeroifnull(F.sum("size"))).first()
    )
    offsets = with_offsets(candidates, struct("label", "draw"), col("size"), scratch)
    cumulative_bytes = (
        col("offset") + col("size") - col("label") * lit(non_toxic_bytes).cast("long")
    )
    return offsets.filter(cumulative_bytes <= bytes_per_class).select("draw", "label")


def _train(
    sample: DataFrame, toxic_share: float | None, network: NetworkConfig
) -> Broadcast:
    """Train on the bounded sample in a single task, so only the weights are collected to the driver."""

    def train(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("draw")
        texts = HashedTexts.of(examples["text"].combine_chunks())
        model = TextCnn(network).fit(texts, examples["label"].to_numpy(), toxic_share)
        return pa.table({"weights": [model.weights()]})

    weights_table = sample.groupBy().applyInArrow(train, "weights binary").toArrow()
    if not len(weights_table):
        weights_table = train(to_arrow_schema(sample.schema).empty_table())
    (weights,) = weights_table["weights"].to_pylist()
    return broadcast_model(sample.sparkSession, TextCnn.restore, network, weights)


def _calibrate_thresholds(
    histogram: DataFrame, pooled_documents: int
) -> tuple[DataFrame, float]:
    """Return the per-language and global thresholds that minimize classification errors."""
    # Raising the threshold past a bin adds a false negative for each of its toxic texts and removes
    # a false positive for each non-toxic one.
    error_delta = F.sum(expr("(2 * label - 1) * count")).alias("change")
    pooled_deltas = np.zeros(THRESHOLD_STEPS)
    total_texts = 0
    for row in (
        histogram.groupBy("step")
        .agg(error_delta, F.sum("count").alias("texts"))
        .collect()
    ):
        pooled_deltas[row.step], total_texts = row.change, total_texts + row.texts
    probabilities = (np.arange(THRESHOLD_STEPS) + 0.5) / THRESHOLD_STEPS
    prior_deltas = (2 * probabilities - 1) * _MIN_TRUSTED_DOCUMENTS / THRESHOLD_STEPS
    smoothing = lit(
        (
            prior_deltas
            + pooled_deltas * min(1, pooled_documents / max(total_texts, 1))
        ).tolist()
    )
    smoothing_by_lang = (
        histogram.select("lang").distinct().select("lang", posexplode(smoothing))
    )
    error_deltas = (
        histogram.groupBy("lang", "step").agg(error_delta).union(smoothing_by_lang)
    )
    candidates = error_deltas.filter(col("step") < THRESHOLD_STEPS - 1).select(
        "lang",
        F.sum("change")
        .over(Window.partitionBy("lang").orderBy("step"))
        .alias("errors"),
        ((col("step") + 1) / THRESHOLD_STEPS).alias("threshold"),
    )
    best_threshold = F.min(struct("errors", "threshold")).threshold.alias("threshold")
    default_threshold = (
        int(np.cumsum(prior_deltas + pooled_deltas)[:-1].argmin()) + 1
    ) / THRESHOLD_STEPS
    return candidates.groupBy("lang").agg(best_threshold), default_threshold
