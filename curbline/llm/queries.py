"""Run the corpus operators with production settings, each on a full table in a data directory.

The results are audit tables, with checksums in place of the operators' texts, tokens or files.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from curbline.llm.embedding_dedup import find_near_duplicate_vectors
from curbline.llm.exact_dedup import deduplicate_stream
from curbline.llm.line_dedup import remove_duplicate_lines
from curbline.llm.minhash_dedup import find_near_duplicate_groups
from curbline.llm.mixing import allocate_copies, sampling_hash, plan_mix, word_count
from curbline.llm.packing import pack_documents
from curbline.llm.pii import detect_pii
from curbline.llm.pii_mentions import PII_PATTERNS
from curbline.llm.rows import text_or_empty
from curbline.llm.sharding import record_size, shuffle_into_shards
from curbline.llm.toxicity import ToxicityModel, fit_toxicity
from curbline.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from curbline.llm.urls import extract_url_aliases
from curbline.runtime.workspace import materialize
from curbline.sources.tables import table_path

TOKENIZER_NAME = "word_bpe_49k.json"
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_repeats": 2.0}
NUM_SHARDS = 40
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Check whether a document is in the 20% test split, whose labels are never trained on."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on these documents using the labels in ``data_dir``, excluding the held-out split."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack with the production tokenizer. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    return pack_documents(docs, str(tokenizer_file)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "token_ids",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return remove_duplicate_lines(docs).withColumn("n_removed", size("removed_lines"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in sequences of at most 4096 tokens."""
    return pack_corpus(read_corpus_table(spark, data_dir)).drop("token_ids")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, including repeats, and its source's target."""
    docs = read_corpus_table(spark, data_dir)
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            word_count().alias("size"),
            sampling_hash().alias("draw"),
        )
    )
    allocated = allocate_copies(
        doc_sizes, plan_mix(doc_sizes, size=col("size"), **MIX_CONFIG), col("draw")
    )
    return allocated.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    job = deduplicate_stream(spark, table_path(data_dir, "documents"), output_dir)
    return job.finish().selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents into 40 shards with equal row counts and list the written records."""
    sharded = shuffle_into_shards(
        read_corpus_table(spark, data_dir), NUM_SHARDS, output_dir
    )
    return sharded.select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by applying the rules to its URL and that URL's aliases."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = create_rule_table(spark, URL_RULES)
    return apply_url_rules(
        pages.select("page_id", "url"), rules, extract_url_aliases(pages)
    ).drop("url")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the well-formed ones."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    annotated = detect_pii(read_corpus_table(spark, data_dir))
    return annotated.withColumn(
        "base", F.filter("spans", lambda span: span.well_formed)
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_PATTERNS),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size("base")).alias("n_discovered"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and classify it at both 0.5 and its language's threshold."""
    docs = read_corpus_table(spark, data_dir)
    predictions = train_toxicity_model(docs, data_dir).judge(docs)
    return predictions.withColumn("held_out", is_held_out()).selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "threshold",
        "rejected",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group, linking same-label vectors with cosine >= 0.98."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking pairs with five-word shingle Jaccard similarity >= 0.75."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir)).drop(
        "document"
    )
