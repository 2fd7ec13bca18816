"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the document schema. ``sf_dir`` is the data directory, which also contains
the labels.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size

from curbline.llm.line_dedup import remove_duplicate_lines
from curbline.llm.minhash_dedup import drop_near_duplicates
from curbline.llm.mixing import WORD_PATTERN, mix_sources, plan_mix
from curbline.llm.queries import (
    MIX_CONFIG,
    pack_corpus,
    read_corpus_table,
    train_toxicity_model,
)
from curbline.llm.rows import unpack_row, pack_row
from curbline.runtime.session import get_session
from curbline.sinks.outputs import OutputFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return train_toxicity_model(docs, sf_dir).keep_clean(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that have no words left as a result."""
    other_columns = pack_row().withField("text", lit("")).alias("row")
    deduped_df = remove_duplicate_lines(docs.select("doc_id", "text", other_columns))
    filtered_df = deduped_df.filter(
        (size("removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    )
    length_update = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unpack_row(filtered_df, text=col("text"), **length_update)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their target weights. Copies keep the original ID."""
    return mix_sources(docs, plan_mix(docs, **MIX_CONFIG))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack all of their chunks into sequences."""
    return pack_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("minhash_dedup", dedup_documents),
    ("source_mixing", mix),
    ("sequence_packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on ``documents``. Each writes a table named after it, which the next reads."""
    output = OutputFolder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    args = parser.parse_args()
    run_pipeline(get_session(), args.data, args.output)
