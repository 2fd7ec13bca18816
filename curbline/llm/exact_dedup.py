"""Exact document deduplication with stateful streaming.

The RocksDB state never expires and holds one entry per digest: the ID and locator (file and row)
of the first document seen with it. Text is not stored in state. When digests match, both texts are
fetched by locator and compared in full, so hash collisions never merge different documents. Source
files must therefore not be moved or modified. Duplicates are partially aggregated within each task
before they reach the state store.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null is treated as
empty. Rows with duplicate IDs count as separate documents. Exactly one row per group is kept: the
one with the smallest ID (nulls last), with ties broken by file and row. Empty input produces empty
output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    regexp_replace,
    replace,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from curbline.llm.rows import text_or_empty
from curbline.operators.joins import broadcast_if_small
from curbline.runtime.session import clone_session
from curbline.runtime.workspace import Scratch
from curbline.sinks.batch_tables import BatchTable
from curbline.sinks.outputs import OutputFolder
from curbline.sources.tables import stream_files
from curbline.streaming.runner import StreamJob, StreamRunner

# Matches runs of whitespace, except single spaces, which need no replacement.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# The session config can override these defaults.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's store preallocates megabytes of disk, even when nearly empty.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
}


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


def deduplicate_stream(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    interval: str | None = None,
    schema: StructType | str | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> StreamJob:
    """Deduplicate documents from existing and newly arriving Parquet files in ``source``.

    Appends one row per document to the ``sightings`` table in ``output_dir``, including the
    ``first`` document seen with its digest. Restarting with the same directory resumes the job.
    Without an ``interval``, it stops after processing all available data. ``schema`` is required
    only while ``source`` has no files.

    The job's result has one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``digest`` and ``locator``.
    """
    schema = schema or spark.read.parquet(source).select("doc_id", "text").schema
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_STORE_DEFAULTS.items()
    }
    session = clone_session(
        spark, {**settings, f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER}
    )
    documents = stream_files(
        session, session.readStream.format("parquet").schema(schema), source
    )
    hashed = documents.select(
        "doc_id", digest(_normalized_text()).alias("digest"), _row_locator()
    )
    # Both branches below reuse this shuffle, so each text is hashed only once.
    hashed = hashed.select("digest", _dedup_sort_key().alias("document")).repartition(
        "document"
    )
    incoming = hashed.select("document.doc_id", "digest", "document.locator")
    state_entries = (
        hashed.withColumn("seen_at", current_timestamp())
        .groupBy("digest")
        .agg(F.min(struct("seen_at", "document")).document.alias("first"))
    )
    changes = incoming.unionByName(state_entries, allowMissingColumns=True)

    output = OutputFolder(spark, output_dir)
    sink_schema = changes.withColumn("other_text", lit("")).schema
    sightings = BatchTable(spark, output.claim("sightings"), sink_schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(spark, "sightings") as scratch:
            source_docs = spark.read.schema(schema).parquet(source)
            sightings.write(
                _flag_hash_collisions(scratch.store(batch), source_docs, scratch),
                batch_id,
            )

    query = StreamRunner(output, interval).for_each_batch(
        "sightings", changes, write_batch, "update"
    )
    return StreamJob(query, partial(_build_duplicate_groups, sightings))


def _normalized_text() -> Column:
    return regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " ")


def _source_file_path() -> Column:
    # Streaming and batch reads format URIs without a host differently.
    return replace(col("_metadata.file_path"), lit(":///"), lit(":/"))


def _row_locator() -> Column:
    row_index = col("_metadata.row_index")
    return struct(_source_file_path().alias("file"), row_index.alias("row")).alias(
        "locator"
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "locator")


def _flag_hash_collisions(
    changes: DataFrame, source_docs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join incoming rows to their state entries, setting ``other_text`` where the texts differ."""
    state_entries = changes.filter("first IS NOT NULL").select("digest", "first")
    incoming = scratch.store(
        changes.filter("first IS NULL").drop("first").join(state_entries, "digest")
    )
    matches = incoming.selectExpr("locator", "first.locator AS earlier").filter(
        "locator != earlier"
    )
    locators = matches.selectExpr(
        "explode(array(locator, earlier)) AS locator"
    ).distinct()
    # Force a sort-merge join: duplicates compress so well that Spark would underestimate their
    # size and broadcast them.
    texts = _fetch_texts(source_docs, scratch.store(locators), scratch).hint("merge")
    collisions = (
        matches.join(texts.toDF("locator", "other_text"), "locator")
        .join(texts.toDF("earlier", "text"), "earlier")
        .filter("binary(other_text) != binary(text)")
        .select("locator", "other_text")
    )
    return incoming.join(
        broadcast_if_small(scratch.store(collisions)), "locator", "left"
    )


def _fetch_texts(
    source_docs: DataFrame, locators: DataFrame, scratch: Scratch
) -> DataFrame:
    """Fetch the normalized text for each locator, reading only the referenced files."""
    files = [row.file for row in locators.select("locator.file").distinct().collect()]
    rows = source_docs.filter(_source_file_path().isin(files)).select(
        _row_locator(), "text"
    )
    matched = rows.join(broadcast_if_small(locators), "locator", "left_semi")
    texts = scratch.store(matched.select("locator", _normalized_text().alias("text")))
    if missing_count := locators.count() - texts.count():
        raise FileNotFoundError(
            f"{missing_count} documents are no longer where they were delivered"
        )
    return texts


def _build_duplicate_groups(sightings: BatchTable) -> DataFrame:
    """Group documents that share a state entry and have byte-identical normalized text."""
    rows = sightings.read().withColumn("group", struct("first.locator", "other_text"))
    groups = rows.groupBy("group").agg(
        F.min(_dedup_sort_key()).alias("keeper"), count("*").alias("members")
    )
    with Scratch(sightings.spark, "copies") as scratch:
        duplicate_groups = scratch.keep(groups.filter("members > 1"))
    representative = coalesce("keeper", _dedup_sort_key())
    return rows.join(broadcast_if_small(duplicate_groups), "group", "left").select(
        "doc_id",
        representative.doc_id.alias("keep_id"),
        coalesce("members", lit(1)).alias("group_size"),
        (representative.locator == col("locator")).alias("kept"),
        "digest",
        "locator",
    )
