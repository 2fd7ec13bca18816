"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes and packs its documents in a streaming pass with a fixed number of open bins, so
there is no shuffle and memory does not grow with the input. Bins left underfilled at the end of a
task are coalesced and repacked in a second pass, so that many small partitions waste little space.

A null or empty text is encoded as just the end token. Null and duplicate ids pass through, and
every duplicate row is packed. Extra columns are dropped. Empty input gives empty output. Which
chunks share a sequence depends on input order and partitioning; the chunks themselves do not.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline.llm.kernels import broadcast_model
from curbline.llm.kernels.bins import (
    TokenChunk,
    to_record_batches,
    pack_best_fit,
    tokenize_into_chunks,
    sort_longest_first,
)
from curbline.llm.kernels.tokens import TextEncoder
from curbline.runtime.workspace import Scratch

_PACKED_CHUNK_SCHEMA = "piece int, start long, length long, token_ids binary, sequence_id long, offset long"
# A sequence id combines the pass, the partition id and a counter of this many bits.
_COUNTER_BITS = 31
_SECOND_PASS_ID_OFFSET = 1 << 62


@dataclass(frozen=True)
class Packing:
    """Packing settings. A task's final bins are repacked if their free fraction exceeds ``slack``."""

    capacity: int = 4096
    end_id: int = 1
    open_bins: int = 1024
    slack: float = 0.005

    def __post_init__(self):
        if self.capacity < 1 or self.open_bins < 1:
            raise ValueError("Packing needs at least one bin with room for one token")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: Packing = Packing()
) -> DataFrame:
    """Pack documents into sequences and return one row per chunk.

    Only documents longer than a sequence are split, with the full-length chunks first.
    The columns are ``doc_id``, ``piece`` (chunk index from 0), ``start`` (token offset in the
    document), ``length``, ``token_ids`` (little-endian uint32), ``sequence_id`` and ``offset``.
    ``tokenizer_file`` is a ``tokenizers`` library JSON file, which is broadcast to the executors.
    """
    spark = docs.sparkSession
    # Workers reuse a broadcast across tasks, which preserves the encoder's word cache.
    encoder = broadcast_model(
        spark, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )
    end_id, capacity = config.end_id, config.capacity
    # Best-fit leaves bins more than half full, so the open bins can hold this many tokens.
    window_tokens = math.ceil(capacity * config.open_bins / 2)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenChunk]:
        return tokenize_into_chunks(batches, encoder.value, end_id, capacity)

    def read_sorted_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenChunk]:
        chunks = (TokenChunk(**row) for batch in batches for row in batch.to_pylist())
        return sort_longest_first(chunks, window_tokens)

    with Scratch(spark, "packing") as scratch:
        texts = docs.select("doc_id", "text")
        packed = scratch.keep(
            _pack_partitions(
                texts, tokenize_batches, config, capacity * config.slack, 0
            )
        )
        unassigned = packed.filter("sequence_id IS NULL").select(*TokenChunk._fields)
        (num_tokens,) = unassigned.agg(F.sum("length")).first()
        coalesced = unassigned.coalesce(math.ceil((num_tokens or 1) / window_tokens))
        repacked = scratch.keep(
            _pack_partitions(
                coalesced, read_sorted_chunks, config, capacity, _SECOND_PASS_ID_OFFSET
            )
        )
    return packed.filter("sequence_id IS NOT NULL").unionByName(repacked)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``token_ids``, ``length`` and chunk offsets (``starts``)."""
    sorted_chunks = sort_array(collect_list(struct("offset", "token_ids")))
    return chunks.groupBy("sequence_id").agg(
        aggregate(
            sorted_chunks.token_ids, lit(b""), lambda acc, x: concat(acc, x)
        ).alias("token_ids"),
        F.sum("length").alias("length"),
        sorted_chunks.offset.alias("starts"),
    )


def _pack_partitions(
    df: DataFrame,
    to_chunks: Callable[[Iterator[pa.RecordBatch]], Iterator[TokenChunk]],
    config: Packing,
    max_free_space: float,
    id_offset: int,
) -> DataFrame:
    """Pack each partition. Bins left open with more than ``max_free_space`` get a null id."""
    schema = StructType(
        [df.schema.fields[0], *StructType.fromDDL(_PACKED_CHUNK_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    capacity = config.capacity
    open_bins = config.open_bins

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = pack_best_fit(to_chunks(batches), capacity, open_bins)
        start_id = id_offset + (TaskContext.get().partitionId() << _COUNTER_BITS)
        sequences = (
            (
                (
                    sequence_id
                    if free_space is None or free_space <= max_free_space
                    else None
                ),
                chunks,
            )
            for sequence_id, (chunks, free_space) in enumerate(bins, start_id)
        )
        return to_record_batches(sequences, arrow_schema)

    return df.mapInArrow(pack_partition, schema)
