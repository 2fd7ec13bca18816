"""Document chunking and bounded-space online best-fit bin packing."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from operator import attrgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from curbline.llm.kernels.tokens import TOKEN_DTYPE, TextEncoder
from curbline.llm.kernels.words import rebatch_by_text_size

_CHUNKS_PER_BATCH = 1024


class TokenChunk(NamedTuple):
    """A contiguous span of one document's tokens that is never split across bins."""

    doc_id: Any
    piece: int
    start: int
    length: int
    token_ids: bytes


def tokenize_into_chunks(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, eos_id: int, capacity: int
) -> Iterator[TokenChunk]:
    """Tokenize each document, append ``eos_id`` and split into chunks of ``capacity`` tokens.

    A document's last chunk may be shorter.
    """
    eos_bytes = np.array([eos_id], TOKEN_DTYPE).tobytes()
    for batch in rebatch_by_text_size(batches):
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            tokens = np.frombuffer(token_ids + eos_bytes, TOKEN_DTYPE)
            for chunk_index, start in enumerate(range(0, len(tokens), capacity)):
                span = tokens[start : start + capacity]
                yield TokenChunk(doc_id, chunk_index, start, len(span), span.tobytes())


def sort_longest_first(
    chunks: Iterable[TokenChunk], window_tokens: int
) -> Iterator[TokenChunk]:
    """Sort by descending length within windows of ``window_tokens``, so short chunks fill gaps."""
    window, token_count = [], 0
    for chunk in chunks:
        window.append(chunk)
        token_count += chunk.length
        if token_count >= window_tokens:
            yield from sorted(window, key=attrgetter("length"), reverse=True)
            window, token_count = [], 0
    yield from sorted(window, key=attrgetter("length"), reverse=True)


class OpenBins:
    """Open bins indexed by free space. Bit ``n`` of a bitset is set if any has ``n`` free slots."""

    def __init__(self):
        self._bitset = 0
        self._by_space: defaultdict[int, list[list[TokenChunk]]] = defaultdict(list)
        self._count = 0

    def __len__(self) -> int:
        return self._count

    def put(self, chunks: list[TokenChunk], free_space: int) -> None:
        """Add an open bin with the given chunks and free space."""
        self._by_space[free_space].append(chunks)
        self._bitset |= 1 << free_space
        self._count += 1

    def take_fullest(self, min_space: int = 0) -> tuple[list[TokenChunk], int] | None:
        """Remove the fullest bin with at least ``min_space`` free slots.

        Returns its chunks and free space, or None if no bin has enough room.
        """
        candidate_bits = self._bitset >> min_space
        if not candidate_bits:
            return None
        free_space = min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        chunks = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._bitset ^= 1 << free_space
        self._count -= 1
        return chunks, free_space


def pack_best_fit(
    chunks: Iterable[TokenChunk], capacity: int, max_open_bins: int
) -> Iterator[tuple[list[TokenChunk], int | None]]:
    """Pack each chunk, in input order, into the fullest open bin with room, or into a new bin.

    When more than ``max_open_bins`` are open, the fullest is closed. Yields ``(chunks, None)`` as
    each bin closes, then ``(chunks, free_space)`` for each bin still open at the end.
    """
    bins = OpenBins()
    for chunk in chunks:
        bin_chunks, free_space = bins.take_fullest(chunk.length) or ([], capacity)
        bin_chunks.append(chunk)
        if free_space == chunk.length:
            yield bin_chunks, None
            continue
        bins.put(bin_chunks, free_space - chunk.length)
        if len(bins) > max_open_bins:
            yield bins.take_fullest()[0], None
    while bins:
        yield bins.take_fullest()


def to_record_batches(
    sequences: Iterable[tuple[int | None, list[TokenChunk]]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per chunk: its fields, sequence ID and offset in the sequence."""

    def iter_rows() -> Iterator[tuple]:
        for sequence_id, chunks in sequences:
            offset = 0
            for chunk in chunks:
                yield *chunk, sequence_id, offset
                offset += chunk.length

    rows = iter_rows()
    while batch := list(islice(rows, _CHUNKS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*batch)], schema=schema)
