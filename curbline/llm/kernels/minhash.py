"""Shingling, MinHash signatures and prefix-based candidate grouping of sorted signatures."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbline.llm.kernels.words import hash_words, splitmix64_finalize, split_words

SIGNATURE_DTYPE = np.dtype(">u2")

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SYMBOL_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SHINGLES_PER_BATCH = 256


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ASCII-lowercased word shingles.

    A text with fewer than ``shingle_size`` words has one shingle; a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words.vocabulary)[words.numbers]
    for start, end in pairwise(words.bounds.tolist()):
        span = min(shingle_size, end - start)
        num_shingles = end - start - span + 1 if span else 0
        hashes = np.full(num_shingles, span, np.uint64)
        for offset in range(start, start + span):
            hashes = (
                hashes * _ROLLING_HASH_MULTIPLIER
                + word_hashes[offset : offset + num_shingles]
            )
        hashes = np.sort(splitmix64_finalize(hashes))
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def generate_permutations(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each defining a permutation of the 32-bit integers."""
    return np.random.default_rng(seed).integers(
        2**32, size=count, dtype=np.uint32
    ) | np.uint32(1)


def compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature, hashing each permutation's minimum to a 16-bit symbol."""
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        permuted = hashes[start : start + _SHINGLES_PER_BATCH, None] * multipliers
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return ((min_hashes * _SYMBOL_HASH_MULTIPLIER) >> np.uint32(16)).astype(
        SIGNATURE_DTYPE
    )


def pack_parity_bits(symbols: np.ndarray) -> np.ndarray:
    """Pack the least significant bit of each symbol into 64-bit integers."""
    packed = np.packbits(symbols & 1).tobytes()
    return np.frombuffer(packed + bytes(-len(packed) % 8), np.int64)


def find_candidate_groups(
    paths: np.ndarray, nodes: np.ndarray, min_depth: int, leaf_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find candidate groups in a batch of sorted ``paths``, each a row of signature symbols.

    A prefix range is a run of rows with a common prefix. Starting at ``min_depth``, each range is
    split on longer prefixes until it has at most ``leaf_size`` rows, which then form a group. A row
    from an oversized range that ends up in no group is paired with the adjacent row that shares
    the longest prefix.

    Returns the node and bucket ID of each group member, and the nodes of ranges that were oversized
    or may extend beyond the batch. Identical groups get the same bucket ID.
    """
    prefix_lengths = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(
        axis=1
    )
    prev_prefix_len = np.r_[0, prefix_lengths]
    next_prefix_len = np.r_[prefix_lengths, 0]
    node_hashes = splitmix64_finalize(nodes.astype(np.uint64))
    pending = np.ones(len(nodes), bool)
    ungrouped = np.ones(len(nodes), bool)
    members, buckets = [], []
    for depth in range(min_depth, paths.shape[1] + 1):
        starts = np.flatnonzero(prev_prefix_len < depth)
        sizes = np.diff(starts, append=len(nodes))
        range_size = np.repeat(sizes, sizes)
        if depth == min_depth:
            oversized = range_size > leaf_size
            oversized_or_boundary = oversized.copy()
            oversized_or_boundary[: sizes[0]] = oversized_or_boundary[starts[-1] :] = (
                True
            )
        grouped = pending & (range_size > 1) & (range_size <= leaf_size)
        members.append(nodes[grouped])
        buckets.append(np.repeat(np.add.reduceat(node_hashes, starts), sizes)[grouped])
        ungrouped &= ~grouped
        pending &= range_size > leaf_size

    rows = np.flatnonzero(oversized & ungrouped)
    neighbours = np.where(
        prev_prefix_len[rows] >= next_prefix_len[rows], rows - 1, rows + 1
    )
    members += [nodes[rows], nodes[neighbours]]
    buckets += [node_hashes[rows] + node_hashes[neighbours]] * 2
    return (
        np.concatenate(members),
        np.concatenate(buckets).view(np.int64),
        nodes[oversized_or_boundary],
    )
