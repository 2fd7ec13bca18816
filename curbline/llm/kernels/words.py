"""Dictionary-encode the words of texts so that expensive operations run once per distinct word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 4 * 1024 * 1024


class DictionaryEncodedWords(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[numbers[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.values, "")
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = tokens.offsets.to_numpy()
    words = tokens.values.filter(is_word).dictionary_encode()
    bounds = offsets - np.searchsorted(empty_indices, offsets)
    return DictionaryEncodedWords(words.dictionary, words.indices.to_numpy(), bounds)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, starts = np.unique(
            (np.cumsum(lengths) - lengths) // target_bytes, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(words))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes uint64 values uniformly."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
