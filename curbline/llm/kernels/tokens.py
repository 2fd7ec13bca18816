"""Encode full texts as little-endian uint32 token ids."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbline.llm.kernels.words import split_words

TOKEN_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 750_000

_WORDS_PER_CALL = 500
# A plain word consists of Latin-1 letters followed by optional clause-ending punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_CLAUSE_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = "  The CAFÉ's\tsign,\n\nrepainted... (in 2016)?! e.g. Straße; x \r\n"


class TextEncoder:
    """Tokenizer wrapper that encodes texts without adding special tokens or truncating.

    Tokenizers that lowercase, discard whitespace and use an end-of-word suffix encode each word
    independently. For these, token ids are cached per distinct word, which gives the same output
    several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = {"": b""}
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = self._tokenizer.get_vocab().items() if suffix else ()
        self._word_ends = [
            token_id for token, token_id in tokens if token.endswith(suffix)
        ]
        self._wordwise = bool(suffix) and self._by_word(
            pa.array([_PROBE_TEXT])
        ) == self._whole([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Null texts produce empty bytes."""
        if self._wordwise:
            return self._by_word(texts)
        return self._whole(texts.fill_null("").to_pylist())

    def _whole(self, texts: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        ids_per_text = (
            encode([text], add_special_tokens=False)[0].ids for text in texts
        )
        return [np.array(ids, TOKEN_DTYPE).tobytes() for ids in ids_per_text]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        vocabulary, word_ids, offsets = split_words(texts)
        is_plain = pc.match_substring_regex(
            vocabulary, f"^[{_LETTERS}]+[{_CLAUSE_PUNCTUATION}]*$"
        )
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(vocabulary, _CLAUSE_PUNCTUATION)), ""
        )
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(vocabulary, _LETTERS), vocabulary
        )
        parts = self._cached(stems, self._together), self._cached(
            remainders, self._whole
        )
        separator = pa.scalar(b"", pa.large_binary())
        ids = pc.binary_join_element_wise(*parts, separator).take(word_ids)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, ids), separator
        ).to_pylist()

    def _cached(
        self, parts: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return the token ids of each word part, encoding only cache misses."""
        if len(self._known) > WORD_CACHE_SIZE:
            self._known = {"": b""}
        dict_array = parts.dictionary_encode()
        unique_parts = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._known.get, unique_parts)), pa.large_binary())
        cache_misses = unique_parts[
            ids.is_null().to_numpy(zero_copy_only=False)
        ].tolist()
        new_ids = encode(cache_misses)
        self._known.update(zip(cache_misses, new_ids))
        ids = pc.replace_with_mask(ids, ids.is_null(), pa.array(new_ids, ids.type))
        return ids.take(dict_array.indices)

    def _together(self, stems: list[str]) -> list[bytes]:
        """Encode words in batches, then split the token ids after each end-of-word token."""
        starts = range(0, len(stems), _WORDS_PER_CALL)
        ids = b"".join(
            self._whole([" ".join(stems[i : i + _WORDS_PER_CALL]) for i in starts])
        )
        ends = (
            np.flatnonzero(np.isin(np.frombuffer(ids, TOKEN_DTYPE), self._word_ends))
            + 1
        )
        if len(ends) != len(stems):
            return self._whole(stems)
        return [
            ids[start:end]
            for start, end in pairwise([0, *(ends * TOKEN_DTYPE.itemsize).tolist()])
        ]
