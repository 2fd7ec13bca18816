import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbline.llm.kernels.bins import TokenChunk, pack_best_fit
from curbline.llm.kernels.tokens import TextEncoder
from curbline.llm.packing import Packing, assemble_sequences, pack_documents
from tests.llm.support import make_documents_df, random_text
from tests.support import assert_rows_equal

FRAGMENTS = [
    *"aZéÉİßΣж中7.,!'’ \t\n\x0b\x85\xa0́😀",
    "'s",
    "the",
    "...",
    "<|endoftext|>",
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids = [
        np.frombuffer(encoded, "<u4").tolist()
        for encoded in encoder.encode(pa.array(texts))
    ]
    assert ids == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(lengths, max_open):
    closed_bins, open_bins = [], []
    for length in lengths:
        fill = max((fill for fill in open_bins if fill + length <= 20), default=0)
        if fill:
            open_bins.remove(fill)
        (closed_bins if fill + length == 20 else open_bins).append(fill + length)
        open_bins.sort(reverse=True)
        if len(open_bins) > max_open:
            closed_bins.append(open_bins.pop(0))
    bins = pack_best_fit(
        (TokenChunk(0, 0, 0, length, b"") for length in lengths), 20, max_open
    )
    assert [
        sum(chunk.length for chunk in chunks) for chunks, _ in bins
    ] == closed_bins + open_bins


@pytest.mark.parametrize("open_bins", [2, 1024])
def test_packed_sequences_round_trip_all_documents(spark, open_bins):
    rows = [(n, random_text(n, n % 17)) for n in range(300)]
    rows += [
        (None, "no id"),
        (300, None),
        (301, ""),
        (302, random_text("long", 30_000)),
    ]
    rows += [(303, "a " * 63), (304, "a " * 64), (305, "twice"), (305, "twice")]
    chunks_df = pack_documents(
        make_documents_df(spark, rows), tokenizer_file(), Packing(64, 1, open_bins)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(chunks_df).collect()
    }

    def get_token_ids(chunk) -> list[int]:
        ids = np.frombuffer(sequences[chunk.sequence_id].token_ids, "<u4")
        return ids[chunk.offset : chunk.offset + chunk.length].tolist()

    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    assert_rows_equal(
        [(*chunk[:3], get_token_ids(chunk)) for chunk in chunks_df.collect()], expected
    )
    lengths = [sequence.length for sequence in sequences.values()]
    assert max(lengths) == 64
    assert len(lengths) - sum(lengths) / 64 < (3 if open_bins > 2 else 40)


def test_empty_input(spark):
    assert (
        pack_documents(make_documents_df(spark, []), tokenizer_file()).collect() == []
    )
