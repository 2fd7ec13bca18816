import random
import struct

import pytest
import regex
from xxhash import xxh64_intdigest

from curbline.llm import line_dedup, linking
from curbline.llm.line_dedup import LineMatchingConfig, remove_duplicate_lines
from curbline.llm.simhash import compute_simhashes
from curbline.runtime.frames import create_small_df
from curbline.runtime.workspace import Scratch
from tests.llm.support import (
    assert_columns_preserved,
    make_documents_df,
    brute_force_groups,
    random_words,
    random_text,
)
from tests.support import assert_rows_equal

SPARK_SEED = 42


def reference_simhash(words) -> int:
    """Compute a 126-bit SimHash by majority vote, one bit at a time."""
    hashes = []
    for word in set(words):
        low = xxh64_intdigest(word.encode(), SPARK_SEED)
        high = xxh64_intdigest(struct.pack("<Q", low ^ 1), SPARK_SEED)
        hashes.append(low % 2**63 | high << 63)
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(126)
    )


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def are_linked(left, right) -> bool:
    return 5 * edit_distance(left, right) <= max(len(left), len(right))


def test_packed_counters_match_reference_simhash(spark):
    lines = [random_words(count, count) for count in (0, 1, 2, 6, 7, 8, 15, 3000)]
    df = create_small_df(spark, enumerate(lines), "n int, features array<string>")
    actual = {
        n: low | high << 63
        for n, low, high in compute_simhashes(df, ["n"], ["a", "b"]).collect()
    }
    assert actual == {
        n: reference_simhash(words) for n, words in enumerate(lines) if words
    }


def test_matches_brute_force(spark, no_broadcast):
    rng = random.Random(3)

    def make_variant(template_id: int) -> str:
        length = 8 + 12 * template_id
        edit_positions = rng.sample(range(length), rng.randrange(4))
        return random_text(
            template_id,
            length,
            **{f"w{n}": rng.choice(["", "Öl", "x y"]) for n in edit_positions},
        )

    texts = [[make_variant(rng.randrange(8)) for _ in range(5)] for _ in range(50)]
    lines = {
        (doc_id, n): regex.findall(r"[\p{L}\p{N}]+", line.lower())
        for doc_id, text in enumerate(texts)
        for n, line in enumerate(text)
    }
    components = brute_force_groups(lines, are_linked)
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for n, line in enumerate(text)
                if components[doc_id, n] == (doc_id, n)
            ),
        )
        for doc_id, text in enumerate(texts)
    ]
    result = remove_duplicate_lines(
        make_documents_df(spark, enumerate(map("\n".join, texts)))
    )
    assert_rows_equal(result.select("doc_id", "text"), expected)
    assert len(set(components.values())) < 0.6 * len(
        {tuple(words) for words in lines.values()}
    )


def test_edge_case_rows(spark):
    long_text = random_text("long", 20_000)
    footer = "All rights reserved, Müller & Co."
    reordered = " ".join(reversed(random_text("order", 30).split()))
    docs = make_documents_df(
        spark,
        [
            (None, f"{footer}\nno id"),
            (1, f"{footer}\n\n---\n{footer}"),
            (2, "ALL RIGHTS  RESERVED: MÜLLER CO\r\n\n---"),
            (3, None),
            (4, ""),
            (5, "twice"),
            (5, "twice"),
            (5, "same id"),
            (6, long_text),
            (7, random_text("long", 20_000, w19999="changed")),
            (8, f"{random_text('order', 30)}\n{reordered}"),
            (9, "again\n-\n" * 20_000),
        ],
    )
    result = remove_duplicate_lines(docs)
    expected = [
        (None, "no id", [0]),
        (1, f"{footer}\n\n---", [3]),
        (2, "\n---", [0]),
        (3, None, []),
        (4, "", []),
        (5, "twice", []),
        (5, "same id", []),
        (6, long_text, []),
        (7, "", [0]),
        (8, f"{random_text('order', 30)}\n{reordered}", []),
        (9, "again\n" + "-\n" * 20_000, list(range(2, 40_000, 2))),
    ]
    assert_rows_equal(result.select("doc_id", "text", "removed_lines"), expected)
    assert_columns_preserved(result, docs, ["removed_lines"])
    assert {row.doc_id for row in result.filter("text = ''").collect()} == {4, 7}


def test_similarity_threshold_is_inclusive_and_matches_are_transitive(spark):
    lines = [
        "a b c d e",
        "a b c d x",
        "a b c y x",
        "p q r s t",
        "p q r u v",
        "one two",
        "one ten",
    ]
    high_recall_config = LineMatchingConfig(blocks=42, max_bit_share=1)
    result = remove_duplicate_lines(
        make_documents_df(spark, [(0, "\n".join(lines))]), high_recall_config
    )
    assert result.first().removed_lines == [1, 2]


def test_default_config_matches_lines_with_max_evenly_spaced_edits(spark):
    edits = {
        "replace": lambda word: "new",
        "drop": lambda word: "",
        "add": "{} new".format,
    }
    texts = []
    for length in (5, 6, 9, 10, 14, 20, 50, 200):
        for kind, edit in edits.items():
            step = 4 if kind == "add" else 5
            for start in range(step):
                words = random_words((length, kind, start), length)
                edit_positions = range(start, length // step * step, step)
                edited = [
                    edit(word) if n in edit_positions else word
                    for n, word in enumerate(words)
                ]
                texts.append(" ".join(words) + "\n" + " ".join(edited))
    result = remove_duplicate_lines(make_documents_df(spark, enumerate(texts)))
    assert [row.removed_lines for row in result.collect()] == [[1]] * len(texts)


@pytest.mark.parametrize("percent", [50, 70, 80])
def test_matches_brute_force_with_small_vocabulary(spark, percent):
    rng = random.Random(percent)
    vocabulary = random_words("few", {50: 12, 70: 4, 80: 3}[percent])
    lines = {n: rng.choices(vocabulary, k=rng.randint(1, 14)) for n in range(150)}

    def are_similar(left, right) -> bool:
        return 100 * edit_distance(left, right) <= (100 - percent) * max(
            len(left), len(right)
        )

    components = brute_force_groups(lines, are_similar)
    docs = make_documents_df(spark, [(0, "\n".join(map(" ".join, lines.values())))])
    result = remove_duplicate_lines(
        docs, LineMatchingConfig(min_similarity=percent / 100)
    )
    assert result.first().removed_lines == [n for n in lines if components[n] != n]


@pytest.fixture
def proposals(monkeypatch) -> list[int]:
    """Record each pass's candidate pair count, counting a pair once per bucket that emits it."""
    original_pairs, pair_counts = linking._pairs, []

    def pairs_spy(members, candidate_filter):
        with monkeypatch.context() as patch:
            patch.setattr(type(members), "distinct", lambda df: df)
            pair_counts.append(original_pairs(members, candidate_filter).count())
        return original_pairs(members, candidate_filter)

    monkeypatch.setattr(linking, "_pairs", pairs_spy)
    return pair_counts


def test_near_duplicate_does_not_generate_a_candidate_per_shared_bigram(
    spark, proposals
):
    texts = [
        f"{random_text(n, 200)}\n{random_text(n, 200, w90='changed')}"
        for n in range(20)
    ]
    result = remove_duplicate_lines(make_documents_df(spark, enumerate(texts)))
    assert [row.removed_lines for row in result.collect()] == [[1]] * len(texts)
    assert sum(proposals) <= (LineMatchingConfig().blocks + 1) * len(texts)


def test_shared_passage_generates_few_candidates_without_missing_near_duplicates(
    spark, proposals
):
    # Each line has 25 unique words and a shared passage. Two are near-duplicates at the edit limit.
    passage = random_text("passage", 50)
    edits = {f"w{n}": f"edit{n}" for n in range(15)}
    texts = [f"{random_text(n, 25)} {passage}" for n in range(300)]
    alternating_edits = {f"w{n}": f"other{n}" for n in (*range(0, 25, 2), 1, 3)}
    texts += [
        f"{random_text(7, 25, **edits)} {passage}",
        f"{random_text(8, 25, **alternating_edits)} {passage}",
    ]
    result = remove_duplicate_lines(make_documents_df(spark, enumerate(texts)))
    assert {row.doc_id for row in result.collect() if row.removed_lines} == {300, 301}
    assert sum(proposals) < 10 * len(texts)


def test_lines_are_normalized_without_tokenizing(spark, capsys):
    # Random sequences of letters, combining marks, symbols and separators.
    rng = random.Random(5)
    alphabet = [*"aZ7ÖΣ語𝐀😀.,-_\t\r\u0301\u00a0", " ", " ", "  "]
    lines = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(500)]
    normalized = line_dedup._extract_normalized_lines(
        make_documents_df(spark, [(0, "\n".join(lines))])
    )
    words_per_line = [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()) for line in lines
    ]
    expected = [
        (n, " ".join(words), len(words)) for n, words in enumerate(words_per_line)
    ]
    assert_rows_equal(normalized.select("line_no", "line", "length"), expected)
    normalized.explain()
    assert capsys.readouterr().out.count("split(") == 1


def test_selects_rarest_bigrams_without_window_function(spark, capsys):
    texts = ["a b c d e f g h i j", "a b c d e f g h i k", "l m n d e f g h i j"]
    rows = [(node, text, 10, 1) for node, text in enumerate(texts)]
    lines = create_small_df(
        spark, rows, "node long, line string, length int, copies long"
    )
    with Scratch(spark, "test") as scratch:
        members = line_dedup._build_rare_ngram_buckets(
            lines, LineMatchingConfig(), scratch
        )
        expected = [
            *((0, rest) for rest in range(7, 12)),
            (1, 7),
            (1, 8),
            (1, 9),
            (2, 7),
        ]
        assert_rows_equal(members.select("node", "rest"), expected)
        assert members.groupBy("bucket").count().filter("count = 3").isEmpty()
        members.explain()
    assert "Window" not in capsys.readouterr().out


def test_empty_input(spark):
    assert remove_duplicate_lines(make_documents_df(spark, [])).collect() == []
