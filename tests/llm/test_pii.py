"""PII detection and redaction tests. All addresses, numbers and identifiers are synthetic."""

import random
import re

from curbline.llm.pii import detect_pii, redacted_text
from curbline.runtime.frames import create_small_df
from tests.llm.support import assert_columns_preserved, make_documents_df, random_text
from tests.support import assert_rows_equal


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits)))
        % 10
        == 0
    )


REFERENCE_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text: str) -> list[tuple]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PII_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_well_formed_spans_match_reference_regexes(spark):
    fragments = [
        *"a@._-+ 9😀é\n()",
        "b@c.de",
        "10.0.0.0255",
        "1.2.3.256",
        "+1 (555) 010-0199",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+30569309025904",
        "1.2.3.4@x.y",
    ]
    rng = random.Random(6)
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(600)]
    results = detect_pii(make_documents_df(spark, enumerate(texts))).collect()
    spans = {
        row.doc_id: [span[:3] for span in row.spans if span.well_formed]
        for row in results
    }
    assert spans == dict(enumerate(map(plain_spans, texts)))


def test_context_patterns_discover_identifiers_iteratively(spark, no_broadcast):
    seeds = [f"+1 555 010 {1000 + n}" for n in range(12)]
    local_numbers = [f"(555) 020-{1000 + n}" for n in range(5)]
    texts = [f"Call me at {number}." for number in seeds + local_numbers]
    # No seed follows this phrase, so its pattern cannot be accepted until the second iteration.
    texts += [f"Hotline: {number}" for number in [*local_numbers, "555.030.1000"]]
    texts += [
        f"saw the {filler}" for filler in [*seeds, *random_text("plain", 60).split()]
    ]
    texts += [f"Patient no. P-{n}0042" for n in range(4)]
    clean_texts = ["saw the B747-400", "Order 555-040-1000", "Call me at home"]
    records = [("record", f"P-{n}0042") for n in range(3)]
    known_pii_df = create_small_df(spark, records, "kind string, value string")
    result_df = detect_pii(
        make_documents_df(spark, enumerate([*texts, *clean_texts, local_numbers[0]])),
        known_pii_df,
    )
    discovered = [
        (row.text[span.start : span.end], span.kind)
        for row in result_df.collect()
        for span in row.spans
        if not span.well_formed
    ]
    expected = [
        (number, "phone")
        for number in [*local_numbers, *local_numbers, local_numbers[0], "555.030.1000"]
    ]
    assert_rows_equal(
        discovered, expected + [(f"P-{n}0042", "record") for n in range(4)]
    )


def test_redaction_handles_edge_cases(spark):
    repeat_units = ("a", "1", "1 ", "a.", "1.1x", "a@b", "+1", "a_-")
    repetitive_text = "".join(f"{unit * 200_000}\n" for unit in repeat_units)
    rows = [
        (None, "😀 a@b.cd!"),
        (1, None),
        (2, ""),
        (3, repetitive_text + "x@y.z"),
        (4, "1.2.3.4@x.y ok"),
    ]
    rows += [(5, "at 10.0.0.1"), (5, "at 10.0.0.1"), (5, "other")]
    docs_df = make_documents_df(spark, rows)
    result_df = detect_pii(docs_df)
    expected = [
        (None, "😀 <email>!"),
        (1, None),
        (2, ""),
        (3, repetitive_text + "<email>"),
        (4, "<email> ok"),
    ]
    expected += [(5, "at <ip>"), (5, "at <ip>"), (5, "other")]
    assert_rows_equal(result_df.select("doc_id", redacted_text()), expected)
    assert_columns_preserved(result_df, docs_df, ["spans"])


def test_empty_input(spark):
    assert detect_pii(make_documents_df(spark, [])).collect() == []
