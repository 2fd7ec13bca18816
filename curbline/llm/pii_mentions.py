"""Extract identifier mentions from text: well-formed PII and other identifier-like strings.

The regexes use possessive quantifiers and only match from the start of a character run. They find
the same matches as their plain forms, in linear time and without recursion, for runs of any length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    desc,
    isnotnull,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    reverse,
    right,
    split,
    transform,
    when,
)

from curbline.llm.rows import document_key

PII_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{M}\p{N}]++"
CONTEXT_WORDS = 3
MIN_IDENTIFIER_CHARS = 5

_DIGIT_GROUPS_PATTERN = r"\(?[0-9]++(?:(?:\)[\x20.-]?|[\x20.-]\(?)[0-9]++(?![\w@]))++"
_CODE_PATTERN = r"(?=[A-Za-z.+/-]*+[0-9@_])[\w@]++(?:[.+/-][\w@]++)*+"
_IDENTIFIER_PATTERN = (
    rf"(?<![\p{{L}}\w@.+/-])\+?(?:{_DIGIT_GROUPS_PATTERN}|{_CODE_PATTERN})(?!\p{{L}})"
)
_IPV4_PATTERN = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}"
# Context words are taken from within this many characters of the mention.
_CONTEXT_CHARS = 120


def tokenize_words(text: Column) -> Column:
    """Split text into the lowercase alphanumeric words used for context patterns."""
    return array_remove(split(lower(text), WORD_SEPARATOR_PATTERN), "")


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per identifier mention.

    The columns are ``document``, ``start``, ``end``, ``kind``, ``value``, ``before`` and ``after``.
    Matches of each pattern are leftmost and non-overlapping, and those that fail validation are
    dropped. Other identifiers have a null ``kind`` and never overlap a well-formed one. Offsets
    are in code points, end-exclusive. ``before`` and ``after`` hold the context words.
    """
    kinds = lit([*PII_PATTERNS, None])
    regexes = lit([*PII_PATTERNS.values(), _IDENTIFIER_PATTERN])
    extracted = (
        docs.filter(col("text").rlike("[0-9@_]"))
        .select(document_key().alias("document"), "text")
        .select("*", posexplode(regexes).alias("finder", "expression"))
        .selectExpr("*", "regexp_extract_all(text, expression, 0) AS found")
        .selectExpr(
            "*", "if(size(found) > 0, split(text, expression), array()) AS gaps"
        )
    )
    # Gaps and matches alternate, so the offsets are running sums of their lengths.
    matches_with_gaps = (
        "arrays_zip(found, slice(gaps, 1, size(found)), slice(gaps, 2, size(found)))"
    )
    matches = extracted.selectExpr(
        "document", "finder", f"posexplode({matches_with_gaps}) AS (n, at)"
    ).select(
        "document",
        "finder",
        "n",
        col("at.found").alias("value"),
        (length("at.1") + length("at.found")).alias("advance"),
        right("at.1", lit(_CONTEXT_CHARS)).alias("before"),
        left("at.2", lit(_CONTEXT_CHARS)).alias("after"),
    )
    end = F.sum("advance").over(Window.partitionBy("document", "finder").orderBy("n"))
    mentions = matches.repartition("document").select(
        "document",
        (end - length("value")).alias("start"),
        end.alias("end"),
        kinds[col("finder")].alias("kind"),
        "value",
        reverse(
            F.slice(reverse(tokenize_words(col("before"))), 1, CONTEXT_WORDS)
        ).alias("before"),
        F.slice(tokenize_words(col("after")), 1, CONTEXT_WORDS).alias("after"),
    )
    return _drop_covered_mentions(mentions.filter(_is_valid()))


def _is_valid() -> Column:
    kind, value = col("kind"), col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(kind == "email", True)
        .when(kind == "ip", value.rlike(_IPV4_PATTERN))
        .when(
            kind == "card", when(length(digits).between(14, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(length(value) >= MIN_IDENTIFIER_CHARS)
    )


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), to_luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _drop_covered_mentions(mentions: DataFrame) -> DataFrame:
    is_well_formed = isnotnull("kind")
    doc_window = Window.partitionBy("document")
    max_prev_end = F.max(when(is_well_formed, col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(when(is_well_formed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    has_overlap = coalesce(
        (max_prev_end > col("start")) | (next_start < col("end")), lit(False)
    )
    return (
        mentions.withColumn("covered", has_overlap)
        .filter(is_well_formed | ~col("covered"))
        .drop("covered")
    )
