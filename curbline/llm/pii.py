"""PII detection by bootstrapped contextual extraction.

Well-formed emails, IP addresses, card numbers and phone numbers are the seeds. The words around an
identifier form context patterns such as ``call me at _``. In the pattern-identifier graph, a
pattern is scored by the known identifiers of one kind that it matches, and a trusted pattern
propagates its kind to the unknown ones. Those count as evidence in the next iteration. A phrase
that is mostly followed by ordinary words, such as ``the _``, is never used as a pattern.

A null or empty text has no spans. Rows with the same id and text count as one document and all get
the same spans. Ties between kinds go to the alphabetically last. Empty input gives empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    sort_array,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from curbline.llm.pii_mentions import (
    CONTEXT_WORDS,
    PII_PATTERNS,
    find_mentions,
    tokenize_words,
)
from curbline.llm.rows import deduplicate_documents, document_key, unpack_row, pack_row
from curbline.operators.joins import broadcast_if_small, fits_broadcast
from curbline.runtime.workspace import Scratch

# (side of the mention, word count). A single following word is too weak a signal.
_CONTEXT_WINDOWS = (
    ("before", 1),
    ("before", 2),
    ("before", 3),
    ("after", 2),
    ("after", 3),
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern.

    At least ``min_coverage`` of the phrase's occurrences in the corpus must be next to an
    identifier, and it must match at least ``min_support`` distinct known identifiers of one kind.
    Its confidence is their summed confidence divided by the sum of its identifier count and
    ``prior``, with each unknown identifier counted as ``unknown_weight``. Confidence decays with
    each iteration, which together with ``max_iterations`` limits semantic drift.
    """

    min_coverage: float = 0.25
    min_support: int = 3
    min_confidence: float = 0.6
    unknown_weight: float = 0.25
    prior: float = 0.5
    max_iterations: int = 8


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``spans``, each with ``start``, ``end``, ``kind``, ``confidence`` and ``well_formed``.

    Offsets are in code points, end-exclusive. Spans are sorted by start, then by kind in
    ``PII_PATTERNS`` order. ``seeds`` may supply additional known identifiers of any kind, as
    ``kind`` and ``value`` columns.
    """
    unique_docs = deduplicate_documents(docs.select("doc_id", "text"))
    with Scratch(docs.sparkSession, "pii") as scratch:
        mentions = scratch.store(
            find_mentions(unique_docs).withColumn("value", lower("value"))
        )
        seed_labels = mentions.select("value", "kind")
        if seeds is not None:
            seed_labels = seed_labels.union(seeds.select(lower("value"), "kind"))
        known_pii = (
            seed_labels.dropna().groupBy("value").agg(F.max("kind").alias("kind"))
        )
        known_pii = scratch.store(known_pii.withColumn("confidence", lit(1.0)))
        graph = scratch.store(
            _build_pattern_graph(unique_docs, mentions, config, scratch)
        )
        for _ in range(config.max_iterations):
            discovered_pii = _classify_unknown_identifiers(
                graph, known_pii, config, scratch
            )
            if discovered_pii.isEmpty():
                break
            known_pii = known_pii.unionByName(discovered_pii)
        spans = scratch.keep(_collect_spans(mentions, known_pii))

    keyed_docs = docs.select(pack_row(), document_key().alias("document"))
    return unpack_row(
        keyed_docs.join(spans, "document", "left"), spans=coalesce("spans", array())
    )


def redacted_text() -> Column:
    """Replace the ``spans`` in ``text`` with tags like ``<email>``. Overlapping spans share a tag."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(
            "text", (acc.end + 1).cast("int"), (span.start - acc.end).cast("int")
        )
        tagged_text = concat(acc.text, preceding_text, format_string("<%s>", span.kind))
        text = when(span.start >= acc.end, tagged_text).otherwise(acc.text)
        return struct(text.alias("text"), greatest(acc.end, span.end).alias("end"))

    def append_remainder(acc: Column) -> Column:
        return concat(acc.text, substr(col("text"), (acc.end + 1).cast("int")))

    return aggregate(
        "spans", expr("struct('' AS text, 0L AS end)"), redact_span, append_remainder
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    """Return (``pattern``, ``value``) edges for patterns with enough support and coverage."""

    def build_pattern(side: str, length: int) -> Column:
        phrase = F.slice(side, -length if side == "before" else 1, length)
        pattern = struct(lit(side).alias("side"), xxhash64(phrase).alias("phrase"))
        return when(size(side) >= length, pattern)

    patterns = array_compact(
        array(*(build_pattern(*window) for window in _CONTEXT_WINDOWS))
    )
    occurrences = mentions.select(explode(patterns).alias("pattern"), "value")
    edges = scratch.store(occurrences.groupBy("pattern", "value").count())
    pattern_stats = edges.groupBy("pattern").agg(
        count("*").alias("degree"), F.sum("count").alias("uses")
    )
    supported_patterns = scratch.store(
        pattern_stats.filter(col("degree") > config.min_support).select(
            "*", "pattern.phrase"
        )
    )
    phrase_counts = _count_phrases(docs, supported_patterns.select("phrase"))
    eligible_patterns = supported_patterns.join(phrase_counts, "phrase").filter(
        col("uses") >= config.min_coverage * col("count")
    )
    return edges.join(
        broadcast_if_small(scratch.store(eligible_patterns.select("pattern"))),
        "pattern",
    )


def _count_phrases(docs: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count corpus occurrences of ``target_phrases``. The result may include other phrases."""
    ngram_exprs = (
        f"if(at + {length} <= size(words), "
        f"xxhash64({', '.join(f'words[at + {i}]' for i in range(length))}), NULL)"
        for length in range(1, CONTEXT_WORDS + 1)
    )
    phrases = (
        docs.select(tokenize_words(col("text")).alias("words"))
        .selectExpr("words", "explode(sequence(0, greatest(size(words) - 1, 0))) AS at")
        .selectExpr(f"explode(array({', '.join(ngram_exprs)})) AS phrase")
    )
    if fits_broadcast(target_phrases):
        phrases = phrases.join(broadcast(target_phrases), "phrase", "left_semi")
    return phrases.groupBy("phrase").count()


def _classify_unknown_identifiers(
    graph: DataFrame, known_pii: DataFrame, config: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    """Score the patterns and label each unknown identifier from its best trusted pattern."""
    labelled_edges = graph.join(broadcast_if_small(known_pii), "value", "left")
    kind_stats = labelled_edges.groupBy("pattern", "kind").agg(
        count("*").alias("support"), F.sum("confidence").alias("evidence")
    )
    weight = when(isnull("kind"), config.unknown_weight).otherwise(1.0)
    scored_patterns = kind_stats.groupBy("pattern").agg(
        F.max(struct("evidence", "kind", "support")).alias("best"),
        (F.max("evidence") / (F.sum(weight * col("support")) + config.prior)).alias(
            "score"
        ),
    )
    trusted_patterns = scratch.store(
        scored_patterns.filter(col("best.support") >= config.min_support)
        .filter(col("score") >= config.min_confidence)
        .selectExpr("pattern", "struct(score AS confidence, best.kind) AS vote")
    )
    votes = labelled_edges.filter("kind IS NULL").join(
        broadcast_if_small(trusted_patterns), "pattern"
    )
    best_votes = votes.groupBy("value").agg(F.max("vote").alias("vote"))
    return scratch.store(best_votes.select("value", "vote.*"))


def _collect_spans(mentions: DataFrame, known_pii: DataFrame) -> DataFrame:
    mentions = mentions.withColumn("well_formed", isnotnull("kind"))
    well_formed = mentions.filter("well_formed").withColumn("confidence", lit(1.0))
    unlabelled = mentions.filter("NOT well_formed").drop("kind")
    detections = well_formed.unionByName(
        unlabelled.join(broadcast_if_small(known_pii), "value")
    )
    kind_rank = array_position(lit(list(PII_PATTERNS)), col("kind"))
    span = struct("start", "end", "kind", "confidence", "well_formed")
    sorted_spans = sort_array(
        collect_list(struct("start", kind_rank, span.alias("span")))
    )
    return detections.groupBy("document").agg(sorted_spans.span.alias("spans"))
