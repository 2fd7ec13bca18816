"""Remove exact and near-duplicate lines across a corpus.

Lines are normalized to lowercase alphanumeric words. Exact duplicates are collapsed first, so
boilerplate counts once. Two lines are linked if their word-level edit similarity meets the
threshold. Each connected component keeps its first occurrence, ordered by id, then line number.

The result matches an all-pairs comparison. An edit changes only the word n-grams that overlap it,
so similar lines share a known minimum number of n-grams. Lines with fewer recurring n-grams are
pruned. The rest form candidate pairs if they share a SimHash block, as the closest duplicates do,
or one of their rarest bigrams, as all similar lines do.
When a common passage creates a large bucket, word bitmaps filter out most of its pairs.

Lines are delimited by ``\\n``. Lines without words are always kept, so null and empty texts are
unchanged. A document is kept even if all its lines are removed. Rows with the same id and text are
deduplicated; other ties on id are broken by a hash of the text. Empty input produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from curbline.llm.linking import (
    CandidateFilter,
    select_group_representatives,
    find_components_in_buckets,
)
from curbline.llm.recurrence import (
    BYTES_PER_TASK,
    count_recurring_ngrams,
    explode_ngrams,
    assign_node_ids,
)
from curbline.llm.rows import deduplicate_documents, document_key, unpack_row, pack_row
from curbline.llm.simhash import BITS_PER_PART, block_keys, compute_simhashes
from curbline.operators.joins import broadcast_if_small
from curbline.runtime.workspace import Scratch

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]"
# Matches a run of non-word characters starting at its first non-space. Listing the ASCII letters
# lets the regex engine skip them with a single table lookup.
_PUNCTUATION_PATTERN = (
    f"[[^ {ascii_lowercase}]&&{_NON_WORD_PATTERN}]{_NON_WORD_PATTERN}*+"
)
_EXACT_DEDUP_KEYS = ["digest", "second_digest", "length"]
# Long n-grams rarely recur by chance, so they prune most lines.
_PREFILTER_NGRAM_SIZE = 4
# Similar lines share most of their short n-grams, so a common passage alone yields few candidates.
_BUCKET_NGRAM_SIZE = 2
# An n-gram id that sorts rarest first: 12 bits of log-scaled count, then 51 bits of hash.
_FREQUENCY_ORDER_EXPR = (
    "shiftleft(bigint(64 * log2(count)), 51) | shiftrightunsigned(gram, 13)"
)
# Columns of a line's word bitmap, which is selective as long as it has far more bits than words.
_BITMAP_COLUMNS = [f"words_{part}" for part in range(16)]


@dataclass(frozen=True)
class LineMatchingConfig:
    """Similarity threshold and candidate search settings for line deduplication.

    Edit similarity is 1 - (word-level edit distance) / (word count of the longer line). Settings
    other than ``min_similarity`` affect only performance. The SimHash fingerprint has ``parts``
    times 63 bits. Lines are candidates if they share one of its ``blocks`` and differ in at most
    ``max_bit_share`` of the bits. Each block should have about log2(distinct lines) bits, so
    increase ``parts`` as ``blocks`` or the corpus grows.
    """

    min_similarity: float = 0.8
    parts: int = 2
    blocks: int = 5
    max_bit_share: float = 0.25

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    @property
    def fingerprint(self) -> list[str]:
        """Column names of the SimHash fingerprint."""
        return [f"simhash_{part}" for part in range(self.parts)]

    @property
    def edit_share(self) -> Fraction:
        """Maximum edit distance as a fraction of the longer line's word count."""
        return 1 - Fraction(str(self.min_similarity))

    def allowed_edits(self, word_count: Column) -> Column:
        """Return the maximum edit distance when the longer line has ``word_count`` words."""
        ratio = self.edit_share
        return floor(
            word_count.cast("long") * ratio.numerator / ratio.denominator
        ).cast("int")

    def gram_width(self, max_size: int) -> int:
        """Return the largest n up to ``max_size`` for which similar lines must share an n-gram."""
        return max(n for n in range(1, max_size + 1) if n * self.edit_share < 1)

    def are_enough(
        self, overlap: Column, word_count: Column, ngram_size: int
    ) -> Column:
        """Check whether ``overlap`` shared n-grams allow a match for a ``word_count``-word line.

        The longer line has at least ``word_count + ngram_size - 1`` n-grams, and each edit changes
        at most ``ngram_size`` of them.
        """
        numerator, denominator = (1 - ngram_size * self.edit_share).as_integer_ratio()
        return (
            overlap - (ngram_size - 1)
            >= word_count.cast("long") * numerator / denominator
        )


def remove_duplicate_lines(
    docs: DataFrame, matching: LineMatchingConfig = LineMatchingConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record their line numbers in ``removed_lines``."""
    docs = deduplicate_documents(docs)
    with Scratch(docs.sparkSession, "lines", BYTES_PER_TASK) as scratch:
        lines = assign_node_ids(_extract_normalized_lines(docs), scratch).filter(
            "length > 0"
        )
        exact_groups = scratch.store(
            lines.groupBy(*_EXACT_DEDUP_KEYS).agg(
                F.min("node").alias("node"), count("*").alias("copies")
            )
        )
        candidates = scratch.store(
            _find_candidate_lines(lines, exact_groups, matching, scratch)
        )
        members = _build_simhash_buckets(candidates, matching).unionByName(
            _build_rare_ngram_buckets(candidates, matching, scratch),
            allowMissingColumns=True,
        )
        components = find_components_in_buckets(
            scratch.store(members),
            _may_be_similar(matching),
            partial(_encode_words_as_chars, candidates),
            partial(_are_similar, matching),
            scratch,
            _is_candidate_bucket(matching),
            CandidateFilter(
                partial(_build_word_bitmaps, candidates), _share_enough_words(matching)
            ),
        )
        representatives = select_group_representatives(
            exact_groups.withColumn("first", col("node")),
            _EXACT_DEDUP_KEYS,
            components,
            scratch,
        )
        duplicates = scratch.store(
            lines.join(representatives, _EXACT_DEDUP_KEYS).select(
                "keeper", "document", "line_no"
            )
        )
        lines_to_remove = scratch.keep(_find_lines_to_remove(duplicates, scratch))

    rows = docs.select(pack_row(), document_key().alias("document"))
    rows = rows.join(broadcast_if_small(lines_to_remove), "document", "left")
    text = col("row.text")
    line_numbers = col("removed")
    return unpack_row(
        rows,
        text=when(line_numbers.isNull(), text).otherwise(
            _remove_lines(text, line_numbers)
        ),
        removed_lines=coalesce(line_numbers, array()),
    )


def _apply_to_lines(text: Column, func: Callable[[Column], Column]) -> Column:
    """Split ``text`` once and apply ``func`` to the array of lines.

    With a plain column expression, the optimizer might repeat the split for every line accessed.
    """
    return transform(array(split(text, "\n")), func)[0]


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return _apply_to_lines(text, join_remaining)


def _extract_normalized_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into lines of lowercase, single-spaced words, without using word arrays."""
    space_count_expr = "octet_length(line) - octet_length(replace(line, ' '))"
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn(
            "line", trim(regexp_replace(lower("line"), _PUNCTUATION_PATTERN, " "))
        )
        .withColumn(
            "line", expr("if(line LIKE '%  %', regexp_replace(line, ' +', ' '), line)")
        )
        .selectExpr(
            "document",
            "line_no",
            "xxhash64(line) AS digest",
            "hash(line) AS second_digest",
            f"if(line = '', 0, {space_count_expr} + 1) AS length",
            "line",
        )
    )


def _find_candidate_lines(
    lines: DataFrame,
    exact_groups: DataFrame,
    matching: LineMatchingConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the distinct lines with enough recurring n-grams to have a near duplicate."""
    # Lines too short to allow even one inserted word can only have exact duplicates.
    eligible = exact_groups.filter(matching.allowed_edits(col("length") + 1) > 0)
    first_nodes = broadcast_if_small(
        exact_groups.filter("copies > 1").selectExpr(
            *_EXACT_DEDUP_KEYS, "node AS first"
        )
    )
    distinct_lines = (
        lines.join(first_nodes, _EXACT_DEDUP_KEYS, "left")
        .filter("first IS NULL OR node = first")
        .select("node", "line", "length")
    )
    ngram_size = matching.gram_width(_PREFILTER_NGRAM_SIZE)
    ngram_counts = count_recurring_ngrams(distinct_lines, ngram_size, scratch)
    candidates = scratch.store(
        eligible.join(ngram_counts, "node")
        .filter(matching.are_enough(col("count"), col("length"), ngram_size))
        .select("node", "length", "copies")
    )
    return lines.select("node", "line").join(broadcast_if_small(candidates), "node")


def _build_simhash_buckets(lines: DataFrame, matching: LineMatchingConfig) -> DataFrame:
    with_features = lines.withColumn("features", array_distinct(split("line", " ")))
    hashed = compute_simhashes(
        with_features, ["node", "length", "copies"], matching.fingerprint
    )
    bucket = explode(block_keys(matching.fingerprint, matching.blocks)).alias("bucket")
    priority = col("copies").alias("priority")
    return hashed.select(bucket, "node", priority, "length", *matching.fingerprint)


def _build_rare_ngram_buckets(
    lines: DataFrame, matching: LineMatchingConfig, scratch: Scratch
) -> DataFrame:
    """Bucket lines by each n-gram that could be the rarest shared with a match (prefix filtering).

    With a line's n-grams sorted rarest first, ``rest`` counts those from the bucket's n-gram onward
    and is an upper bound on the overlap. ``rarer`` is the preceding n-gram. Lines with the same
    ``rarer`` are already paired in that n-gram's bucket.
    """
    ngram_size = matching.gram_width(_BUCKET_NGRAM_SIZE)
    ngrams = explode_ngrams(lines, ngram_size)
    recurring = scratch.store(ngrams.groupBy("gram").count().filter("count > 1"))
    ranked = (
        ngrams.join(recurring.hint("merge"), "gram")
        .selectExpr("node", f"{_FREQUENCY_ORDER_EXPR} AS gram")
        # A line's n-grams span many partitions, so map-side aggregation would save nothing.
        .repartition("node")
        .groupBy("node")
        .agg(sort_array(collect_list("gram")).alias("grams"))
    )
    return (
        ranked.join(lines.select("node", "length", "copies"), "node")
        .select("*", posexplode("grams").alias("at", "bucket"))
        .withColumns(
            {"rest": expr("size(grams) - at"), "rarer": expr("get(grams, at - 1)")}
        )
        .filter(matching.are_enough(col("rest"), col("length"), ngram_size))
        .filter("rarer IS DISTINCT FROM bucket")
        .selectExpr("bucket", "node", "copies AS priority", "length", "rest", "rarer")
    )


def _is_within_hamming_distance(
    matching: LineMatchingConfig, xor_template: str
) -> Column:
    """Check the Hamming distance limit, given a SQL template for the XOR of each ``{part}``."""
    bit_counts = (
        f"bit_count({xor_template.format(part=part)})" for part in matching.fingerprint
    )
    max_distance = max(
        matching.max_bit_share * BITS_PER_PART * matching.parts, matching.blocks - 1
    )
    return expr(" + ".join(bit_counts)) <= max_distance


def _is_candidate_bucket(matching: LineMatchingConfig) -> Column:
    """Build an aggregate predicate that prunes buckets with no new candidate pairs.

    Most SimHash buckets hold two unrelated lines, and most n-gram buckets hold only lines already
    paired on a rarer n-gram. Both cases can be detected in the aggregation that counts members.
    """
    simhash_check = (count("*") > 2) | _is_within_hamming_distance(
        matching, "bit_xor({part})"
    )
    ngram_check = expr("count(rarer) < count(*) OR min(rarer) < max(rarer)")
    return when(count("rest") == 0, simhash_check).otherwise(ngram_check)


def _may_be_similar(matching: LineMatchingConfig) -> Column:
    max_length = greatest("a.length", "b.length")
    ngram_size = matching.gram_width(_BUCKET_NGRAM_SIZE)
    length_check = expr("abs(a.length - b.length)") <= matching.allowed_edits(
        max_length
    )
    simhash_check = _is_within_hamming_distance(matching, "a.{part} ^ b.{part}")
    ngram_check = matching.are_enough(least("a.rest", "b.rest"), max_length, ngram_size)
    already_paired = expr("ifnull(a.rarer = b.rarer, false)")
    return length_check & when(isnull("a.rest"), simhash_check).otherwise(
        ~already_paired & ngram_check
    )


def _build_word_bitmaps(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build a bitmap for each line in ``nodes``, hashing every word occurrence to a bit."""
    bitmap_exprs = (
        expr(
            f"bit_or(if(bit div 64 = {part}, shiftleft(1L, int(bit % 64)), 0L)) AS {name}"
        )
        for part, name in enumerate(_BITMAP_COLUMNS)
    )
    return (
        lines.join(nodes, "node")
        .selectExpr("node", "explode(split(line, ' ')) AS word")
        .groupBy("node", "word")
        .count()
        .selectExpr("node", "word", "explode(sequence(1, count)) AS turn")
        .selectExpr(
            "node", f"pmod(xxhash64(word, turn), {64 * len(_BITMAP_COLUMNS)}) AS bit"
        )
        .groupBy("node")
        .agg(*bitmap_exprs)
    )


def _share_enough_words(matching: LineMatchingConfig) -> Column:
    """Check whether two lines' word bitmaps overlap enough to allow a match.

    Each bit set for only one line implies a word occurrence that the other line lacks.
    """

    def max_overlap(side: str, other: str) -> Column:
        missing_counts = (
            f"bit_count({side}.{part} & ~{other}.{part})" for part in _BITMAP_COLUMNS
        )
        return expr(" - ".join([f"{side}.length", *missing_counts]))

    max_length = greatest("a.length", "b.length")
    min_edits = max_length - least(max_overlap("a", "b"), max_overlap("b", "a"))
    return min_edits <= matching.allowed_edits(max_length)


def _encode_words_as_chars(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Encode the lines in ``nodes`` so that ``levenshtein`` computes word-level edit distance.

    Each word is hashed to one of about a million Unicode characters.
    """

    def to_hex_codepoint(word: Column) -> Column:
        return lpad(F.hex(xxhash64(word).bitwiseAND(0xFFFFF) + 0x10000), 8, "0")

    words = split("line", " ")
    encoded = decode(
        unhex(array_join(transform(words, to_hex_codepoint), "")), "UTF-32"
    )
    return lines.join(nodes, "node").select("node", encoded.alias("content"))


def _are_similar(matching: LineMatchingConfig, left: Column, right: Column) -> Column:
    max_edits = matching.allowed_edits(greatest(length(left), length(right)))
    return call_function("levenshtein", left, right, max_edits) >= 0


def _find_lines_to_remove(duplicates: DataFrame, scratch: Scratch) -> DataFrame:
    """List the ``removed`` line numbers per ``document``, keeping each group's first occurrence."""
    position = struct("document", "line_no")
    earliest = scratch.store(
        duplicates.groupBy("keeper").agg(F.min(position).alias("first"))
    )
    to_remove = duplicates.join(earliest, "keeper").filter(position != col("first"))
    return to_remove.groupBy("document").agg(
        sort_array(collect_list("line_no")).alias("removed")
    )
