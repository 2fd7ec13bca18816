"""Near-duplicate document detection by Jaccard similarity of word shingles, using an LSH forest.

Documents with identical shingle sets are grouped first. Each distinct set gets a MinHash path in
every tree, and each tree is stored as its sorted, range-partitioned paths. Adjacent paths with a
long common prefix are candidates, and the required prefix length grows in dense regions. A longer
prefix could separate two similar sets, so sets in dense regions are also bucketed by their rarest
shingles, which misses no similar pair among them. Candidates are verified on their full sets.

A null or wordless text has an empty shingle set and matches nothing. Rows with the same id are
compared by text, and id ties are broken by a hash of the text. Empty input gives empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    monotonically_increasing_id,
    row_number,
    size,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from curbline.llm.kernels.minhash import (
    SIGNATURE_DTYPE,
    find_candidate_groups,
    pack_parity_bits,
    generate_permutations,
    build_shingle_sets,
    compute_signature,
)
from curbline.llm.kernels.words import rebatch_by_text_size
from curbline.llm.linking import (
    select_group_representatives,
    find_components_in_buckets,
)
from curbline.llm.rows import deduplicate_documents, document_key, unpack_row, pack_row
from curbline.operators.joins import broadcast_if_small
from curbline.runtime.workspace import Scratch

# Prune candidates whose signature distance is this many standard deviations above the expected one.
_SIGNATURE_SIGMAS = 6


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold and LSH forest search parameters.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** min_depth) ** trees``. With
    the defaults, that is 5 in a million at the threshold and 5 in a hundred million at 0.8.
    """

    min_similarity: float = 0.75
    shingle_words: int = 5
    trees: int = 32
    min_depth: int = 4
    max_depth: int = 8
    leaf_size: int = 6
    seed: int = 0

    def reaches(self, overlap: Column, size_sum: Column) -> Column:
        """Check the Jaccard threshold exactly, given two sets' overlap and summed sizes."""
        numerator, denominator = Fraction(str(self.min_similarity)).as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= size_sum.cast("long") * numerator
        )


def find_near_duplicate_groups(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``document`` for each row.

    ``component_id`` is the smallest id in the connected component; ``kept`` marks that document.
    """
    with Scratch(docs.sparkSession, "minhash") as scratch:
        sketches = scratch.store(_compute_sketches(docs, forest))
        sketch_aggs = (
            any_value(name).alias(name) for name in ("size", "signature", "parity")
        )
        sets = scratch.store(
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min("document").alias("first"),
                count("*").alias("copies"),
                *sketch_aggs,
            )
            .withColumn("node", monotonically_increasing_id())
        )
        texts = deduplicate_documents(docs.select("doc_id", "text"))
        load_shingles = partial(_recompute_shingles, texts, sets, forest, scratch)
        lsh_candidates = scratch.store(_find_lsh_candidates(sets, forest))
        dense_sets = scratch.store(
            load_shingles(lsh_candidates.filter("bucket IS NULL").select("node"))
        )
        rare_shingles = scratch.store(
            _select_rarest_shingles(dense_sets, forest, scratch)
        )
        members = scratch.store(
            lsh_candidates.dropna()
            .unionByName(rare_shingles, allowMissingColumns=True)
            .join(sets.select("node", "size", "parity"), "node")
            .withColumn("rest", coalesce("rest", "size"))
            .withColumn("priority", expr("rest / size"))
        )
        is_match = partial(_are_similar, forest)
        components = find_components_in_buckets(
            members, _may_be_similar(forest), load_shingles, is_match, scratch
        )
        representatives = select_group_representatives(
            sets, ["digest"], components, scratch
        )
        representative = coalesce("keeper", "document")
        return scratch.keep(
            sketches.join(representatives, "digest", "left").select(
                "document.doc_id",
                col("size").alias("n_shingles"),
                representative.doc_id.alias("component_id"),
                (representative == col("document")).alias("kept"),
                "document",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with its columns unchanged."""
    docs = deduplicate_documents(docs)
    duplicates = (
        find_near_duplicate_groups(docs, forest).filter("NOT kept").select("document")
    )
    keyed_docs = docs.select(pack_row(), document_key().alias("document"))
    return unpack_row(
        keyed_docs.join(broadcast_if_small(duplicates), "document", "left_anti")
    )


def _compute_sketches(docs: DataFrame, forest: LshForestConfig) -> DataFrame:
    width = forest.shingle_words
    multipliers = generate_permutations(forest.trees * forest.max_depth, forest.seed)

    def compute_sketch(shingles: np.ndarray) -> tuple:
        signature = compute_signature(shingles, multipliers)
        return (
            xxh3_128_digest(shingles),
            len(shingles),
            signature.tobytes(),
            pack_parity_bits(signature),
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            columns = zip(
                *map(compute_sketch, build_shingle_sets(batch["text"], width))
            )
            yield pa.record_batch(
                [batch["document"], *map(pa.array, columns)], names=schema.names
            )

    texts = docs.select(document_key().alias("document"), "text")
    sketch_schema = StructType.fromDDL(
        "digest binary, size long, signature binary, parity array<long>"
    )
    schema = StructType([texts.schema["document"], *sketch_schema])
    return texts.mapInArrow(sketch_batches, schema)


def _find_lsh_candidates(sets: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return each candidate's ``node`` and ``bucket``. A null bucket marks a dense-region node."""
    # Prefix each path with its tree index so that a single sort orders all trees.
    path_length = 1 + forest.max_depth
    min_depth = 1 + forest.min_depth
    leaf_size = forest.leaf_size
    bytes_per_tree = forest.max_depth * SIGNATURE_DTYPE.itemsize

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            path_bytes = b"".join(batch["path"].to_numpy(zero_copy_only=False))
            paths = np.frombuffer(path_bytes, SIGNATURE_DTYPE).reshape(-1, path_length)
            nodes = batch["node"].to_numpy()
            members, buckets, dense_nodes = find_candidate_groups(
                paths, nodes, min_depth, leaf_size
            )
            yield pa.record_batch({"node": members, "bucket": buckets})
            yield pa.record_batch(
                {"node": dense_nodes, "bucket": pa.nulls(len(dense_nodes), pa.int64())}
            )

    path_expr = f"unhex(lpad(hex(tree), 4, '0')) || substr(signature, tree * {bytes_per_tree} + 1, {bytes_per_tree})"
    return (
        sets.selectExpr(
            "node", "signature", f"explode(sequence(0, {forest.trees - 1})) AS tree"
        )
        .selectExpr(f"{path_expr} AS path", "node")
        .orderBy("path", "node")
        .mapInArrow(find_candidates, "node long, bucket long")
        .distinct()
    )


def _recompute_shingles(
    docs: DataFrame,
    sets: DataFrame,
    forest: LshForestConfig,
    scratch: Scratch,
    nodes: DataFrame,
) -> DataFrame:
    """Recompute the full shingle sets of the given nodes from their texts."""
    width = forest.shingle_words

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in build_shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch({"node": batch["node"], "content": shingle_sets})

    node_keys = scratch.store(
        sets.join(nodes, "node").selectExpr("first AS document", "node")
    )
    texts = docs.select(document_key().alias("document"), "text")
    node_texts = texts.join(broadcast_if_small(node_keys), "document").select(
        "node", "text"
    )
    return node_texts.mapInArrow(shingle_batches, "node long, content array<long>")


def _select_rarest_shingles(
    sets: DataFrame, forest: LshForestConfig, scratch: Scratch
) -> DataFrame:
    """Apply prefix filtering: keep shingles that could be the rarest shared with a similar set.

    With a set ordered rarest first, ``rest`` counts the shingles from the current one onward,
    which is an upper bound on the overlap.
    """
    shingles = sets.selectExpr("node", "size(content) AS size", "content").selectExpr(
        "node", "size", "explode(content) AS bucket"
    )
    shared_shingles = scratch.store(
        shingles.groupBy("bucket").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    return (
        shingles.join(broadcast_if_small(shared_shingles), "bucket")
        .withColumn("rest", row_number().over(frequency_window))
        .filter(forest.reaches(col("rest"), expr("size + rest")))
        .select("node", "bucket", "rest")
    )


def _may_be_similar(forest: LshForestConfig) -> Column:
    num_bits = forest.trees * forest.max_depth
    mismatch_prob = (1 - forest.min_similarity) / 2
    max_distance = num_bits * mismatch_prob + _SIGNATURE_SIGMAS * math.sqrt(
        num_bits * mismatch_prob * (1 - mismatch_prob)
    )
    hamming_terms = (
        f"bit_count(a.parity[{i}] ^ b.parity[{i}])"
        for i in range(math.ceil(num_bits / 64))
    )
    can_meet_threshold = forest.reaches(
        least("a.rest", "b.rest"), expr("a.size + b.size")
    )
    return can_meet_threshold & (expr(" + ".join(hamming_terms)) <= max_distance)


def _are_similar(forest: LshForestConfig, left: Column, right: Column) -> Column:
    return forest.reaches(size(array_intersect(left, right)), size(left) + size(right))
