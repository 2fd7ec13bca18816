"""Find near-duplicate embeddings by cosine similarity using an IVF-PQ index.

Identical vectors are deduplicated first. Each distinct vector is assigned to the inverted list of
its nearest coarse centroid with a product-quantized residual, and probes every list that could
contain a neighbour. Lists are partitioned into tiles of bounded size. Each tile prunes candidate
pairs using lookup tables, reranks the rest by exact cosine similarity and returns edge counts and
a spanning forest, so large clusters of near-duplicates are never materialized as pairs.

Vectors are compared only if they have the same non-null label and the same dimension. Vectors that
are null, empty or all zero, or contain a null or non-finite value, match nothing. Rows with
duplicate IDs are treated as separate vectors. Empty input produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    mode,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from curbline.llm.components import Components
from curbline.llm.kernels import broadcast_model
from curbline.llm.kernels.quantizer import Quantizer, to_normalized_matrix, search_tile
from curbline.llm.linking import select_group_representatives
from curbline.llm.rows import uniform_hash
from curbline.operators.joins import broadcast_if_small
from curbline.runtime.workspace import Scratch

_VALID_EMBEDDING_PREDICATE = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_INVERTED_LIST_KEYS = ["label", "width", "list_no"]
_SAMPLES_PER_LIST = 8
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class VectorIndexConfig:
    """Index build and search settings. They do not affect the matches as long as ``reach`` is 1.

    The quantizer is trained on a sample of at most ``sample_values`` scalars; every row is indexed.
    If two neighbours are in different lists, one is within half the distance threshold of the
    boundary between them, and a ``reach`` of 1 probes across all such boundaries. With hundreds of
    dimensions, a lower value skips most probes with little loss of recall. ``lists`` defaults to
    the square root of the number of vectors.
    """

    lists: int | None = None
    subspace_width: int = 8
    reach: float = 1.0
    sample_values: int = 2**21
    tile_rows: int = 1024
    seed: int = 0


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    index: VectorIndexConfig = VectorIndexConfig(),
) -> DataFrame:
    """Group near-duplicates in a DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.

    Returns each row's ``vec_id`` with ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest ID in its connected component) and ``kept`` (whether the row has
    that ID).
    """
    hash_parts = (
        xxhash64(lit(n), "label", "embedding").alias(f"half_{n}") for n in range(2)
    )
    rows = embeddings.select(
        struct(isnull("vec_id").alias("unnamed"), "vec_id").alias("id"),
        when(expr(_VALID_EMBEDDING_PREDICATE), struct(*hash_parts)).alias("digest"),
        "label",
        "embedding",
    )
    with Scratch(embeddings.sparkSession, "vectors") as scratch:
        value_aggs = (any_value(name).alias(name) for name in ("label", "embedding"))
        vectors = scratch.store(
            rows.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("id").alias("first"), F.count("*").alias("copies"), *value_aggs)
            .withColumns(
                {"node": monotonically_increasing_id(), "width": size("embedding")}
            )
        )
        edges = scratch.store(
            _find_similarity_edges(vectors, min_cosine, index, scratch)
        )
        components = Components(scratch).link(
            edges.selectExpr("node AS a", "root AS b")
        )
        exact_counts = vectors.filter("copies > 1").selectExpr(
            "digest", "copies - 1 AS links"
        )
        near_counts = edges.join(vectors, "node").select("digest", "links")
        match_counts = scratch.store(
            near_counts.union(exact_counts).groupBy("digest").sum("links")
        )
        representative = coalesce("keeper", "id")
        return scratch.keep(
            rows.join(
                select_group_representatives(vectors, ["digest"], components, scratch),
                "digest",
                "left",
            )
            .join(
                broadcast_if_small(match_counts.toDF("digest", "links")),
                "digest",
                "left",
            )
            .select(
                "id.vec_id",
                zeroifnull("links").alias("n_links"),
                representative.vec_id.alias("component_id"),
                (representative == col("id")).alias("kept"),
            )
        )


def _find_similarity_edges(
    vectors: DataFrame, min_cosine: float, index: VectorIndexConfig, scratch: Scratch
) -> DataFrame:
    count, dim = vectors.agg(F.count("*"), mode("width", True)).first()
    if count == 0:
        return vectors.selectExpr("node", "copies AS links", "node AS root")
    fitted = _fit_quantizer(vectors, count, dim, index)
    # Safe to broadcast: the quantizer is at most twice the size of its training sample.
    quantizer = broadcast_model(
        vectors.sparkSession, Quantizer, fitted.centers, fitted.codebooks
    )
    probe_radius = index.reach * math.sqrt(2 - 2 * min_cosine) / 2
    indexed = scratch.store(
        _assign_inverted_lists(vectors.drop("digest", "first"), quantizer, probe_radius)
    )

    def search(tile: pa.Table) -> pa.Table:
        return search_tile(tile, quantizer.value, min_cosine)

    tiles = _partition_into_tiles(indexed, index.tile_rows, scratch).groupBy(
        *_INVERTED_LIST_KEYS, "member_slice", "query_slice"
    )
    return tiles.applyInArrow(search, "node long, links long, root long")


def _fit_quantizer(
    vectors: DataFrame, count: int, dim: int, index: VectorIndexConfig
) -> Quantizer:
    sample_size = max(index.sample_values // dim, 1)
    hashed = vectors.withColumn("draw", uniform_hash(index.seed, "digest"))
    # Pre-filter so that each task does not contribute a full sample to the global limit.
    sampled = (
        hashed.filter(col("draw") < (2 * sample_size + 64) / count)
        .orderBy("draw")
        .limit(sample_size)
    )
    sample = to_normalized_matrix(
        sampled.select("embedding").toArrow()["embedding"], dim
    )
    num_lists = min(
        index.lists or math.isqrt(count), math.ceil(len(sample) / _SAMPLES_PER_LIST)
    )
    return Quantizer.fit(
        sample, num_lists, math.ceil(dim / index.subspace_width), index.seed
    )


def _assign_inverted_lists(
    vectors: DataFrame, quantizer: Broadcast, probe_radius: float
) -> DataFrame:
    """Add each vector's assigned list (``home``), ``probes``, PQ ``code`` and its ``error``."""
    index_fields = StructType.fromDDL(
        "home long, probes array<long>, code binary, error double"
    )
    schema = StructType([*vectors.schema, *index_fields])

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                points = quantizer.value.points(chunk["embedding"])
                list_ids, probes = quantizer.value.locate(points, probe_radius)
                codes, errors = quantizer.value.encode(points, list_ids)
                columns = list_ids, probes, [code.tobytes() for code in codes], errors
                yield pa.record_batch(
                    [*chunk.columns, *map(pa.array, columns)], names=schema.names
                )

    return vectors.mapInArrow(index_batches, schema)


def _partition_into_tiles(
    indexed: DataFrame, tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Hash each list's members and queries into slices, with a tile per member/query slice pair."""
    members = indexed.withColumn("list_no", col("home"))
    queries = indexed.withColumn("list_no", explode("probes")).drop(
        "probes", "code", "error"
    )
    slice_counts = queries.groupBy(*_INVERTED_LIST_KEYS).agg(
        expr(f"ceil(count_if(home = list_no) / {tile_rows}) AS member_slices"),
        expr(f"ceil(count(*) / {tile_rows}) AS query_slices"),
    )
    slice_counts = broadcast_if_small(
        scratch.store(slice_counts.filter("member_slices > 0"))
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(slice_counts, _INVERTED_LIST_KEYS).selectExpr(
            *df.columns,
            f"pmod(xxhash64(node), {side}_slices) AS {side}_slice",
            f"explode(sequence(0, {other_side}_slices - 1)) AS {other_side}_slice",
        )

    return assign_tiles(members, "member", "query").unionByName(
        assign_tiles(queries, "query", "member"), True
    )
