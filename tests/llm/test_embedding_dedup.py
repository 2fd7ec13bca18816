import numpy as np
import pyarrow as pa

from curbline.llm.embedding_dedup import VectorIndexConfig, find_near_duplicate_vectors
from curbline.llm.kernels.quantizer import Quantizer, to_normalized_matrix
from tests.llm.support import make_documents_df, reference_connected_components
from tests.support import INF, NAN, assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(count: int, dim: int) -> np.ndarray:
    """Generate clusters with cosine similarity near 0.98, one holding a third of the vectors."""
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(count // 3, dim))
    cluster_ids = np.where(
        np.arange(count) % 3 == 0, 0, rng.integers(len(centers), size=count)
    )
    vectors = centers[cluster_ids] + rng.normal(0, 0.14, (count, dim))
    return np.vstack([vectors, vectors[:30]])


def test_matches_brute_force_across_inverted_lists_and_tiles(spark, no_broadcast):
    vectors = make_clustered_vectors(1500, 32)
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(row.sum()) - 1, components[n], components[n] == n)
        for n, row in enumerate(adjacency)
    ]
    df = make_documents_df(
        spark, zip(components, vectors.tolist(), labels.tolist()), SCHEMA
    )
    assert_rows_equal(
        find_near_duplicate_vectors(df, index=VectorIndexConfig(tile_rows=40)), expected
    )


def test_quantizer_prunes_most_pairs_without_false_negatives():
    points = to_normalized_matrix(
        pa.array(make_clustered_vectors(1500, 64).tolist()), 64
    )[1::3].astype(np.float32)
    quantizer = Quantizer.fit(points, lists=1, subspaces=8, seed=0)
    codes, errors = quantizer.encode(points, np.zeros(len(points), int))
    candidates = quantizer.candidates(points, 0, codes, errors, radius=0.2)
    assert candidates[points @ points.T >= 0.98].all()
    assert candidates.mean() < 0.02


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 1.0]] * 2
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(1, [1.0, 0.0], 1)] * 2 + [
        (None, [1e300, 1e298], 1),
        (2, [1e-300, 0.0], 1),
    ]
    rows += [
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], 2),
        (6, [-1.0, 0.0], 1),
    ]
    rows += [(7, [1.0, 0.0, 0.0], 1), (8, [2.0, 0.0, 0.1], 1), (9, [1.0, 0.0, 1.0], 1)]
    expected = [(1, 3, 1, True), (1, 3, 1, True), (None, 3, 1, False), (2, 3, 1, False)]
    expected += [(7, 1, 7, True), (8, 1, 7, False)]
    expected += [(n, 0, n, True) for n in (3, 4, 5, 6, *range(9, 22))]
    assert_rows_equal(
        find_near_duplicate_vectors(make_documents_df(spark, rows, SCHEMA)), expected
    )


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(make_documents_df(spark, [], SCHEMA)).collect()
        == []
    )
