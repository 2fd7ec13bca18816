"""Inverted-file index with product quantization (IVF-PQ) and per-tile cosine similarity search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CODEBOOK_SIZE = 256

_KMEANS_ITERATIONS = 6
_ROWS_PER_BATCH = 2048
# Margin for rounding error, since the index computes in float32.
_TOLERANCE = 1e-3


def to_normalized_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize non-zero vectors as float64 rows, then truncate or zero-pad them to ``dim``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    in_bounds = np.arange(len(values)) - np.repeat(starts, lengths) < dim
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values[in_bounds]
    return matrix


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances between points (rows) and centers (columns)."""
    distances = points @ (-2 * centers.T)
    distances += (centers**2).sum(axis=1)
    distances += (points**2).sum(axis=1, keepdims=True)
    return distances


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ quantizer: a coarse center per inverted list and a residual codebook per subspace."""

    centers: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, subspaces: int, seed: int
    ) -> "Quantizer":
        """Train the coarse centers and residual codebooks with k-means."""
        rng = np.random.default_rng(seed)
        sample = sample.astype(np.float32)
        centers = _fit_kmeans(sample, lists, rng)
        residuals = sample - centers[_find_nearest_centers(sample, centers)]
        parts = np.array_split(residuals, subspaces, axis=1)
        return cls(centers, [_fit_kmeans(part, CODEBOOK_SIZE, rng) for part in parts])

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Normalize and resize vectors for the index. Truncation never increases distances."""
        return to_normalized_matrix(vectors, self.centers.shape[1]).astype(np.float32)

    def locate(
        self, points: np.ndarray, margin: float
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each point's assigned inverted list and the lists it should probe.

        A list is probed if its boundary with the assigned list is within ``margin`` of the point.
        """
        distances = squared_distances(points, self.centers)
        list_ids = distances.argmin(axis=1)
        center_distances = np.sqrt(
            squared_distances(self.centers[list_ids], self.centers).clip(0)
        )
        excess = distances - distances.min(axis=1, keepdims=True)
        probe_mask = excess <= 2 * (margin + _TOLERANCE) * (
            center_distances + _TOLERANCE
        )
        return list_ids, [np.flatnonzero(row) for row in probe_mask]

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code (one byte per subspace) and its reconstruction error."""
        codes, errors = [], np.zeros(len(points))
        for part, codebook in self._subspaces(points - self.centers[list_ids]):
            codes.append(_find_nearest_centers(part, codebook))
            errors += ((part - codebook[codes[-1]]) ** 2).sum(axis=1)
        return np.column_stack(codes).astype(np.uint8), np.sqrt(errors)

    def candidates(
        self,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Return a mask of list members (columns) possibly within ``radius`` of each query (rows).

        Query-to-code distances are sums of table lookups (asymmetric distance computation). By the
        triangle inequality, they exceed the true distance by at most the reconstruction error, so
        adding that error to the radius prevents false negatives.
        """
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for (part, codebook), code in zip(
            self._subspaces(queries - self.centers[list_id]), codes.T
        ):
            unique_codes, inverse = np.unique(code, return_inverse=True)
            distances += squared_distances(codebook[unique_codes], part)[inverse]
        return distances.T <= (radius + errors + _TOLERANCE) ** 2

    def _subspaces(
        self, residuals: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(
            np.array_split(residuals, len(self.codebooks), axis=1), self.codebooks
        )


def search_tile(tile: pa.Table, quantizer: Quantizer, min_cosine: float) -> pa.Table:
    """Match a tile's queries against its members (the rows with a non-null ``code``).

    Returns one row per matched vector: its ``node``, its number of ``links`` including exact
    duplicates, and the ``root`` of its connected component within the tile. Individual pairs stay
    local to the task and are never shuffled.
    """
    members = tile.filter(pc.is_valid(tile["code"])).combine_chunks()
    queries = tile.filter(pc.is_null(tile["code"])).combine_chunks()
    adjacency = np.zeros((len(queries), len(members)), bool)
    if adjacency.size:
        codes = np.frombuffer(b"".join(members["code"].to_pylist()), np.uint8)
        adjacency = _is_canonical_pair(queries, members) & quantizer.candidates(
            quantizer.points(queries["embedding"]),
            members["home"][0].as_py(),
            codes.reshape(len(members), -1),
            members["error"].to_numpy(),
            np.sqrt(2 - 2 * min_cosine),
        )
    if adjacency.any():
        rows = np.flatnonzero(adjacency.any(axis=1))
        columns = np.flatnonzero(adjacency.any(axis=0))
        dim = len(tile["embedding"][0])
        query_vectors = to_normalized_matrix(queries["embedding"].take(rows), dim)
        member_vectors = to_normalized_matrix(members["embedding"].take(columns), dim)
        adjacency[np.ix_(rows, columns)] &= (
            query_vectors @ member_vectors.T >= min_cosine
        )

    nodes = np.r_[queries["node"].to_numpy(), members["node"].to_numpy()]
    links = np.r_[
        adjacency @ members["copies"].to_numpy(),
        queries["copies"].to_numpy() @ adjacency,
    ]
    has_links = links > 0
    roots = members["node"].to_numpy()[_find_root_columns(adjacency)[has_links]]
    return pa.table(
        {"node": nodes[has_links], "links": links[has_links], "root": roots}
    )


def _is_canonical_pair(queries: pa.Table, members: pa.Table) -> np.ndarray:
    """Return a mask that counts a pair only once when both vectors probe each other's list."""
    list_ids, query_list_idx = np.unique(
        queries["home"].to_numpy(), return_inverse=True
    )
    probes = pc.list_flatten(members["probes"]).to_numpy()
    member_idx = pc.list_parent_indices(members["probes"]).to_numpy()
    is_query_list = np.isin(probes, list_ids)
    is_mutual = np.zeros((len(list_ids), len(members)), bool)
    is_mutual[
        np.searchsorted(list_ids, probes[is_query_list]), member_idx[is_query_list]
    ] = True
    is_ordered = queries["node"].to_numpy()[:, None] < members["node"].to_numpy()
    return is_ordered | ~is_mutual[query_list_idx]


def _find_root_columns(adjacency: np.ndarray) -> np.ndarray:
    """Label the rows, then the columns, of a bipartite graph by their component's first column."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=0)):
        columns = [root] if column_roots[root] < 0 else []
        while len(columns):
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
    return np.r_[row_roots, column_roots]


def _find_nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    return np.concatenate(
        [squared_distances(batch, centers).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centers = rng.choice(points, min(num_clusters, len(points)), replace=False)
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centers(points, centers)
        sizes = np.bincount(labels, minlength=len(centers))
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centers)) for coords in points.T]
        )
        centers[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centers
