"""Fixed-size sketches of return vectors, and the k-means index used to search them."""

import math

import numpy as np
import pyarrow as pa

from candlemill.models.vectors import DenseChunk

# About two years of trading days, at two bytes each.
SKETCH_SIZE = 512

_KMEANS_ITERATIONS = 4


def compute_sketches(chunk: DenseChunk) -> np.ndarray:
    """Compute count sketches by bucketing date positions modulo ``SKETCH_SIZE``, with a fixed random sign per date.

    Dot products are preserved for series within the same two years. For all others they are noisy but unbiased.
    """
    signs = np.random.default_rng(0).choice([-1.0, 1.0], chunk.span.stop)[chunk.span]
    padded = np.pad(
        chunk.matrix * signs,
        ((0, 0), (chunk.span.start % SKETCH_SIZE, -chunk.span.stop % SKETCH_SIZE)),
    )
    return padded.reshape(len(padded), -1, SKETCH_SIZE).sum(axis=1).astype(np.float16)


def serialize_sketches(sketches: np.ndarray) -> pa.Array:
    """Serialize sketches to a binary column."""
    return pa.array([row.tobytes() for row in sketches], pa.binary())


def unpack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialize a binary column into a matrix with one sketch per row."""
    return (
        np.frombuffer(b"".join(column.to_pylist()), np.float16)
        .reshape(-1, SKETCH_SIZE)
        .astype(np.float32)
    )


def fit_centroids(sketches: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit up to ``num_cells`` unit-norm centroids by spherical k-means. Deterministic given the same rows and order."""
    centroids = sketches[:: math.ceil(len(sketches) / num_cells)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (sketches @ centroids.T).argmax(axis=1)
        cluster_sums = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ sketches
        centroids = cluster_sums / np.maximum(
            np.linalg.norm(cluster_sums, axis=1, keepdims=True), 1e-30
        )
    return centroids


def rank_centroids(sketches: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Rank the centroids (columns) by similarity to each sketch (rows), starting at 1 for the nearest."""
    return (
        np.argsort(np.argsort(-sketches @ centroids.T, axis=1, kind="stable"), axis=1)
        + 1
    )


class FineIndex:
    """Second-level index that clusters the members of one coarse cell into fine cells."""

    def __init__(self, members: np.ndarray):
        self.members = members
        self.centres = fit_centroids(members, math.ceil(2 * math.sqrt(len(members))))
        self.cell_of = (members @ self.centres.T).argmax(axis=1)

    def search(
        self, queries: np.ndarray, num_probes: int, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Find the top ``k`` members for each query within its ``num_probes`` nearest cells.

        Returns query indices, member indices, their dot products, and the total number of comparisons.
        """
        k = min(k, len(self.members))
        top_scores = np.full((len(queries), k), -np.inf)
        top_ids = np.zeros((len(queries), k), int)
        probe_mask = rank_centroids(queries, self.centres) <= num_probes
        num_comparisons = probe_mask.size
        for cell in range(len(self.centres)):
            query_idx = np.flatnonzero(probe_mask[:, cell])
            member_idx = np.flatnonzero(self.cell_of == cell)
            scores = np.hstack(
                [top_scores[query_idx], queries[query_idx] @ self.members[member_idx].T]
            )
            candidate_ids = np.hstack(
                [top_ids[query_idx], np.tile(member_idx, (len(query_idx), 1))]
            )
            top_k = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            top_scores[query_idx], top_ids[query_idx] = (
                np.take_along_axis(arr, top_k, axis=1)
                for arr in (scores, candidate_ids)
            )
            num_comparisons += len(query_idx) * len(member_idx)
        is_valid = np.isfinite(top_scores)
        return (
            np.nonzero(is_valid)[0],
            top_ids[is_valid],
            top_scores[is_valid],
            num_comparisons,
        )
