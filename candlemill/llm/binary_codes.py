"""Encode unit vectors as binary codes and split them into hash table keys for Hamming distance search.

Encoding follows Gong and Lazebnik, "Iterative Quantization" (2011): centre, project onto the principal
components, and learn the rotation that minimizes quantization error. Indexing follows Norouzi et al.,
"Fast Search in Hamming Space with Multi-Index Hashing" (2012): similar codes match in at least one substring.
"""

import math
from dataclasses import dataclass

import numpy as np

_BITS_PER_ROTATION = 64
_MAX_ROTATIONS = 64
_ITERATIONS = 25

# The key length is chosen from this range to give about _BUCKET_SIZE vectors per hash bucket.
_KEY_BITS = range(8, 31)
_BUCKET_SIZE = 32

# Centring balances the bits but widens small angles. Capping the centre's norm limits this to a factor of two.
_MAX_CENTRE_NORM = 0.5

_PROBES = 2048

# Minimum number of near-duplicate probes in a dense cluster, which limits the number of clusters to 256.
_FEWEST_IN_CROWD = 8


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow. Zero rows are left unchanged."""
    vectors = np.asarray(vectors, np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def stack_unit_vectors(vectors: list[np.ndarray], dimension: int) -> np.ndarray:
    """Stack and normalize vectors, zero-padding shorter ones and summing longer ones by index modulo ``dimension``."""
    rows = [
        (
            v
            if len(v) == dimension
            else np.bincount(np.arange(len(v)) % dimension, v, dimension)
        )
        for v in vectors
    ]
    return normalize_rows(np.reshape(rows, (len(vectors), dimension)))


def learn_rotation(projected: np.ndarray, initial_rotation: np.ndarray) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantization with orthogonal Procrustes updates."""
    rotation = initial_rotation
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class HammingIndex:
    """A multi-index hash. Candidate pairs share a key in some table and are within Hamming distance ``radius``."""

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    tables: int
    radius: int = 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each unit vector, split into one key per hash table."""
        bits = (vectors - self.centre) @ self.planes[
            :, : self.tables * self.key_bits
        ] > 0
        return (
            bits.reshape(len(vectors), self.tables, self.key_bits)
            @ 2 ** np.arange(self.key_bits)
        ).astype(np.int32)


def find_dense_cluster_centres(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centres of near-duplicate clusters large enough to detect in a sample of unit vectors."""
    vectors = vectors[:_PROBES]
    is_similar = vectors @ vectors.T >= threshold
    centres = []
    while (
        cluster_mask := is_similar[is_similar.sum(axis=1).argmax()].copy()
    ).sum() >= _FEWEST_IN_CROWD:
        centres.append(vectors[cluster_mask].sum(axis=0))
        is_similar[:, cluster_mask] = False
    return normalize_rows(np.reshape(centres, (-1, vectors.shape[1])))


def _build_probe_pairs(
    vectors: np.ndarray, threshold: float, rng: np.random.Generator
) -> list[tuple]:
    """Build pairs to measure recall: real matches, and vectors rotated to the threshold towards noise or others."""
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    similarities[similarities < threshold] = np.inf
    has_match = np.isfinite(similarities.min(axis=1))
    pairs = (
        [(vectors[has_match], vectors[similarities.argmin(axis=1)[has_match]])]
        if has_match.any()
        else []
    )
    noise = normalize_rows(rng.standard_normal(vectors.shape))
    for directions in (noise, rng.permutation(vectors) + noise / 100):
        orthogonal = normalize_rows(
            directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
        )
        pairs.append(
            (
                vectors,
                normalize_rows(
                    threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal
                ),
            )
        )
    return pairs


def _trim_index(
    index: HammingIndex, probe_pairs: list[tuple], max_miss_rate: float
) -> HammingIndex | None:
    """Minimize the table count and radius so each meets ``max_miss_rate`` on every probe set; None if infeasible."""
    key_diffs = [index.keys(left) ^ index.keys(right) for left, right in probe_pairs]
    cumulative_recall = np.min(
        [
            np.logical_or.accumulate(diff == 0, axis=1).mean(axis=0)
            for diff in key_diffs
        ],
        axis=0,
    )
    if cumulative_recall[-1] < 1 - max_miss_rate:
        return None
    num_tables = int(np.argmax(cumulative_recall >= 1 - max_miss_rate)) + 1
    radius = max(
        np.quantile(
            np.bitwise_count(diff[:, :num_tables]).sum(axis=1), 1 - max_miss_rate
        )
        for diff in key_diffs
    )
    planes = index.planes[:, : num_tables * index.key_bits]
    return HammingIndex(
        index.centre, planes, index.key_bits, num_tables, math.ceil(radius) + 1
    )


def fit_index(
    vectors: np.ndarray, threshold: float, recall: float, block_size: int, seed: int = 0
) -> HammingIndex:
    """Fit a Hamming index to a sample of unit vectors, sized to search ``block_size`` vectors at a time.

    A rotation yields at most one bit per dimension, so several are learned from different initializations. If the
    data has too few independent bits to reach ``recall``, keys are shortened, with brute-force search as the fallback.
    """
    rng = np.random.default_rng(seed)
    centre = vectors.mean(axis=0)
    centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
    centred = vectors - centre
    components = np.linalg.eigh(centred.T @ centred)[1][:, -_BITS_PER_ROTATION:]
    projected = centred @ components
    dim = components.shape[1]

    max_miss_rate = (1 - recall) / 2
    key_bits = int(
        np.clip(
            math.ceil(math.log2(block_size / _BUCKET_SIZE)), _KEY_BITS[0], _KEY_BITS[-1]
        )
    )
    collision_prob = (1 - math.acos(threshold) / math.pi) ** key_bits
    num_rotations = min(
        math.ceil(2 * key_bits * -math.log(max_miss_rate) / collision_prob / dim),
        _MAX_ROTATIONS,
    )
    initial_rotations = (
        np.linalg.qr(rng.standard_normal((dim, dim)))[0] for _ in range(num_rotations)
    )
    planes = np.hstack(
        [
            components @ learn_rotation(projected, rotation)
            for rotation in initial_rotations
        ]
    )

    probe_pairs = _build_probe_pairs(vectors[:_PROBES], threshold, rng)
    for bits in range(min(key_bits, planes.shape[1]), 0, -1):
        if index := _trim_index(
            HammingIndex(centre, planes, bits, planes.shape[1] // bits),
            probe_pairs,
            max_miss_rate,
        ):
            return index
    return HammingIndex(centre, planes[:, :0], 0, 1)
