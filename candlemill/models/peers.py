"""Approximate nearest neighbor search for symbols with similar returns, avoiding an all-pairs comparison.

Candidates come from a two-level inverted file (IVF) index of compact sketches: each query probes its nearest coarse
cells and is compared with the members of the nearest fine cells within them. Only a shortlist per symbol is then
reranked on the full vectors. Search parameters are tuned empirically: an exact search on a sample of symbols
provides the ground truth, and the cheapest parameters that reach the target recall are used.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.models.sketches import (
    FineIndex,
    fit_centroids,
    rank_centroids,
    serialize_sketches,
    compute_sketches,
    unpack,
)
from candlemill.models.vectors import ReturnVectors, to_dense_matrix, iter_dense_chunks
from candlemill.operators.arrays import from_lists
from candlemill.operators.keys import skew_aware_join
from candlemill.sources.history import read_symbol_bars
from candlemill.workspace import stage_as_parquet

log = logging.getLogger(__name__)

_CALIBRATION_SYMBOLS = 512
_SAMPLE_PER_CELL = 64

# Limits each task to about this many cell members and this many queries, regardless of skew in cell sizes.
TILE_SIZE = 10_000

_PAIR_SCHEMA = "symbol string, peer string, similarity double"


@dataclass(frozen=True)
class _SearchParams:
    """The number of coarse cells to probe, fine cells to probe in each, and candidates to rerank per symbol."""

    coarse: int
    fine: int
    shortlist: int

    def cost(self) -> int:
        """Estimate cost in fine-cell probes. Ranking a cell's fine centroids or reranking a pair costs about four."""
        return self.coarse * (self.fine + 4) + 4 * self.shortlist


def _select_top_peers(candidates: DataFrame, k: int) -> DataFrame:
    position = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("similarity"), "peer")
    )
    non_self_pairs = candidates.filter(F.col("peer") != F.col("symbol"))
    return non_self_pairs.withColumn("position", position).filter(
        F.col("position") <= k
    )


def _sample_symbols(
    df: DataFrame, sample_size: int, total_count: int, seed: int
) -> pa.Table:
    """Collect a deterministic sample of about ``sample_size`` symbols."""
    hash_bucket = F.pmod(F.xxhash64("symbol", F.lit(seed)), F.lit(total_count))
    return df.filter(hash_bucket < sample_size).toArrow().sort_by("symbol")


def _sketch_vectors(vectors: ReturnVectors) -> DataFrame:
    axis = vectors.axis

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_dense_chunks(batches, axis):
            yield pa.record_batch(
                {
                    "symbol": chunk.rows["symbol"],
                    "sketch": serialize_sketches(compute_sketches(chunk)),
                }
            )

    return stage_as_parquet(
        vectors.rows.mapInArrow(sketch_batches, "symbol string, sketch binary")
    )


def _assign_nearest_cells(
    sketches: DataFrame, centroids: np.ndarray, num_probes: int, tile_size: int
) -> DataFrame:
    """Assign each symbol to its ``num_probes`` nearest coarse cells, hashed to one ``part`` of the cell's ``parts``."""
    centroids_bc = sketches.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<bigint>")
    def find_cells(column: pa.Array) -> pa.Array:
        ranks = rank_centroids(unpack(column), centroids_bc.value)
        return pa.array(
            [np.flatnonzero(row_ranks <= num_probes) for row_ranks in ranks],
            pa.list_(pa.int64()),
        )

    assigned = stage_as_parquet(
        sketches.withColumn("cell", find_cells("sketch"))
    ).withColumn("cell", F.explode("cell"))
    # Small enough to broadcast: one row per coarse cell.
    part_counts = F.broadcast(
        assigned.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias("parts"))
    )
    return assigned.join(part_counts, "cell").withColumn(
        "part", F.pmod(F.xxhash64("symbol"), "parts")
    )


def _find_exact_peers(vectors: ReturnVectors, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact top ``k`` peers of a few hundred query symbols in one pass over all vectors."""
    axis = vectors.axis
    query_symbols = queries["symbol"].combine_chunks()
    queries_bc = vectors.rows.sparkSession.sparkContext.broadcast(
        to_dense_matrix(queries, axis)
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_dense_chunks(batches, axis):
            scores = chunk.dot(queries_bc.value).round(12)
            peer_idx, query_idx = np.nonzero(
                (scores > 0) & (scores >= np.sort(scores, axis=0)[-k - 1 :][0])
            )
            pairs = {
                "symbol": query_symbols.take(query_idx),
                "peer": chunk.rows["symbol"].take(peer_idx),
            }
            yield pa.record_batch({**pairs, "similarity": scores[peer_idx, query_idx]})

    return stage_as_parquet(
        _select_top_peers(vectors.rows.mapInArrow(search_batches, _PAIR_SCHEMA), k)
    )


def _build_ground_truth_pairs(
    vectors: ReturnVectors, sketches: DataFrame, k: int
) -> pa.Table:
    """Return the exact peers of sampled symbols, with the symbol's sketch in ``own`` and the peer's in ``other``."""
    pairs = _find_exact_peers(
        vectors,
        _sample_symbols(vectors.rows, _CALIBRATION_SYMBOLS, vectors.count, seed=1),
        k,
    )
    return (
        pairs.join(sketches.toDF("symbol", "own"), "symbol")
        .join(sketches.toDF("peer", "other"), "peer")
        .toArrow()
    )


def _tune_search_params(
    members: DataFrame, centroids: np.ndarray, pairs: pa.Table, k: int, recall: float
) -> _SearchParams:
    """Return the cheapest search parameters that reach the target ``recall`` on the ground-truth pairs."""
    if not len(pairs):
        return _SearchParams(1, 1, k)
    query_sketches = unpack(pairs["own"])
    peer_sketches = unpack(pairs["other"])
    ground_truth_bc = members.sparkSession.sparkContext.broadcast(
        (query_sketches, peer_sketches, pairs["peer"])
    )

    def rank_true_peers(partition: pa.Table) -> pa.Table:
        queries, targets, peer_symbols = ground_truth_bc.value
        index = FineIndex(unpack(partition.sort_by("symbol")["sketch"]))
        in_partition = pc.is_in(
            peer_symbols, partition["symbol"].combine_chunks()
        ).to_numpy()
        at_least_as_similar = (
            queries @ index.members.T
            >= (queries * targets).sum(axis=1, keepdims=True) - 1e-5
        )
        fine_ranks = (
            _count_required_probes(queries, targets, index.centres) * in_partition
        )
        return pa.table(
            {
                "pair": np.arange(len(queries)),
                "fine": fine_ranks,
                "as_near": at_least_as_similar.sum(axis=1),
            }
        )

    part_ranks = members.groupBy("cell", "part").applyInArrow(
        rank_true_peers, "pair bigint, fine bigint, as_near bigint"
    )
    _, fine_ranks, peer_ranks = np.array(
        sorted(
            part_ranks.groupBy("pair").agg(F.max("fine"), F.sum("as_near")).collect()
        )
    ).T
    coarse_ranks = _count_required_probes(query_sketches, peer_sketches, centroids)
    min_hits = math.ceil(recall * len(pairs))
    feasible_params = []
    for num_probes, shortlist_size in product(
        np.unique(coarse_ranks).tolist(),
        np.unique(np.sort(peer_ranks)[min_hits - 1 :]).tolist(),
    ):
        hit_ranks = np.sort(
            fine_ranks[(coarse_ranks <= num_probes) & (peer_ranks <= shortlist_size)]
        )
        if len(hit_ranks) >= min_hits:
            feasible_params.append(
                _SearchParams(
                    num_probes,
                    max(int(hit_ranks[min_hits - 1]), 1),
                    max(shortlist_size, k),
                )
            )
    return min(feasible_params, key=_SearchParams.cost)


def _count_required_probes(
    queries: np.ndarray, targets: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return rank_centroids(queries, centroids)[
        np.arange(len(queries)), (targets @ centroids.T).argmax(axis=1)
    ]


def _shortlist_candidates(
    queries: DataFrame, members: DataFrame, params: _SearchParams
) -> DataFrame:
    """Select each symbol's top candidates by sketch. A tile pairs one query and one member partition of a cell."""
    comparison_counter = queries.sparkSession.sparkContext.accumulator(0)

    def assign_tiles(
        df: DataFrame, other_df: DataFrame, part_col: str, other_part_col: str
    ) -> DataFrame:
        other_parts = F.broadcast(
            other_df.select("cell", F.col("part").alias(other_part_col)).distinct()
        )
        return df.join(other_parts, "cell").select(
            "cell", F.col("part").alias(part_col), other_part_col, "symbol", "sketch"
        )

    def search_tile(tile_queries: pa.Table, tile_members: pa.Table) -> pa.Table:
        tile_members = tile_members.sort_by("symbol")
        index = FineIndex(unpack(tile_members["sketch"]))
        query_idx, peer_idx, similarity, num_comparisons = index.search(
            unpack(tile_queries["sketch"]), params.fine, params.shortlist + 1
        )
        comparison_counter.add(num_comparisons)
        pairs = {
            "symbol": tile_queries["symbol"].take(query_idx),
            "peer": tile_members["symbol"].take(peer_idx),
        }
        return pa.table({**pairs, "similarity": similarity})

    query_tiles = assign_tiles(queries, members, "row", "column")
    member_tiles = assign_tiles(members, queries, "column", "row")
    cogrouped = query_tiles.groupBy("cell", "row", "column").cogroup(
        member_tiles.groupBy("cell", "row", "column")
    )
    shortlists = stage_as_parquet(
        _select_top_peers(
            cogrouped.applyInArrow(search_tile, _PAIR_SCHEMA), params.shortlist
        ).select("symbol", "peer")
    )
    log.info(
        "%s compared %d pairs of sketches and left %d to score",
        params,
        comparison_counter.value,
        shortlists.count(),
    )
    return shortlists


def _score_pairs(pairs: DataFrame, vectors: ReturnVectors) -> DataFrame:
    @F.arrow_udf("double")
    def sparse_dot(
        days: pa.Array, weights: pa.Array, other_days: pa.Array, other_weights: pa.Array
    ) -> pa.Array:
        dot_products = []
        for query_days, query_weights, peer_days, peer_weights in zip(
            *map(from_lists, (days, weights, other_days, other_weights))
        ):
            _, query_idx, peer_idx = np.intersect1d(
                query_days, peer_days, assume_unique=True, return_indices=True
            )
            dot_products.append(query_weights[query_idx] @ peer_weights[peer_idx])
        # Round so floating-point error cannot break ties between equal vectors or make a zero dot product positive.
        return pa.array(np.round(dot_products, 12), pa.float64())

    with_peer_vectors = skew_aware_join(
        pairs, vectors.rows.toDF("peer", "other_days", "other_weights"), ["peer"]
    )
    similarity = sparse_dot("days", "weights", "other_days", "other_weights").alias(
        "similarity"
    )
    return with_peer_vectors.join(vectors.rows, "symbol").select(
        "symbol", "peer", similarity
    )


def find_nearest_peers(
    bars: DataFrame, k: int = 5, recall: float = 0.87, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find up to ``k`` peers per symbol with their exact, positive similarity, at roughly the target ``recall``.

    The coarse cell count scales with the cube root of the symbol count: a billion symbols need 2,000 centroids (4 MB).
    """
    vectors = ReturnVectors(bars)
    if not vectors.count:
        return bars.sparkSession.createDataFrame(
            [], "symbol string, position int, peer string, similarity double"
        )
    sketches = _sketch_vectors(vectors)
    num_cells = math.ceil(2 * math.cbrt(vectors.count))
    centroids = fit_centroids(
        unpack(
            _sample_symbols(
                sketches, num_cells * _SAMPLE_PER_CELL, vectors.count, seed=0
            )["sketch"]
        ),
        num_cells,
    )
    # Among symbols with identical vectors, only the first k + 1 can be selected as peers.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("days", "weights")).orderBy("symbol")
    )
    eligible_symbols = vectors.rows.select(
        "symbol", duplicate_rank.alias("copy")
    ).filter(F.col("copy") <= k + 1)
    members = _assign_nearest_cells(
        sketches.join(eligible_symbols, "symbol", "left_semi"), centroids, 1, tile_size
    )
    params = _tune_search_params(
        members, centroids, _build_ground_truth_pairs(vectors, sketches, k), k, recall
    )
    shortlists = _shortlist_candidates(
        _assign_nearest_cells(sketches, centroids, params.coarse, tile_size),
        members,
        params,
    )
    peers = stage_as_parquet(
        _select_top_peers(_score_pairs(shortlists, vectors), k).filter(
            F.col("similarity") > 0
        )
    )

    # Fall back to exact search for the few unmatched symbols, such as those that traded in years when others did not.
    unmatched = stage_as_parquet(vectors.rows.join(peers, "symbol", "left_anti"))
    for batch_idx in range(
        num_batches := math.ceil(unmatched.count() / _CALIBRATION_SYMBOLS)
    ):
        queries = unmatched.filter(
            F.pmod(F.xxhash64("symbol"), F.lit(num_batches)) == batch_idx
        ).toArrow()
        peers = peers.unionByName(_find_exact_peers(vectors, queries, k))
    return peers.select("symbol", "position", "peer", "similarity")


def approx_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five nearest peers for each symbol across the whole market.

    ``similarity`` is the exact cosine similarity of the two symbols' centered returns. The search itself is
    approximate, so it may occasionally miss a closer peer.
    """
    return find_nearest_peers(read_symbol_bars(spark, data_dir))
