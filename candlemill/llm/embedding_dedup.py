"""Near-duplicate vector detection by cosine similarity, using learned binary codes.

1. Identical vectors are deduplicated, and their count is kept as a weight.
2. Each vector's code is bucketed in every Hamming table. Oversized buckets are split into tiles of bounded size.
3. Each tile compares codes only and emits the vectors that belong to a candidate pair.
4. Only those vectors are fetched, and each tile reranks its candidates by exact cosine similarity.

A pair is counted only in the first table where its keys collide, which avoids double counting. Tiles emit link counts
and a spanning forest, never the pairs themselves.

Vectors within half the threshold angle of the same centre are all linked to each other. Members of such a dense
cluster (the ``crowd`` column) are therefore just counted, and are compared only with vectors outside the cluster.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.binary_codes import (
    HammingIndex,
    find_dense_cluster_centres,
    fit_index,
    stack_unit_vectors,
    normalize_rows,
)
from candlemill.llm.sampling import bounded_sample
from candlemill.llm.tasks import map_groups
from candlemill.operators.components import find_connected_components, to_star_edges
from candlemill.operators.keys import skew_aware_join
from candlemill.workspace import stage_as_parquet

_NO_DENSE_CLUSTER = -1


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _fit_index_and_centres(
    points: DataFrame, threshold: float, recall: float, sample_size: int
) -> tuple[HammingIndex, np.ndarray]:
    """Fit the Hamming index and find the dense cluster centres on a sample of the vectors."""
    block_counts = points.groupBy("block", F.size("vector").alias("dimension")).count()
    total, largest_block = block_counts.agg(
        F.sum("count"), F.max(F.struct("count", "dimension"))
    ).first()
    block_size, dimension = largest_block or (1, 1)
    sample = bounded_sample(
        points.select("id", "vector"), F.col("id"), sample_size, total or 0
    ).toArrow()["vector"]
    unit_vectors = stack_unit_vectors(
        list(sample.to_numpy()) or [np.ones(dimension)], dimension
    )
    return fit_index(
        unit_vectors, threshold, recall, block_size
    ), find_dense_cluster_centres(unit_vectors, threshold)


def _encode_distinct_vectors(
    points: DataFrame, index: HammingIndex, centres: np.ndarray, threshold: float
) -> DataFrame:
    """Return each distinct vector's minimum ``id``, id count (``weight``), ``code`` and dense cluster (``crowd``)."""
    dimension = centres.shape[1]
    cos_half_angle = math.sqrt((1 + threshold) / 2) + 1e-9

    def encode(vectors):
        unit_vectors = stack_unit_vectors(
            list(vectors.to_numpy(zero_copy_only=False)), dimension
        )
        keys = index.keys(unit_vectors)
        dim_matches = vectors.value_lengths().to_numpy() == dimension
        codes = pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, index.tables, dtype=np.int32), keys.ravel()
        )
        scores = np.c_[
            np.full(len(unit_vectors), cos_half_angle),
            unit_vectors @ centres.T * dim_matches[:, None],
        ]
        return pa.StructArray.from_arrays(
            [codes, scores.argmax(axis=1) + _NO_DENSE_CLUSTER], ["code", "crowd"]
        )

    encoded = points.withColumn(
        "place", F.arrow_udf(encode, "code array<int>, crowd long")("vector")
    )
    agg_exprs = (
        F.min("id").alias("id"),
        F.count_distinct("id").alias("weight"),
        F.min("place").alias("place"),
    )
    return (
        encoded.groupBy("fingerprint", "block")
        .agg(*agg_exprs)
        .select("*", "place.*")
        .drop("place")
    )


def _assign_tiles(distinct_vectors: DataFrame, part_size: int) -> DataFrame:
    """Assign each code to tiles in every table. A tile pairs two partitions of a bucket, or one with itself.

    A bucket's largest dense cluster gets its own ``inner`` partitions, which are paired only with the ``outer`` ones.
    """
    entries = distinct_vectors.select("*", F.posexplode("code").alias("table", "key"))
    entries = entries.withColumn("bucket", F.xxhash64("block", "table", "key")).drop(
        "block", "key"
    )
    largest_cluster = F.max(
        F.when(F.col("crowd") != _NO_DENSE_CLUSTER, F.struct("count", "crowd"))
    )
    layouts = entries.groupBy("bucket", "crowd").count().groupBy("bucket")
    layouts = layouts.agg(
        largest_cluster["crowd"].alias("main"),
        F.ceil(F.zeroifnull(largest_cluster["count"]) / part_size).alias("inner"),
        F.ceil(
            (F.sum("count") - F.zeroifnull(largest_cluster["count"])) / part_size
        ).alias("outer"),
    )
    n_inner = F.zeroifnull("inner")
    n_outer = F.coalesce("outer", F.lit(1))
    is_inner = F.col("crowd") == F.col("main")
    vector_hash = F.xxhash64("fingerprint")
    other_part = F.col("other")
    part = F.when(is_inner, n_outer + F.pmod(vector_hash, n_inner)).otherwise(
        F.pmod(vector_hash, n_outer)
    )
    n_paired_parts = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    return (
        skew_aware_join(
            entries,
            stage_as_parquet(layouts.filter((n_inner > 0) | (n_outer > 1))),
            ["bucket"],
            "left",
            ["id"],
        )
        .filter(n_paired_parts > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_parts - 1)))
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket", F.least(part, other_part), F.greatest(part, other_part)
            ),
        )
        .withColumn("side", F.signum(part - other_part).cast("byte"))
        .drop("bucket", "main", "inner", "outer", "other")
    )


def _find_candidate_pairs(
    tile: dict[str, np.ndarray], radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of pairs within the Hamming radius that share no dense cluster and no key in an earlier table."""
    codes = np.stack(tile["code"])
    side = tile["side"]
    cluster = tile["crowd"]
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    distances = np.bitwise_count(codes[left, None] ^ codes[None, right])
    is_candidate = (distances.sum(axis=2) <= radius) & distances[
        :, :, : tile["table"][0]
    ].all(axis=2)
    is_candidate &= (cluster[left, None] != cluster[right]) | (
        cluster[right] == _NO_DENSE_CLUSTER
    )
    rows, columns = np.nonzero(is_candidate if side[0] else np.triu(is_candidate, 1))
    return left[rows], right[columns]


def _find_links(
    points: DataFrame, tiles: DataFrame, radius: int, threshold: float
) -> DataFrame:
    """Return each linked vector's link count and smallest reachable id within each tile."""

    def retrieve_candidates(tile: dict[str, np.ndarray]) -> list[np.ndarray]:
        candidate_indices = np.union1d(*_find_candidate_pairs(tile, radius))
        return [values[candidate_indices] for values in tile.values()]

    def rerank(tile: dict[str, np.ndarray]) -> list[np.ndarray]:
        left, right = _find_candidate_pairs(tile, radius)
        unit_vectors = normalize_rows(np.stack(tile["vector"]))
        is_link = (unit_vectors @ unit_vectors.T)[left, right] >= threshold
        left, right = left[is_link], right[is_link]
        counts = np.zeros(len(unit_vectors), np.int64)
        root = np.arange(len(unit_vectors))
        np.add.at(counts, np.r_[left, right], tile["weight"][np.r_[right, left]])
        children, parents = to_star_edges(left, right)
        root[children] = parents
        return [
            values[counts > 0]
            for values in (tile["fingerprint"], tile["id"], tile["id"][root], counts)
        ]

    candidates = stage_as_parquet(
        map_groups(tiles, "tile", retrieve_candidates, tiles.schema.toDDL())
    )
    join_keys = ["id", "fingerprint"]
    vectors = skew_aware_join(
        points.select(*join_keys, "vector"),
        candidates.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
        ["id"],
    )
    candidate_vectors = candidates.join(vectors.dropDuplicates(join_keys), join_keys)
    return stage_as_parquet(
        map_groups(
            candidate_vectors,
            "tile",
            rerank,
            "fingerprint binary, id long, root long, n_links long",
        )
    )


def _aggregate_links(distinct_vectors: DataFrame, links: DataFrame) -> DataFrame:
    """Return each distinct vector's total ``n_links`` and ``root``, the minimum id of its duplicates or cluster."""
    clusters = distinct_vectors.filter(F.col("crowd") != _NO_DENSE_CLUSTER).groupBy(
        "block", "crowd"
    )
    clusters = stage_as_parquet(
        clusters.agg(F.min("id").alias("first"), F.sum("weight").alias("members"))
    )
    link_counts = links.groupBy("fingerprint").agg(F.sum("n_links").alias("found"))
    joined = skew_aware_join(
        distinct_vectors, clusters, ["block", "crowd"], "left", ["id"]
    ).join(link_counts, "fingerprint", "left")
    n_links = F.zeroifnull("found") + F.coalesce("members", "weight") - 1
    return joined.select(
        "fingerprint", F.coalesce("first", "id").alias("root"), n_links.alias("n_links")
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    sample_size: int = 8192,
    part_size: int = 512,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Link vectors with the same ``label`` and dimension whose float64 cosine similarity is at least ``threshold``.

    The index is fitted on at most ``sample_size`` vectors and sized to achieve ``recall`` for pairs exactly at the
    threshold; recall is higher for closer pairs. Every row is indexed, and no pair below the threshold is linked.

    Returns one row per input row: the id, ``n_links`` (the number of other vectors linked directly), ``component_id``
    (the smallest id in the connected component) and ``kept`` (whether that is the row's own id). Vectors that are
    null, empty or zero, contain a null or non-finite value, or have a null label or id are never linked and always
    kept. Duplicate rows count as one vector. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    id_col = F.col(vec_id).cast("long")
    vector_col = F.col(vector)
    label_col = F.col(label) if label else F.lit(0)
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), label_col, vector_col)), 16, "0")
        for seed in range(2)
    )
    fingerprint = F.when(
        id_col.isNotNull() & label_col.isNotNull() & _is_valid_vector(vector_col),
        F.unhex(F.concat(*hashes)),
    )
    fingerprinted = vectors.select(
        id_col.alias("id"),
        fingerprint.alias("fingerprint"),
        F.xxhash64(label_col, F.size(vector_col)).alias("block"),
        vector_col.alias("vector"),
    )
    points = fingerprinted.filter(F.col("fingerprint").isNotNull())

    index, centres = _fit_index_and_centres(points, threshold, recall, sample_size)
    distinct_vectors = stage_as_parquet(
        _encode_distinct_vectors(points, index, centres, threshold)
    )
    links = _find_links(
        points, _assign_tiles(distinct_vectors, part_size), index.radius, threshold
    )

    nodes = stage_as_parquet(
        skew_aware_join(
            fingerprinted.select("id", "fingerprint"),
            _aggregate_links(distinct_vectors, links),
            ["fingerprint"],
            "left",
            ["id"],
        )
    )
    edges = (
        links.select("id", "root")
        .union(nodes.select("id", "root"))
        .filter(F.col("id") != F.col("root"))
    )
    return skew_aware_join(
        nodes, find_connected_components(edges).toDF("id", "parent"), ["id"], "left"
    ).select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("parent", "id").alias("component_id"),
        F.col("parent").isNull().alias("kept"),
    )
