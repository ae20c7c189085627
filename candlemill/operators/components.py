"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The steps use aggregations and
joins, so adjacency lists are never materialised, and the number of iterations is logarithmic in the
path length. An edge always points from a ``node`` to a smaller ``parent``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.keys import skew_aware_join
from candlemill.workspace import stage_as_parquet

EDGES_PER_TASK = 250_000


def find_connected_components(
    edge_list: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest node in its component, as ``parent``.

    That root node has no row of its own. Before each iteration, every task applies path compression to its own
    ``edges_per_task`` edges, which eliminates most iterations.
    """

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, edges_per_task):
            star_edges = to_star_edges(*(column.to_numpy() for column in table.columns))
            yield pa.record_batch(list(star_edges), schema=table.schema)

    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("parent"),
    )
    while True:
        edges = stage_as_parquet(edges)
        num_partitions = edges.count() // edges_per_task + 1
        edges = stage_as_parquet(
            edges.coalesce(num_partitions)
            .mapInArrow(compress_paths, edges.schema)
            .distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(stage_as_parquet(_large_star(edges)))


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest that links each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    joined_df = skew_aware_join(
        edges,
        _get_min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined_df.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return skew_aware_join(edges, _get_min_parents(edges), ["node"]).select(
        child.alias("node"), F.col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("edges") > 1)).isEmpty()
