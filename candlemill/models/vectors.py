"""Represent each symbol's returns as a date-indexed unit vector, so dot products give cosine similarity.

The vectors stay distributed. Only date-indexed arrays, whose length does not depend on the number of
symbols, are collected or broadcast.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import finite
from candlemill.operators.arrays import collect_symbol_arrays, from_lists, to_list_array
from candlemill.operators.bars import MIN_RETURNS, compute_returns
from candlemill.workspace import stage_as_parquet

# Number of sparse vectors converted to a dense matrix at a time.
_CHUNK_SIZE = 256


@dataclass(frozen=True)
class DenseChunk:
    """A chunk of vectors as a dense ``matrix``, limited to the ``span`` of the date axis that covers their values."""

    rows: pa.RecordBatch
    span: slice
    matrix: np.ndarray

    def dot(self, directions: np.ndarray) -> np.ndarray:
        """Return each vector's dot product with each column of ``directions``, which covers the full date axis."""
        return self.matrix @ directions[self.span]


def iter_dense_chunks(
    batches: Iterable[pa.RecordBatch], axis: np.ndarray
) -> Iterator[DenseChunk]:
    """Yield dense chunks from batches of sparse vector rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK_SIZE):
            rows = batch.slice(start, _CHUNK_SIZE)
            day_indices = np.searchsorted(axis, rows["days"].flatten().to_numpy())
            row_indices = np.repeat(
                np.arange(rows.num_rows), rows["days"].value_lengths().to_numpy()
            )
            span = slice(day_indices.min(), day_indices.max() + 1)
            matrix = np.zeros((rows.num_rows, span.stop - span.start))
            matrix[row_indices, day_indices - span.start] = (
                rows["weights"].flatten().to_numpy()
            )
            yield DenseChunk(rows, span, matrix)


def to_dense_matrix(vectors: pa.Table, axis: np.ndarray) -> np.ndarray:
    """Convert a bounded number of vector rows to dense matrix columns over the full date axis."""
    matrix = np.zeros((len(axis), vectors.num_rows))
    offset = 0
    for chunk in iter_dense_chunks(vectors.to_batches(), axis):
        matrix[chunk.span, offset : offset + chunk.rows.num_rows] = chunk.matrix.T
        offset += chunk.rows.num_rows
    return matrix


def _centre_and_normalise(returns: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow when squaring extreme returns.
    scaled = returns / np.abs(returns).max()
    centred = scaled - scaled.mean()
    return centred / np.linalg.norm(centred)


class ReturnVectors:
    """Normalised return vectors for symbols with at least ``min_returns`` returns and non-zero variance.

    ``rows`` holds ``symbol``, ``days`` (the epoch days with a return) and ``weights`` (the mean-centred returns,
    scaled to unit length). ``axis`` lists all distinct days and ``total`` is the sum of the vectors.
    """

    def __init__(self, bars: DataFrame, min_returns: int = MIN_RETURNS):
        @F.arrow_udf("array<double>")
        def normalise_returns(returns: pa.Array) -> pa.Array:
            return to_list_array(
                [_centre_and_normalise(series) for series in from_lists(returns)]
            )

        is_eligible = (F.size("return_pct") >= min_returns) & (
            F.array_min("return_pct") < F.array_max("return_pct")
        )
        series_df = collect_symbol_arrays(
            compute_returns(bars).filter(finite("return_pct").isNotNull()), "return_pct"
        ).filter(is_eligible)
        # Sort by length so that the many short series share chunks, which keeps those matrices narrow.
        self.rows = stage_as_parquet(
            series_df.sortWithinPartitions(F.size("date")).select(
                "symbol",
                F.transform("date", F.unix_date).alias("days"),
                normalise_returns("return_pct").alias("weights"),
            )
        )
        by_day = self.rows.select(F.inline(F.arrays_zip("days", "weights"))).groupBy(
            "days"
        )
        daily_sums = (
            by_day.agg(F.sum("weights").alias("total")).toArrow().sort_by("days")
        )
        self.axis = daily_sums["days"].to_numpy()
        self.total = daily_sums["total"].to_numpy()
        self.count = self.rows.count()

    def weighted_sums(self, directions: np.ndarray) -> np.ndarray:
        """For each column of ``directions``, sum all vectors weighted by their dot product with that column."""
        axis = self.axis
        broadcast_directions = self.rows.sparkSession.sparkContext.broadcast(directions)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(broadcast_directions.value)
            for chunk in iter_dense_chunks(batches, axis):
                sums[chunk.span] += chunk.matrix.T @ chunk.dot(
                    broadcast_directions.value
                )
            nonzero_indices = np.flatnonzero(sums)
            yield pa.record_batch(
                {"cell": nonzero_indices, "part": sums.flat[nonzero_indices]}
            )

        partial_sums = self.rows.mapInArrow(
            compute_partial_sums, "cell bigint, part double"
        )
        totals = (
            partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
        )
        broadcast_directions.unpersist()
        result = np.zeros(directions.shape)
        result.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
        return result
