"""The leading principal component of all symbols' returns, used as a data-driven market benchmark.

With the return vectors as the rows of V, the loadings are the leading eigenvector of the symbol-by-symbol
matrix V V'. The date-by-date matrix V' V has the same nonzero eigenvalues, so the solver works on that instead.
Neither matrix is materialized: each pass over the vectors multiplies a small block of directions by V' V.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.models.vectors import ReturnVectors, iter_dense_chunks
from candlemill.sources.history import read_symbol_bars

_DIRECTIONS_PER_PASS = 12
_DIRECTIONS_KEPT = 120

# The eigenvector error is bounded by the residual norm divided by the eigengap. If the gap is zero,
# convergence requires the residual to drop to the level of floating-point noise.
_TOLERANCE = 1e-7
_NOISE_FLOOR = 1e-12


def _orthonormalize_candidates(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return orthonormal columns that extend ``basis`` to span the candidates."""
    return np.linalg.qr(np.hstack([basis, candidates])).Q[:, basis.shape[1] :]


def _compute_leading_eigenpair(vectors: ReturnVectors) -> tuple[float, np.ndarray]:
    """Compute the largest eigenvalue of V' V and its eigenvector with a restarted block Krylov method."""
    num_dates = len(vectors.axis)
    random_directions = np.random.default_rng(0).normal(
        size=(num_dates, _DIRECTIONS_PER_PASS - 1)
    )
    candidates = np.column_stack([vectors.total, random_directions])
    basis = products = np.empty((num_dates, 0))
    while True:
        new_block = _orthonormalize_candidates(candidates, basis)
        basis = np.hstack([basis, new_block])
        products = np.hstack([products, vectors.weighted_sums(new_block)])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        top_idx = np.argsort(-eigvals)[:_DIRECTIONS_KEPT]
        eigvals = eigvals[top_idx]
        basis = basis @ eigvecs[:, top_idx]
        products = products @ eigvecs[:, top_idx]
        candidates = (products - basis * eigvals)[:, :_DIRECTIONS_PER_PASS]
        if np.linalg.norm(candidates[:, 0]) <= max(
            _TOLERANCE * (eigvals[0] - eigvals[1]), _NOISE_FLOOR * eigvals[0]
        ):
            return float(eigvals[0]), basis[:, 0]


def compute_leading_factor(bars: DataFrame) -> DataFrame:
    """Compute each symbol's ``loading``, signed so the sum is non-negative, and the factor's ``explained_share``."""
    vectors = ReturnVectors(bars)
    schema = "symbol string, observations bigint, loading double"
    if not vectors.count:
        return bars.sparkSession.createDataFrame(
            [], f"{schema}, explained_share double"
        )
    eigenvalue, factor = _compute_leading_eigenpair(vectors)
    axis = vectors.axis
    direction = factor / np.copysign(np.sqrt(eigenvalue), vectors.total @ factor)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_dense_chunks(batches, axis):
            observations = chunk.rows["days"].value_lengths().cast(pa.int64())
            yield pa.record_batch(
                {
                    "symbol": chunk.rows["symbol"],
                    "observations": observations,
                    "loading": chunk.dot(direction),
                }
            )

    return vectors.rows.mapInArrow(compute_loadings, schema).withColumn(
        "explained_share", F.lit(eigenvalue / vectors.count)
    )


def leading_return_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's loading on the leading market factor.

    The ``loading`` values form a unit vector, and ``explained_share`` is the factor's explained variance ratio on
    standardized returns. A symbol needs at least 30 returns with nonzero variance.
    """
    return compute_leading_factor(read_symbol_bars(spark, data_dir))
