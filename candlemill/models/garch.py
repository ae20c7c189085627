"""Per-symbol GARCH(1,1) volatility models, as an alternative to one fixed window for all symbols.

The variance is initialized to the symbol's mean squared return m, and each return r updates it from h to
(1 - alpha - beta) * m + alpha * r^2 + beta * h. This equals m plus alpha times an exponentially weighted sum of
past r^2 - m with decay beta, so the recurrence is computed once per beta and reused for every alpha in the grid.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.recurrences import decayed_sums
from candlemill.operators.arrays import collect_symbol_arrays, from_lists
from candlemill.operators.bars import compute_returns
from candlemill.sinks.parquet import Snapshot
from candlemill.sources.history import read_symbol_bars
from candlemill.workspace import new_folder

# Grid search over alpha and beta in steps of 1/20, subject to alpha + beta < 1.
GRID_STEPS = 20
_FIT_COLUMNS = ("mean_square", "alpha", "beta", "loss", "next_volatility")


def _fit_series(returns: np.ndarray) -> tuple[float, ...]:
    squared_returns = returns**2
    mean_square = squared_returns.mean()
    grid = np.arange(GRID_STEPS)[:, None] / GRID_STEPS
    # With alpha = 0, the variance is constant regardless of beta.
    best_fit = (np.log(mean_square) + 1, 0.0, 0.0, mean_square)
    for beta_idx, excess in enumerate(
        decayed_sums(np.concatenate([[0.0], squared_returns - mean_square]), grid[:-1])
    ):
        alphas = grid[1 : GRID_STEPS - beta_idx]
        variances = mean_square + alphas * excess
        losses = (np.log(variances[:, :-1]) + squared_returns / variances[:, :-1]).mean(
            axis=1
        )
        alpha_idx = losses.argmin()
        best_fit = min(
            best_fit,
            (
                losses[alpha_idx],
                alphas[alpha_idx, 0],
                grid[beta_idx, 0],
                variances[alpha_idx, -1],
            ),
        )
    loss, alpha, beta, next_variance = best_fit
    return mean_square, alpha, beta, loss, np.sqrt(next_variance)


def fit_garch(bars: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit each symbol's parameters by minimizing mean ``ln(h) + r^2 / h``, and forecast its next-bar volatility."""

    @F.arrow_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def fit(returns: pa.Array) -> pa.Array:
        result_type = pa.struct(dict.fromkeys(_FIT_COLUMNS, pa.float64()))
        return pa.array(
            [_fit_series(series) for series in from_lists(returns)], result_type
        )

    return (
        collect_symbol_arrays(compute_returns(bars), "return_pct")
        .filter(
            (F.size("return_pct") >= min_returns)
            & F.exists("return_pct", lambda value: value != 0)
        )
        .select(
            "symbol",
            F.size("return_pct").cast("bigint").alias("observations"),
            fit("return_pct").alias("fit"),
        )
        .select("symbol", "observations", "fit.*")
    )


def volatility_model_per_symbol(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit a volatility model for each symbol, then write and return the parameters.

    ``alpha`` is the weight of the last squared return and ``beta`` that of the last variance. ``next_volatility`` is
    the one-step-ahead forecast. A symbol needs at least 100 returns.
    """
    snapshot = Snapshot(spark, f"{target or new_folder(spark, 'garch')}/parameters")
    return snapshot.replace(fit_garch(read_symbol_bars(spark, data_dir)))
