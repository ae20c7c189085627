"""Long-only minimum-variance portfolio weights for each watchlist, based on daily returns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import finite, has_variation
from candlemill.operators.bars import MIN_RETURNS, compute_returns
from candlemill.operators.keys import get_latest_by_key, skew_aware_join
from candlemill.operators.requests import collect_distinct_tickers
from candlemill.sources.history import read_symbol_bars
from candlemill.sources.tables import read_table
from candlemill.workspace import stage_as_parquet

LOOKBACK_DAYS = 365

# One-year covariance estimates are noisy, so shrink them by this fraction. This also makes the solution unique.
SHRINKAGE = 0.1

_TOLERANCE = 1e-9
_HOLDING_TYPE = pa.struct(
    {
        "volatility": pa.float64(),
        "weight": pa.float64(),
        "portfolio_volatility": pa.float64(),
    }
)


def solve_min_variance(
    unit_returns: np.ndarray, volatilities: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return minimum-variance weights and portfolio volatility, given a unit-norm row of centered returns per symbol.

    Up to scale, weight times volatility is the x >= 0 that minimizes x'Rx / 2 - x / volatility, where R is the shrunk
    correlation matrix. This is solved by accelerated projected gradient descent, which needs only matrix-vector
    products with the rows, so R is never materialized. Shrinkage guarantees the convergence rate.
    """

    def apply_correlation(x: np.ndarray) -> np.ndarray:
        return (1 - SHRINKAGE) * (unit_returns @ (x @ unit_returns)) + SHRINKAGE * x

    lipschitz = (1 - SHRINKAGE) * np.linalg.norm(unit_returns, 2) ** 2 + SHRINKAGE
    rate = math.sqrt(SHRINKAGE / lipschitz)
    linear_term = volatilities.min() / volatilities
    x = lookahead = np.zeros(len(unit_returns))
    for _ in range(math.ceil(-math.log(_TOLERANCE) / rate)):
        x_next = np.maximum(
            lookahead - (apply_correlation(lookahead) - linear_term) / lipschitz, 0
        )
        x, lookahead = x_next, x_next + (1 - rate) / (1 + rate) * (x_next - x)
    total_weight = (x / volatilities).sum()
    return (
        x / volatilities / total_weight,
        math.sqrt(x @ apply_correlation(x)) / total_weight,
    )


def _compute_holdings(members: pa.ListArray) -> list[tuple]:
    """Compute (volatility, weight, portfolio volatility) from each member's list of (``age`` in days, ``return_pct``)."""
    counts = members.value_lengths().to_numpy()
    member_idx = np.repeat(np.arange(len(members)), counts)
    age, returns = (column.to_numpy() for column in members.flatten().flatten())
    vectors = np.zeros((len(members), LOOKBACK_DAYS))
    vectors[member_idx, age] = (
        returns - (np.bincount(member_idx, returns) / counts)[member_idx]
    ) / np.sqrt(counts - 1)[member_idx]
    volatilities = np.hypot.reduce(vectors, axis=1)
    weights, portfolio_volatility = solve_min_variance(
        vectors / volatilities[:, None], volatilities
    )
    return [
        (volatility, weight, portfolio_volatility)
        for volatility, weight in zip(volatilities, weights)
    ]


def compute_min_variance_weights(
    bars: DataFrame, members: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute weights per ``watchlist_id`` for each ``symbol`` with enough non-constant returns in the last year."""
    last_date = F.lit(bars.agg(F.max("date")).first()[0]).cast("date")
    returns = compute_returns(bars).withColumn("age", F.datediff(last_date, "date"))
    series = stage_as_parquet(
        returns.filter(
            (F.col("age") < LOOKBACK_DAYS) & finite("return_pct").isNotNull()
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            F.sort_array(F.collect_list(F.struct("age", "return_pct"))).alias(
                "returns"
            ),
            has_variation("return_pct").alias("varies"),
        )
        .filter((F.col("observations") >= min_returns) & F.col("varies"))
    )

    @F.arrow_udf(
        "array<struct<volatility double, weight double, portfolio_volatility double>>"
    )
    def optimize_portfolios(watchlists: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_holdings(watchlist.values) for watchlist in watchlists],
            pa.list_(_HOLDING_TYPE),
        )

    # Group size is bounded by one run's ticker list, with at most a year of returns per ticker.
    members_agg = F.sort_array(
        F.collect_list(F.struct("symbol", "observations", "returns"))
    ).alias("member")
    grouped = (
        skew_aware_join(stage_as_parquet(members), series, ["symbol"])
        .groupBy("watchlist_id")
        .agg(members_agg)
    )
    portfolios = grouped.withColumn("holding", optimize_portfolios("member.returns"))
    holdings = portfolios.select(
        "watchlist_id", F.inline(F.arrays_zip("member", "holding"))
    )
    return holdings.select(
        "watchlist_id", "member.symbol", "member.observations", "holding.*"
    )


def min_risk_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a minimum-variance portfolio from the symbols requested in each watchlist's latest run.

    Weights are non-negative and sum to 1. They use the last 365 days, in which a symbol needs at least 30 returns with
    nonzero variance. Compare ``portfolio_volatility`` with each ``volatility`` to see the diversification benefit.
    """
    runs = read_table(spark, data_dir, "fetch_runs").select(
        "watchlist_id", "started_at", "run_id", "tickers"
    )
    latest_runs = get_latest_by_key(runs, ["watchlist_id"], ["started_at", "run_id"])
    members = latest_runs.select(
        "watchlist_id", F.explode(collect_distinct_tickers()).alias("symbol")
    )
    return compute_min_variance_weights(read_symbol_bars(spark, data_dir), members)
