"""Sigma-clipped mean return per date, robust to splits and bad quotes.

Returns too many standard deviations from the mean of the remaining values are dropped iteratively until no outliers
are left. A date's returns are never collected: the retained values always form an interval, so each iteration is an
aggregation over the dates that have not yet converged.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.bars import compute_returns
from candlemill.sources.history import read_symbol_bars
from candlemill.workspace import stage_as_parquet

# Keep returns exactly on the threshold by widening it by more than the floating-point error of the aggregates.
_TIE_MARGIN = 1 + 1e-10


def compute_clipped_means(returns: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute the raw and sigma-clipped mean of ``return_pct`` per ``date``, counting iterations that dropped rows."""
    returns = stage_as_parquet(returns.select("date", "return_pct"))
    return_pct = F.col("return_pct")
    clipped_aggs = (
        F.count("*").alias("kept"),
        F.avg(return_pct).alias("clipped_mean"),
        (num_stddevs**2 * _TIE_MARGIN * F.var_samp(return_pct)).alias("squared_limit"),
        F.min(return_pct).alias("low"),
        F.max(return_pct).alias("high"),
    )
    min_return = F.col("low")
    max_return = F.col("high")

    def is_outlier(value: Column) -> Column:
        return (min_return < max_return) & (
            F.pow(value - F.col("clipped_mean"), 2) > F.col("squared_limit")
        )

    raw_aggs = F.count("*").alias("members"), F.avg(return_pct).alias("plain_mean")
    daily_stats = returns.groupBy("date").agg(*raw_aggs, *clipped_aggs)
    results = []
    has_outliers = is_outlier(min_return) | is_outlier(max_return)
    while True:
        daily_stats = stage_as_parquet(daily_stats)
        converged = daily_stats.filter(~has_outliers).select(
            "date", "members", "plain_mean", "kept", "clipped_mean"
        )
        results.append(converged.withColumn("rounds", F.lit(len(results))))
        if daily_stats.filter(has_outliers).isEmpty():
            return reduce(DataFrame.union, results)
        # Small enough to broadcast: one row per date.
        unconverged = returns.join(
            F.broadcast(daily_stats.filter(has_outliers)), "date"
        )
        inliers = unconverged.filter(
            return_pct.between(min_return, max_return) & ~is_outlier(return_pct)
        )
        daily_stats = inliers.groupBy("date", "members", "plain_mean").agg(
            *clipped_aggs
        )


def clipped_peer_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each date's mean return after iteratively dropping outliers beyond three standard deviations.

    ``members`` and ``plain_mean`` are the count and mean before clipping; ``kept`` and ``clipped_mean`` are the
    count and mean after it. ``rounds`` counts the iterations that dropped outliers.
    """
    return compute_clipped_means(compute_returns(read_symbol_bars(spark, data_dir)))
