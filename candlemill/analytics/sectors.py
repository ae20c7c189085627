"""Returns by sector.

Listings are joined after computing returns. At that point the bars are already partitioned by symbol,
and skew is bounded because each symbol has at most one row per date.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import round_cents
from candlemill.functions.windows import cumulative_frame
from candlemill.operators.bars import compute_returns
from candlemill.operators.ranking import with_group_rank
from candlemill.sources.history import read_symbol_bars
from candlemill.sources.tables import read_table

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def _join_sector_returns(
    bars: DataFrame, listings: DataFrame, how: str = "inner"
) -> DataFrame:
    return compute_returns(bars).join(
        listings.filter(F.col("sector").isNotNull()).select("symbol", "sector"),
        "symbol",
        how,
    )


def rank_within_sectors(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Rank daily returns within each sector and date, and compare them with the sector mean."""
    return with_group_rank(
        _join_sector_returns(bars, listings), ["sector", "date"], "daily_return_pct"
    ).select(
        "symbol",
        "date",
        "sector",
        "daily_return_pct",
        F.col("group_size").alias("peers"),
        F.col("group_mean").alias("sector_avg_return"),
        round_cents(F.col("daily_return_pct") - F.col("group_mean")).alias(
            "relative_performance"
        ),
        F.col("rank").alias("sector_rank"),
    )


def compute_equal_weight_indexes(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the mean return and dispersion per sector and date, and compound the means into a base-100 index."""
    daily_stats = (
        _join_sector_returns(bars, listings)
        .groupBy("sector", "date")
        .agg(
            F.count("*").alias("members"),
            F.avg("return_pct").alias("mean_return"),
            F.stddev_samp("return_pct").alias("dispersion"),
        )
    )
    growth = F.product(1 + F.col("mean_return") / 100).over(
        cumulative_frame(Window.partitionBy("sector").orderBy("date"))
    )
    return daily_stats.withColumn("index_level", 100 * growth)


def estimate_return_quantiles(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Estimate the ``QUANTILES`` of daily returns per sector and year using mergeable sketches."""
    estimates = F.percentile_approx(
        "return_pct", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _join_sector_returns(bars, listings, "left")
        .groupBy(
            F.coalesce("sector", F.lit("unknown")).alias("sector"),
            F.year("date").alias("year"),
        )
        .agg(
            F.count("*").alias("observations"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES))
        )
    )


def sector_relative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bar's return relative to its sector, for markets with multiple sectors.

    ``peers`` counts the sector's returns on that date, including the bar's own. ``sector_rank`` 1 is the highest
    return. Symbols without a sector are excluded.
    """
    return rank_within_sectors(
        read_symbol_bars(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sector's equal-weight index, the benchmark for its companies' cumulative returns.

    There is one row per sector and date. ``index_level`` compounds the daily ``mean_return`` from 100, and
    ``dispersion`` is the sample standard deviation of the constituents' returns.
    """
    return compute_equal_weight_indexes(
        read_symbol_bars(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and tail quantiles of daily returns for value-at-risk estimates.

    There is one row per sector and year. Symbols without a sector are grouped under ``unknown``.
    """
    return estimate_return_quantiles(
        read_symbol_bars(spark, data_dir), read_table(spark, data_dir, "listings")
    )
