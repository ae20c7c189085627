"""Trading signals: volume spikes, opening gaps, moving average crossovers and performance streaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import pct_change, rounded_pct, to_cents
from candlemill.functions.windows import (
    symbol_window,
    preceding_frame,
    cumulative_frame,
)
from candlemill.operators.bars import compute_returns
from candlemill.operators.metrics import (
    STANDARD_WINDOWS,
    with_peer_metrics,
    with_volume_metrics,
)
from candlemill.operators.rolling import with_rounded_mean
from candlemill.sources.history import read_symbol_bars

# Gaps at or above this percentage are grouped into a single bucket.
MAX_GAP_SIZE = 5


def detect_unusual_volume(
    bars: DataFrame, min_ratio: float = 2.0, horizon: int = 5
) -> DataFrame:
    """Return bars with a volume ratio of at least ``min_ratio``, with their same-day and forward returns."""
    window = symbol_window()
    bars_with_lag_lead = bars.withColumns(
        {
            "before": F.lag("close_price").over(window),
            "after": F.lead("close_price", horizon).over(window),
        }
    )
    return (
        with_volume_metrics(bars_with_lag_lead, window)
        .filter(F.col("volume_ratio") >= min_ratio)
        .select(
            "symbol",
            "date",
            "volume",
            "avg_volume_7d",
            "volume_ratio",
            pct_change("close_price", "before").alias("day_return"),
            pct_change("after", "close_price").alias(f"next_{horizon}_return"),
        )
    )


def summarize_opening_gaps(bars: DataFrame) -> DataFrame:
    """Aggregate opening gap counts, same-day fills and mean session return by year, direction and gap size."""
    previous_close = F.col("previous_close")
    gap = F.col("gap_pct")
    gaps = (
        compute_returns(bars)
        .filter(
            (F.col("open_price") > 0)
            & (F.col("high_price") > 0)
            & (F.col("low_price") > 0)
        )
        .withColumn("gap_pct", rounded_pct("open_price", previous_close))
        .filter(gap != 0)
    )
    is_filled = F.when(gap > 0, F.col("low_price") <= previous_close).otherwise(
        F.col("high_price") >= previous_close
    )
    return gaps.groupBy(
        F.year("date").alias("year"),
        F.when(gap > 0, "up").otherwise("down").alias("direction"),
        F.least(F.abs(gap), F.lit(MAX_GAP_SIZE)).cast("int").alias("size"),
    ).agg(
        F.count("*").alias("gaps"),
        F.count_if(is_filled).alias("filled"),
        F.avg(pct_change("close_price", "open_price")).alias("mean_session_return"),
    )


def find_moving_average_crossovers(
    bars: DataFrame, window_size: int = STANDARD_WINDOWS.average
) -> DataFrame:
    """Find bars whose close crosses the full-window moving average, with the return to the next crossover."""
    window = symbol_window()
    close = F.col("close_price")
    average_col = f"mov_avg_{window_size}d"
    side = F.when(close > F.col(average_col), "above").when(
        close < F.col(average_col), "below"
    )
    numbered_bars = bars.withColumn("n", F.row_number().over(window))
    crossovers = (
        with_rounded_mean(
            numbered_bars, average_col, "close_price", window, window_size
        )
        .withColumn("side", F.when(F.col("n") >= window_size, side))
        .withColumn(
            "earlier_side",
            F.last("side", ignorenulls=True).over(preceding_frame(window)),
        )
        .filter(F.col("side") != F.col("earlier_side"))
    )
    return crossovers.select(
        "symbol",
        "date",
        "side",
        close,
        average_col,
        F.lead("date").over(window).alias("next_date"),
        pct_change(F.lead(close).over(window), close).alias("return_to_next"),
    )


def find_streaks(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find streaks of at least ``min_bars`` consecutive bars that all outperform or all underperform the market."""
    window, sign = symbol_window(), F.col("sign")
    streak_bars = (
        with_peer_metrics(compute_returns(bars))
        .withColumn("sign", F.signum("relative_performance"))
        .withColumn("turns", ~sign.eqNullSafe(F.lag(sign).over(window)))
        .withColumn(
            "start_date",
            F.max(F.when(F.col("turns"), F.col("date"))).over(cumulative_frame(window)),
        )
    )
    return (
        streak_bars.filter(sign != 0)
        .groupBy("symbol", "start_date")
        .agg(
            F.max("date").alias("end_date"),
            F.when(F.max(sign) > 0, "ahead").otherwise("behind").alias("side"),
            F.count("*").alias("bars"),
            (F.sum(to_cents("relative_performance")) / 100).alias("total_relative"),
        )
        .filter(F.col("bars") >= min_bars)
    )


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days with at least twice the average volume, with their same-day and forward returns.

    Volume is averaged over the last seven bars. ``next_5_return`` is null until five more bars are available.
    """
    return detect_unusual_volume(
        read_symbol_bars(spark, data_dir, ["close_price", "volume"])
    )


def opening_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often opening gaps are filled the same day, by year, direction and size.

    A gap is ``filled`` if the price returns to the previous close during the day. ``size`` is truncated to a whole
    percentage and capped at 5.
    """
    return summarize_opening_gaps(
        read_symbol_bars(
            spark, data_dir, ["open_price", "high_price", "low_price", "close_price"]
        )
    )


def moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each 14-bar moving average crossover and the holding return until the next one.

    ``side`` is the close's position after the crossover. A close equal to the average keeps the previous side.
    """
    return find_moving_average_crossovers(read_symbol_bars(spark, data_dir))


def outperformance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of five or more consecutive bars above or below the market's mean return.

    ``side`` is ``ahead`` or ``behind``, and ``total_relative`` is the sum of relative performance over the streak.
    """
    return find_streaks(read_symbol_bars(spark, data_dir))
