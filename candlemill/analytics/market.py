"""Market-wide reports: daily top movers, market breadth and per-symbol regressions against the market."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import correlation, has_variation
from candlemill.functions.windows import calendar_window, symbol_window, preceding_frame
from candlemill.operators.bars import MIN_RETURNS, compute_returns
from candlemill.operators.calendar import with_date_aggregates
from candlemill.operators.metrics import STANDARD_WINDOWS, with_peer_metrics
from candlemill.operators.rolling import with_rounded_mean
from candlemill.sources.history import read_symbol_bars


def get_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and losers for each date. Each task shuffles only its local top rows per date."""
    daily_return = F.col("daily_return_pct")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    return (
        with_peer_metrics(compute_returns(bars))
        .filter(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "date",
            "side",
            "position",
            "symbol",
            "close_price",
            daily_return,
            "relative_performance",
        )
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Count advancers, decliners, closes above the moving average and record highs for each date."""
    window = symbol_window()
    close = F.col("close_price")
    with_prior_closes = bars.withColumns(
        {
            "previous": F.lag(close).over(window),
            "record": F.max(close).over(preceding_frame(window)),
        }
    )
    with_moving_avg = with_rounded_mean(
        with_prior_closes, "average", "close_price", window, STANDARD_WINDOWS.average
    )
    daily_counts = with_moving_avg.groupBy("date").agg(
        F.count("*").alias("symbols"),
        F.count_if(close > F.col("previous")).alias("advancers"),
        F.count_if(close < F.col("previous")).alias("decliners"),
        F.count_if(close == F.col("previous")).alias("unchanged"),
        F.count_if(close > F.col("average")).alias("above_average"),
        F.count_if(close > F.col("record")).alias("record_highs"),
    )
    net_advances = F.col("advancers") - F.col("decliners")
    return daily_counts.withColumn(
        "advance_decline_line", F.sum(net_advances).over(calendar_window())
    )


def fit_market_regressions(
    bars: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Fit a least-squares regression of each symbol's returns on the mean return of all symbols."""
    return_col = "return_pct"
    market_col = "market_return"
    beta = F.when(
        has_variation(market_col),
        F.try_divide(F.covar_pop(return_col, market_col), F.var_pop(market_col)),
    )
    return (
        with_date_aggregates(compute_returns(bars), F.avg(return_col).alias(market_col))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            beta.alias("beta"),
            (F.avg(return_col) - beta * F.avg(market_col)).alias("alpha"),
            correlation(return_col, market_col).alias("correlation"),
        )
        .filter(F.col("observations") >= min_returns)
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten gainers and losers for each trading day.

    ``position`` ranks absolute returns within each ``side``, largest first, with ties broken by ascending symbol.
    ``relative_performance`` compares the return with the mean across all symbols.
    """
    return get_top_movers(read_symbol_bars(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report market breadth for each trading day.

    Counts the symbols that advanced, declined, were unchanged, closed above their 14-bar moving average or set a
    record high. ``advance_decline_line`` is the cumulative sum of advancers minus decliners.
    """
    return compute_market_breadth(read_symbol_bars(spark, data_dir))


def peer_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's beta and alpha relative to the market.

    ``beta`` and ``alpha`` are the slope and intercept of its returns regressed on the mean return of all symbols.
    Symbols with fewer than 30 returns are excluded.
    """
    return fit_market_regressions(read_symbol_bars(spark, data_dir))
