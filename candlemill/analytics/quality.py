"""Data quality checks for bar sequences that pass row-level validation but still distort metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import pct_change, has_variation
from candlemill.functions.windows import symbol_window, cumulative_frame
from candlemill.operators.bars import (
    symbol_bars,
    symbol_bars_with_actions,
    with_company,
)
from candlemill.operators.keys import skew_aware_join
from candlemill.sources.history import read_symbol_bars
from candlemill.sources.tables import read_table
from candlemill.workspace import stage_as_parquet

# Common split and reverse split ratios, as new shares per old share.
SPLIT_RATIOS = (
    1 / 20,
    1 / 10,
    1 / 5,
    1 / 4,
    1 / 3,
    1 / 2,
    3 / 2,
    2.0,
    3.0,
    4.0,
    5.0,
    7.0,
    10.0,
    20.0,
)


def _is_near(value: Column, expected: Column | float, tolerance: float) -> Column:
    return F.abs(value / expected - 1) <= tolerance


def detect_unreported_splits(landed: DataFrame, tolerance: float = 0.08) -> DataFrame:
    """Find bars with no reported split whose close jumps by a common split ratio, within ``tolerance``.

    To rule out a single bad quote, the two closes before the jump must be within ``tolerance`` of each other, as
    must the current and next close.
    """
    window = symbol_window()
    close = F.col("close_price")
    with_adjacent_closes = symbol_bars_with_actions(landed).withColumns(
        {
            "earlier_close": F.lag(close, 2).over(window),
            "previous_close": F.lag(close).over(window),
            "next_close": F.lead(close).over(window),
        }
    )
    prev_close = F.col("previous_close")
    matched_ratio = F.coalesce(
        *(
            F.when(_is_near(prev_close / close, ratio, tolerance), ratio)
            for ratio in SPLIT_RATIOS
        )
    )
    is_sustained = _is_near(F.col("earlier_close"), prev_close, tolerance) & _is_near(
        F.col("next_close"), close, tolerance
    )
    return (
        with_adjacent_closes.filter((F.col("split") == 1) & is_sustained)
        .select(
            "symbol", "date", prev_close, close, matched_ratio.alias("likely_split")
        )
        .dropna(subset="likely_split")
    )


def detect_trading_halts(bars: DataFrame) -> DataFrame:
    """Find ranges of consecutive bars with equal high and low and no volume, and the return when trading resumes."""
    window = symbol_window()
    close = F.col("close_price")
    is_halted = (
        (F.col("high_price") == F.col("low_price")) & (F.zeroifnull("volume") == 0)
    ).eqNullSafe(True)
    flagged_bars = bars.withColumn("halted", is_halted).withColumns(
        {
            "traded_so_far": F.count_if(~F.col("halted")).over(
                cumulative_frame(window)
            ),
            "following": F.lead(F.struct("date", close)).over(window),
        }
    )
    last_close = F.max_by(close, "date")
    resume_bar = F.max_by("following", "date")
    return (
        flagged_bars.filter("halted")
        .groupBy("symbol", "traded_so_far")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("bars"),
            resume_bar["date"].alias("resumed_on"),
            pct_change(resume_bar["close_price"], last_close).alias("resume_return"),
        )
        .drop("traded_so_far")
    )


def compare_symbol_spans(landed: DataFrame, listings: DataFrame) -> DataFrame:
    """For companies with multiple symbols, compare the date ranges and closes of the symbols that have bars.

    ``shared_days`` counts the dates that overlap with another of the company's symbols, and ``disputed_days`` those
    with conflicting closes. Many conflicts indicate that the listings merge two companies into one series.
    """
    multi_symbol_companies = (
        listings.groupBy("company").count().filter(F.col("count") > 1).select("company")
    )
    symbols = skew_aware_join(
        listings, multi_symbol_companies, ["company"], "left_semi"
    )
    bars = stage_as_parquet(
        with_company(
            symbol_bars(
                skew_aware_join(
                    landed, symbols.select("symbol"), ["symbol"], "left_semi"
                )
            ),
            symbols,
        )
    )
    daily_stats = bars.groupBy("company", "date").agg(
        F.count("*").alias("symbols"), has_variation("close_price").alias("disputed")
    )
    return (
        skew_aware_join(bars, daily_stats, ["company", "date"])
        .groupBy("company", "symbol")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("bars"),
            F.count_if(F.col("symbols") > 1).alias("shared_days"),
            F.count_if("disputed").alias("disputed_days"),
        )
    )


def unreported_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely splits that are missing from the source data and therefore appear as extreme returns.

    ``likely_split`` is the number of new shares per old share that would explain the jump.
    """
    return detect_unreported_splits(read_table(spark, data_dir, "daily_bars"))


def trading_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trading halts, which bias volatility and mean volume towards zero.

    ``resumed_on`` and ``resume_return`` describe the first bar after the halt, and are null if it is ongoing.
    """
    return detect_trading_halts(
        read_symbol_bars(
            spark, data_dir, ["high_price", "low_price", "close_price", "volume"]
        )
    )


def ticker_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check consistency between the old and new symbols that the load merges into one company's series."""
    return compare_symbol_spans(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "listings"),
    )
