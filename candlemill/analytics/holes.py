"""Detect missing trading days per symbol, plan their backfill, and forward-fill them for charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import DEFAULT_PERIOD, day_before_period
from candlemill.functions.windows import calendar_window, symbol_window
from candlemill.operators.bars import select_valid_rows
from candlemill.operators.calendar import index_trading_days
from candlemill.sources.history import read_symbol_bars
from candlemill.sources.tables import read_table

# Lookback periods supported by quote providers, shortest first, excluding the full history ("max").
SUPPORTED_PERIODS = ("5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "20y")


def _find_gaps_after_covered_days(
    landed: DataFrame, market_days: DataFrame
) -> DataFrame:
    """For each symbol and trading day with a valid row, return the gap that follows, including zero-length gaps."""
    desc_window = calendar_window(F.desc("date"))
    calendar = index_trading_days(market_days).withColumns(
        {
            "day_before": F.struct(
                (F.col("day") - 1).alias("day"),
                F.lead("date").over(desc_window).alias("date"),
            ),
            "last_day": F.first(F.struct("day", "date")).over(desc_window),
            "next_date": F.lag("date").over(desc_window),
        }
    )
    covered_days = (
        select_valid_rows(landed)
        .select("symbol", "date")
        .distinct()
        .join(F.broadcast(calendar), "date")
    )
    gap_end = F.coalesce("until", "last_day")
    return covered_days.withColumn(
        "until", F.lead("day_before").over(symbol_window())
    ).select(
        "symbol",
        F.col("next_date").alias("gap_start"),
        gap_end["date"].alias("gap_end"),
        (gap_end["day"] - F.col("day")).alias("missing_days"),
        F.col("until").isNull().alias("open_ended"),
    )


def find_gaps(landed: DataFrame, market_days: DataFrame) -> DataFrame:
    """Return one row per range of trading days with no valid row, from a symbol's first day to the calendar's end."""
    return _find_gaps_after_covered_days(landed, market_days).filter(
        F.col("missing_days") > 0
    )


def plan_refetch(
    landed: DataFrame, listings: DataFrame, market_days: DataFrame
) -> DataFrame:
    """For each listed symbol with gaps, select the shortest ``period`` that covers them from the calendar's end.

    A symbol with no landed data has a null ``first_missing`` and uses the default period.
    """
    gaps = _find_gaps_after_covered_days(landed, market_days)
    gap_start = F.when(F.col("missing_days") > 0, F.col("gap_start"))
    gap_stats = gaps.groupBy("symbol").agg(
        F.min(gap_start).alias("first_missing"),
        F.sum("missing_days").alias("missing_days"),
    )
    first_missing = F.col("first_missing")
    last_day = F.lit(market_days.agg(F.max("trade_date")).first()[0]).cast("date")
    covering_periods = (
        F.when(first_missing > day_before_period(F.lit(period), last_day), period)
        for period in SUPPORTED_PERIODS
    )
    period = F.when(first_missing.isNull(), DEFAULT_PERIOD).otherwise(
        F.coalesce(*covering_periods, F.lit("max"))
    )
    return (
        listings.join(gap_stats, "symbol", "left")
        .filter(~F.col("missing_days").eqNullSafe(0))
        .select(
            "symbol", "company", first_missing, "missing_days", period.alias("period")
        )
    )


def forward_fill_gaps(bars: DataFrame, market_days: DataFrame) -> DataFrame:
    """Return one row per symbol and trading day between its first and last bar, forward-filling missing closes."""
    calendar = F.broadcast(index_trading_days(market_days))
    next_bar_day = F.coalesce(F.lead("day").over(symbol_window()), F.col("day") + 1)
    filled = (
        bars.join(calendar, "date")
        .withColumn("days_without", next_bar_day - F.col("day") - 1)
        .withColumn("days_carried", F.explode(F.sequence(F.lit(0), "days_without")))
        .withColumn("day", F.col("day") + F.col("days_carried"))
        .withColumnRenamed("date", "source_date")
    )
    return filled.join(calendar, "day").select(
        "symbol", "date", "close_price", "source_date", "days_carried"
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps that need a backfill because they extend the time span of row-based windows.

    Each row is a range of consecutive trading days on which a symbol has no valid close. It is ``open_ended`` if
    the symbol's data never resumes.
    """
    return find_gaps(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "market_days"),
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan an incremental backfill to avoid downloading 20 years of history for every symbol.

    Returns one row per listed symbol with missing days, with the shortest ``period`` that covers its earliest gap.
    """
    landed = read_table(spark, data_dir, "daily_bars")
    listings = read_table(spark, data_dir, "listings")
    return plan_refetch(landed, listings, read_table(spark, data_dir, "market_days"))


def calendar_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every symbol's closes to the trading calendar.

    A day without a bar is forward-filled from ``source_date``, which is ``days_carried`` trading days earlier. Bars
    on dates outside the calendar are ignored, and filling stops at a symbol's last bar.
    """
    return forward_fill_gaps(
        read_symbol_bars(spark, data_dir), read_table(spark, data_dir, "market_days")
    )
