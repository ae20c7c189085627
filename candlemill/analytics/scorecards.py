"""Return and risk metrics aggregated by company, symbol or year."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import pct_change, rounded_pct
from candlemill.functions.windows import (
    symbol_window,
    cumulative_frame,
    unbounded_frame,
)
from candlemill.operators.bars import with_returns
from candlemill.operators.ranking import with_group_rank
from candlemill.sinks.parquet import Snapshot
from candlemill.sources.history import read_company_bars, read_symbol_bars
from candlemill.sources.tables import read_table
from candlemill.workspace import new_folder, scratch_space, stage_as_parquet


def build_company_snapshot(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each company's latest close, trailing returns, one-year range and staleness in days."""
    date = F.col("date")
    latest_date = F.col("latest_date")
    year_ago = F.add_months(latest_date, -12)
    base_dates = {
        "return_1d": F.date_sub(latest_date, 1),
        "return_1mo": F.add_months(latest_date, -1),
        "return_ytd": F.date_sub(F.trunc(latest_date, "year"), 1),
        "return_1y": year_ago,
        "return_5y": F.add_months(latest_date, -60),
    }

    def close_as_of(as_of_date: Column) -> Column:
        return F.max_by("close_price", F.when(date <= as_of_date, date))

    close = close_as_of(latest_date)
    recent_closes = F.when(date > year_ago, F.col("close_price"))
    company_metrics = stage_as_parquet(
        bars.withColumn("latest_date", F.max(date).over(Window.partitionBy("company")))
        .groupBy("company")
        .agg(
            F.max_by("symbol", date).alias("symbol"),
            F.max(date).alias("date"),
            close.alias("close_price"),
            *(
                pct_change(close, close_as_of(base_date)).alias(name)
                for name, base_date in base_dates.items()
            ),
            pct_change(close, F.min_by("close_price", date)).alias("return_all"),
            F.max(recent_closes).alias("high_1y"),
            F.min(recent_closes).alias("low_1y"),
        )
    )
    market_date = company_metrics.agg(F.max(date)).scalar()
    return company_metrics.join(
        listings.select("symbol", "sector"), "symbol", "left"
    ).select(
        "company",
        "symbol",
        "sector",
        *company_metrics.columns[2:],
        F.datediff(market_date, date).alias("days_stale"),
    )


def compute_yearly_scores(bars: DataFrame) -> DataFrame:
    """Compute return and risk metrics per symbol and calendar year, and rank symbols by return within each year."""
    base_close = F.min_by(F.coalesce("previous_close", "close_price"), "date")
    yearly = stage_as_parquet(
        with_returns(bars)
        .groupBy("symbol", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("bars"),
            rounded_pct(F.max_by("close_price", "date"), base_close).alias(
                "year_return"
            ),
            F.median("return_pct").alias("median_return"),
            F.max("return_pct").alias("best_day"),
            F.min("return_pct").alias("worst_day"),
            F.stddev_samp("return_pct").alias("volatility"),
        )
    )
    return with_group_rank(yearly, ["year"], "year_return").select(
        *yearly.columns, F.col("rank").alias("year_rank")
    )


def compute_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, its peak, trough and recovery dates, and the current drawdown."""
    date, close = F.col("date"), F.col("close_price")
    drawdowns = (
        bars.withColumn("peak", F.max(close).over(cumulative_frame(symbol_window())))
        .withColumn("drawdown", pct_change(close, "peak"))
        .withColumn(
            "worst",
            F.min(F.struct("drawdown", "date", "peak")).over(
                unbounded_frame(symbol_window())
            ),
        )
    )
    trough_date = F.col("worst.date")
    peak_close = F.col("worst.peak")
    has_drawdown = F.col("worst.drawdown") < 0
    return drawdowns.groupBy("symbol").agg(
        F.min("drawdown").alias("max_drawdown"),
        F.min(F.when(has_drawdown & (close == peak_close), date)).alias("peak_date"),
        F.min(F.when(has_drawdown, trough_date)).alias("trough_date"),
        F.min(
            F.when(has_drawdown & (date > trough_date) & (close >= peak_close), date)
        ).alias("recovery_date"),
        F.max_by("drawdown", date).alias("current_drawdown"),
    )


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return the dashboard table, fully replacing the previous snapshot.

    There is one row per company. A trailing return starts at the last close on or before its base date, and is null
    if the history is too short. ``days_stale`` is how far the company's latest bar lags the market's.
    """
    table = Snapshot(spark, f"{target or new_folder(spark, 'dashboard')}/snapshot")
    bars = read_company_bars(spark, data_dir, ["symbol", "close_price"])
    with scratch_space(spark):
        return table.replace(
            build_company_snapshot(bars, read_table(spark, data_dir, "listings"))
        )


def yearly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report return, risk and rank for each symbol and year.

    ``year_return`` is measured from the last close before the year, falling back to the symbol's first close. The
    median, extremes and volatility are computed from the year's daily returns. Tied returns share a rank.
    """
    return compute_yearly_scores(read_symbol_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's maximum drawdown, a risk measure to compare with its cumulative return.

    ``max_drawdown`` is the largest percentage decline from a previous peak, between ``peak_date`` and
    ``trough_date``. ``recovery_date`` is when that peak was reached again, if ever. All three dates are null for a
    symbol with no drawdown.
    """
    return compute_drawdowns(read_symbol_bars(spark, data_dir))
