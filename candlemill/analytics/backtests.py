"""Out-of-sample backtests of momentum portfolios and historical value at risk (VaR)."""

import operator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.windows import symbol_window, cumulative_frame, trailing_frame
from candlemill.operators.bars import compute_returns
from candlemill.operators.blocks import BlockPartitioner
from candlemill.operators.rolling import rolling_smallest, rolling_sum, with_rolling
from candlemill.schema import CORPORATE_ACTIONS
from candlemill.sinks.parquet import Snapshot
from candlemill.sources.history import read_symbol_bars
from candlemill.workspace import new_folder, scratch_space, stage_as_parquet

QUINTILES = 5


def compute_monthly_growth(bars: DataFrame) -> DataFrame:
    """Compute the growth factor for each symbol and ``month`` with bars, adjusted for dividends and splits."""
    dividend = F.when(F.col("dividends") > 0, F.col("dividends")).otherwise(0.0)
    split_ratio = F.when(F.col("stock_splits") > 0, F.col("stock_splits")).otherwise(
        1.0
    )
    growth = (
        (F.col("close_price") + dividend)
        * split_ratio
        / F.lag("close_price").over(symbol_window())
    )
    daily = bars.select(
        "symbol",
        F.trunc("date", "month").alias("month"),
        F.coalesce(growth, F.lit(1.0)).alias("day"),
    )
    return daily.groupBy("symbol", "month").agg(F.product("day").alias("growth"))


def build_momentum_holdings(bars: DataFrame, formation_months: int = 6) -> DataFrame:
    """Assign symbols to a monthly ``quintile`` by past return, with that month's return and a new-entrant flag.

    A symbol is eligible if it has bars in each of the preceding ``formation_months``. A month may contain the whole
    market, so it is ranked in blocks.
    """
    monthly_growth = stage_as_parquet(compute_monthly_growth(bars))
    last_month = F.lit(monthly_growth.agg(F.max("month")).first()[0]).cast("date")
    window = Window.partitionBy("symbol").orderBy("month")
    next_month = F.add_months("month", 1)
    is_contiguous = (
        F.add_months(
            F.lag("month", formation_months - 1).over(window), formation_months
        )
        == next_month
    )
    next_growth = F.when(
        F.lead("month").over(window) == next_month, F.lead("growth").over(window)
    ).otherwise(1.0)
    signals = monthly_growth.select(
        next_month.alias("held_in"),
        "symbol",
        F.round(
            (F.product("growth").over(trailing_frame(window, formation_months)) - 1)
            * 100,
            6,
        ).alias("past_return"),
        ((next_growth - 1) * 100).alias("month_return"),
        (is_contiguous & (next_month <= last_month)).alias("takes_part"),
    )
    candidates = stage_as_parquet(
        signals.filter("takes_part")
        .drop("takes_part")
        .withColumnRenamed("held_in", "month")
    )

    partitioner = BlockPartitioner(["month"], ["past_return", "symbol"])
    ranked = partitioner.with_running(
        partitioner.split(candidates), "position", F.lit(1), F.sum, operator.add
    )
    # Small enough to broadcast: one row per month.
    monthly_counts = F.broadcast(
        candidates.groupBy("month").count().filter(F.col("count") >= QUINTILES)
    )
    quintile = (
        F.call_function(
            "div", QUINTILES * (F.col("position") - 1), F.col("count")
        ).cast("int")
        + 1
    )
    is_retained = (F.lag(next_month).over(window) == F.col("month")) & (
        F.lag("quintile").over(window) == F.col("quintile")
    )
    holdings = ranked.join(monthly_counts, "month").select(
        "month", quintile.alias("quintile"), *candidates.drop("month").columns
    )
    return holdings.withColumn("entrant", ~is_retained.eqNullSafe(True))


def compute_portfolio_performance(holdings: DataFrame) -> DataFrame:
    """Aggregate momentum holdings into member and entrant counts, mean return and a base-100 index per month and quintile."""
    monthly_stats = holdings.groupBy("month", "quintile").agg(
        F.count("*").alias("members"),
        F.count_if("entrant").alias("entrants"),
        F.avg("month_return").alias("mean_return"),
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("quintile").orderBy("month")
    )
    return monthly_stats.withColumn(
        "index_level",
        100 * F.product(1 + F.col("mean_return") / 100).over(cumulative_window),
    )


def backtest_value_at_risk(
    bars: DataFrame, lookback: int = 250, tail_size: int = 3
) -> DataFrame:
    """Compute historical VaR and its breaches for each bar with at least ``lookback`` prior returns.

    VaR is the ``tail_size``-th worst return in the lookback window.
    """
    window = symbol_window()
    returns = compute_returns(bars).select(
        "symbol", "date", F.col("return_pct").alias("day_return")
    )
    with_tail_returns = with_rolling(
        returns.withColumn("own", F.array("day_return")),
        window,
        {"worst": rolling_smallest("own", lookback, tail_size)},
    )
    worst_returns = F.col("worst")
    with_breach_flag = (
        with_tail_returns.withColumns(
            {
                "worst": F.lag(worst_returns).over(window),
                "tests": F.row_number().over(window) - lookback,
            }
        )
        .filter(F.col("tests") > 0)
        .withColumn(
            "broken", (F.col("day_return") < worst_returns[tail_size - 1]).cast("int")
        )
    )
    return with_rolling(
        with_breach_flag, window, {"breaches": rolling_sum("broken", lookback)}
    ).select(
        *returns.columns,
        worst_returns[tail_size - 1].alias("value_at_risk"),
        (
            F.aggregate(worst_returns, F.lit(0.0), lambda acc, x: acc + x) / tail_size
        ).alias("expected_shortfall"),
        (F.col("broken") == 1).alias("breach"),
        F.least("tests", F.lit(lookback)).alias("tested"),
        "breaches",
    )


def momentum_backtest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backtest a momentum strategy with five equal-weighted portfolios, rebalanced monthly.

    Symbols are ranked by total return over the previous six months, with the worst performers in quintile 1.
    ``entrants`` measures portfolio turnover. The ``holdings`` table is written to the target folder.
    """
    table = Snapshot(spark, f"{target or new_folder(spark, 'momentum')}/holdings")
    with scratch_space(spark):
        bars = read_symbol_bars(spark, data_dir, ("close_price", *CORPORATE_ACTIONS))
        return compute_portfolio_performance(
            table.replace(build_momentum_holdings(bars))
        )


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each symbol's one-day 99% VaR, estimated from its previous 250 returns.

    ``value_at_risk`` is the third worst of those returns and ``expected_shortfall`` is the mean of the worst three.
    For a well-calibrated VaR, ``breaches`` is about 1% of the ``tested`` rows (at most the last 250).
    """
    return backtest_value_at_risk(read_symbol_bars(spark, data_dir))
