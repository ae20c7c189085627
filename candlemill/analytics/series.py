"""Per-symbol time series analytics: rolling statistics, exponential averages, price adjustment and resampling."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import pct_change
from candlemill.functions.recurrences import exponential_mean
from candlemill.functions.windows import (
    symbol_window,
    preceding_frame,
    cumulative_frame,
    trailing_frame,
)
from candlemill.operators.arrays import collect_symbol_arrays, from_lists, to_list_array
from candlemill.operators.bars import symbol_bars_with_actions, with_returns
from candlemill.operators.rolling import (
    rolling_max,
    rolling_min,
    rolling_sum,
    with_rolling,
)
from candlemill.schema import BAR_FIELDS
from candlemill.sources.history import read_symbol_bars
from candlemill.sources.tables import read_table


def compute_rolling_statistics(
    bars: DataFrame,
    ma_sizes: Sequence[int] = (50, 200),
    volatility_size: int = 30,
    volume_size: int = 30,
    high_low_size: int = 252,
) -> DataFrame:
    """Compute unrounded moving averages, volatility, mean volume and high/low closes. Window sizes are in bars."""
    window = symbol_window()
    bars_with_counts = with_returns(
        bars.withColumns(
            {
                "bars": F.row_number().over(window),
                "volumes": F.count("volume").over(cumulative_frame(window)),
            }
        )
    )
    rolling_aggs = {
        **{f"close_sum_{size}": rolling_sum("close_price", size) for size in ma_sizes},
        "volume_sum": rolling_sum("volume", volume_size),
        f"high_{high_low_size}d": rolling_max("close_price", high_low_size),
        f"low_{high_low_size}d": rolling_min("close_price", high_low_size),
    }
    volume_count = F.col("volumes") - F.lag("volumes", volume_size, 0).over(window)
    return with_rolling(bars_with_counts, window, rolling_aggs).select(
        "symbol",
        "date",
        *(
            (F.col(f"close_sum_{size}") / F.least("bars", F.lit(size))).alias(
                f"mov_avg_{size}d"
            )
            for size in ma_sizes
        ),
        F.stddev_samp("return_pct")
        .over(trailing_frame(window, volatility_size))
        .alias(f"volatility_{volatility_size}d"),
        F.try_divide("volume_sum", volume_count).alias(f"avg_volume_{volume_size}d"),
        f"high_{high_low_size}d",
        f"low_{high_low_size}d",
    )


def compute_ewma_statistics(
    bars: DataFrame, average_span: int = 14, volatility_span: int = 7
) -> DataFrame:
    """Compute the EWMA of closes, and volatility as the square root of the EWMA of squared returns."""

    @F.arrow_udf("array<double>")
    def compute_ema(closes: pa.Array) -> pa.Array:
        return to_list_array(
            [exponential_mean(series, average_span) for series in from_lists(closes)]
        )

    @F.arrow_udf("array<double>")
    def compute_ew_variance(closes: pa.Array) -> pa.Array:
        returns = (np.diff(series) / series[:-1] * 100 for series in from_lists(closes))
        return to_list_array(
            [exponential_mean(series**2, volatility_span) for series in returns]
        )

    ewma_arrays = collect_symbol_arrays(
        bars.repartition("symbol"), "close_price"
    ).withColumns(
        {
            "averages": compute_ema("close_price"),
            "variances": compute_ew_variance("close_price"),
        }
    )
    return ewma_arrays.select(
        "symbol", "averages", "variances", F.posexplode("date").alias("index", "date")
    ).select(
        "symbol",
        "date",
        F.get("averages", F.col("index")).alias(f"ema_{average_span}"),
        F.sqrt(F.get("variances", F.col("index") - 1)).alias(
            f"ew_volatility_{volatility_span}"
        ),
    )


def adjust_for_corporate_actions(raw_bars: DataFrame) -> DataFrame:
    """Compute split-adjusted closes and volumes, and a total return index with dividends reinvested."""
    bars = symbol_bars_with_actions(raw_bars, ["close_price", "volume"])
    close = F.col("close_price")
    split_factor = F.col("split_factor")
    later_bars_frame = preceding_frame(
        Window.partitionBy("symbol").orderBy(F.desc("date"))
    )
    growth = (
        (close + F.col("dividend"))
        * F.col("split")
        / F.lag(close).over(symbol_window())
    )
    return (
        bars.withColumn(
            "split_factor",
            F.coalesce(F.product("split").over(later_bars_frame), F.lit(1.0)),
        )
        .withColumn("growth", F.coalesce(growth, F.lit(100.0)))
        .select(
            "symbol",
            "date",
            close,
            split_factor,
            F.try_divide(close, split_factor).alias("adj_close"),
            (F.col("volume") * split_factor).alias("adj_volume"),
            F.product("growth")
            .over(cumulative_frame(symbol_window()))
            .alias("total_return_index"),
        )
    )


def resample_bars(
    bars: DataFrame, grains: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Resample bars by week (starting Monday), month, quarter or year. All grains share one shuffle by symbol."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("date", grain).alias("period_start")
        )
        for grain in grains
    ]
    resampled = (
        bars.repartition("symbol")
        .select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            F.min_by(
                "open_price", F.when(F.col("open_price").isNotNull(), F.col("date"))
            ).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "date").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bars"),
        )
    )
    previous_close = F.lag("close_price").over(
        Window.partitionBy("symbol", "grain").orderBy("period_start")
    )
    return resampled.withColumn("return_pct", pct_change("close_price", previous_close))


def custom_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 50- and 200-bar moving averages, 30-bar volatility and mean volume, and 252-bar high/low closes.

    Values are not rounded. Use ``compute_rolling_statistics`` for other window sizes.
    """
    return compute_rolling_statistics(
        read_symbol_bars(spark, data_dir, ["close_price", "volume"])
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exponentially weighted 14-bar average and 7-bar volatility over the full history.

    These react faster than simple rolling metrics and avoid the jump when an old bar leaves the window.
    """
    return compute_ewma_statistics(read_symbol_bars(spark, data_dir))


def adjusted_total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report split-adjusted bars with a total return index that is unaffected by splits.

    ``split_factor`` is the number of current shares per share held on that date. ``total_return_index`` starts at
    100 and assumes dividends are reinvested.
    """
    return adjust_for_corporate_actions(read_table(spark, data_dir, "daily_bars"))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly and yearly bars for long-term charts.

    Each bar has its period's first open, high, low, last close and total volume, and the return since the symbol's
    previous bar of the same ``grain``.
    """
    return resample_bars(read_symbol_bars(spark, data_dir, BAR_FIELDS))
