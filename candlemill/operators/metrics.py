"""Compute the twelve bar metrics.

Each metric is rounded to two decimal places before another one uses it; only ``previous_close`` and
``sector_avg_return`` are unrounded. Windows count bars, not days, and are shorter at the start of a series.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.numbers import round_cents, rounded_pct, to_cents
from candlemill.functions.windows import cumulative_frame, trailing_frame
from candlemill.operators.bars import filter_valid_closes, nullify_non_finite
from candlemill.operators.blocks import (
    BLOCK_COLUMN,
    BlockPartitioner,
    drop_overlap_rows,
)
from candlemill.operators.rolling import with_rounded_mean
from candlemill.schema import BAR_FIELDS, METRICS, quoted
from candlemill.workspace import stage_as_parquet


@dataclass(frozen=True)
class Windows:
    """Window sizes of the rolling metrics, in bars. The output column names include these sizes."""

    average: int = 14
    volatility: int = 7
    volume: int = 7

    @property
    def reach(self) -> int:
        """The maximum lookback of the rolling metrics, in bars."""
        return max(self.average - 1, self.volatility, self.volume - 1)

    def name_columns(self, df: DataFrame) -> DataFrame:
        """Rename the rolling metric columns to match the configured window sizes."""
        return df.withColumnsRenamed(
            {
                "mov_avg_14d": f"mov_avg_{self.average}d",
                "volatility_7d": f"volatility_{self.volatility}d",
                "avg_volume_7d": f"avg_volume_{self.volume}d",
            }
        )


STANDARD_WINDOWS = Windows()


def add_metrics(
    bars: DataFrame,
    entity: str = "company",
    scope: Sequence[str] = (),
    windows: Windows = STANDARD_WINDOWS,
    global_lag: bool = False,
) -> DataFrame:
    """Drop bars without a valid close and append the twelve metrics. All other columns pass through.

    ``bars`` holds one row per ``scope``, ``entity`` and ``date``. The close is the only required bar field; metrics
    of missing fields are null. ``scope`` names columns that identify one download of a ticker list; each download
    is then processed independently. ``global_lag`` uses ``with_global_previous_close`` for the previous close.
    """
    series = Window.partitionBy(*scope, entity).orderBy("date")
    df = nullify_non_finite(filter_valid_closes(bars))
    if global_lag:
        df = with_global_previous_close(
            df, "symbol" if "symbol" in bars.columns else entity, scope
        )
    if not scope:
        df = _repartition_for_exchange_reuse(df, entity)
    if not global_lag:
        df = with_previous_close(df, series)
    missing_fields = {
        name: F.lit(None).cast("double")
        for name in BAR_FIELDS
        if name not in bars.columns
    }
    df = with_peer_metrics(
        with_series_metrics(df.withColumns(missing_fields), series, windows), scope
    )
    return windows.name_columns(df.select(*bars.columns, *METRICS))


def _repartition_for_exchange_reuse(bars: DataFrame, entity: str) -> DataFrame:
    """Repartition by ``entity`` so that the bars and their per-date means reuse the same exchange.

    The means need fewer columns, so column pruning below the exchange would make Spark shuffle twice.
    Packing each bar into an array prevents that pruning.
    """
    packed_df = bars.select(
        entity, F.array(F.struct(*map(quoted, bars.drop(entity).columns))).alias("_bar")
    )
    return packed_df.repartition(entity).select(entity, F.inline_outer("_bar"))


def with_previous_close(bars: DataFrame, series: WindowSpec) -> DataFrame:
    """Add the close of the preceding bar in the series."""
    return bars.withColumn("previous_close", F.lag("close_price").over(series))


def with_global_previous_close(
    bars: DataFrame,
    tie_breaker: str = "symbol",
    scope: Sequence[str] = (),
    blocks: int | None = None,
) -> DataFrame:
    """Add the close of the preceding bar across all companies, ordered by date and ``tie_breaker``.

    This is rarely desirable, but some existing tables were loaded this way. Avoids a single-partition sort.
    """
    partitioner = BlockPartitioner(scope, ["date", tie_breaker])
    lagged_df = with_previous_close(
        partitioner.split(stage_as_parquet(bars), blocks, lead_in=1), partitioner.window
    )
    return drop_overlap_rows(lagged_df).drop(BLOCK_COLUMN)


def with_series_metrics(
    bars: DataFrame, series: WindowSpec, windows: Windows = STANDARD_WINDOWS
) -> DataFrame:
    """Add the nine per-series metrics to bars with a previous close. They share one shuffle and sort."""
    return (
        bars.transform(with_close_metrics, series, windows)
        .transform(with_volume_metrics, series, windows)
        .transform(with_session_metrics)
    )


def with_close_metrics(
    bars: DataFrame, series: WindowSpec, windows: Windows = STANDARD_WINDOWS
) -> DataFrame:
    """Add the daily and cumulative return, the moving average and the volatility to bars with a previous close."""
    windowed_df = bars.withColumn(
        "daily_return_pct", rounded_pct("close_price", "previous_close")
    ).withColumns(
        {
            "_deviation": F.stddev_samp("daily_return_pct").over(
                trailing_frame(series, windows.volatility)
            ),
            "_first_close": F.first("close_price").over(cumulative_frame(series)),
        }
    )
    return (
        with_rounded_mean(
            windowed_df, "mov_avg_14d", "close_price", series, windows.average
        )
        .withColumns(
            {
                "volatility_7d": round_cents(F.col("_deviation")),
                "cumulative_return": rounded_pct("close_price", "_first_close"),
            }
        )
        .drop("_deviation", "_first_close")
    )


def with_volume_metrics(
    bars: DataFrame, series: WindowSpec, windows: Windows = STANDARD_WINDOWS
) -> DataFrame:
    """Add the rolling mean volume and the ratio of the bar's volume to it."""
    return with_volume_ratio(
        with_rounded_mean(bars, "avg_volume_7d", "volume", series, windows.volume)
    )


def with_volume_ratio(bars: DataFrame) -> DataFrame:
    """Add the ratio of ``volume`` to the existing ``avg_volume_7d`` column."""
    return bars.withColumn(
        "volume_ratio", round_cents(F.try_divide("volume", "avg_volume_7d"))
    )


def with_session_metrics(bars: DataFrame) -> DataFrame:
    """Add the daily range (absolute and as a percentage of the low) and the opening gap from the previous close."""
    return bars.withColumns(
        {
            "daily_range": round_cents(F.col("high_price") - F.col("low_price")),
            "daily_range_pct": rounded_pct("high_price", "low_price"),
            "gap_pct": rounded_pct("open_price", "previous_close"),
        }
    )


def with_peer_metrics(returns: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add the per-date mean ``daily_return_pct``, including the current bar, and the bar's excess return over it."""
    if not scope:
        # A window partitioned by date would send all of a day's rows to one task.
        return with_date_means(returns, mean_returns_by_date(returns))
    # Each peer group is one of many ticker lists, so the window partitions are small and well distributed.
    peer_window = Window.partitionBy(*scope, "date")
    mean = _mean_return(*(total.over(peer_window) for total in _return_totals()))
    return _with_relative_performance(returns.select("*", mean))


def mean_returns_by_date(returns: DataFrame) -> DataFrame:
    """Return the mean ``daily_return_pct`` per ``date`` as ``sector_avg_return``."""
    return returns.groupBy("date").agg(_mean_return(*_return_totals()))


def with_date_means(returns: DataFrame, daily_means: DataFrame) -> DataFrame:
    """Add the peer metrics by broadcasting the output of ``mean_returns_by_date``, which has one row per date."""
    return _with_relative_performance(
        returns.join(F.broadcast(daily_means), "date", "left")
    )


def _return_totals() -> tuple[Column, Column]:
    return F.sum(to_cents("daily_return_pct")), F.count("daily_return_pct")


def _mean_return(total_bps: Column, count: Column) -> Column:
    return F.try_divide(total_bps / 100, count).alias("sector_avg_return")


def _with_relative_performance(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "relative_performance",
        round_cents(F.col("daily_return_pct") - F.col("sector_avg_return")),
    )
