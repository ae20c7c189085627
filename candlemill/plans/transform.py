"""Read-only queries that compute metrics over the full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import rounded_pct
from candlemill.operators.bars import company_bars, filter_valid_closes
from candlemill.operators.blocks import BlockPartitioner, drop_overlap_rows
from candlemill.operators.keys import skew_aware_join
from candlemill.operators.metrics import (
    STANDARD_WINDOWS,
    Windows,
    add_metrics,
    with_close_metrics,
    with_previous_close,
)
from candlemill.schema import BAR_FIELDS, BAR_KEY, CORPORATE_ACTIONS
from candlemill.sources.history import read_company_bars
from candlemill.sources.tables import read_table
from candlemill.workspace import stage_as_parquet


def transform_landed(landed_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Compute all metrics per company and date, keeping dividends and splits if the input has them."""
    action_columns = [name for name in CORPORATE_ACTIONS if name in landed_df.columns]
    return add_metrics(
        company_bars(landed_df, listings_df, [*BAR_FIELDS, *action_columns])
    )


def compute_series_metrics(
    df: DataFrame,
    entity_col: str,
    time_col: str,
    value_col: str,
    tie_breakers: Sequence[str] = (),
    windows: Windows = STANDARD_WINDOWS,
    blocks: int | None = None,
) -> DataFrame:
    """Compute returns, moving average and volatility for any table of entity, time and positive value.

    Each series is partitioned across tasks, so it can be of any length. Duplicates and rows with nulls
    are dropped, and the rest are ordered by time, ``tie_breakers`` and value.
    """
    keys = [entity_col, time_col, *tie_breakers]
    valid_df = filter_valid_closes(
        df.select(*keys, F.col(value_col).cast("double").alias("close_price"))
    ).dropna()
    partitioner = BlockPartitioner(
        [entity_col], [time_col, *tie_breakers, "close_price"]
    )
    partitioned_df = partitioner.split(
        valid_df, blocks, lead_in=windows.reach, drop_repeats=True
    )
    metrics_df = with_close_metrics(
        with_previous_close(partitioned_df, partitioner.window),
        partitioner.window,
        windows,
    )
    first_values_df = stage_as_parquet(
        valid_df.groupBy(entity_col).agg(
            F.min_by("close_price", F.struct(*partitioner.order)).alias("_first_value")
        )
    )
    return skew_aware_join(
        drop_overlap_rows(metrics_df), first_values_df, [entity_col]
    ).select(
        *keys,
        F.col("close_price").alias(value_col),
        F.col("previous_close").alias("previous_value"),
        F.col("daily_return_pct").alias("return_pct"),
        F.col("mov_avg_14d").alias(f"mov_avg_{windows.average}"),
        F.col("volatility_7d").alias(f"volatility_{windows.volatility}"),
        rounded_pct("close_price", "_first_value").alias("cumulative_return"),
    )


def full_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all twelve metrics over the full history of every listed company.

    Returns one row per company and date, with the bar's prices, volume, dividends and splits. Nothing is written.
    """
    return transform_landed(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "listings"),
    )


def global_lag_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag-dependent metrics without partitioning the lag by company, to check tables loaded that way.

    Bars are ordered globally by date and symbol, and each takes its previous close from the preceding row.
    """
    bars_df = read_company_bars(
        spark, data_dir, ["symbol", "open_price", "close_price"]
    )
    return add_metrics(bars_df, global_lag=True).select(
        *BAR_KEY,
        "symbol",
        "close_price",
        "previous_close",
        "daily_return_pct",
        "gap_pct",
        "volatility_7d",
        "sector_avg_return",
        "relative_performance",
    )


def long_series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute series metrics for an event log, treating each event type as one very long series."""
    return compute_series_metrics(
        read_table(spark, data_dir, "events"), "event_type", "ts", "value", ["event_id"]
    )
