"""Streaming jobs that keep the metrics up to date as new, late and corrected bars arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from candlemill.functions.windows import symbol_window, unbounded_frame
from candlemill.operators.bars import select_valid_rows
from candlemill.operators.keys import get_latest_by_key
from candlemill.operators.metrics import (
    STANDARD_WINDOWS,
    with_close_metrics,
    with_previous_close,
    with_volume_metrics,
)
from candlemill.plans.incremental import MetricTable
from candlemill.schema import LANDING_ORDER
from candlemill.sinks.parquet import ParquetTable
from candlemill.sources.tables import read_table
from candlemill.streaming.arrivals import bucketed_table, with_bucket
from candlemill.streaming.runner import StreamRun
from candlemill.workspace import scratch_space

SNAPSHOT_COLUMNS = (
    "symbol",
    "date",
    "close_price",
    "daily_return_pct",
    "mov_avg_14d",
    "volatility_7d",
    "avg_volume_7d",
    "cumulative_return",
)


def full_metrics_job(
    raw_bars: DataFrame, listings: DataFrame, table: MetricTable
) -> DataStreamWriter:
    """Incrementally update the metric table to match a full recomputation over all rows ingested so far."""

    def refresh_metrics(batch_df: DataFrame, _: int) -> None:
        with scratch_space(batch_df.sparkSession):
            table.update(batch_df, listings, in_order=False)

    return raw_bars.writeStream.foreachBatch(refresh_metrics)


def _build_snapshot_rows(df: DataFrame) -> DataFrame:
    """Return each symbol's latest metrics and the only bars needed to update them: the first and the last few."""
    window = symbol_window()
    is_needed = (F.row_number().over(window) == 1) | F.lead(
        "date", STANDARD_WINDOWS.reach + 1
    ).over(window).isNull()
    bars = (
        get_latest_by_key(df, ["symbol", "date"], LANDING_ORDER)
        .withColumn("matters", is_needed)
        .filter("matters")
    )
    metrics = (
        bars.transform(with_previous_close, window)
        .transform(with_close_metrics, window)
        .transform(with_volume_metrics, window)
    )
    history = F.collect_list(
        F.struct("date", *LANDING_ORDER, "close_price", "volume")
    ).over(unbounded_frame(window))
    metrics_with_history = metrics.withColumns(
        {"bars": history, "next": F.lead("date").over(window)}
    )
    return metrics_with_history.filter(F.col("next").isNull()).select(
        *SNAPSHOT_COLUMNS, "bars"
    )


def metrics_snapshot_job(
    raw_bars: DataFrame, snapshot: ParquetTable
) -> DataStreamWriter:
    """Maintain each symbol's ``SNAPSHOT_COLUMNS``, and the ``bars`` they are derived from, in a ``bucketed_table``."""

    def update_snapshot(batch_df: DataFrame, _: int) -> None:
        bars = batch_df
        if snapshot.exists():
            affected_rows = snapshot.read().join(
                batch_df.select("symbol").distinct(), "symbol", "left_semi"
            )
            bars = bars.unionByName(affected_rows.select("symbol", F.inline("bars")))
        snapshot.merge(with_bucket(_build_snapshot_rows(bars), "symbol"), ["symbol"])

    return select_valid_rows(
        raw_bars, "close_price", "volume"
    ).writeStream.foreachBatch(update_snapshot)


def stream_full_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the raw bars into the metric table and return it.

    A late or corrected bar triggers recomputation of its company's later bars and the peer metrics for their dates.
    """
    run = StreamRun(spark, data_dir, target, "streamed-metrics")
    raw_bars = run.stream("daily_bars")
    table = MetricTable(spark, f"{run.folder}/metrics")
    run.catch_up(
        full_metrics_job(raw_bars, read_table(spark, data_dir, "listings"), table)
    )
    return table.read()


def stream_latest_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the raw bars into the snapshot of each symbol's latest metrics and return it."""
    run = StreamRun(spark, data_dir, target, "live-board")
    snapshot = bucketed_table(spark, f"{run.folder}/board")
    run.catch_up(metrics_snapshot_job(run.stream("daily_bars"), snapshot))
    return snapshot.read().select(*SNAPSHOT_COLUMNS)
