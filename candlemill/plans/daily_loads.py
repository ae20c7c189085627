"""Load landed rows by fetch day so that an interrupted job can resume.

The target has one partition per fetch day, which becomes visible only when its load commits. The partitions and their
row counts therefore act as the checkpoint, which cannot get out of sync with the data.
"""

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import day_of
from candlemill.operators.bars import filter_valid_closes, with_company
from candlemill.operators.requests import RETRIES, RETRY_DELAY
from candlemill.sinks.parquet import ParquetTable
from candlemill.sources.tables import read_table
from candlemill.workspace import new_folder, scratch_space, stage_as_parquet

log = logging.getLogger(__name__)


def fetch_day_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a table partitioned by ``fetch_day``, for use with ``load_days``."""
    return ParquetTable(spark, path, partition_by="fetch_day")


def get_loadable_rows(landed: DataFrame, listings: DataFrame) -> DataFrame:
    """Return landed rows with a valid close and a listed symbol, adding ``company`` and ``fetch_day``."""
    return with_company(filter_valid_closes(landed), listings).withColumn(
        "fetch_day", day_of("fetched_at")
    )


def find_pending_days(df: DataFrame, target: ParquetTable) -> list[date]:
    """Return fetch days whose target row count differs from the source's distinct ``bar_id`` count, oldest first."""
    # Safe to collect: one row per day.
    source_counts = set(
        df.groupBy("fetch_day").agg(F.count_distinct("bar_id")).collect()
    )
    target_counts = (
        set(target.read(df.schema).groupBy("fetch_day").count().collect())
        if target.exists()
        else set()
    )
    return sorted(day for day, _ in source_counts - target_counts)


def get_rows_for_days(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the distinct rows for the given fetch days. The range predicate is pushed down to the scan."""
    return df.filter(
        F.col("fetch_day").between(min(days), max(days))
        & F.col("fetch_day").isin(*days)
    ).distinct()


def load_days(
    df: DataFrame,
    target: ParquetTable,
    days: Sequence[date] | None = None,
    at_once: int = 8,
    retry_seconds: float = RETRY_DELAY.total_seconds(),
) -> Sequence[date]:
    """Load the distinct rows for ``days`` (all pending days by default) and return those days.

    The source is read once and staged in daily partitions. Each day is then committed and retried independently,
    with up to ``at_once`` loads running concurrently. Reloading a day overwrites its entire partition.
    """
    days = find_pending_days(df, target) if days is None else sorted(days)
    if not days:
        return days
    with scratch_space(df.sparkSession), ThreadPoolExecutor(at_once) as pool:
        staged = stage_as_parquet(
            get_rows_for_days(df, days).hint("rebalance", "fetch_day"),
            partition_by="fetch_day",
        )

        def load_day(day: date) -> None:
            run_with_retries(
                lambda: target.replace_partitions(
                    staged.filter(F.col("fetch_day") == day)
                ),
                retry_seconds,
            )
            log.info("loaded the fetch day %s", day)

        for batch in batched(days, at_once):
            list(pool.map(load_day, batch))
    return days


def run_with_retries(
    operation: Callable[[], object], delay_seconds: float, max_retries: int = RETRIES
) -> None:
    """Run an idempotent operation, retrying up to ``max_retries`` times on failure."""
    for _ in range(max_retries):
        try:
            operation()
            return
        except Exception:
            log.exception("the load failed; trying again in %s seconds", delay_seconds)
            time.sleep(delay_seconds)
    operation()


def summarise_loaded_days(loaded: DataFrame) -> DataFrame:
    """Summarise loaded rows by fetch day. ``records`` exceeding ``distinct_ids`` indicates a duplicate load."""
    return loaded.groupBy("fetch_day").agg(
        F.count("*").alias("records"),
        F.count_distinct("bar_id").alias("distinct_ids"),
        F.count_distinct("company").alias("companies"),
        F.min("trade_date").alias("earliest_date"),
        F.max("trade_date").alias("latest_date"),
        F.sum("close_price").alias("close_sum"),
    )


def _run_loads(
    spark: SparkSession, data_dir: str, output_dir: str, share: float = 1.0
) -> DataFrame:
    """Load the oldest fraction (``share``) of pending days and return the table, the only state kept between runs."""
    df = get_loadable_rows(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "listings"),
    )
    table = fetch_day_table(spark, f"{output_dir}/bars")
    days = find_pending_days(df, table)
    load_days(df, table, days[: int(len(days) * share)])
    table.create_if_absent(df)
    return table.read(df.schema)


def load_fetch_days(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all pending fetch days and return a per-day summary of the resulting table."""
    return summarise_loaded_days(
        _run_loads(spark, data_dir, target or new_folder(spark, "bars-by-fetch-day"))
    )


def resume_stopped_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Simulate recovery: load half of the pending fetch days, then resume in a new job and summarise the table."""
    output_dir = target or new_folder(spark, "bars-by-fetch-day")
    _run_loads(spark, data_dir, output_dir, share=0.5)
    return load_fetch_days(spark, data_dir, output_dir)
