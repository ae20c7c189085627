"""Backfill the current metric table from a backlog of overlapping wide downloads.

Each download is a run whose bars supersede those of earlier runs. Instead of processing runs sequentially, all versions
of each bar are sorted once to derive per-run insert and correction counts, and the table is written once.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import DEFAULT_PERIOD, load_time
from candlemill.operators.blocks import BlockPartitioner, drop_overlap_rows
from candlemill.operators.keys import get_latest_by_key
from candlemill.operators.metrics import add_metrics
from candlemill.plans.etl import (
    download_bars,
    report_load,
    requested_tickers,
    store_current,
    yearly_metric_table,
)
from candlemill.schema import BAR_FIELDS, BAR_KEY, CORPORATE_ACTIONS
from candlemill.sinks.parquet import ParquetTable
from candlemill.sources.tables import read_table, read_wide_bars
from candlemill.workspace import new_folder, scratch_space, stage_as_parquet

RUN_ORDER = ("run_at", "download_id")

_SUMMARY_COLUMNS = (
    "records_loaded",
    "start_date",
    "end_date",
    "inserted",
    "corrected",
    "total_records",
    "companies",
    "earliest_date",
    "latest_date",
)


def replay_runs(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute load statistics for each of ``runs`` as if the bar ``versions`` were applied in ``RUN_ORDER``.

    The number of versions per bar and the number of runs are both unbounded, so both are sorted in blocks.
    """
    bar_partitioner = BlockPartitioner(["company", "date"], RUN_ORDER)
    version_blocks = bar_partitioner.split(
        versions.select(*BAR_KEY, *RUN_ORDER, F.struct(*BAR_FIELDS).alias("bar")),
        lead_in=1,
    )
    previous_bar = F.col("replaced")
    load_stats = (
        drop_overlap_rows(
            version_blocks.withColumn(
                "replaced", F.lag("bar").over(bar_partitioner.window)
            )
        )
        .groupBy(*RUN_ORDER)
        .agg(
            F.count("*").alias("records_loaded"),
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count_if(previous_bar.isNull()).alias("inserted"),
            F.count_if(previous_bar != F.col("bar")).alias("corrected"),
        )
    )
    first_runs = (
        versions.groupBy("company")
        .agg(F.min(F.struct(*RUN_ORDER)).alias("run"))
        .select("run.*")
    )
    new_company_counts = first_runs.groupBy(*RUN_ORDER).agg(
        F.count("*").alias("newcomers")
    )
    all_runs = (
        runs.join(load_stats, list(RUN_ORDER), "full")
        .join(new_company_counts, list(RUN_ORDER), "left")
        .fillna(0)
    )

    run_partitioner = BlockPartitioner([], RUN_ORDER)
    totals = run_blocks = stage_as_parquet(
        run_partitioner.split(stage_as_parquet(all_runs))
    )
    for output_col, input_col, agg_fn, merge_fn in (
        ("total_records", "inserted", F.sum, operator.add),
        ("companies", "newcomers", F.sum, operator.add),
        ("earliest_date", "start_date", F.min, F.least),
        ("latest_date", "end_date", F.max, F.greatest),
    ):
        running = run_partitioner.with_running(
            run_blocks, output_col, F.col(input_col), agg_fn, merge_fn
        )
        totals = totals.join(running.select(*RUN_ORDER, output_col), list(RUN_ORDER))
    return totals.join(runs, list(RUN_ORDER), "left_semi").select(
        "download_id", *_SUMMARY_COLUMNS
    )


def catch_up_etl_runs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tickers: Sequence[str] | None = None,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Merge every wide download into the current metric table, and return one summary per download.

    Downloads are ordered by their latest fetch time, and each covers the ``period`` before that day. A summary reports
    what the run loaded, how many bars it ``inserted`` and ``corrected``, and the table totals after the run. The
    ``metrics`` table in the target directory retains bars from downloads that are no longer in the data directory, and
    reruns leave it unchanged. Summaries are written to ``runs``, where runs without bars are marked as ``failed``.
    """
    output_dir = target or new_folder(spark, "caught-up-metrics")
    table = yearly_metric_table(spark, f"{output_dir}/metrics")
    wide = read_wide_bars(spark, data_dir)
    columns = (*BAR_KEY, *BAR_FIELDS, *CORPORATE_ACTIONS, *RUN_ORDER)
    with scratch_space(spark):
        runs = stage_as_parquet(
            wide.groupBy("download_id").agg(F.max("fetched_at").alias("run_at"))
        )
        bars = download_bars(
            wide, read_table(spark, data_dir, "listings"), tickers, period
        )
        versions = stage_as_parquet(bars.join(runs, "download_id").select(*columns))
        if table.exists():
            stored_only = table.read().join(
                versions, [*BAR_KEY, "download_id"], "left_anti"
            )
            versions = versions.union(stage_as_parquet(stored_only.select(*columns)))

        latest_bars = get_latest_by_key(
            versions, ["company", "date"], RUN_ORDER
        ).select(*columns)
        written = store_current(
            table, add_metrics(latest_bars).withColumn("created_at", load_time())
        )
        tickers_col = (
            F.lit(sorted(requested_tickers(wide, tickers)))
            .cast("array<string>")
            .alias("tickers")
        )
        summary = replay_runs(versions, runs).select(
            "download_id", tickers_col, *_SUMMARY_COLUMNS
        )
        summary = summary.withColumn("failed", F.col("records_loaded") == 0)
        return report_load(
            written, summary, table, ParquetTable(spark, f"{output_dir}/runs")
        ).summary.drop("failed")
