"""Ingestion reports on landed data: unlisted symbols, revised closes and duplicate fetch volume."""

import operator
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import day_of
from candlemill.functions.numbers import pct_change, has_variation
from candlemill.functions.windows import calendar_window
from candlemill.operators.bars import select_valid_rows
from candlemill.operators.blocks import BlockPartitioner, drop_overlap_rows
from candlemill.operators.keys import skew_aware_join
from candlemill.operators.metrics import with_previous_close
from candlemill.schema import LANDING_ORDER
from candlemill.sinks.parquet import ParquetTable, Snapshot
from candlemill.sources.ledger import InputLedger
from candlemill.sources.tables import read_table
from candlemill.workspace import new_folder, stage_as_parquet

# 2^14 registers give a sketch of at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14


def _normalize_symbol() -> Column:
    return F.translate(
        F.trim("symbol"), string.ascii_lowercase, string.ascii_uppercase
    ).alias("spelling")


def find_unlisted_symbols(landed: DataFrame, listings: DataFrame) -> DataFrame:
    """Find landed symbols with no listing and suggest one that differs only in case or surrounding spaces."""
    unlisted = (
        skew_aware_join(landed, listings.select("symbol"), ["symbol"], "left_anti")
        .groupBy("symbol")
        .agg(
            F.count_distinct("bar_id").alias("records"),
            F.count_distinct("run_id").alias("runs"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    suggestions = listings.groupBy(_normalize_symbol()).agg(
        F.min("symbol").alias("suggested_symbol"),
        F.min_by("company", "symbol").alias("suggested_company"),
    )
    return (
        unlisted.select("*", _normalize_symbol())
        .join(suggestions, "spelling", "left")
        .drop("spelling")
    )


def build_close_history(landed: DataFrame, blocks: int | None = None) -> DataFrame:
    """Build an SCD Type 2 history of revised closes, merging consecutive fetches of the same close into one version.

    The number of fetches per bar is unbounded, so they are sorted in blocks rather than in a single task.
    """
    bar_keys = ["symbol", "date"]
    valid_rows = select_valid_rows(landed, "close_price")
    revised_bars = stage_as_parquet(
        valid_rows.groupBy(*bar_keys)
        .agg(has_variation("close_price").alias("revised"))
        .filter("revised")
    )
    fetches = stage_as_parquet(
        skew_aware_join(valid_rows, revised_bars, bar_keys, "left_semi").distinct()
    )

    partitioner = BlockPartitioner(bar_keys, LANDING_ORDER)
    lagged = drop_overlap_rows(
        with_previous_close(
            partitioner.split(fetches, blocks, lead_in=1), partitioner.window
        )
    )
    is_new_version = ~F.col("close_price").eqNullSafe(F.col("previous_close"))
    versioned = partitioner.with_running(
        lagged, "number", is_new_version.cast("int"), F.sum, operator.add
    )

    # Also assign each version's first fetch to the previous version, where it provides valid_to.
    version_num = F.col("number").cast("int")
    target_versions = F.when(
        is_new_version & (version_num > 1), F.array(version_num - 1, version_num)
    ).otherwise(F.array(version_num))
    is_same_version = F.col("version") == version_num
    return (
        versioned.withColumn("version", F.explode(target_versions))
        .groupBy(*bar_keys, "version")
        .agg(
            F.max(F.when(is_same_version, F.col("close_price"))).alias("close_price"),
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(~is_same_version, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(is_same_version).alias("fetches"),
            F.max(
                F.when(
                    is_same_version & is_new_version,
                    pct_change("close_price", "previous_close"),
                )
            ).alias("change_pct"),
        )
    )


def summarize_fetch_days(landed: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of symbols and bars for each fetch day."""
    return landed.groupBy(day_of("fetched_at").alias("fetch_day")).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS).alias("symbols"),
        F.hll_sketch_agg(F.xxhash64("symbol", "trade_date"), SKETCH_BITS).alias("bars"),
    )


def estimate_coverage(summaries: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct counts of symbols and bars by fetch day.

    A day may have several summaries from ``summarize_fetch_days`` if its rows landed in different batches.
    """
    sketch_cols = ("symbols", "bars")
    union_aggs = (F.hll_union_agg(name).alias(name) for name in sketch_cols)
    daily_summaries = summaries.groupBy("fetch_day").agg(
        F.sum("records").alias("records"), *union_aggs
    )
    cumulative_window = calendar_window("fetch_day")
    return daily_summaries.select(
        "fetch_day",
        "records",
        *(F.hll_sketch_estimate(name).alias(name) for name in sketch_cols),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_so_far"
            )
            for name in sketch_cols
        ),
    )


def unmapped_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report symbols that the load drops because they have no listing, with suggested matches.

    A listing is suggested if it differs from the symbol only in case or in leading and trailing spaces.
    """
    return find_unlisted_symbols(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "listings"),
    )


def bar_revision_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the history of closes that the source revised between downloads.

    Each ``version`` of a close is valid from ``valid_from`` to ``valid_to``, which is null for the current version.
    Use it to explain why a previously published metric differs from its current value.
    """
    history_table = Snapshot(
        spark, f"{target or new_folder(spark, 'revisions')}/versions"
    )
    return history_table.replace(
        build_close_history(read_table(spark, data_dir, "daily_bars"))
    )


def approx_landed_coverage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally summarise newly landed files and report daily and cumulative distinct symbol and bar counts.

    ``records`` is exact and the other counts are estimates. The difference between ``records`` and the increase in
    ``bars_so_far`` is the number of duplicate downloads.
    """
    output_dir = target or new_folder(spark, "coverage")
    summary_table = ParquetTable(spark, f"{output_dir}/summaries")
    ledger = InputLedger(
        spark, f"{output_dir}/summarised_files", data_dir, "daily_bars"
    )
    summary_table.append(
        summarize_fetch_days(ledger.unseen).withColumn("run", F.lit(ledger.run))
    )
    ledger.finish()
    return estimate_coverage(
        summary_table.read().join(ledger.finished_runs, "run", "left_semi")
    )
