"""Convert and consolidate bars from four feeds: long rows, wide downloads, CSV files and JSON records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import pct_change
from candlemill.operators.bars import select_valid_rows, filter_valid_closes
from candlemill.operators.keys import get_latest_by_key
from candlemill.operators.reshape import long_rows, pivot_by_ticker, unstack_symbols
from candlemill.schema import BAR_FIELDS
from candlemill.sinks.parquet import Snapshot
from candlemill.sources.csv_downloads import parse_files
from candlemill.sources.json_messages import parse_messages
from candlemill.sources.tables import read_table, read_wide_bars
from candlemill.workspace import new_folder, scratch_space, stage_as_parquet


def _normalise_feed(
    df: DataFrame, feed: str, timestamp_col: str, *tiebreaker_cols: str
) -> DataFrame:
    """Map a feed to the common schema. ``tiebreaker_cols`` order rows that have the same timestamp."""
    return df.select(
        "symbol",
        "date",
        F.lit(feed).alias("feed"),
        F.col(timestamp_col).alias("fetched_at"),
        F.array(*tiebreaker_cols).alias("position"),
        *BAR_FIELDS,
    )


def union_feeds(
    landed: DataFrame, wide: DataFrame, files: DataFrame, messages: DataFrame
) -> DataFrame:
    """Union the rows with a valid close from all four feeds, tagging each with its source ``feed``."""
    raw_csv = files.select(
        "file_id", "symbol", "fetched_at", F.col("csv_text").alias("text")
    ).dropna()
    csv_bars = _normalise_feed(
        parse_files(raw_csv), "csv", "fetched_at", "file_id", "line_no"
    )
    json_bars = _normalise_feed(
        parse_messages(messages), "json", "sent_at", "message_id"
    )
    # Without staging, Spark would reparse the raw text for every filter predicate.
    return filter_valid_closes(
        stage_as_parquet(csv_bars.unionByName(json_bars))
        .unionByName(
            _normalise_feed(
                select_valid_rows(landed, *BAR_FIELDS), "long", "fetched_at", "bar_id"
            )
        )
        .unionByName(
            _normalise_feed(long_rows(wide), "wide", "fetched_at", "download_id")
        )
    )


def consolidate_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest bar per symbol and date across all feeds, with the spread between the feeds' latest closes."""
    latest_by_feed = get_latest_by_key(
        quotes, ["symbol", "date", "feed"], ["fetched_at", "position"]
    ).drop("position")
    spread = pct_change(F.max("close_price"), F.min("close_price"))
    return get_latest_by_key(
        latest_by_feed,
        ["symbol", "date"],
        ["fetched_at", "feed"],
        feeds=F.count("*"),
        close_spread_pct=spread,
    )


def consolidated_bars(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return a consolidated bar history from all four feeds.

    Each row holds the most recently fetched bar for a symbol and date, and its source ``feed``. ``feeds`` counts
    the feeds that contain the bar, and a positive ``close_spread_pct`` means they disagree on its close.
    """
    table = Snapshot(spark, f"{target or new_folder(spark, 'consolidated')}/bars")
    landed = read_table(spark, data_dir, "daily_bars")
    wide = read_wide_bars(spark, data_dir)
    files = read_table(spark, data_dir, "bar_files")
    messages = read_table(spark, data_dir, "bar_messages")
    with scratch_space(spark):
        return table.replace(
            consolidate_quotes(union_feeds(landed, wide, files, messages))
        )


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide downloads into the long landing format, dropping duplicates but keeping invalid closes.

    Returns one row per download, date and symbol with at least one value. Unlisted symbols have a null company.
    """
    return unstack_symbols(
        read_wide_bars(spark, data_dir), read_table(spark, data_dir, "listings")
    ).distinct()


def long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each run's landed rows back into the wide format that the run requested.

    Returns one row per run and date. ``closes`` and ``volumes`` are aligned with the run's sorted ``symbols``.
    """
    return pivot_by_ticker(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "fetch_runs"),
    )
