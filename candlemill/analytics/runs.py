"""Reports on scheduled download runs: retry outcomes and watchlist membership changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.dates import day_of
from candlemill.operators.bars import filter_valid_closes
from candlemill.operators.requests import explode_requested_symbols
from candlemill.sources.tables import read_table


def build_retry_report(runs: DataFrame, landed: DataFrame) -> DataFrame:
    """Count the requests per run day that succeeded on the first attempt, succeeded on retry or never succeeded.

    A request is identified by run day, watchlist and ticker.
    """
    request_keys = ["run_day", "watchlist_id", "symbol"]
    bar_counts = (
        filter_valid_closes(landed)
        .groupBy("run_id", "symbol")
        .agg(F.count_distinct("trade_date").alias("bars"))
    )
    attempts = (
        explode_requested_symbols(
            runs, day_of("started_at").alias("run_day"), "watchlist_id", "attempt"
        )
        .join(bar_counts, ["run_id", "symbol"], "left")
        .groupBy(*request_keys, "attempt")
        .agg(F.sum("bars").alias("bars"))
    )
    successful_attempt = F.when(F.col("bars").isNotNull(), F.col("attempt"))
    requests = attempts.groupBy(*request_keys).agg(
        F.min(successful_attempt).alias("answered_by"),
        (F.sum("bars") - F.min_by("bars", successful_attempt)).alias("needless_bars"),
    )
    first_successful_attempt = F.col("answered_by")
    return requests.groupBy("run_day").agg(
        F.count("*").alias("requests"),
        F.count_if(first_successful_attempt <= 1).alias("answered_at_once"),
        F.count_if(first_successful_attempt > 1).alias("saved_by_retry"),
        F.count_if(first_successful_attempt.isNull()).alias("unanswered"),
        F.zeroifnull(F.sum("needless_bars")).alias("needless_bars"),
    )


def compute_membership_spans(runs: DataFrame) -> DataFrame:
    """Return one row per range of consecutive run days on which a watchlist included a ticker (gaps and islands)."""
    run_day = day_of("started_at").alias("day")
    # Deduplicate runs by day first, so window partition sizes are bounded by the calendar regardless of run frequency.
    watchlist_window = Window.partitionBy("watchlist_id").orderBy("day")
    ticker_window = Window.partitionBy("watchlist_id", "symbol").orderBy("day")
    run_days = (
        runs.select("watchlist_id", run_day)
        .distinct()
        .withColumns(
            {
                "number": F.row_number().over(watchlist_window),
                "next_day": F.lead("day").over(watchlist_window),
            }
        )
    )
    return (
        explode_requested_symbols(runs, "watchlist_id", run_day)
        .drop("run_id")
        .distinct()
        .join(run_days, ["watchlist_id", "day"])
        .withColumn(
            "days_left_out", F.col("number") - F.row_number().over(ticker_window)
        )
        .groupBy("watchlist_id", "symbol", "days_left_out")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("run_days"),
            F.max_by("next_day", "day").alias("dropped_on"),
        )
        .drop("days_left_out")
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily cost and benefit of retrying entire ticker lists.

    ``saved_by_retry`` counts the tickers that returned a valid bar only on retry. ``needless_bars`` counts the
    bars that retries downloaded for tickers that had already succeeded in an earlier attempt.
    """
    return build_retry_report(
        read_table(spark, data_dir, "fetch_runs"),
        read_table(spark, data_dir, "daily_bars"),
    )


def watchlist_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each ticker was added to and removed from each watchlist.

    A watchlist defines a peer group, so relative performance is comparable only while its membership is unchanged.
    ``dropped_on`` is the first run day without the ticker, or null if it is still on the list.
    """
    return compute_membership_spans(read_table(spark, data_dir, "fetch_runs"))
