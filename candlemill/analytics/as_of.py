"""As-of lookups of download requests against the landed bar history.

Joining requests to bars on symbol would cause a many-to-many row explosion for popular symbols. Instead, the two
are unioned, sorted by time and resolved with a cumulative window.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.dates import (
    DEFAULT_PERIOD,
    day_before_period,
    day_of,
    is_period,
)
from candlemill.functions.numbers import pct_change
from candlemill.functions.windows import cumulative_frame
from candlemill.operators.bars import select_valid_rows
from candlemill.operators.blocks import BlockPartitioner
from candlemill.operators.keys import get_latest_by_key
from candlemill.operators.requests import explode_requested_symbols
from candlemill.sources.history import read_symbol_bars
from candlemill.sources.tables import read_table
from candlemill.workspace import stage_as_parquet

_SPAN_COLUMNS = ("symbol", "after", "until")
_MIN_DAY_NUMBER = -(2**31)


def _aggregate_spans(bars: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the bar count and the first and last bar for each epoch-day range (``after``, ``until``]."""

    def make_boundary(day_col: str, sign: int) -> Column:
        return F.struct(F.col(day_col).alias("day"), F.lit(sign).alias("edge"))

    bar_events = bars.select(
        "symbol",
        F.unix_date("date").alias("day"),
        F.struct("date", "close_price").alias("bar"),
    )
    boundaries = spans.select(
        *_SPAN_COLUMNS,
        F.inline(F.array(make_boundary("after", -1), make_boundary("until", 1)))
    )
    # Sort boundary rows after the bar for the same day.
    sort_keys = [F.col("day"), F.col("bar").isNull()]
    asc_window = cumulative_frame(Window.partitionBy("symbol").orderBy(*sort_keys))
    desc_window = cumulative_frame(
        Window.partitionBy("symbol").orderBy(*map(F.desc, sort_keys))
    )
    timeline = bar_events.unionByName(boundaries, allowMissingColumns=True).withColumns(
        {
            "bars_so_far": F.count("bar").over(asc_window),
            "bar_before": F.last("bar", ignorenulls=True).over(asc_window),
            "bar_after": F.last("bar", ignorenulls=True).over(desc_window),
        }
    )
    return (
        timeline.filter(F.col("bar").isNull())
        .groupBy(*_SPAN_COLUMNS)
        .agg(
            F.sum(F.col("bars_so_far") * F.col("edge")).alias("bars"),
            F.min_by("bar_after", "edge").alias("first"),
            F.max_by("bar_before", "edge").alias("last"),
        )
        .filter(F.col("bars") > 0)
    )


def compute_period_returns(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the bar count and return per run and ticker over the lookback ending on the run's start date."""
    period = F.coalesce("lookback", F.lit(DEFAULT_PERIOD))
    run_date = day_of("started_at")
    requests = explode_requested_symbols(
        runs,
        F.coalesce(
            F.unix_date(day_before_period(period, run_date)), F.lit(_MIN_DAY_NUMBER)
        ).alias("after"),
        F.when(is_period(period), F.unix_date(run_date)).alias("until"),
    )
    span_stats = _aggregate_spans(
        bars, requests.select(*_SPAN_COLUMNS).dropna().distinct()
    )
    status = (
        F.when(F.col("until").isNull(), "bad_period")
        .when(F.col("bars").isNull(), "no_data")
        .otherwise("ok")
    )
    return requests.join(span_stats, list(_SPAN_COLUMNS), "left").select(
        "run_id",
        "symbol",
        status.alias("status"),
        F.zeroifnull("bars").alias("bars"),
        F.col("first.date").alias("start_date"),
        F.col("last.date").alias("end_date"),
        pct_change("last.close_price", "first.close_price").alias("period_return"),
    )


def get_as_of_closes(
    landed: DataFrame, runs: DataFrame, blocks: int | None = None
) -> DataFrame:
    """For each run and ticker, return the close of the latest trade date fetched before the run started.

    Fetches and requests per symbol are unbounded, so each timeline is sorted in blocks to limit skew.
    """
    fetches = get_latest_by_key(
        select_valid_rows(landed, "close_price"),
        ["symbol", "fetched_at"],
        ["date", "bar_id"],
    ).select(
        "symbol",
        F.col("fetched_at").alias("at"),
        F.lit(True).alias("is_fetch"),
        F.struct("date", "fetched_at", "close_price").alias("bar"),
    )
    requests = explode_requested_symbols(
        runs, F.col("started_at").alias("at"), F.lit(False).alias("is_fetch")
    )
    timeline = stage_as_parquet(requests.unionByName(fetches, allowMissingColumns=True))
    # Requests sort before fetches with the same timestamp, so they match only strictly earlier fetches.
    partitioner = BlockPartitioner(["symbol"], ["at", "is_fetch", "run_id"])
    with_latest_bar = partitioner.with_running(
        partitioner.split(timeline, blocks), "known", F.col("bar"), F.max, F.greatest
    )
    return with_latest_bar.filter(~F.col("is_fetch")).select(
        "run_id",
        "symbol",
        F.col("known.date").alias("known_date"),
        F.col("known.close_price").alias("known_close"),
        F.col("known.fetched_at").alias("known_at"),
        F.datediff(day_of("at"), "known.date").alias("days_behind"),
    )


def trailing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing-period return for every requested ticker from the landed history.

    Returns one row per run and ticker. ``status`` is ``bad_period`` if the lookback is malformed and ``no_data``
    if the period contains no bars. ``period_return`` is the percentage change from the period's first close to its
    last.
    """
    return compute_period_returns(
        read_symbol_bars(spark, data_dir), read_table(spark, data_dir, "fetch_runs")
    )


def close_known_at_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each requested ticker's data freshness at run start, showing how much the run needed to fetch.

    Returns one row per run and ticker, with the latest bar fetched by any run before this one started and its age
    as ``days_behind``. Both are null for a ticker with no prior history.
    """
    return get_as_of_closes(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "fetch_runs"),
    )
