"""Standalone queries for inspecting individual load steps and metrics."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.errors import NoDataError
from candlemill.operators.bars import filter_valid_closes, with_company
from candlemill.operators.keys import skew_aware_join
from candlemill.operators.metrics import add_metrics, with_global_previous_close
from candlemill.operators.requests import explode_requested_symbols
from candlemill.schema import BAR_KEY
from candlemill.sources.history import read_company_bars
from candlemill.sources.tables import read_table


def scan_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows for tickers requested by any run. Raises ``NoDataError`` if there are none."""
    tickers = (
        explode_requested_symbols(read_table(spark, data_dir, "fetch_runs"))
        .select("symbol")
        .distinct()
    )
    landed = read_table(spark, data_dir, "daily_bars")
    matched = skew_aware_join(landed, tickers, ["symbol"], "left_semi").select(
        *landed.columns
    )
    if matched.isEmpty():
        raise NoDataError(f"none of the requested tickers has landed in {data_dir}")
    return matched


def symbol_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed row with its company, which is null for unlisted symbols."""
    return with_company(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "listings"),
        "left",
    )


def valid_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows whose close is finite and positive."""
    return filter_valid_closes(read_table(spark, data_dir, "daily_bars"))


def compute_single_metric(
    spark: SparkSession, data_dir: str, metric: str, *fields: str
) -> DataFrame:
    """Compute one metric per company and date. Reads only the close and ``fields``; unused windows are pruned."""
    return add_metrics(
        read_company_bars(spark, data_dir, ["close_price", *fields])
    ).select(*BAR_KEY, metric)


def previous_close_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous bar's close, ordering by date and symbol across all companies."""
    bars = read_company_bars(spark, data_dir, ["symbol", "close_price"])
    return with_global_previous_close(bars).select(*BAR_KEY, "previous_close")


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous bar's close within each company."""
    return compute_single_metric(spark, data_dir, "previous_close")


def daily_return_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change from the previous close."""
    return compute_single_metric(spark, data_dir, "daily_return_pct")


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily high minus the daily low."""
    return compute_single_metric(
        spark, data_dir, "daily_range", "high_price", "low_price"
    )


def daily_range_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily range as a percentage of the low."""
    return compute_single_metric(
        spark, data_dir, "daily_range_pct", "high_price", "low_price"
    )


def gap_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change from the previous close to the open."""
    return compute_single_metric(spark, data_dir, "gap_pct", "open_price")


def mov_avg_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar moving average of the close."""
    return compute_single_metric(spark, data_dir, "mov_avg_14d")


def volatility_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the last seven daily returns."""
    return compute_single_metric(spark, data_dir, "volatility_7d")


def avg_volume_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-bar moving average of volume."""
    return compute_single_metric(spark, data_dir, "avg_volume_7d", "volume")


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of volume to its seven-bar moving average."""
    return compute_single_metric(spark, data_dir, "volume_ratio", "volume")


def sector_avg_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily return across all companies on each bar's date."""
    return compute_single_metric(spark, data_dir, "sector_avg_return")


def relative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return minus the mean across all companies."""
    return compute_single_metric(spark, data_dir, "relative_performance")


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change since the company's first close."""
    return compute_single_metric(spark, data_dir, "cumulative_return")
