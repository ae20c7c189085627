"""Operations on the tickers requested by each download run."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.keys import skew_aware_join

# A failed run is retried up to twice, five minutes apart.
RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)


def collect_distinct_tickers() -> Column:
    """Return a run's distinct, non-null tickers as a sorted array."""
    return F.sort_array(F.array_distinct(F.array_compact("tickers")))


def explode_requested_symbols(runs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per run and distinct ticker, with ``run_id``, ``symbol`` and ``columns``."""
    return runs.select(
        "run_id", F.explode(collect_distinct_tickers()).alias("symbol"), *columns
    )


def filter_requested_rows(landed_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep landed rows whose symbol was requested by their run."""
    return skew_aware_join(
        landed_df, explode_requested_symbols(runs), ["run_id", "symbol"], "left_semi"
    )
