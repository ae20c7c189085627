"""Clean and deduplicate landed rows into one bar per series and date.

All downstream steps depend on this. Landed rows can be arbitrarily skewed by symbol, but after deduplication
a symbol has at most one bar per date, so per-series windows and arrays are bounded by the number of dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import day_of
from candlemill.functions.numbers import finite, is_positive, pct_change, round_cents
from candlemill.functions.windows import symbol_window
from candlemill.operators.keys import fits_broadcast, get_latest_by_key, skew_aware_join
from candlemill.schema import (
    BAR_FIELDS,
    CORPORATE_ACTIONS,
    LANDING_ORDER,
    standard_name,
)

# Minimum sample size for meaningful statistics on a symbol's returns.
MIN_RETURNS = 30


def normalise_columns(raw_df: DataFrame) -> DataFrame:
    """Standardise source column names (``Open``, ``Stock Splits``, ...) and cast numeric fields to double."""
    renamed_df = raw_df.toDF(*map(standard_name, raw_df.columns))
    return renamed_df.withColumns(
        {name: F.col(name).cast("double") for name in _numeric_columns(renamed_df)}
    )


def _numeric_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in BAR_FIELDS + CORPORATE_ACTIONS]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all bar and corporate action fields that are present."""
    return df.withColumns({name: finite(name) for name in _numeric_columns(df)})


def filter_valid_closes(df: DataFrame) -> DataFrame:
    """Keep rows whose close price is finite and positive."""
    return df.filter(is_positive("close_price"))


def with_company(df: DataFrame, listings: DataFrame, how: str = "inner") -> DataFrame:
    """Add each symbol's ``company``. Unlisted symbols are dropped, or get null in a ``left`` join."""
    return skew_aware_join(
        df, listings.select("symbol", "company"), ["symbol"], how
    ).select(*df.columns, "company")


def select_valid_rows(landed_df: DataFrame, *columns: str) -> DataFrame:
    """Select symbol, ``date``, landing order and ``columns`` from rows with non-null keys and a valid close."""
    valid_df = filter_valid_closes(landed_df).filter(
        "symbol IS NOT NULL AND trade_date IS NOT NULL"
    )
    return nullify_non_finite(
        valid_df.select(
            "symbol", F.col("trade_date").alias("date"), *LANDING_ORDER, *columns
        )
    )


def latest_fetch_day(landed_df: DataFrame) -> Column:
    """Return the date of the latest fetch as a literal, to allow predicate pushdown."""
    return F.lit(landed_df.agg(F.max(day_of("fetched_at"))).first()[0]).cast("date")


def symbol_bars(
    landed_df: DataFrame, fields: Sequence[str] = ("close_price",)
) -> DataFrame:
    """Return the latest landed bar with a valid close for each symbol and date."""
    return get_latest_by_key(
        select_valid_rows(landed_df, *fields), ["symbol", "date"], LANDING_ORDER
    ).drop(*LANDING_ORDER)


def symbol_bars_with_actions(
    landed_df: DataFrame, fields: Sequence[str] = ("close_price",)
) -> DataFrame:
    """Return ``symbol_bars`` with each day's ``dividend`` (default 0) and ``split`` (default 1).

    A refetch may omit dividends and splits, so the latest non-null value of each is used.
    """

    def get_latest_action(action_col: str, default: float) -> Column:
        value = F.max_by(
            action_col, F.when(F.col(action_col).isNotNull(), F.struct(*LANDING_ORDER))
        )
        return F.when(value > 0, value).otherwise(default)

    actions = {
        "dividend": get_latest_action("dividends", 0.0),
        "split": get_latest_action("stock_splits", 1.0),
    }
    valid_df = select_valid_rows(landed_df, *fields, *CORPORATE_ACTIONS)
    return get_latest_by_key(
        valid_df, ["symbol", "date"], LANDING_ORDER, **actions
    ).select("symbol", "date", *fields, *actions)


def company_bars(
    landed_df: DataFrame,
    listings: DataFrame,
    columns: Sequence[str] = BAR_FIELDS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the latest valid bar per company and date, as ``scope``, ``date``, ``company`` and ``columns``.

    Unlisted symbols are dropped, and each date is deduplicated across all of a company's symbols. ``scope``
    names columns of ``landed_df``, such as the run ID, to add to the deduplication key.
    """
    valid_df = select_valid_rows(
        landed_df,
        *scope,
        *(name for name in columns if name not in ("symbol", *LANDING_ORDER))
    )
    companies = listings.select("symbol", "company")
    if fits_broadcast(companies):
        companies = F.broadcast(companies)
    else:
        # The join shuffles by symbol, so deduplicate to one row per symbol and date first to limit skew.
        valid_df = get_latest_by_key(
            valid_df, [*scope, "symbol", "date"], LANDING_ORDER
        )
    joined_df = valid_df.join(companies, "symbol")
    if "symbol" not in columns:
        joined_df = joined_df.drop("symbol")
    return get_latest_by_key(
        joined_df, [*scope, "company", "date"], LANDING_ORDER
    ).select(*scope, "date", "company", *columns)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``previous_close``, the unrounded ``return_pct`` and the rounded ``daily_return_pct`` to symbol bars."""
    return (
        bars.withColumn("previous_close", F.lag("close_price").over(symbol_window()))
        .withColumn("return_pct", pct_change("close_price", "previous_close"))
        .withColumn("daily_return_pct", round_cents(F.col("return_pct")))
    )


def compute_returns(bars: DataFrame) -> DataFrame:
    """Apply ``with_returns`` and drop each symbol's first bar, which has no previous close."""
    return with_returns(bars).filter(F.col("previous_close").isNotNull())
