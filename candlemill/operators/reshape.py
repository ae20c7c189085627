"""Reshape downloads between wide format (columns per symbol) and long format (one symbol per row)."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.bars import nullify_non_finite
from candlemill.operators.keys import get_latest_by_key
from candlemill.operators.requests import collect_distinct_tickers
from candlemill.schema import (
    BAR_FIELDS,
    DOWNLOAD_FIELDS,
    LANDING_ORDER,
    SOURCE_COLUMN_MAP,
    quoted,
    standard_name,
    symbol_columns,
)


def group_flat_columns(flat_df: DataFrame) -> DataFrame:
    """Group columns such as ``AAPL_Open`` and ``AAPL_Close`` into one struct per symbol. Others pass through."""
    fields_by_symbol = defaultdict(list)
    passthrough_cols = []
    for name in flat_df.columns:
        symbol, _, source_field = name.rpartition("_")
        if symbol and source_field.lower() in SOURCE_COLUMN_MAP:
            fields_by_symbol[symbol].append(
                F.col(quoted(name)).alias(standard_name(source_field))
            )
        else:
            passthrough_cols.append(quoted(name))
    return flat_df.select(
        *passthrough_cols,
        *(
            F.struct(*fields).alias(symbol)
            for symbol, fields in fields_by_symbol.items()
        )
    )


def _bar_fields(wide_df: DataFrame, column: str) -> list[Column]:
    """Extract a symbol's struct fields as doubles with standard names, using null for missing fields."""
    symbol_struct = F.col(quoted(column))
    available_fields = {
        standard_name(field): symbol_struct[field]
        for field in wide_df.schema[column].dataType.names
    }
    return [
        available_fields.get(field, F.lit(None)).cast("double").alias(field)
        for field in DOWNLOAD_FIELDS
    ]


def long_rows(wide_df: DataFrame) -> DataFrame:
    """Unpivot to one row per input row and ``symbol``, renaming ``trade_date`` to ``date``.

    Each struct column is a symbol, identified by its upper-cased name. Other columns pass through.
    Non-finite values become null, and rows with no price or volume are dropped.
    """
    symbol_cols = symbol_columns(wide_df.schema)
    if not symbol_cols:
        raise ValueError("the download has no symbol columns")
    symbol_structs = [
        F.struct(F.lit(name.upper()).alias("symbol"), *_bar_fields(wide_df, name))
        for name in symbol_cols
    ]
    long_df = wide_df.select(
        *(quoted(name) for name in wide_df.columns if name not in symbol_cols),
        F.inline(F.array(*symbol_structs))
    )
    return (
        nullify_non_finite(long_df)
        .dropna(how="all", subset=BAR_FIELDS)
        .withColumnRenamed("trade_date", "date")
    )


def unstack_symbols(
    wide_df: DataFrame, listings: DataFrame, fields: Sequence[str] = BAR_FIELDS
) -> DataFrame:
    """Unpivot each download with ``long_rows`` and add each symbol's company, or null if it is unlisted."""
    symbols = [name.upper() for name in symbol_columns(wide_df.schema)]
    # Safe to broadcast: there is at most one listing per symbol column.
    companies = F.broadcast(
        listings.filter(F.col("symbol").isin(symbols)).select("symbol", "company")
    )
    joined_df = long_rows(wide_df).join(companies, "symbol", "left")
    return joined_df.select("download_id", "date", "symbol", "company", *fields)


def _to_positional_array(cells_col: str, field: str, length: Column) -> Column:
    """Expand one field of ``cells_col``, which must be sorted by position, into a dense, null-padded array."""

    def pad_with_nulls(cell: Column, index: Column) -> Column:
        previous_position = F.coalesce(
            F.get(cells_col, index - 1)["position"], F.lit(-1)
        )
        return F.array_append(
            F.array_repeat(null_value, cell["position"] - previous_position - 1),
            cell[field],
        )

    null_value = F.lit(None).cast("double")
    num_trailing_nulls = length - 1 - F.element_at(cells_col, -1)["position"]
    return F.concat(
        F.flatten(F.transform(cells_col, pad_with_nulls)),
        F.array_repeat(null_value, num_trailing_nulls),
    )


def pivot_by_ticker(landed_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Pivot to one row per run and date, with close and volume arrays aligned to the run's sorted tickers."""
    run_symbols = runs.select("run_id", collect_distinct_tickers().alias("symbols"))
    positions = run_symbols.select(
        "run_id", F.posexplode("symbols").alias("position", "symbol")
    )
    df = landed_df.select(
        "run_id",
        "symbol",
        F.col("trade_date").alias("date"),
        *LANDING_ORDER,
        "close_price",
        "volume"
    )
    # The collected list is bounded: each group has at most one element per ticker in its run.
    grouped_df = (
        nullify_non_finite(
            get_latest_by_key(df, ["run_id", "symbol", "date"], LANDING_ORDER)
        )
        .join(positions, ["run_id", "symbol"])
        .groupBy("run_id", "date")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "close_price", "volume"))
            ).alias("cells")
        )
    )
    return grouped_df.join(run_symbols, "run_id").select(
        "run_id",
        "date",
        "symbols",
        _to_positional_array("cells", "close_price", F.size("symbols")).alias("closes"),
        _to_positional_array("cells", "volume", F.size("symbols")).alias("volumes"),
    )
