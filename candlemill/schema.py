"""Column groups and the declared schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

BAR_FIELDS = ("open_price", "high_price", "low_price", "close_price", "volume")
CORPORATE_ACTIONS = ("dividends", "stock_splits")
DOWNLOAD_FIELDS = (*BAR_FIELDS, *CORPORATE_ACTIONS)
BAR_KEY = ("date", "company")

# Sort order for deduplicating landed rows: the last row for a bar is its current version.
LANDING_ORDER = ("fetched_at", "bar_id")

# The derived columns, in the order of the published table.
METRICS = (
    "previous_close",
    "daily_return_pct",
    "daily_range",
    "daily_range_pct",
    "gap_pct",
    "mov_avg_14d",
    "volatility_7d",
    "avg_volume_7d",
    "volume_ratio",
    "sector_avg_return",
    "relative_performance",
    "cumulative_return",
)
PEER_METRICS = ("sector_avg_return", "relative_performance")
SERIES_METRICS = tuple(name for name in METRICS if name not in PEER_METRICS)
METRIC_TABLE_COLUMNS = (*BAR_KEY, *BAR_FIELDS, *METRICS)

# Maps the lowercased column names used by quote sources to the standard column names.
SOURCE_COLUMN_MAP = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
    "dividends": "dividends",
    "stock splits": "stock_splits",
}


def standard_name(heading: str) -> str:
    """Map a source header such as ``Stock Splits`` to its standard name. Unknown ones are trimmed and lowercased."""
    name = heading.strip().lower()
    return SOURCE_COLUMN_MAP.get(name, name)


def _double_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


TABLE_SCHEMAS = {
    "daily_bars": (
        "bar_id bigint, run_id bigint, symbol string, trade_date date, "
        f"{_double_columns_ddl(DOWNLOAD_FIELDS)}, fetched_at timestamp_ntz"
    ),
    "stored_bars": (
        f"row_id bigint, trade_date timestamp_ntz, company string, {_double_columns_ddl(BAR_FIELDS)}, created_at timestamp_ntz"
    ),
    "fetch_runs": (
        "run_id bigint, watchlist_id bigint, tickers array<string>, lookback string, "
        "started_at timestamp_ntz, attempt int"
    ),
    "bar_files": "file_id bigint, symbol string, fetched_at timestamp_ntz, csv_text string",
    "bar_messages": "message_id bigint, sent_at timestamp_ntz, payload string",
    "listings": "symbol string, company string, sector string",
    "market_days": "trade_date date",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}


def quoted(name: str) -> str:
    """Quote a column name that comes from data, such as the ticker ``BRK.B``."""
    return "`" + name.replace("`", "``") + "`"


def symbol_columns(schema: StructType) -> list[str]:
    """Return the names of a wide download's struct columns, each of which holds one symbol's bar fields."""
    return [field.name for field in schema if isinstance(field.dataType, StructType)]


def wide_schema(symbols: Iterable[str]) -> str:
    """Build the DDL schema for wide downloads, with one struct per symbol. Files may omit dividends and splits."""
    struct_columns = [
        f"{quoted(symbol)} struct<{_double_columns_ddl(DOWNLOAD_FIELDS)}>"
        for symbol in symbols
    ]
    return ", ".join(
        [
            "download_id bigint",
            "trade_date date",
            "fetched_at timestamp_ntz",
            *struct_columns,
        ]
    )
