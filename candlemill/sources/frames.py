"""Build DataFrames from small in-memory inputs: a single quote client download or a short list of tickers."""

from collections.abc import Mapping
from datetime import datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlemill.errors import NoDataError
from candlemill.schema import DOWNLOAD_FIELDS, TABLE_SCHEMAS, standard_name, wide_schema


def listings_from_mapping(
    spark: SparkSession, company_by_symbol: Mapping[str, str]
) -> DataFrame:
    """Build a listings DataFrame, with null sectors, from a symbol-to-company mapping."""
    rows = [(symbol, company, None) for symbol, company in company_by_symbol.items()]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["listings"])


def wide_from_pandas(
    spark: SparkSession, pdf: pd.DataFrame, download_id: int, fetched_at: datetime
) -> DataFrame:
    """Convert a pandas download, indexed by date with (ticker, field) columns, to the wide download schema."""
    if pdf.empty:
        raise NoDataError(f"download {download_id} is empty")
    tickers = list(pdf.columns.unique(level=0))

    def build_bar_array(ticker: str) -> pa.StructArray:
        ticker_pdf = pdf[ticker].rename(columns=standard_name)
        numeric_pdf = ticker_pdf.reindex(columns=DOWNLOAD_FIELDS).astype("float64")
        return pa.StructArray.from_arrays(
            [pa.array(numeric_pdf[name]) for name in DOWNLOAD_FIELDS],
            names=DOWNLOAD_FIELDS,
        )

    columns = {
        "download_id": [download_id] * len(pdf),
        "trade_date": pd.DatetimeIndex(pdf.index).date,
        "fetched_at": [fetched_at] * len(pdf),
        **{ticker.lower(): build_bar_array(ticker) for ticker in tickers},
    }
    return spark.createDataFrame(
        pa.table(columns), wide_schema(ticker.lower() for ticker in tickers)
    )
