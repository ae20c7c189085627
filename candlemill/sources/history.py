"""Readers for the cleaned bar history in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.bars import company_bars, symbol_bars
from candlemill.schema import BAR_FIELDS
from candlemill.sources.tables import read_table


def read_company_bars(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = BAR_FIELDS
) -> DataFrame:
    """Read the latest bar for each listed company and date."""
    return company_bars(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "listings"),
        columns,
    )


def read_symbol_bars(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("close_price",)
) -> DataFrame:
    """Read the latest bar for each symbol and date, including unlisted symbols."""
    return symbol_bars(read_table(spark, data_dir, "daily_bars"), columns)
