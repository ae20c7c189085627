"""Readers for the input tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.schema import TABLE_SCHEMAS, symbol_columns, wide_schema

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST", "header": True, "enforceSchema": False},
}
FILE_FORMATS = tuple(_FORMAT_OPTIONS)


def table_path(data_dir: str, table_name: str, file_format: str = "parquet") -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.{file_format}"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table with its declared schema from Parquet, JSON Lines or CSV with a header.

    Columns missing from Parquet or JSON files are read as null. A CSV header must match the schema.
    """
    reader = spark.read.schema(TABLE_SCHEMAS[table_name]).options(
        **_FORMAT_OPTIONS[file_format]
    )
    return reader.load(table_path(data_dir, table_name, file_format), file_format)


def read_wide_bars(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Read the wide downloads for ``symbols``, defaulting to every symbol in the files' merged schema."""
    path = table_path(data_dir, "wide_bars")
    if symbols is None:
        symbols = symbol_columns(
            spark.read.option("mergeSchema", True).parquet(path).schema
        )
    return spark.read.schema(wide_schema(symbols)).parquet(path)
