"""Helpers for comparing Spark results with DuckDB queries and with each other."""

import io
import math
import re
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrameWriter

from candlemill.sql import render_sql


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in a data folder and return its column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    result = connection.sql(query)
    return list(result.columns), result.fetchall()


def _sort_key(row):
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    mismatches = [
        (got, want)
        for got, want in zip(actual, expected)
        if got != want and not all(map(_values_match, got, want))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as\n{mismatches[0][0]}, expected\n{mismatches[0][1]}"


def assert_matches_sql(df, data_dir, query_name, **params):
    """Assert that the DataFrame has the same columns and rows as the library's SQL query ``query_name``."""
    columns, rows = run_sql(data_dir, render_sql(query_name, **params))
    assert rows, f"the data gives {query_name} nothing to return"
    assert df.columns == columns, f"{df.columns}, expected {columns}"
    assert_same_rows(df.collect(), rows)


def returns_by_symbol(data_dir):
    """Compute each symbol's percentage returns without Spark, keyed and ordered by date."""
    bars_sql = render_sql("symbol_bars")
    query = f"SELECT symbol, date, return_pct FROM ({bars_sql}) WHERE return_pct IS NOT NULL ORDER BY ALL"
    returns = defaultdict(dict)
    for symbol, day, value in run_sql(data_dir, query)[1]:
        returns[symbol][day] = value
    return returns


def files_by_partition(path):
    """Map each partition value of a table to the names of its data files."""
    folders = Path(path).glob("*=*")
    return {
        folder.name.partition("=")[2]: {file.name for file in folder.glob("*.parquet")}
        for folder in folders
    }


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffle_columns(df):
    """Return the input columns of each shuffle in a DataFrame's plan, as one string per shuffle."""
    return re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", get_physical_plan(df), re.MULTILINE
    )


@contextmanager
def watching_writes(describe):
    """Yield a list that records ``describe(df, path)`` before every Parquet write in the block."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        writes.append(describe(writer._df, path))
        original_write(writer, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield writes
