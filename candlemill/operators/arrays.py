"""Collect each symbol's history into arrays, for the few steps that need NumPy.

Each array has one element per date, so its length is bounded by the number of calendar days.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_symbol_arrays(bars: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``symbol``, with ``date`` and ``columns`` collected into arrays sorted by date."""
    series_df = bars.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("date", *columns))).alias("bars")
    )
    return series_df.select(
        "symbol", *(F.col(f"bars.{name}").alias(name) for name in ("date", *columns))
    )


def from_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert an Arrow list column to one NumPy array per row."""
    end_offsets = np.cumsum(lists.value_lengths().to_numpy())
    return np.split(lists.flatten().to_numpy(zero_copy_only=False), end_offsets)[:-1]


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow ``list<double>`` column."""
    return pa.array(arrays, pa.list_(pa.float64()))
