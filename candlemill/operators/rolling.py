"""Rolling means, sums, minima and maxima over trailing windows.

Spark recomputes a sliding frame for every row, so a 252-row window costs 252 operations per row.
Long windows are therefore built from partial aggregates over spans of 1, 4, 16, ... rows, each combining four
shorter spans using ``lag``. Unlike subtracting cumulative sums, this also supports min and max, and a single
huge value cannot cause precision loss in later windows.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.numbers import rounded_mean
from candlemill.functions.windows import trailing_frame

# Number of spans merged into one span at the next level.
_FAN_IN = 4


def with_rounded_mean(
    df: DataFrame, output_col: str, value: str, window: WindowSpec, size: int
) -> DataFrame:
    """Add the mean of the non-null values in the last ``size`` rows, rounded to two places with exact tie handling."""
    frame = trailing_frame(window, size)
    windowed_df = df.withColumns(
        {
            "_mean": F.avg(value).over(frame),
            "_values": F.collect_list(value).over(frame),
        }
    )
    return windowed_df.withColumn(output_col, rounded_mean("_mean", "_values")).drop(
        "_mean", "_values"
    )


@dataclass(frozen=True)
class Rolling:
    """An aggregate of column ``value`` over ``size`` rows. ``merge`` combines any number of values or partial results."""

    value: str
    size: int
    merge: Callable[..., Column]

    @property
    def column(self) -> str:
        """The name of the column that holds this partial aggregate while longer windows are built from it."""
        return (
            self.value
            if self.size == 1
            else f"{self.merge.__name__}_{self.value}_{self.size}"
        )

    def from_spans(self, window: WindowSpec, span: int) -> Column:
        """Merge partial aggregates of ``span`` rows, then shorter ones, working backwards from the current row."""
        parts, offset = [], 0
        while offset < self.size:
            while span > self.size - offset:
                span //= _FAN_IN
            column = replace(self, size=span).column
            parts.append(
                F.lag(column, offset).over(window) if offset else F.col(column)
            )
            offset += span
        return self.merge(*parts)


def _sum(*parts: Column) -> Column:
    return reduce(operator.add, map(F.zeroifnull, parts))


def _max(*parts: Column) -> Column:
    return F.greatest(*parts, F.lit(None))


def _min(*parts: Column) -> Column:
    return F.least(*parts, F.lit(None))


def rolling_sum(value: str, size: int) -> Rolling:
    """Define a rolling sum that treats nulls as zero."""
    return Rolling(value, size, _sum)


def rolling_max(value: str, size: int) -> Rolling:
    """Define a rolling maximum that ignores nulls."""
    return Rolling(value, size, _max)


def rolling_min(value: str, size: int) -> Rolling:
    """Define a rolling minimum that ignores nulls."""
    return Rolling(value, size, _min)


def rolling_smallest(array_col: str, size: int, count: int) -> Rolling:
    """Define a rolling aggregate of the ``count`` smallest elements of an array column, in ascending order."""

    def smallest(*parts: Column) -> Column:
        return F.slice(
            F.sort_array(F.concat(*(F.coalesce(part, F.array()) for part in parts))),
            1,
            count,
        )

    return Rolling(array_col, size, smallest)


def with_rolling(
    df: DataFrame, window: WindowSpec, aggregates: Mapping[str, Rolling]
) -> DataFrame:
    """Add a column per rolling aggregate. All share one sort, and those of the same kind reuse partial aggregates."""
    if any(agg.size < 1 for agg in aggregates.values()):
        raise ValueError("a window needs at least one row")
    partials_df, span = df, 1
    while next_level := [
        replace(agg, size=span * _FAN_IN)
        for agg in aggregates.values()
        if agg.size >= span * _FAN_IN
    ]:
        partials_df = partials_df.withColumns(
            {partial.column: partial.from_spans(window, span) for partial in next_level}
        )
        span *= _FAN_IN
    rolling_cols = (
        agg.from_spans(window, span).alias(name) for name, agg in aggregates.items()
    )
    return partials_df.select(*df.columns, *rolling_cols)
