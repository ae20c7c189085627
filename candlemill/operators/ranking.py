"""Rank rounded values within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import to_cents
from candlemill.functions.windows import cumulative_frame, unbounded_frame


def with_group_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``rank`` (1 plus the number of larger values in the group), ``group_size`` and ``group_mean``.

    ``value_col`` is a percentage rounded to two decimal places; it and ``group_cols`` must be non-null. Only the
    distinct values and their counts are sorted, and a group of any size has at most 100 per percentage point.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("ties"))
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc(value_col))
    group_window = unbounded_frame(rank_window)
    ranks = value_counts.select(
        *group_cols,
        value_col,
        (F.sum("ties").over(cumulative_frame(rank_window)) - F.col("ties") + 1).alias(
            "rank"
        ),
        F.sum("ties").over(group_window).alias("group_size"),
        F.sum(to_cents(value_col) * F.col("ties")).over(group_window).alias("cents"),
    )
    ranks_with_mean = ranks.withColumn(
        "group_mean", F.col("cents") / 100 / F.col("group_size")
    ).drop("cents")
    return df.join(ranks_with_mean, [*group_cols, value_col])
