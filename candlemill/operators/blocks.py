"""Ordered windows over series that are too long for one task.

Rows are range-partitioned into blocks, and window functions run within each block. For lags and short frames,
each block starts with overlap rows copied from just before it. For running aggregates, each block is joined to
the aggregate of the preceding blocks. In both cases the rows are shuffled once.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.windows import preceding_frame, cumulative_frame
from candlemill.session import get_shuffle_partitions
from candlemill.workspace import checkpoint_rows

BLOCK_COLUMN = "_block"
OVERLAP_COLUMN = "_lead_in"

# Rows sampled per block and per overlap row to choose the block boundaries. This keeps the blocks
# balanced and the overlap at about 2% of the rows.
_SAMPLE_DENSITY = 50
_BOUNDS_PER_TASK = 64

# Minimum target block size, unless smaller blocks are needed to use every core.
_SMALL_BLOCK_ROWS = 10_000


class BlockPartitioner:
    """Range-partitions series into blocks. ``series_cols`` identify a series; ``order_cols`` sort it without ties."""

    def __init__(self, series_cols: Sequence[str], order_cols: Sequence[str]):
        self.series = list(series_cols)
        self.order = list(order_cols)
        self.window = Window.partitionBy(BLOCK_COLUMN, *series_cols).orderBy(
            *order_cols
        )

    def split(
        self,
        df: DataFrame,
        num_blocks: int | None = None,
        lead_in: int = 0,
        drop_repeats: bool = False,
    ) -> DataFrame:
        """Partition rows into ``num_blocks`` ranges of roughly equal size, numbered by ``BLOCK_COLUMN``.

        The default is at most one block per shuffle partition. Each block starts with copies of at least the
        ``lead_in`` preceding rows, flagged by ``OVERLAP_COLUMN``. For the other rows, lags and frames over ``window``
        match those over the full series, up to that many rows back. The input is counted and sampled first, so
        materialise expensive inputs with ``stage_as_parquet``.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        row_count = df.count()
        num_blocks = num_blocks or min(
            num_partitions,
            max(
                df.sparkSession.sparkContext.defaultParallelism,
                row_count // _SMALL_BLOCK_ROWS,
            ),
        )
        sort_key = F.struct(*self.series, *self.order).alias("_key")
        sample_size = num_blocks * _SAMPLE_DENSITY * (lead_in + 2)
        bounds = _compute_block_bounds(
            df.select(sort_key).sample(
                sample_size / max(row_count, sample_size), seed=0
            ),
            num_blocks,
            lead_in,
        )
        keyed_df = (df.distinct() if drop_repeats else df).select("*", sort_key)
        indexed_df = _with_block_index(keyed_df, bounds, "_own", num_blocks)
        indexed_df = (
            _with_block_index(indexed_df, bounds, "_last", num_blocks)
            if lead_in
            else indexed_df.withColumn("_last", F.col("_own"))
        )
        single_block_case = F.when(F.col("_own") == F.col("_last"), F.array("_own"))
        return (
            indexed_df.withColumn(
                BLOCK_COLUMN,
                F.explode(single_block_case.otherwise(F.sequence("_own", "_last"))),
            )
            .select(
                *df.columns,
                BLOCK_COLUMN,
                (F.col(BLOCK_COLUMN) != F.col("_own")).alias(OVERLAP_COLUMN),
            )
            .repartitionById(min(num_blocks, num_partitions), BLOCK_COLUMN)
        )

    def with_running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add the running ``aggregate`` of ``value`` over each series. The blocks must have no overlap rows.

        ``merge`` combines two partial aggregates.
        """
        block_totals = df.groupBy(BLOCK_COLUMN, *self.series).agg(
            aggregate(value).alias("total")
        )
        preceding_blocks = preceding_frame(
            Window.partitionBy(*self.series).orderBy(BLOCK_COLUMN)
        )
        # Only a block's first series can appear in earlier blocks, so this has at most one row per block.
        prefix_totals = block_totals.select(
            BLOCK_COLUMN,
            *self.series,
            aggregate(F.col("total")).over(preceding_blocks).alias("_carried"),
        ).filter(F.col("_carried").isNotNull())
        local_agg = F.col("_inside")
        prefix_agg = F.col("_carried")
        return (
            df.withColumn(
                "_inside", aggregate(value).over(cumulative_frame(self.window))
            )
            .join(F.broadcast(prefix_totals), [BLOCK_COLUMN, *self.series], "left")
            .withColumn(
                output_col,
                F.coalesce(merge(prefix_agg, local_agg), local_agg, prefix_agg),
            )
            .drop("_inside", "_carried")
        )


def _compute_block_bounds(
    sample_df: DataFrame, num_blocks: int, lead_in: int
) -> DataFrame:
    """Return one row with the start keys of all blocks after the first, both without and with overlap.

    Sampled keys come from real rows, so a lag of ``lead_in`` keys covers at least that many rows. The sample is
    itself range-partitioned, and each partition selects a few boundaries. The result is checkpointed so that a
    retried task assigns its rows to the same blocks.
    """
    num_ranges = math.ceil(num_blocks / _BOUNDS_PER_TASK)
    range_window = Window.partitionBy("range").orderBy("_key")
    keys_df = (
        sample_df.repartitionByRange(num_ranges, "_key")
        .distinct()
        .withColumn("range", F.spark_partition_id())
    )
    bucketed_df = keys_df.withColumns(
        {
            BLOCK_COLUMN: F.ntile(num_blocks // num_ranges).over(range_window),
            "reach": F.lag("_key", lead_in).over(range_window),
        }
    )
    by_block = bucketed_df.filter(F.col("reach").isNotNull()).groupBy(
        "range", BLOCK_COLUMN
    )
    end_keys = by_block.agg(F.max("_key").alias("_own"), F.max("reach").alias("_last"))
    bound_exprs = (
        F.slice(F.sort_array(F.collect_list(name)), 1, num_blocks - 1).alias(name)
        for name in ("_own", "_last")
    )
    return checkpoint_rows(end_keys.agg(*bound_exprs))


def _with_block_index(
    keyed_df: DataFrame, bounds: DataFrame, index_col: str, num_blocks: int
) -> DataFrame:
    """Add ``index_col``: the number of keys in ``bounds[index_col]`` at or below the row's key, by binary search."""
    index = F.col(index_col)
    sorted_bounds = bounds.select(index_col).scalar()
    keyed_df = keyed_df.withColumn(index_col, F.lit(0))
    for power in reversed(range((num_blocks - 1).bit_length())):
        candidate = index + 2**power
        keyed_df = keyed_df.withColumn(
            index_col,
            F.when(
                F.get(sorted_bounds, candidate - 1) <= F.col("_key"), candidate
            ).otherwise(index),
        )
    return keyed_df


def drop_overlap_rows(df: DataFrame) -> DataFrame:
    """Drop the overlap rows added by ``BlockPartitioner.split``."""
    return df.filter(~F.col(OVERLAP_COLUMN)).drop(OVERLAP_COLUMN)
