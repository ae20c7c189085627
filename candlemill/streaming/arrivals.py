"""Streaming sink tables and idempotent appends that deduplicate records however late duplicates arrive.

``dropDuplicates`` would have to keep every id in the state store indefinitely. A duplicate has the same timestamp
as its original, so it is enough to check the part of the table that covers the batch's date range.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import day_of
from candlemill.sinks.parquet import ParquetTable

# Every batch adds files to each month partition it writes to. A partition is compacted after this many appends.
APPENDS_PER_MONTH = 64

NUM_BUCKETS = 16


def monthly_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a table for timestamped rows, partitioned by month."""
    return ParquetTable(spark, path, partition_by="month")


def with_month(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the partition column of a ``monthly_table``."""
    return df.withColumn("month", F.trunc(day_of(timestamp_col), "month"))


def bucketed_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a table with one row per symbol or company, partitioned by a hash of that key."""
    return ParquetTable(spark, path, partition_by="bucket")


def with_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add the partition column of a ``bucketed_table``."""
    return df.withColumn("bucket", F.pmod(F.hash(key), F.lit(NUM_BUCKETS)))


def date_range_filter(batch_df: DataFrame, timestamp_col: str) -> Column:
    """Build a filter on the batch's date range that prunes month partitions and skips files by their statistics."""
    min_date, max_date = map(
        F.lit,
        batch_df.agg(
            F.min(day_of(timestamp_col)), F.max(day_of(timestamp_col))
        ).first(),
    )
    return F.col("month").between(F.trunc(min_date, "month"), max_date) & day_of(
        timestamp_col
    ).between(min_date, max_date)


def append_new_rows(
    table: ParquetTable, df: DataFrame, key: str, date_filter: Column
) -> None:
    """Append the distinct rows whose ``key`` is not among the table rows matching ``date_filter``."""
    new_rows = df.distinct()
    if table.exists():
        new_rows = new_rows.join(
            table.read(df.schema).filter(date_filter).select(key), key, "left_anti"
        )
    table.append(new_rows)
    table.compact_partitions(APPENDS_PER_MONTH)
