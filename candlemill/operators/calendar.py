"""Operations on tables with one row per date.

Their size depends on the date range rather than the data volume (a century is 36,525 rows), so they are
safe to broadcast and to sort in a single partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.windows import calendar_window


def with_date_aggregates(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Add per-date aggregates to each row.

    A window partitioned by date would send all of a day's rows to one task. Partial aggregation and a
    broadcast join avoid shuffling the input rows.
    """
    return df.join(F.broadcast(df.groupBy("date").agg(*aggregates)), "date", "left")


def index_trading_days(market_days: DataFrame) -> DataFrame:
    """Return each trading ``date`` with its sequential index ``day``."""
    dates = market_days.select(F.col("trade_date").alias("date"))
    return dates.withColumn("day", F.row_number().over(calendar_window()))
