"""Data quality checks that run on landed rows before the transform."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import finite
from candlemill.operators.bars import with_company
from candlemill.schema import BAR_FIELDS
from candlemill.sinks.parquet import Snapshot
from candlemill.sources.tables import read_table
from candlemill.workspace import new_folder

log = logging.getLogger(__name__)

FLAGS = (
    "invalid_close",
    "unknown_symbol",
    "missing_field",
    "bad_range",
    "negative_volume",
    "off_calendar",
)


@dataclass(frozen=True)
class ValidationResult:
    """The rows written to the clean and quarantine tables, and the row count for each flag."""

    accepted: DataFrame
    quarantined: DataFrame
    counts: dict[str, int]


def _flag_conditions() -> dict[str, Column]:
    open_price, high, low, close, volume = map(finite, BAR_FIELDS)
    return {
        "invalid_close": close.isNull() | (close <= 0),
        "unknown_symbol": F.col("company").isNull(),
        "missing_field": open_price.isNull()
        | high.isNull()
        | low.isNull()
        | volume.isNull(),
        "bad_range": (low <= 0)
        | (low > F.least(open_price, close, high))
        | (F.greatest(open_price, close) > high),
        "negative_volume": volume < 0,
        "off_calendar": F.col("_market_day").isNull(),
    }


def flag_rows(
    landed_df: DataFrame, listings_df: DataFrame, market_days_df: DataFrame
) -> DataFrame:
    """Add the company, the ``FLAGS`` columns, and a ``quarantined`` flag for rows the transform cannot use."""
    calendar_df = F.broadcast(
        market_days_df.select("trade_date", F.lit(True).alias("_market_day"))
    )
    return (
        with_company(landed_df, listings_df, "left")
        .join(calendar_df, "trade_date", "left")
        .withColumns(
            {
                flag: condition.eqNullSafe(True)
                for flag, condition in _flag_conditions().items()
            }
        )
        .withColumn("quarantined", F.col("invalid_close") | F.col("unknown_symbol"))
        .drop("_market_day")
    )


def validate(
    landed_df: DataFrame,
    listings_df: DataFrame,
    market_days_df: DataFrame,
    clean: Snapshot,
    quarantine: Snapshot,
) -> ValidationResult:
    """Overwrite both tables, routing each distinct landed row and its flags to exactly one of them."""
    flagged_df = flag_rows(landed_df, listings_df, market_days_df)
    accepted_df = clean.replace(flagged_df.filter(~F.col("quarantined")).distinct())
    rejected_df = quarantine.replace(flagged_df.filter(F.col("quarantined")).distinct())
    count_exprs = [F.count_if(flag).alias(flag) for flag in (*FLAGS, "quarantined")]
    counts = (
        accepted_df.unionByName(rejected_df)
        .agg(F.count("*").alias("rows"), *count_exprs)
        .first()
        .asDict()
    )
    log.info("validated landed rows: %s", counts)
    return ValidationResult(accepted_df, rejected_df, counts)


def validate_bars(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the landed rows into clean and quarantine tables, and return the flags of every flagged row."""
    output_dir = target or new_folder(spark, "validated-bars")
    landed_df = read_table(spark, data_dir, "daily_bars")
    listings_df = read_table(spark, data_dir, "listings")
    clean = Snapshot(spark, f"{output_dir}/clean")
    quarantine = Snapshot(spark, f"{output_dir}/quarantine")
    result = validate(
        landed_df,
        listings_df,
        read_table(spark, data_dir, "market_days"),
        clean,
        quarantine,
    )
    return (
        result.accepted.unionByName(result.quarantined)
        .filter(F.greatest(*FLAGS))
        .select(
            "bar_id", "symbol", F.col("trade_date").alias("date"), *FLAGS, "quarantined"
        )
    )
