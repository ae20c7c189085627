"""Sector inference from return co-movement, used to impute missing sectors and validate listed ones.

Each symbol is assigned the sector whose market-adjusted daily returns best match its own. Companies are split
into cross-validation folds, and a symbol is compared only with out-of-fold sector returns. A company's own
label therefore never leaks into its prediction, and the fraction of correct predictions is a holdout accuracy.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.operators.bars import compute_returns
from candlemill.operators.calendar import with_date_aggregates
from candlemill.operators.keys import skew_aware_join
from candlemill.sinks.parquet import Snapshot
from candlemill.sources.history import read_symbol_bars
from candlemill.sources.tables import read_table
from candlemill.workspace import new_folder, scratch_space, stage_as_parquet

log = logging.getLogger(__name__)

NUM_FOLDS = 10

# Shrink each sector's mean return as if it had this many additional members with zero return.
_SHRINKAGE = 3


def _compute_residual_returns(bars: DataFrame) -> DataFrame:
    """Scale returns by each symbol's typical magnitude, dampen outliers and regress out the market return."""
    by_symbol = Window.partitionBy("symbol")
    damped = F.tanh(F.col("return_pct") / 10)
    scaled = F.tanh(
        F.zeroifnull(F.try_divide(damped, 3 * F.avg(F.abs(damped)).over(by_symbol)))
    )
    scaled_returns = compute_returns(bars).select(
        "symbol", "date", scaled.alias("move")
    )
    symbol_return = F.col("move")
    market_return = F.col("market")
    beta = F.try_divide(
        F.sum(symbol_return * market_return).over(by_symbol),
        F.sum(market_return * market_return).over(by_symbol),
    )
    return with_date_aggregates(
        scaled_returns, F.avg(symbol_return).alias("market")
    ).select(
        "symbol",
        "date",
        (symbol_return - F.zeroifnull(beta) * market_return).alias("move"),
    )


def _compute_out_of_fold_sector_returns(residuals: DataFrame) -> DataFrame:
    """For each fold and date, collect each sector's mean residual return over the companies in all other folds."""
    grouped = residuals.dropna(subset="sector").groupBy("date", "sector", "fold")
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(NUM_FOLDS - 1)), F.col("fold")
    )
    return (
        grouped.agg(F.sum("move").alias("total"), F.count("*").alias("members"))
        .repartition("date")
        .withColumn("fold", F.explode(other_folds))
        .groupBy("date", "fold", F.col("sector").alias("candidate"))
        .agg((F.sum("total") / (F.sum("members") + _SHRINKAGE)).alias("sector_move"))
        .groupBy("date", "fold")
        .agg(F.collect_list(F.struct("candidate", "sector_move")).alias("sectors"))
    )


def _fallback_sector(listings: DataFrame) -> Column:
    """Return another company's sector as the fallback for symbols whose dates overlap with no known sector."""
    company_sectors = (
        listings.dropna(subset="sector")
        .groupBy("company")
        .agg(F.min("sector").alias("sector"))
    )
    candidates = company_sectors.orderBy("company").take(2)
    fallbacks = [
        F.when(F.col("company") != candidate.company, candidate.sector)
        for candidate in candidates
    ]
    return F.coalesce(*fallbacks, F.lit(None).cast("string"))


def predict_sectors(
    bars: DataFrame, listings: DataFrame, min_returns: int = 60
) -> DataFrame:
    """Return the listed ``sector`` and the ``predicted_sector`` for each listed symbol with enough returns."""
    symbol_folds = listings.select(
        "symbol", "sector", F.pmod(F.hash("company"), F.lit(NUM_FOLDS)).alias("fold")
    )
    residuals = stage_as_parquet(
        _compute_residual_returns(bars).join(symbol_folds, "symbol")
    )
    sector_return = F.col("sector_move")
    similarity = F.try_divide(
        F.sum(F.col("move") * sector_return),
        F.sqrt(F.sum(sector_return * sector_return)),
    )
    best_matches = (
        skew_aware_join(
            residuals,
            stage_as_parquet(_compute_out_of_fold_sector_returns(residuals)),
            ["date", "fold"],
            spread_by=["symbol"],
        )
        .select("symbol", "move", F.inline("sectors"))
        .groupBy("symbol", "candidate")
        .agg(F.round(similarity, 9).alias("match"))
        .groupBy("symbol")
        .agg(F.max(F.struct("match", "candidate"))["candidate"].alias("best"))
    )
    eligible_symbols = (
        residuals.groupBy("symbol")
        .agg((F.count("*") + 1).alias("bars"))
        .filter(F.col("bars") > min_returns)
    )
    return (
        eligible_symbols.join(listings, "symbol")
        .join(best_matches, "symbol", "left")
        .select(
            "symbol",
            "bars",
            "sector",
            F.coalesce("best", _fallback_sector(listings)).alias("predicted_sector"),
        )
    )


def compute_holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of listed sectors that were predicted correctly."""
    return predictions.agg(
        F.avg((F.col("sector") == F.col("predicted_sector")).cast("double"))
    ).first()[0]


def impute_missing_sectors(listings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Fill null sectors in the listings from the predictions and flag those rows as ``sector_inferred``."""
    return listings.join(
        predictions.select("symbol", "predicted_sector"), "symbol", "left"
    ).select(
        "symbol",
        "company",
        F.coalesce("sector", "predicted_sector").alias("sector"),
        (F.col("sector").isNull() & F.col("predicted_sector").isNotNull()).alias(
            "sector_inferred"
        ),
    )


def infer_missing_sectors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict all sectors from returns, write the imputed listings, and return the predictions.

    A symbol needs more than 60 bars. Listings whose sector differs from ``predicted_sector`` should be
    reviewed. The holdout accuracy is logged.
    """
    output_dir = target or new_folder(spark, "sectors")
    listings = read_table(spark, data_dir, "listings")
    snapshot = Snapshot(spark, f"{output_dir}/predictions")
    with scratch_space(spark):
        predictions = snapshot.replace(
            predict_sectors(read_symbol_bars(spark, data_dir), listings)
        )
    log.info(
        "held-out accuracy of the sector predictions: %s",
        compute_holdout_accuracy(predictions),
    )
    Snapshot(spark, f"{output_dir}/listings").replace(
        impute_missing_sectors(listings, predictions)
    )
    return predictions
