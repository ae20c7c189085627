"""Anomaly scoring for bars, to detect bad quotes that still have a valid close.

The model is one histogram per scale-invariant feature derived from the metrics (Goldstein and Dengel,
"Histogram-based Outlier Score", 2012). A value's surprisal is the log ratio of the largest bin count to its
own bin count, and a bar's score is the weighted sum of its surprisals.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import pct_change
from candlemill.functions.windows import company_window
from candlemill.operators.metrics import add_metrics
from candlemill.sinks.parquet import Snapshot
from candlemill.sources.history import read_company_bars
from candlemill.workspace import new_folder, stage_as_parquet

ANOMALY_THRESHOLD = 12.0

# A bad quote also distorts these features in subsequent bars, and a stock split distorts them all at once,
# so their combined weight equals that of a single other feature.
_SHARED_FEATURES = ("return", "gap", "relative", "off_average", "volatility")

# Bins have equal width on a signed log scale. Out-of-range values are clipped to the outermost bins.
_MAX_BIN = 12


def _feature_expressions() -> dict[str, Column]:
    close = F.col("close_price")
    high = F.col("high_price")
    low = F.col("low_price")
    next_close = F.lead(close).over(company_window())
    prev_log_ratio = F.log(close / F.col("previous_close"))
    next_log_ratio = F.log(close / next_close)
    return {
        # Deviation from both adjacent closes. A stock split is not a spike, as the next close stays at the new level.
        "spike": F.when(prev_log_ratio * next_log_ratio <= 0, 0.0).otherwise(
            F.least(F.abs(prev_log_ratio), F.abs(next_log_ratio))
        )
        * 20,
        "range": F.col("daily_range") / close * 100,
        "outside_range": F.greatest(close - high, low - close, F.lit(0.0))
        / close
        * 100,
        "volume": F.col("volume_ratio"),
        "return": F.col("daily_return_pct"),
        "gap": F.col("gap_pct"),
        "relative": F.col("relative_performance"),
        "off_average": pct_change(close, "mov_avg_14d"),
        "volatility": F.col("volatility_7d"),
    }


def with_feature_bins(metrics: DataFrame) -> DataFrame:
    """Return ``date``, ``company``, ``close_price`` and a struct of feature bins. Null features get a null bin."""

    def bin_feature(name: str) -> Column:
        bin_idx = F.least(
            F.greatest(F.floor(F.asinh(name)), F.lit(-_MAX_BIN)), F.lit(_MAX_BIN)
        )
        return F.when(F.col(name).isNotNull(), bin_idx.cast("int")).alias(name)

    features = _feature_expressions()
    bins = F.struct(*map(bin_feature, features)).alias("bins")
    return metrics.withColumns(features).select("date", "company", "close_price", bins)


def fit_histograms(binned: DataFrame) -> DataFrame:
    """Compute the ``bars`` count and ``surprise`` per ``trait`` and ``bin``, producing at most a few hundred rows."""
    counts = (
        binned.select("bins.*")
        .unpivot([], None, "trait", "bin")
        .dropna()
        .groupBy("trait", "bin")
        .count()
    )
    surprisal = F.log(F.max("count").over(Window.partitionBy("trait")) / F.col("count"))
    return counts.select(
        "trait", "bin", F.col("count").alias("bars"), surprisal.alias("surprise")
    )


def score_bars(
    binned: DataFrame, histograms: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute each bar's anomaly ``score``, its top contributing feature (``reason``) and a ``suspect`` flag."""
    surprisals = defaultdict(dict)
    for row in histograms.collect():
        surprisals[row.trait][row.bin] = row.surprise
    unseen_surprisal = (
        max(
            (value for bins in surprisals.values() for value in bins.values()),
            default=0.0,
        )
        + 1
    )

    def score_feature(name: str) -> Column:
        weight = 1 / len(_SHARED_FEATURES) if name in _SHARED_FEATURES else 1
        bin_scores = [
            weight * surprisals[name].get(idx, unseen_surprisal)
            for idx in range(-_MAX_BIN, _MAX_BIN + 1)
        ]
        return F.zeroifnull(F.get(F.lit(bin_scores), F.col("bins")[name] + _MAX_BIN))

    features = binned.schema["bins"].dataType.names
    feature_scores = binned.withColumns(
        {name: score_feature(name) for name in features}
    )
    score = sum(map(F.col, features))
    top_feature = F.greatest(
        *(
            F.struct(F.col(name).alias("part"), F.lit(name).alias("trait"))
            for name in features
        )
    )
    return feature_scores.select(
        "date",
        "company",
        "close_price",
        score.alias("score"),
        F.when(score > 0, top_feature["trait"]).alias("reason"),
        (score >= threshold).alias("suspect"),
    )


def suspect_bar_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit the histogram model on the bars of all listed companies, save it, and score every bar.

    A higher ``score`` means a more anomalous bar. ``reason`` names the top contributing feature, and ``suspect``
    flags bars that should be verified against another source.
    """
    snapshot = Snapshot(
        spark, f"{target or new_folder(spark, 'suspect-bars')}/histograms"
    )
    binned = stage_as_parquet(
        with_feature_bins(add_metrics(read_company_bars(spark, data_dir)))
    )
    return score_bars(binned, snapshot.replace(fit_histograms(binned)))
