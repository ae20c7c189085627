"""Forecasting models trained across all symbols and evaluated on a holdout set of the most recent days.

To prevent leakage, features never look ahead, and a training example's label must also be known by the cutoff.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import finite, pct_change
from candlemill.functions.windows import symbol_window, cumulative_frame, trailing_frame
from candlemill.models.store import new_model_path, report_scores
from candlemill.operators.bars import with_returns
from candlemill.operators.calendar import with_date_aggregates
from candlemill.sources.history import read_symbol_bars
from candlemill.workspace import stage_as_parquet

log = logging.getLogger(__name__)

HELD_OUT_DAYS = 90
HORIZON = 7

# Returns beyond this multiple of a symbol's typical magnitude are mostly splits or bad quotes, so they are clipped.
_OUTLIER_MULTIPLE = 8.0
_RIDGE = 1e-4


@dataclass(frozen=True)
class Forecast:
    """Holdout predictions and their evaluation scores. ``model`` is None if there is no training data."""

    rows: DataFrame
    scores: dict[str, float | None]
    model: PipelineModel | None


def _clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return F.when(value > upper, upper).when(value < lower, lower).otherwise(value)


def _with_outlier_threshold(returns: DataFrame) -> DataFrame:
    """Add a per-symbol outlier threshold based on a robust expanding mean of absolute returns."""
    robust_mean = F.expm1(
        F.avg(F.log1p(F.abs(finite("return_pct")))).over(
            cumulative_frame(symbol_window())
        )
    )
    return returns.withColumn(
        "wild_move", _OUTLIER_MULTIPLE * F.zeroifnull(robust_mean)
    )


def _clip_outliers(value: Column) -> Column:
    return _clamp(value, -F.col("wild_move"), F.col("wild_move"))


def _train(
    bars: DataFrame, feature_cols: Sequence[str], estimator: Estimator, model_path: str
) -> tuple[PipelineModel | None, DataFrame]:
    """Fit and save a model, and return it with the holdout set.

    Only rows of ``bars`` with a non-null ``known``, the date their ``label`` becomes available, are used as examples.
    """
    bars = stage_as_parquet(bars)
    cutoff = F.lit(bars.agg(F.date_sub(F.max("date"), HELD_OUT_DAYS)).first()[0])
    training = bars.filter(F.col("known") <= cutoff)
    holdout = bars.filter(F.col("known").isNotNull() & (F.col("date") > cutoff))
    if training.isEmpty():
        log.warning(
            "no examples before the last %d days; falling back on the naive forecast",
            HELD_OUT_DAYS,
        )
        return None, holdout
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            estimator,
        ]
    ).fit(training)
    model.save(model_path)
    return model, model.transform(holdout)


def forecast_volatility(bars: DataFrame, model_path: str) -> Forecast:
    """Predict the standard deviation of the next seven returns by regressing on absolute returns over several windows.

    Reports the mean absolute error of ln(1 + volatility) for both the model and a naive no-change baseline.
    """
    window = symbol_window()
    abs_return = F.abs(_clip_outliers(F.col("return_pct")))
    windowed = (
        _with_outlier_threshold(with_returns(bars))
        .withColumn("size", abs_return)
        .withColumns(
            {
                "current_volatility": F.stddev_samp("return_pct").over(
                    trailing_frame(window, HORIZON)
                ),
                "week": F.avg("size").over(trailing_frame(window, HORIZON)),
                "month": F.avg("size").over(trailing_frame(window, 3 * HORIZON)),
                "ever": F.avg("size").over(cumulative_frame(window)),
                "known": F.when(
                    F.row_number().over(window) > HORIZON,
                    F.lead("date", HORIZON).over(window),
                ),
            }
        )
        .withColumn("actual", F.lead("current_volatility", HORIZON).over(window))
    )
    feature_cols = ("size", "week", "month", "ever")
    output_cols = ("symbol", "date", "current_volatility", "actual")
    label = F.log1p(_clip_outliers(F.col("actual"))).alias("label")
    examples = windowed.select(
        *output_cols,
        "known",
        label,
        *(F.log1p(name).alias(name) for name in feature_cols),
    )
    model, holdout = _train(
        examples,
        feature_cols,
        LinearRegression(solver="normal", regParam=_RIDGE),
        model_path,
    )

    predicted = (
        F.greatest(F.expm1("prediction"), F.lit(0.0))
        if model
        else F.col("current_volatility")
    )
    predictions = holdout.select(*output_cols, predicted.alias("predicted"))
    metric_cols = {"error": "predicted", "baseline_error": "current_volatility"}
    mae_exprs = (
        F.avg(F.abs(F.log1p(column) - F.log1p("actual"))).alias(name)
        for name, column in metric_cols.items()
    )
    scores = predictions.agg(*mae_exprs).first().asDict()
    report_scores(bars.sparkSession, model_path, scores)
    return Forecast(predictions, scores, model)


def score_direction_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the ROC AUC and mean log loss of ``probability`` against ``went_up`` in a single pass.

    Probabilities that are equal to four decimal places count as ties, so at most 10,001 bins are ranked.
    """
    went_up = F.col("went_up")
    probability = F.col("probability")
    bins = predictions.groupBy(F.rint(probability * 10_000).alias("level")).agg(
        F.count_if(went_up).alias("rises"),
        F.count_if(~went_up).alias("others"),
        F.sum(-F.log(F.when(went_up, probability).otherwise(1 - probability))).alias(
            "loss"
        ),
    )
    sorted_bins = bins.toArrow().sort_by("level")
    positives, negatives, losses = (
        sorted_bins[name].to_numpy().astype(float)
        for name in ("rises", "others", "loss")
    )
    num_pairs = positives.sum() * negatives.sum()
    num_examples = positives.sum() + negatives.sum()
    return {
        "area_under_curve": (
            float(positives @ (negatives.cumsum() - negatives / 2) / num_pairs)
            if num_pairs
            else None
        ),
        "log_loss": float(losses.sum() / num_examples) if num_examples else None,
    }


def forecast_direction(bars: DataFrame, model_path: str) -> Forecast:
    """Predict the probability of a higher next close using logistic regression on the current bar's metrics.

    Reports ROC AUC and mean log loss.
    """
    window = symbol_window()
    clipped_return = F.col("move")
    windowed = (
        _with_outlier_threshold(with_returns(bars))
        .withColumn("move", _clip_outliers(F.col("return_pct")))
        .withColumns(
            {
                "usual_move": F.avg(F.abs(clipped_return)).over(
                    cumulative_frame(window)
                ),
                "usual_volume": F.avg("volume").over(trailing_frame(window, HORIZON)),
                "went_up": F.lead("close_price").over(window) > F.col("close_price"),
                "known": F.when(
                    clipped_return.isNotNull(), F.lead("date").over(window)
                ),
            }
        )
    )

    def normalize_return(return_pct: Column) -> Column:
        return F.try_divide(return_pct, "usual_move")

    features = {
        "own": normalize_return(clipped_return),
        "relative": normalize_return(clipped_return - F.col("market_move")),
        "gap": normalize_return(pct_change("open_price", "previous_close")),
        "volume_ratio": F.try_divide("volume", "usual_volume") - 1,
        "halted": (clipped_return == 0).cast("double"),
    }
    examples = with_date_aggregates(
        windowed, F.avg(clipped_return).alias("market_move")
    ).select(
        "symbol",
        "date",
        "went_up",
        "known",
        F.col("went_up").cast("double").alias("label"),
        *(
            F.zeroifnull(_clamp(value, -4.0, 4.0)).alias(name)
            for name, value in features.items()
        ),
    )
    estimator = LogisticRegression(regParam=_RIDGE, tol=1e-5, probabilityCol="chances")
    model, holdout = _train(examples, features, estimator, model_path)

    probability = (
        _clamp(vector_to_array(F.col("chances"))[1], 0.01, 0.99)
        if model
        else F.lit(0.5)
    )
    predictions = holdout.select(
        "symbol", "date", "went_up", probability.alias("probability")
    )
    scores = score_direction_predictions(predictions)
    report_scores(bars.sparkSession, model_path, scores)
    return Forecast(predictions, scores, model)


def volatility_forecast(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save the volatility model, and return its forecasts for the holdout period.

    For each bar, ``predicted`` estimates ``actual``, the standard deviation of the next seven returns.
    ``current_volatility``, the standard deviation of the last seven, is the baseline.
    """
    bars = read_symbol_bars(spark, data_dir)
    return forecast_volatility(bars, new_model_path(spark, target, "volatility")).rows


def next_bar_direction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save the direction model, and return its predictions for the holdout period.

    For each bar, ``probability`` is the predicted probability of a higher next close, and ``went_up`` is the outcome.
    """
    bars = read_symbol_bars(spark, data_dir, ["open_price", "close_price", "volume"])
    return forecast_direction(bars, new_model_path(spark, target, "direction")).rows
