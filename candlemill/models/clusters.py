"""Cluster symbols by median absolute return, daily range and volume for peer comparison."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.errors import AuditError
from candlemill.functions.numbers import pct_change
from candlemill.models.store import new_model_path
from candlemill.operators.bars import MIN_RETURNS, with_returns
from candlemill.sources.history import read_symbol_bars
from candlemill.workspace import stage_as_parquet

FEATURES = ["typical_move", "typical_range", "log_volume"]

_STARTS = 10
_MAX_ITERATIONS = 300

# A k-means run is accepted if it has no empty clusters and leaves at most this fraction of the variance unexplained.
_MAX_ACCEPTABLE_SPREAD = 0.5


def compute_symbol_features(
    bars: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute ``FEATURES`` per symbol. Medians make them robust to stock splits and bad quotes."""
    range_pct = F.when(F.col("low_price") > 0, pct_change("high_price", "low_price"))
    features_df = (
        with_returns(bars)
        .groupBy("symbol")
        .agg(
            F.count("return_pct").alias("returns"),
            F.median(F.abs("return_pct")).alias("typical_move"),
            F.median(range_pct).alias("typical_range"),
            F.log1p(F.median(F.when(F.col("volume") >= 0, F.col("volume")))).alias(
                "log_volume"
            ),
        )
    )
    return features_df.filter(F.col("returns") >= min_returns).drop("returns").dropna()


def _fit_k_means(scaled_df: DataFrame, k: int) -> KMeansModel:
    """Restart k-means until a fit is acceptable, as a run can end with empty clusters or in a poor local optimum."""
    expected_clusters = scaled_df.select(*FEATURES).distinct().limit(k).count()
    squared_norm = F.aggregate(
        vector_to_array("features"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    total_sum_of_squares = scaled_df.agg(F.sum(squared_norm)).first()[0]
    kmeans = KMeans(k=k, maxIter=_MAX_ITERATIONS, predictionCol="cluster")
    for attempt in range(_STARTS):
        model = kmeans.setSeed(attempt).setInitSteps(2 + attempt).fit(scaled_df)
        empty_clusters = expected_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        if (
            not empty_clusters
            and model.summary.trainingCost
            <= _MAX_ACCEPTABLE_SPREAD * total_sum_of_squares
        ):
            return model
    raise AuditError(
        f"none of {_STARTS} starts of k-means found {k} clusters that explain half of the spread"
    )


def cluster_symbols(bars: DataFrame, model_path: str, k: int = 6) -> DataFrame:
    """Return each symbol's features and ``cluster``, and save the pipeline with its scaler and centroids."""
    features_df = stage_as_parquet(compute_symbol_features(bars).hint("rebalance"))
    if features_df.isEmpty():
        return features_df.withColumn("cluster", F.lit(None).cast("int"))
    scaler_model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        ]
    ).fit(features_df)
    model = PipelineModel(
        [*scaler_model.stages, _fit_k_means(scaler_model.transform(features_df), k)]
    )
    model.save(model_path)
    return model.transform(features_df).select("symbol", *FEATURES, "cluster")


def behaviour_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group the symbols into six clusters by trading behaviour, and save the model.

    Returns one row per symbol with at least 30 returns: its median absolute return, range, log volume and ``cluster``.
    Fails without saving if the model has an empty cluster or explains less than half of the variance.
    """
    bars = read_symbol_bars(
        spark, data_dir, ["high_price", "low_price", "close_price", "volume"]
    )
    return cluster_symbols(bars, new_model_path(spark, target, "behaviour"))
