"""Storage for fitted models and their holdout scores."""

import json
import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from candlemill.filesystem import Folder
from candlemill.workspace import new_folder

log = logging.getLogger(__name__)


def new_model_path(spark: SparkSession, target: str | None, model_name: str) -> str:
    """Return a timestamped path for a training run. Earlier models in ``target`` are kept, and paths sort by time."""
    return f"{target or new_folder(spark, model_name)}/model-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def report_scores(
    spark: SparkSession, model_path: str, scores: Mapping[str, float | None]
) -> None:
    """Log a model's holdout scores and write them to ``scores.json`` in the model directory."""
    log.info("held-out scores of %s: %s", model_path, scores)
    Folder(spark, model_path).write_text_if_absent("scores.json", json.dumps(scores))
