"""Helpers for reading tables as streams and running the streaming jobs.

Each job returns a ``DataStreamWriter``, so the caller chooses the trigger and checkpoint location. Spark
may replay a batch after a failure, so every job is idempotent. No job uses a watermark, because downloads
can arrive weeks late and must still be processed.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from candlemill.filesystem import Folder
from candlemill.schema import TABLE_SCHEMAS
from candlemill.sources.tables import read_table, table_path
from candlemill.workspace import new_folder

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream an input table's existing and new Parquet files using its declared schema."""
    path = table_path(data_dir, name)
    if Folder(spark, data_dir).is_file(f"{name}.parquet"):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = table_path(data_dir, f"{{{name}}}")
    return spark.readStream.schema(TABLE_SCHEMAS[name]).load(
        path, "parquet", maxFilesPerTrigger=files_per_batch
    )


def replay_as_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an existing table for a backfill. Each batch reads a third of its files, up to ``FILES_PER_BATCH``."""
    files_per_batch = math.ceil(
        len(read_table(spark, data_dir, name).inputFiles()) / REPLAY_BATCHES
    )
    return read_stream(
        spark, data_dir, name, min(max(files_per_batch, 1), FILES_PER_BATCH)
    )


def catch_up(job: DataStreamWriter, checkpoint_location: str) -> None:
    """Process all available data, resuming from ``checkpoint_location``, then stop."""
    job.option("checkpointLocation", checkpoint_location).trigger(
        availableNow=True
    ).start().awaitTermination()


class StreamRun:
    """One run of a streaming job over a data folder, with its output tables and checkpoint under ``folder``.

    With a ``target``, the run reads the input tables incrementally and resumes from the last checkpoint.
    Without one, it replays the input tables from the beginning into a new folder.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, target: str | None, label: str
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._follows = target is not None
        self.folder = target or new_folder(spark, label)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        if self._follows:
            return read_stream(self._spark, self._data_dir, name)
        return replay_as_stream(self._spark, self._data_dir, name)

    def catch_up(self, job: DataStreamWriter) -> None:
        """Run the job until it has processed all available data."""
        catch_up(job, f"{self.folder}/progress")
