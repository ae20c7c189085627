"""Track which files of an input table a job has processed.

Neither IDs nor fetch times follow arrival order, so a high-water mark cannot identify new rows.
Tracking files can, because a late-arriving row comes in a file the job has not yet processed.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.schema import TABLE_SCHEMAS
from candlemill.sinks.parquet import ParquetTable
from candlemill.sources.tables import read_table, table_path

_FILE_METADATA_COLUMNS = ["path", "length", "modificationTime"]


class InputLedger:
    """Compares a table's current files with the ledger at ``path`` of files processed by earlier runs.

    ``unseen`` holds the rows this run must process. If a file was rewritten or removed, the run that read it is
    excluded from ``finished_runs``, and that run's other files are reprocessed.
    """

    def __init__(self, spark: SparkSession, path: str, data_dir: str, table_name: str):
        self.run = uuid.uuid4().hex
        self._record = ParquetTable(spark, path)
        current_files_df = spark.read.load(
            table_path(data_dir, table_name), "binaryFile"
        ).select(*_FILE_METADATA_COLUMNS)
        self._record.create_if_absent(
            current_files_df.withColumn("run", F.lit(self.run))
        )
        ledger_df = self._record.read()
        valid_df = ledger_df.join(
            ledger_df.join(
                current_files_df, _FILE_METADATA_COLUMNS, "left_anti"
            ).select("run"),
            "run",
            "left_anti",
        )
        self.finished_runs = valid_df.select("run").distinct()
        self._new_files = current_files_df.join(
            valid_df, _FILE_METADATA_COLUMNS, "left_anti"
        )
        # Safe to collect: Spark keeps a table's file listing on the driver anyway.
        paths = [file.path for file in self._new_files.collect()]
        empty_df = read_table(spark, data_dir, table_name).limit(0)
        self.unseen: DataFrame = (
            spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(*paths)
            if paths
            else empty_df
        )

    def finish(self) -> None:
        """Mark this run's files as processed once its results are stored. Until then, later runs read them again."""
        written_df = self._record.append(
            self._new_files.withColumn("run", F.lit(self.run)).hint("rebalance")
        )
        self.finished_runs = self.finished_runs.union(
            written_df.select("run").distinct()
        )
