"""Plain Parquet tables that ``spark.read.parquet`` or any other reader can load without extra metadata.

Rows are replaced using dynamic partition overwrite, which stages the new files and swaps their partitions in on
job commit. A job can therefore read the table it overwrites, a failed job leaves the table unchanged, and
files in other partitions are never touched.
"""

from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.filesystem import Folder
from candlemill.workspace import cached, scratch_space, stage_as_parquet

# Spark's name for the null partition. An empty table stores its schema there in a zero-row file.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ParquetTable:
    """A Parquet table at ``path``, optionally partitioned by a non-null, low-cardinality column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self.path = self._folder.uri

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._folder.has(
            f"{self.partition_by}=*" if self.partition_by else "*.parquet"
        )

    def create_if_absent(self, template_df: DataFrame) -> None:
        """Create an empty table with the schema of ``template_df`` if the table does not exist."""
        if self.exists():
            return
        if self.partition_by:
            template_df.limit(0).drop(self.partition_by).write.parquet(
                self._partition_path(_NULL_PARTITION)
            )
        else:
            template_df.limit(0).write.parquet(self.path, "append")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table's current contents. Pass ``schema`` to skip schema inference."""
        if schema is None:
            return self.spark.read.parquet(self.path)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df``, creating the table if needed, and return the rows read back from the new files."""
        existing_files = (
            set(self._matching(df).inputFiles()) if self.exists() else set()
        )
        self._arranged(df).write.parquet(self.path, "append", self.partition_by)
        self.create_if_absent(df)
        new_files = set(self.read(df.schema).inputFiles()) - existing_files
        reader = self.spark.read.schema(df.schema).option("basePath", self.path)
        return (
            reader.parquet(*map(unquote, new_files)).select(*df.columns)
            if new_files
            else df.limit(0)
        )

    def replace_partitions(
        self, df: DataFrame, partitions_to_truncate: Collection = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and empty those in ``partitions_to_truncate``."""
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partition column")
        writer = self._arranged(df).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", self.partition_by)
        for value in partitions_to_truncate:
            df.limit(0).drop(self.partition_by).write.parquet(
                self._partition_path(value), "overwrite"
            )
        self.create_if_absent(df)

    def replace_gathered(self, df: DataFrame, compression: str | None = None) -> None:
        """Like ``replace_partitions``, but without a shuffle. Each task should write to only a few table partitions."""
        if self.exists():
            self._matching(df)
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", self.partition_by, compression)
        self.create_if_absent(df)

    def fold(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the partitions present in ``df`` by applying ``combine`` to their existing and new rows."""
        if not self.exists():
            return self.replace_partitions(combine(df))
        existing_df = self.read(df.schema).filter(self._is_among(self._values(df)))
        self.replace_partitions(combine(existing_df.unionByName(df)))

    def merge(
        self, df: DataFrame, keys: Sequence[str], removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, which must be unique on ``keys``, and delete the rows whose keys are in ``removed``.

        Only the affected partitions are rewritten. The merge is idempotent.
        """
        if not self.exists():
            return self.replace_partitions(df)
        with cached(df):
            changes_df = (
                df
                if removed is None
                else df.unionByName(removed, allowMissingColumns=True)
            )
            affected_partitions = self._values(changes_df)
            if not affected_partitions:
                return
            existing_df = (
                self._matching(df)
                .filter(self._is_among(affected_partitions))
                .alias("stored")
            )
            join_condition = [
                F.col(f"stored.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys
            ]
            merged_df = existing_df.join(
                changes_df.alias("new"), join_condition, "left_anti"
            ).unionByName(df)
            self.replace_partitions(
                merged_df,
                (
                    ()
                    if removed is None
                    else affected_partitions - self._values(merged_df)
                ),
            )

    def compact_partitions(self, most_appends: int) -> None:
        """Compact each partition that contains files from more than ``most_appends`` writes."""
        df, write_ids_by_partition = self.read(), {}
        for file in df.inputFiles():
            partition_dir, file_name = file.rsplit("/", 2)[1:]
            # Spark names its files part-<task>-<write ID>.
            write_ids_by_partition.setdefault(
                partition_dir.partition("=")[2], set()
            ).add(file_name.split("-")[2])
        if fragmented_partitions := [
            value
            for value, ids in write_ids_by_partition.items()
            if len(ids) > most_appends
        ]:
            self.replace_partitions(
                df.filter(
                    F.col(self.partition_by).cast("string").isin(fragmented_partitions)
                )
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file each and large ones are split across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _matching(self, df: DataFrame) -> DataFrame:
        """Read the table, raising if its non-partition columns differ from those of ``df`` in name or type."""
        existing_df = self.read()
        if {name for name, _ in set(existing_df.dtypes) ^ set(df.dtypes)} - {
            self.partition_by
        }:
            raise ValueError(
                f"the table holds {existing_df.schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return existing_df

    def _values(self, df: DataFrame) -> set:
        return {value for (value,) in df.select(self.partition_by).distinct().collect()}

    def _is_among(self, values: Collection) -> Column:
        return F.col(self.partition_by).isin(list(values))

    def _partition_path(self, value) -> str:
        return f"{self.path}/{self.partition_by}={value}"


class Snapshot:
    """A table that is always overwritten in full, stored in the single partition ``snapshot=current``.

    Without a partition, Spark would delete the old rows before computing the new ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = ParquetTable(spark, path, "snapshot")
        self.path = self._table.path

    def exists(self) -> bool:
        """Return whether a snapshot has been published."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._table.read().drop("snapshot")

    def replace(
        self, df: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite the snapshot and read it back. ``verify`` runs on the new rows first and can raise to abort."""
        with scratch_space(df.sparkSession):
            if verify:
                verify(df := stage_as_parquet(df))
            existing_files = self._files(df.schema)
            writer = df.withColumn("snapshot", F.lit("current")).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.path, "overwrite", "snapshot")
            if self._files(df.schema) == existing_files:
                # Dynamic overwrite is a no-op for empty input, so truncate the partition explicitly.
                df.limit(0).write.parquet(f"{self.path}/snapshot=current", "overwrite")
        return self._table.read(df.schema)

    def _files(self, schema: StructType) -> set[str]:
        return set(self._table.read(schema).inputFiles()) if self.exists() else set()
