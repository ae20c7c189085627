"""Ingest a directory of CSV downloads into a typed bar table, quarantining malformed records."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.sinks.parquet import ParquetTable
from candlemill.sources.csv_downloads import (
    VALUE_COLUMNS,
    parse_files,
    read_landing_folder,
)
from candlemill.sources.tables import read_table
from candlemill.workspace import cached, new_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionResult:
    """The lines written to each table, and the downloads with no data lines."""

    bars: DataFrame
    quarantined: DataFrame
    empty_files: DataFrame


def _append_new_lines(
    table: ParquetTable, lines: DataFrame, keys: list[str]
) -> DataFrame:
    if table.exists():
        lines = lines.join(
            table.read().select(*keys).distinct(), keys, "left_anti"
        ).select(*lines.columns)
    return table.append(lines.hint("rebalance"))


def ingest_files(
    files: DataFrame, bars: ParquetTable, quarantine: ParquetTable
) -> IngestionResult:
    """Append valid lines to ``bars``, and invalid lines and empty files to ``quarantine``.

    Both appends are idempotent, so the job can be rerun on the same landing directory. Files that were
    missing during an earlier run are picked up on the rerun.
    """
    status = F.col("status")
    with cached(parse_files(files)) as lines:
        valid = _append_new_lines(
            bars, lines.filter(status == "ok").drop("status", "line"), ["file_id"]
        )
        invalid = _append_new_lines(
            quarantine,
            lines.filter(status != "ok").drop(*VALUE_COLUMNS),
            ["file_id", "status"],
        )
    empty_files = invalid.filter(status == "empty_file").select("file_id", "symbol")
    log.info("%d files have no data line", empty_files.count())
    return IngestionResult(valid, invalid.filter(status != "empty_file"), empty_files)


def ingest_csv_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Ingest the CSV downloads listed in ``bar_files`` and return each ingested line with its parse status.

    Files are read from ``landing``, which defaults to ``<data_dir>/csv``. A line's ``status`` is ``ok``, or the
    first of ``bad_header``, ``bad_width``, ``bad_date`` and ``bad_number`` that applies.
    """
    output_dir = target or new_folder(spark, "csv-bars")
    files = read_landing_folder(
        spark, landing or f"{data_dir}/csv", read_table(spark, data_dir, "bar_files")
    )
    result = ingest_files(
        files,
        ParquetTable(spark, f"{output_dir}/bars"),
        ParquetTable(spark, f"{output_dir}/quarantine"),
    )
    lines = result.bars.withColumn("status", F.lit("ok")).unionByName(
        result.quarantined, allowMissingColumns=True
    )
    return lines.select("file_id", "line_no", "symbol", "status", *VALUE_COLUMNS)
