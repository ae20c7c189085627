"""Streaming jobs that keep the bar tables up to date as downloads and JSON records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from candlemill.operators.bars import select_valid_rows, with_company
from candlemill.operators.keys import get_latest_by_key
from candlemill.schema import BAR_FIELDS, LANDING_ORDER
from candlemill.sinks.parquet import ParquetTable
from candlemill.sources.json_messages import parse_messages
from candlemill.sources.tables import read_table
from candlemill.streaming.arrivals import (
    append_new_rows,
    date_range_filter,
    monthly_table,
    with_month,
)
from candlemill.streaming.runner import StreamRun
from candlemill.workspace import cached

_CURRENT_BAR_COLUMNS = (
    "company",
    "date",
    "symbol",
    "bar_id",
    *BAR_FIELDS,
    "fetched_at",
    "first_fetched_at",
    "year",
)


def _deduplicate_bars(rows: DataFrame) -> DataFrame:
    """Keep the latest row per company and date. This is idempotent and independent of how rows are batched."""
    latest = get_latest_by_key(
        rows,
        ["company", "date"],
        LANDING_ORDER,
        first_fetched_at=F.min("first_fetched_at"),
    )
    return latest.select(*_CURRENT_BAR_COLUMNS)


def current_bar_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return a table with the most recently fetched row per company and date, partitioned by year."""
    return ParquetTable(spark, path, partition_by="year")


def upsert_job(
    raw_bars: DataFrame, listings: DataFrame, bars: ParquetTable
) -> DataStreamWriter:
    """Upsert a stream of raw bars into a ``current_bar_table``. A batch rewrites only the affected year partitions."""
    valid_bars = select_valid_rows(raw_bars, *BAR_FIELDS).withColumn(
        "first_fetched_at", F.col("fetched_at")
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        bars.fold(
            with_company(batch_df, listings).withColumn("year", F.year("date")),
            _deduplicate_bars,
        )

    return valid_bars.writeStream.foreachBatch(upsert_batch)


def json_ingest_job(
    messages: DataFrame, bars: ParquetTable, quarantine: ParquetTable
) -> DataStreamWriter:
    """Append each message once to a ``monthly_table``: ``bars``, or ``quarantine`` with its payload and error."""

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        is_valid = F.col("status") == "ok"
        with cached(batch_df) as parsed:
            date_filter = date_range_filter(parsed, "sent_at")
            append_new_rows(
                bars,
                parsed.filter(is_valid).drop("status", "payload"),
                "message_id",
                date_filter,
            )
            append_new_rows(
                quarantine,
                parsed.filter(~is_valid).drop("symbol", "date", *BAR_FIELDS),
                "message_id",
                date_filter,
            )

    return with_month(parse_messages(messages), "sent_at").writeStream.foreachBatch(
        ingest_batch
    )


def stream_bar_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the raw bars into the current bar table and return it.

    There is one row per company and date. A late-arriving row with an earlier fetch time does not overwrite the
    current bar; it can only update ``first_fetched_at``.
    """
    run = StreamRun(spark, data_dir, target, "current-bars")
    raw_bars = run.stream("daily_bars")
    bars = current_bar_table(spark, f"{run.folder}/bars")
    run.catch_up(upsert_job(raw_bars, read_table(spark, data_dir, "listings"), bars))
    return bars.read().drop("year")


def stream_json_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the JSON records into a bar table and a quarantine table, and return each message with its status.

    Messages are deduplicated. The ``status`` is ``ok``, or the first of ``bad_json``, ``bad_symbol`` and
    ``bad_date`` that applies.
    """
    run = StreamRun(spark, data_dir, target, "json-bars")
    bars = monthly_table(spark, f"{run.folder}/bars")
    quarantine = monthly_table(spark, f"{run.folder}/quarantine")
    run.catch_up(json_ingest_job(run.stream("bar_messages"), bars, quarantine))
    messages = (
        bars.read()
        .withColumn("status", F.lit("ok"))
        .unionByName(quarantine.read(), allowMissingColumns=True)
    )
    return messages.select(
        "message_id", "sent_at", "status", "symbol", "date", *BAR_FIELDS
    )
