"""Streaming monitors for the stored table, download ingestion and unanswered requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from candlemill.functions.dates import day_of, hour_of
from candlemill.functions.numbers import is_positive
from candlemill.operators.bars import filter_valid_closes, with_company
from candlemill.operators.requests import RETRY_DELAY, explode_requested_symbols
from candlemill.sinks.parquet import ParquetTable
from candlemill.sources.tables import read_table
from candlemill.streaming.arrivals import (
    append_new_rows,
    bucketed_table,
    date_range_filter,
    monthly_table,
    with_bucket,
    with_month,
)
from candlemill.streaming.runner import StreamRun
from candlemill.workspace import cached

# A row is backfill if its bar is more than this many days old when it is fetched.
BACKFILL_DAYS = 7

_REQUEST_KEY = ("run_id", "symbol")


def _upsert_aggregates(
    aggregates: DataFrame, table: ParquetTable, keys: list[str]
) -> DataStreamWriter:
    return aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df, keys)
    )


def load_audit_job(stored_bars: DataFrame, audit: ParquetTable) -> DataStreamWriter:
    """Maintain each company's record counts and date range in a ``bucketed_table``.

    The state per company is its set of trading days, so it grows with the number of days rather than rows.
    """
    day = day_of("trade_date")
    record_count = F.count("*")
    day_count = F.size(F.collect_set(day)).cast("bigint")
    company_stats = stored_bars.groupBy("company").agg(
        record_count.alias("total_records"),
        day_count.alias("trading_days"),
        (record_count - day_count).alias("repeated_records"),
        F.min(day).alias("earliest_date"),
        F.max(day).alias("latest_date"),
        F.max("created_at").alias("last_created_at"),
    )
    return _upsert_aggregates(with_bucket(company_stats, "company"), audit, ["company"])


def landing_monitor_job(
    raw_bars: DataFrame,
    listings: DataFrame,
    seen: ParquetTable,
    hourly_counts: ParquetTable,
) -> DataStreamWriter:
    """Maintain the counts per fetch hour in ``hourly_counts``, a ``monthly_table``.

    ``seen`` is a ``monthly_table`` with each row's flags. The counts for a batch's hours are recomputed from it
    rather than incremented, so duplicate rows and replayed batches are not double-counted.
    """
    flags = {
        "invalid_closes": ~is_positive("close_price").eqNullSafe(True),
        "unmapped": F.col("company").isNull(),
        "backfill": F.datediff(day_of("fetched_at"), "trade_date") > BACKFILL_DAYS,
    }

    def flag_rows(batch_df: DataFrame) -> DataFrame:
        flagged = with_company(batch_df, listings, "left").withColumns(
            {"hour_start": hour_of("fetched_at"), **flags}
        )
        return with_month(
            flagged.select("bar_id", "hour_start", "trade_date", *flags), "hour_start"
        )

    def update_hourly_counts(batch_df: DataFrame, _: int) -> None:
        with cached(flag_rows(batch_df)) as flagged:
            date_filter = date_range_filter(flagged, "hour_start")
            append_new_rows(seen, flagged, "bar_id", date_filter)
            # Small enough to broadcast: one row per hour.
            affected_hours = F.broadcast(flagged.select("hour_start").distinct())
            counts = [
                F.count("*").alias("records"),
                *(F.count_if(flag).alias(flag) for flag in flags),
            ]
            affected_rows = (
                seen.read(flagged.schema)
                .filter(date_filter)
                .join(affected_hours, "hour_start", "left_semi")
            )
            updates = affected_rows.groupBy("hour_start", "month").agg(
                *counts, F.max("trade_date").alias("latest_date")
            )
            hourly_counts.merge(updates, ["hour_start"])

    projected = raw_bars.select(
        "bar_id", "symbol", "trade_date", "close_price", "fetched_at"
    )
    return projected.writeStream.foreachBatch(update_hourly_counts)


def missing_ticker_job(
    runs: DataFrame, raw_bars: DataFrame, requests: ParquetTable
) -> DataStreamWriter:
    """Maintain each request's ``status`` (missing, late or answered) in a ``monthly_table``, by start month.

    The two streams are unioned and aggregated rather than joined. The state is one small row per request, whereas
    a stream-stream join would keep every bar, and it does not matter which side arrives first.
    """
    responses = filter_valid_closes(raw_bars).select("run_id", "symbol", "fetched_at")
    matched = (
        explode_requested_symbols(runs, "started_at", "attempt")
        .unionByName(responses, allowMissingColumns=True)
        .groupBy(*_REQUEST_KEY)
        .agg(
            F.max("started_at").alias("started_at"),
            F.max("attempt").alias("attempt"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
    )
    started_at = F.col("started_at")
    fetched_at = F.col("first_fetched_at")
    status = (
        F.when(fetched_at.isNull(), "missing")
        .when(fetched_at > started_at + RETRY_DELAY, "late")
        .otherwise("answered")
    )
    statuses = matched.select(
        "run_id", "symbol", started_at, "attempt", status.alias("status"), fetched_at
    )
    return _upsert_aggregates(
        with_month(statuses, "started_at").filter(started_at.isNotNull()),
        requests,
        list(_REQUEST_KEY),
    )


def get_open_alerts(requests: ParquetTable) -> DataFrame:
    """Return the requests with a missing or late response. An on-time response clears the alert."""
    return requests.read().filter(F.col("status") != "answered").drop("month")


def stream_load_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the stored bars into the per-company audit table and return it.

    ``repeated_records`` counts a company's rows beyond one per trading day. Rows with a null company form one group.
    """
    run = StreamRun(spark, data_dir, target, "live-audit")
    audit = bucketed_table(spark, f"{run.folder}/audit")
    run.catch_up(load_audit_job(run.stream("stored_bars"), audit))
    return audit.read().drop("bucket")


def stream_landing_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the raw bars into the table of counts per fetch hour and return it.

    Among each hour's distinct ``records``, count those without a valid close, those without a listing, and
    those whose bar was more than a week old when fetched (``backfill``).
    """
    run = StreamRun(spark, data_dir, target, "landing-monitor")
    seen = monthly_table(spark, f"{run.folder}/seen")
    hourly_counts = monthly_table(spark, f"{run.folder}/hours")
    run.catch_up(
        landing_monitor_job(
            run.stream("daily_bars"),
            read_table(spark, data_dir, "listings"),
            seen,
            hourly_counts,
        )
    )
    return hourly_counts.read().drop("month")


def stream_missing_tickers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the fetch runs and raw bars into the request table and return its open alerts.

    A requested ticker is ``missing`` until its run delivers a valid bar for it, and ``late`` if that took longer than
    the retry delay.
    """
    run = StreamRun(spark, data_dir, target, "ticker-alerts")
    requests = monthly_table(spark, f"{run.folder}/requests")
    run.catch_up(
        missing_ticker_job(run.stream("fetch_runs"), run.stream("daily_bars"), requests)
    )
    return get_open_alerts(requests)
