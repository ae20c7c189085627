"""Bar table maintenance: idempotent appends, upserts, year partition refreshes, deduplication and reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.errors import AuditError
from candlemill.functions.dates import day_of, load_time
from candlemill.functions.numbers import is_positive
from candlemill.operators.bars import (
    company_bars,
    latest_fetch_day,
    filter_valid_closes,
)
from candlemill.operators.keys import get_latest_by_key
from candlemill.operators.stored import (
    by_calendar_day,
    last_stored,
    missing_rows,
    pair_with_stored,
)
from candlemill.schema import BAR_FIELDS, BAR_KEY
from candlemill.sinks.parquet import ParquetTable, Snapshot
from candlemill.sources.history import read_company_bars
from candlemill.sources.tables import read_table
from candlemill.workspace import new_folder, stage_as_parquet


def _to_stored_schema(bars: DataFrame) -> DataFrame:
    midnight = F.col("date").cast("timestamp_ntz")
    return bars.select(
        midnight.alias("trade_date"),
        "company",
        *BAR_FIELDS,
        load_time().alias("created_at"),
    )


def append_missing(target: ParquetTable, bars: DataFrame) -> DataFrame:
    """Append and return bars whose company and day are not in the table, assigning row IDs above the current maximum."""
    stored = target.read()
    max_row_id = stored.agg(F.max("row_id")).first()[0] or 0
    new_bars = _to_stored_schema(missing_rows(bars, stored))
    return target.append(
        new_bars.withColumn(
            "row_id", F.monotonically_increasing_id() + (max_row_id + 1)
        )
    )


def upsert_bars(target: ParquetTable, bars: DataFrame) -> DataFrame:
    """Upsert bars into a table partitioned by year, preserving ``created_at`` for updated rows.

    Returns the merged table with each row's ``action`` and its pre-merge close as ``old_close``.
    """
    merged = stage_as_parquet(
        pair_with_stored(bars, target.read())
        .withColumns(
            {
                "merged": F.coalesce("bar", "stored"),
                "old_close": F.col("stored.close_price"),
                "created_at": F.when(
                    F.col("action") == "inserted", load_time()
                ).otherwise(F.col("created_at")),
            }
        )
        .select(*BAR_KEY, "merged.*", "created_at", "old_close", "action")
    )
    changed = merged.filter(F.col("action").isin("inserted", "updated")).drop(
        "old_close", "action"
    )
    target.merge(with_year(changed, "date"), BAR_KEY)
    return merged


def refresh_touched_years(
    target: ParquetTable, landed: DataFrame, listings: DataFrame
) -> list[int]:
    """Rebuild the ``year`` partitions that have a bar from the latest fetch day.

    Returns the affected years. Their rows are unique and need no ``row_id``. Other partitions are not rewritten.
    """
    latest_fetch = filter_valid_closes(landed).filter(
        day_of("fetched_at") == latest_fetch_day(landed)
    )
    listed = (
        with_year(latest_fetch)
        .select("symbol", "year")
        .distinct()
        .join(listings, "symbol", "left_semi")
    )
    years = sorted(listed.agg(F.collect_set("year")).first()[0])
    if not years:
        return years
    # The date lower bound is included for predicate pushdown.
    in_years = (F.col("trade_date") >= date(years[0], 1, 1)) & F.year(
        "trade_date"
    ).isin(years)
    bars = company_bars(landed.filter(in_years), listings)
    target.replace_partitions(
        with_year(_to_stored_schema(bars)).select(
            F.lit(None).cast("bigint").alias("row_id"), "*"
        )
    )
    return years


def with_year(df: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Add the ``year`` partition column, derived from ``date_col``."""
    return df.withColumn("year", F.year(date_col))


def deduplicate_stored(
    stored: DataFrame, target: Snapshot, quarantine: Snapshot
) -> DataFrame:
    """Overwrite ``target`` with the latest valid row per company and day, and ``quarantine`` with the invalid rows.

    ``stored`` may have been read from ``target``, which is overwritten only if the row counts reconcile.
    """
    is_invalid_close = ~is_positive("close_price").eqNullSafe(True)
    rejection_reason = F.when(F.col("company").isNull(), "no_company").when(
        is_invalid_close, "bad_close"
    )
    rejected = quarantine.replace(
        stored.withColumn("reason", rejection_reason).filter(
            F.col("reason").isNotNull()
        )
    )
    deduplicated = get_latest_by_key(
        by_calendar_day(
            filter_valid_closes(stored).filter(F.col("company").isNotNull())
        ),
        ["company", "date"],
        ["row_id"],
        first_created_at=F.min("created_at"),
        copies=F.count("*"),
    )

    def verify_row_counts(written: DataFrame) -> None:
        accounted = (written.agg(F.sum("copies")).first()[0] or 0) + rejected.count()
        if accounted != (total := stored.count()):
            raise AuditError(
                f"kept, dropped and quarantined rows make {accounted}, but the table has {total}"
            )

    columns = [
        *BAR_KEY,
        "row_id",
        *BAR_FIELDS,
        "created_at",
        "first_created_at",
        "copies",
    ]
    return target.replace(deduplicated.select(*columns), verify=verify_row_counts)


def reconcile(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Count matching and mismatching days per company between the stored table and the landed bars."""
    action = F.col("action")
    return (
        pair_with_stored(bars, last_stored(stored))
        .groupBy("company")
        .agg(
            F.count_if(action == "unchanged").alias("matching"),
            F.count_if(action == "updated").alias("differing"),
            F.count_if(action == "inserted").alias("missing_in_store"),
            F.count_if(action == "kept").alias("only_in_store"),
            F.min(F.when(action != "unchanged", F.col("date"))).alias("first_mismatch"),
        )
    )


def load_new_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append and return the bars missing from the table. A new table is seeded from ``stored_bars``."""
    table = ParquetTable(spark, f"{target or new_folder(spark, 'appended-bars')}/bars")
    if not table.exists():
        table.append(read_table(spark, data_dir, "stored_bars"))
    return by_calendar_day(
        append_missing(table, read_company_bars(spark, data_dir))
    ).select(*BAR_KEY, *BAR_FIELDS)


def upsert_revised_bars(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the landed bars into the table and return each row with its merge action.

    A new table is seeded with the latest stored row per company and day. Each row's ``action`` is ``inserted``,
    ``updated``, ``unchanged``, or ``kept`` if it has no matching landed bar.
    """
    table = ParquetTable(
        spark, f"{target or new_folder(spark, 'merged-bars')}/bars", partition_by="year"
    )
    if not table.exists():
        table.append(
            with_year(last_stored(read_table(spark, data_dir, "stored_bars")), "date")
        )
    return upsert_bars(table, read_company_bars(spark, data_dir)).drop("created_at")


def overwrite_year_partitions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the year partitions affected by the latest downloads, and return a per-year summary of the table.

    A new table is seeded from ``stored_bars``.
    """
    table = ParquetTable(
        spark,
        f"{target or new_folder(spark, 'bars-by-year')}/bars",
        partition_by="year",
    )
    stored = with_year(read_table(spark, data_dir, "stored_bars"))
    if not table.exists():
        table.append(stored)
    landed = read_table(spark, data_dir, "daily_bars")
    listings = read_table(spark, data_dir, "listings")
    years = refresh_touched_years(table, landed, listings)
    return (
        by_calendar_day(table.read(stored.schema))
        .groupBy("year", F.col("year").isin(years).alias("replaced"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("company").alias("companies"),
            F.min("date").alias("earliest_date"),
            F.max("date").alias("latest_date"),
            F.sum("close_price").alias("close_sum"),
        )
    )


def compact_stored_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the stored table by company and day, then write and return the result.

    Keeps the last inserted row per key, with the key's valid row count in ``copies``. Rows without a company or a
    valid close are written to ``quarantine``. Raises ``AuditError`` if the row counts do not reconcile.
    """
    output_dir = target or new_folder(spark, "compacted-bars")
    table = Snapshot(spark, f"{output_dir}/bars")
    quarantine = Snapshot(spark, f"{output_dir}/quarantine")
    return deduplicate_stored(
        read_table(spark, data_dir, "stored_bars"), table, quarantine
    )


def reconcile_stored_with_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's matching, differing, missing and extra days in the stored table.

    The latest stored row for each day is compared with the current bar on all prices and volume. ``first_mismatch``
    is the date from which the company needs reloading.
    """
    return reconcile(
        read_company_bars(spark, data_dir), read_table(spark, data_dir, "stored_bars")
    )
