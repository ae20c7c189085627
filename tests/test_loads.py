"""Test the load jobs for idempotency, failure recovery and empty input."""

import logging
import re
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from candlemill.operators.bars import company_bars
from candlemill.plans import catch_up, daily_loads, incremental, maintenance, validation
from candlemill.schema import BAR_KEY, METRIC_TABLE_COLUMNS
from candlemill.sinks.parquet import ParquetTable, Snapshot
from candlemill.sources.tables import read_table
from candlemill.sql import render_sql
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    files_by_partition,
    get_physical_plan,
    run_sql,
    watching_writes,
)
from tests.markets import (
    LISTINGS,
    make_landed_row,
    listing_rows,
    read_rows,
    weekdays,
    write_tables,
)

DAYS = weekdays(date(2024, 12, 2), 40)


@pytest.fixture
def run_log(spark, tmp_path):
    return ParquetTable(spark, tmp_path / "runs")


@pytest.fixture
def small_dir(tmp_path):
    rows = [
        make_landed_row(symbol, day, 10.0 + i % 7)
        for symbol in ("HOT", "TWIN")
        for i, day in enumerate(DAYS)
    ]
    return write_tables(
        tmp_path / "data", daily_bars=rows, listings=listing_rows(LISTINGS)
    )


@pytest.fixture
def empty_dir(tmp_path):
    tables = dict.fromkeys(("daily_bars", "wide_bars", "stored_bars"), [])
    return write_tables(tmp_path / "data", **tables, listings=listing_rows(LISTINGS))


def test_catch_up_gives_same_result_in_separate_and_combined_batches(
    spark, sample_dir, tmp_path
):
    wide_df = spark.read.parquet(f"{sample_dir}/wide_bars.parquet")
    ordered_downloads_df = (
        wide_df.groupBy("download_id")
        .agg(F.max("fetched_at").alias("at"))
        .orderBy("at", "download_id")
    )
    download_ids = [row.download_id for row in ordered_downloads_df.collect()]
    summaries = []
    for batch in (download_ids[:1], download_ids[1:]):
        source = write_tables(
            tmp_path / str(batch[0]), listings=read_rows(sample_dir, "listings")
        )
        wide_df.filter(F.col("download_id").isin(batch)).write.parquet(
            f"{source}/wide_bars.parquet"
        )
        summaries.append(catch_up.catch_up_etl_runs(spark, source, str(tmp_path)))
    assert_matches_sql(
        summaries[0].union(summaries[1]), sample_dir, "catch_up_etl_runs"
    )

    files_before = files_by_partition(tmp_path / "metrics")
    combined_df = catch_up.catch_up_etl_runs(spark, sample_dir, str(tmp_path))
    assert_matches_sql(combined_df, sample_dir, "catch_up_etl_runs")
    assert files_by_partition(tmp_path / "metrics") == files_before
    assert (
        spark.read.parquet(f"{tmp_path}/metrics").count()
        == combined_df.agg(F.max("total_records")).first()[0]
    )


def test_download_without_bars_is_logged_as_failed(spark, odd_dir, tmp_path, run_log):
    summaries = catch_up.catch_up_etl_runs(
        spark, odd_dir, str(tmp_path), tickers=["STRAY"]
    ).collect()
    assert all(row.tickers == ["STRAY"] for row in summaries)
    assert {row[2:] for row in summaries} == {(0, None, None, 0, 0, 0, 0, None, None)}
    assert [row.failed for row in run_log.read().collect()] == [True] * len(summaries)


class FlakyTable(ParquetTable):
    """A table that injects task failures into selected writes to simulate a killed job."""

    def __init__(self, spark, path, failing_writes):
        super().__init__(spark, path, partition_by="fetch_day")
        self.writes = 0
        self._failing_writes = failing_writes

    def _arranged(self, df):
        self.writes += 1
        return (
            df.filter(F.raise_error("killed").isNull())
            if self.writes in self._failing_writes
            else df
        )


def test_failed_load_retries_twice_and_resumes_with_pending_days(
    spark, odd_dir, tmp_path, caplog
):
    caplog.set_level(logging.CRITICAL)
    loadable_df = daily_loads.get_loadable_rows(
        read_table(spark, odd_dir, "daily_bars"), read_table(spark, odd_dir, "listings")
    )
    flaky_table = FlakyTable(spark, tmp_path, failing_writes={1, 3, 4, 5})
    pending_days = daily_loads.find_pending_days(loadable_df, flaky_table)
    with pytest.raises(Exception, match="killed"):
        daily_loads.load_days(loadable_df, flaky_table, at_once=1, retry_seconds=0)
    assert flaky_table.writes == 5

    resumed_table = daily_loads.fetch_day_table(spark, tmp_path)
    assert daily_loads.load_days(loadable_df, resumed_table) == pending_days[1:]
    assert daily_loads.load_days(loadable_df, resumed_table) == []
    assert_matches_sql(
        daily_loads.summarise_loaded_days(resumed_table.read()),
        odd_dir,
        "resume_stopped_load",
    )


def test_late_row_with_lower_id_reloads_completed_day(spark, small_dir, tmp_path):
    write_tables(
        small_dir,
        daily_bars=(
            newer_rows := [make_landed_row("HOT", DAYS[0], 1.0, datetime(2025, 6, 9))]
        ),
    )
    daily_loads.load_fetch_days(spark, small_dir, str(tmp_path))
    files_before = files_by_partition(tmp_path / "bars")["2025-06-09"]
    write_tables(
        small_dir,
        daily_bars=[
            make_landed_row("ONE", DAYS[0], 1.0, datetime(2025, 6, 2), bar_id=1),
            *newer_rows,
        ],
    )
    summary_df = daily_loads.load_fetch_days(spark, small_dir, str(tmp_path))
    assert dict(summary_df.select("fetch_day", "records").collect()) == {
        date(2025, 6, 2): 81,
        date(2025, 6, 9): 1,
    }
    assert files_by_partition(tmp_path / "bars")["2025-06-09"] == files_before


def test_new_rows_are_appended_once_with_unique_ids(spark, odd_dir, tmp_path):
    appended_count = maintenance.load_new_rows(spark, odd_dir, str(tmp_path)).count()
    assert maintenance.load_new_rows(spark, odd_dir, str(tmp_path)).isEmpty()
    stored_df = ParquetTable(spark, tmp_path / "bars").read()
    assert stored_df.select("row_id").distinct().count() == appended_count + len(
        read_rows(odd_dir, "stored_bars")
    )


def test_upsert_is_idempotent_and_preserves_created_at(spark, odd_dir, tmp_path):
    first_run_df = maintenance.upsert_revised_bars(spark, odd_dir, str(tmp_path))
    second_run_df = maintenance.upsert_revised_bars(spark, odd_dir, str(tmp_path))
    assert {row.action for row in second_run_df.collect()} == {"unchanged", "kept"}
    stored_df = spark.read.parquet(f"{tmp_path}/bars").drop("year")
    assert_same_rows(
        stored_df.drop("created_at").collect(),
        first_run_df.drop("old_close", "action").collect(),
    )
    for row in stored_df.join(
        first_run_df.select(*BAR_KEY, "action"), list(BAR_KEY)
    ).collect():
        assert (row.action == "inserted") == (
            row.created_at is not None and row.created_at > datetime(2024, 2, 1)
        )


def test_partition_overwrite_preserves_files_of_unaffected_years(
    spark, odd_dir, tmp_path
):
    maintenance.overwrite_year_partitions(spark, odd_dir, str(tmp_path))
    files_before = files_by_partition(tmp_path / "bars")
    second_run_df = maintenance.overwrite_year_partitions(spark, odd_dir, str(tmp_path))
    assert_matches_sql(second_run_df, odd_dir, "overwrite_year_partitions")
    unchanged_years = {
        int(year)
        for year, files in files_by_partition(tmp_path / "bars").items()
        if files == files_before[year]
    }
    assert unchanged_years and unchanged_years == {
        row.year for row in second_run_df.collect() if not row.replaced
    }
    assert {
        row.year
        for row in spark.read.parquet(f"{tmp_path}/bars")
        .dropna(subset="row_id")
        .collect()
    } == unchanged_years


def test_partition_overwrite_preserves_column_types_on_empty_input(spark, empty_dir):
    summary_df = maintenance.overwrite_year_partitions(spark, empty_dir)
    assert summary_df.dtypes[0] == ("year", "int") and summary_df.isEmpty()


def test_compaction_accounts_for_every_row(spark, odd_dir, tmp_path):
    compacted_df = maintenance.compact_stored_table(spark, odd_dir, str(tmp_path))
    quarantine_counts = dict(
        Snapshot(spark, tmp_path / "quarantine")
        .read()
        .groupBy("reason")
        .count()
        .collect()
    )
    assert quarantine_counts.keys() == {"no_company", "bad_close"}
    assert compacted_df.agg(F.sum("copies")).first()[0] + sum(
        quarantine_counts.values()
    ) == len(read_rows(odd_dir, "stored_bars"))


def test_every_landed_row_is_accepted_or_quarantined(spark, odd_dir, tmp_path):
    tables = (
        read_table(spark, odd_dir, name)
        for name in ("daily_bars", "listings", "market_days")
    )
    result = validation.validate(
        *tables, Snapshot(spark, tmp_path / "ok"), Snapshot(spark, tmp_path / "bad")
    )
    ids = [row.bar_id for row in result.accepted.union(result.quarantined).collect()]
    assert sorted(ids) == sorted(
        {row["bar_id"] for row in read_rows(odd_dir, "daily_bars")}
    )
    assert result.accepted.filter("company IS NULL").isEmpty()
    count_exprs = ", ".join(f"count_if({flag})" for flag in validation.FLAGS)
    (expected,) = run_sql(
        odd_dir, f"SELECT {count_exprs} FROM ({render_sql('validate_bars')})"
    )[1]
    assert tuple(result.counts[flag] for flag in validation.FLAGS) == expected


@pytest.mark.parametrize(
    "day, close, rows_written",
    [
        (DAYS[20], 50.0, 14 + 2),
        (date(2024, 11, 29), 5.0, 1 + 40 + 1),
        (DAYS[3], 13.0, 0),
    ],
    ids=["corrected", "before_the_first", "same_again"],
)
def test_incremental_refresh_writes_only_changed_rows(
    spark, small_dir, tmp_path, day, close, rows_written
):
    write_tables(
        small_dir, daily_bars=[make_landed_row("HOT", day, close, datetime(2025, 6, 3))]
    )
    assert (
        incremental.incremental_metrics_refresh(spark, small_dir, str(tmp_path)).count()
        == rows_written
    )
    assert_matches_sql(
        incremental.MetricTable(spark, tmp_path / "metrics").read(),
        small_dir,
        "company_metrics",
    )


def test_initial_refresh_stages_only_changed_rows(spark, small_dir, tmp_path):
    def count_staged_rows(df, path):
        return (
            df.count()
            if "gap_pct" in df.columns and not path.endswith("/metrics")
            else 0
        )

    write_tables(
        small_dir,
        daily_bars=[make_landed_row("HOT", DAYS[20], 50.0, datetime(2025, 6, 3))],
    )
    with watching_writes(count_staged_rows) as staged_counts:
        changes_df = incremental.incremental_metrics_refresh(
            spark, small_dir, str(tmp_path)
        )
    assert sum(staged_counts) == changes_df.count()
    assert_matches_sql(changes_df, small_dir, "incremental_metrics_refresh")


def test_first_close_change_below_rounding_precision_affects_later_bars(
    spark, small_dir, tmp_path
):
    for fetch_day, (day, close) in enumerate([(DAYS[0], 10.00001), (DAYS[-1], 1e6)], 3):
        write_tables(
            small_dir,
            daily_bars=[
                make_landed_row("HOT", day, close, datetime(2025, 6, fetch_day))
            ],
        )
        changes_df = incremental.incremental_metrics_refresh(
            spark, small_dir, str(tmp_path)
        )
        assert_matches_sql(changes_df, small_dir, "incremental_metrics_refresh")


def test_incremental_refresh_backfills_missed_days_and_late_rows(
    spark, small_dir, tmp_path
):
    missed_rows = [
        make_landed_row(
            "HOT",
            date(2025, 1, 24 + fetch_day),
            10.0 * fetch_day,
            datetime(2025, 6, fetch_day),
        )
        for fetch_day in (3, 4)
    ]
    refetched_row = make_landed_row("TWIN", DAYS[0], 10.0, datetime(2025, 6, 4))
    late_rows = [
        make_landed_row("TWIN", DAYS[0], 99.0, datetime(2025, 6, 3), bar_id=1),
        make_landed_row("ONE", DAYS[5], 7.0, datetime(2025, 6, 1), bar_id=2),
        missed_rows[0],
    ]
    for batch in ([], [*missed_rows, refetched_row], late_rows, []):
        write_tables(small_dir, daily_bars=batch)
        changes_df = incremental.incremental_metrics_refresh(
            spark, small_dir, str(tmp_path)
        )
        stored_df = spark.read.parquet(f"{tmp_path}/metrics").select(
            *METRIC_TABLE_COLUMNS
        )
        assert_matches_sql(stored_df, small_dir, "company_metrics")
    assert changes_df.isEmpty()


@pytest.fixture
def refreshed(spark, tmp_path):
    """Return a metric table with a year of bars for two companies, and a helper that lands a bar and returns the refresh inputs."""
    days = weekdays(date(2024, 1, 1), 262)
    rows = [
        make_landed_row(symbol, day, 10.0 + i % 7)
        for symbol in ("HOT", "TWIN")
        for i, day in enumerate(days)
    ]
    source = write_tables(tmp_path, daily_bars=rows, listings=listing_rows(LISTINGS))
    listings_df = read_table(spark, source, "listings")
    table = incremental.MetricTable(spark, tmp_path / "metrics")
    table.refresh(read_table(spark, source, "daily_bars"), listings_df)

    def land_bar(day, close):
        write_tables(
            source,
            daily_bars=[make_landed_row("HOT", day, close, datetime(2025, 6, 3))],
        )
        return (
            read_table(spark, source, "daily_bars").filter(
                F.col("close_price") == close
            ),
            listings_df,
        )

    return table, land_bar


def test_new_bar_does_not_read_or_rewrite_old_partitions(tmp_path, refreshed):
    (table, land_bar), files_before = refreshed, files_by_partition(
        tmp_path / "metrics"
    )
    refresh_inputs = land_bar(date(2025, 1, 2), 50.0)
    assert re.search(
        r"PartitionFilters: .*month",
        get_physical_plan(table.history_of(company_bars(*refresh_inputs))),
    )
    # Temporarily corrupt these partitions so that the refresh fails if it reads any of them.
    backups = {
        file: file.read_bytes()
        for file in tmp_path.glob("metrics/month=2024-0[2-9]-01/*.parquet")
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    assert [row.action for row in table.refresh(*refresh_inputs).collect()] == ["new"]
    for file, content in backups.items():
        file.write_bytes(content)
    assert (
        backups
        and files_before.items() < files_by_partition(tmp_path / "metrics").items()
    )
    assert_matches_sql(table.read(), tmp_path, "company_metrics")


def test_historical_correction_rewrites_only_its_partition_after_failure_and_retry(
    tmp_path, refreshed
):
    (table, land_bar), files_before = refreshed, files_by_partition(
        tmp_path / "metrics"
    )
    correction = land_bar(date(2024, 3, 4), 50.0)
    with patch.object(
        table.companies, "replace", side_effect=OSError("killed")
    ), pytest.raises(OSError):
        table.refresh(*correction)
    assert table.refresh(*correction).isEmpty()
    rewritten_months = [
        month
        for month, files in files_by_partition(tmp_path / "metrics").items()
        if files != files_before[month]
    ]
    assert rewritten_months == ["2024-03-01"]
    assert_matches_sql(table.read(), tmp_path, "company_metrics")
