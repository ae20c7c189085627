"""Test that streaming jobs resume from their checkpoints, including when Spark replays the last micro-batch."""

from datetime import date, datetime
from pathlib import Path

import pytest

from candlemill.streaming import bars, metrics, monitors, runner
from tests import markets
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    files_by_partition,
    get_shuffle_columns,
    watching_writes,
)
from tests.markets import LISTINGS, listing_rows, read_rows, weekdays, write_tables
from tests.test_sources import reference_parse_messages


def delete_last_commit(target):
    """Delete the latest checkpoint commit to simulate a crash just after the job wrote its tables."""
    commits_dir = Path(target) / "progress" / "commits"
    last_commit = max(path.name for path in commits_dir.glob("[0-9]*"))
    for path in (commits_dir / last_commit, commits_dir / f".{last_commit}.crc"):
        path.unlink(missing_ok=True)


def test_single_file_table_is_streamed_exactly_once(spark, sample_dir, tmp_path):
    monitors.stream_load_audit(spark, sample_dir, str(tmp_path))
    assert_matches_sql(
        monitors.stream_load_audit(spark, sample_dir, str(tmp_path)),
        sample_dir,
        "stream_load_audit",
    )


def test_replay_emits_each_row_once_across_micro_batches(spark, odd_dir, tmp_path):
    stream_df = runner.replay_as_stream(spark, odd_dir, "daily_bars")
    batch_sizes = []
    runner.catch_up(
        stream_df.writeStream.foreachBatch(
            lambda df, _: batch_sizes.append(df.count())
        ),
        str(tmp_path),
    )
    assert len(batch_sizes) == runner.REPLAY_BATCHES and sum(batch_sizes) == len(
        read_rows(odd_dir, "daily_bars")
    )


@pytest.mark.parametrize(
    "job, tables, name",
    [
        (bars.stream_bar_upsert, ["daily_bars"], "stream_bar_upsert"),
        (metrics.stream_full_metrics, ["daily_bars"], "company_metrics"),
        (metrics.stream_latest_metrics, ["daily_bars"], "stream_latest_metrics"),
        (monitors.stream_load_audit, ["stored_bars"], "stream_load_audit"),
        (monitors.stream_landing_monitor, ["daily_bars"], "stream_landing_monitor"),
        (
            monitors.stream_missing_tickers,
            ["daily_bars", "fetch_runs"],
            "stream_missing_tickers",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_resumes_after_crash_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, job, tables, name
):
    rows = {table: read_rows(odd_dir, table) for table in tables}
    source = write_tables(tmp_path / "data", listings=read_rows(odd_dir, "listings"))
    target = str(tmp_path / "out")

    write_tables(
        source, **{table: rows[table][: len(rows[table]) // 8] for table in tables}
    )
    assert_matches_sql(job(spark, source, target), source, name)
    delete_last_commit(target)
    write_tables(
        source, **{table: rows[table][len(rows[table]) // 8 :] for table in tables}
    )
    assert_matches_sql(job(spark, source, target), source, name)


def test_json_stream_ingests_messages_exactly_once_after_crash(
    spark, sample_dir, tmp_path
):
    messages = read_rows(sample_dir, "bar_messages")
    target = str(tmp_path / "out")
    source = write_tables(tmp_path / "data", bar_messages=messages[:500])
    bars.stream_json_ingest(spark, source, target)
    delete_last_commit(target)
    write_tables(source, bar_messages=messages[400:])
    assert_same_rows(
        bars.stream_json_ingest(spark, source, target).collect(),
        reference_parse_messages(messages),
    )


def test_sparse_corrections_rewrite_only_affected_months_without_shuffling_metrics(
    spark, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    days = weekdays(date(2024, 11, 1), 100)
    target = tmp_path / "out"
    rows = [
        markets.make_landed_row(symbol, day, 10.0 + i % 7)
        for symbol in ("HOT", "TWIN")
        for i, day in enumerate(days)
    ]
    source = write_tables(
        tmp_path / "data", daily_bars=rows, listings=listing_rows(LISTINGS)
    )
    metrics.stream_full_metrics(spark, source, str(target))
    files_before = files_by_partition(target / "metrics")

    write_tables(
        source,
        daily_bars=[
            markets.make_landed_row("HOT", days[i], 50.0, datetime(2025, 6, 3))
            for i in (2, 95)
        ],
    )
    with watching_writes(
        lambda written_df, _: get_shuffle_columns(written_df)
    ) as writes:
        metrics_df = metrics.stream_full_metrics(spark, source, str(target))
    shuffled_columns = " ".join(columns for shuffles in writes for columns in shuffles)
    assert "company" in shuffled_columns and "gap_pct" not in shuffled_columns
    rewritten = {
        month
        for month, files in files_by_partition(target / "metrics").items()
        if files != files_before[month]
    }
    assert rewritten == {"2024-11-01", "2025-03-01"}
    assert_matches_sql(metrics_df, source, "company_metrics")
