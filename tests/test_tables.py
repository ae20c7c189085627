"""Test that Parquet and JDBC tables remain consistent across failures, retries and replays."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from candlemill.sinks import jdbc
from candlemill.sinks.jdbc import (
    SETTING_PREFIX,
    JdbcTable,
    jdbc_table_from_config,
    create_embedded_database,
)
from candlemill.sinks.parquet import ParquetTable, Snapshot
from tests.compare import assert_same_rows, files_by_partition


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "key string, year int, value int"
    )


def with_write_failure(df):
    """Return a DataFrame that raises on key "z", to simulate a failure in the last write task."""
    return df.withColumn(
        "value",
        F.when(F.col("key") == "z", F.raise_error("lost")).otherwise(F.col("value")),
    )


def read_raw_parquet(spark, path):
    """Collect a table's rows with the plain Parquet reader, as an external consumer would."""
    return spark.read.parquet(str(path)).select("key", "year", "value").collect()


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_append_creates_missing_table_and_accumulates_rows(
    spark, tmp_path, rows, partition_by
):
    table = ParquetTable(spark, tmp_path / "a table", partition_by)
    assert not table.exists()
    assert table.append(rows()).collect() == read_raw_parquet(spark, table.path) == []
    table.append(rows(("a", 1, 1)))
    assert table.append(rows(("b", 1, 2))).collect() == [("b", 1, 2)]
    assert_same_rows(read_raw_parquet(spark, table.path), [("a", 1, 1), ("b", 1, 2)])


def test_snapshot_can_be_fully_overwritten_from_its_own_data(spark, tmp_path, rows):
    table = Snapshot(spark, tmp_path)
    table.replace(rows(("a", 1, 1), ("b", 2, 2)))
    assert (
        table.replace(table.read().filter("key = 'b'")).collect()
        == read_raw_parquet(spark, tmp_path)
        == [("b", 2, 2)]
    )
    assert (
        table.replace(table.read().limit(0)).collect()
        == read_raw_parquet(spark, tmp_path)
        == []
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = ParquetTable(spark, tmp_path, partition_by="year")
    table.merge(rows(("a", 1, 9), (None, 2, 9), ("b", 2, 9), ("c", 3, 9)), ["key"])
    files_before = files_by_partition(tmp_path)["1"]
    for _ in range(2):
        table.merge(
            rows((None, 2, 1), ("d", 4, 2)),
            ["key"],
            removed=rows(("c", 3, 0)).drop("value"),
        )
        assert_same_rows(
            read_raw_parquet(spark, tmp_path),
            [("a", 1, 9), (None, 2, 1), ("b", 2, 9), ("d", 4, 2)],
        )
    assert files_by_partition(tmp_path)["1"] == files_before


def test_only_fragmented_partitions_are_compacted(spark, tmp_path, rows):
    table = ParquetTable(spark, tmp_path, partition_by="year")
    records = [("a", 1, 1), ("b", 2, 2), ("b", 2, 2)]
    for record in records:
        table.append(rows(record))
    files_before = files_by_partition(tmp_path)["1"]
    table.compact_partitions(most_appends=1)
    partition_files = files_by_partition(tmp_path)
    assert partition_files["1"] == files_before and len(partition_files["2"]) == 1
    assert_same_rows(read_raw_parquet(spark, tmp_path), records)


@pytest.fixture
def database(spark):
    return JdbcTable(spark, create_embedded_database(spark), connections=3)


@pytest.fixture
def bars(spark):
    records = [
        (date(2024, 1, 1 + day), company, day / 2)
        for day in range(9)
        for company in ("a", "\U0001d54f" * 50)
    ]
    return spark.createDataFrame(
        records, "date date, company string, close_price double"
    )


def test_jdbc_append_preserves_existing_rows(database, bars):
    database.append(bars)
    database.append(bars.select("close_price", "company", "date"))
    stored_df = database.read()
    assert stored_df.rdd.getNumPartitions() == 3
    expected = [
        (datetime(*day.timetuple()[:3]), company, close)
        for day, company, close in bars.collect()
    ]
    assert_same_rows(stored_df.collect(), expected * 2)


def test_infinities_are_stored_as_null(database, bars):
    database.append(bars.withColumn("close_price", F.exp(F.col("close_price") * 2000)))
    assert {row.close_price for row in database.read().collect()} == {1.0, None}


def test_task_retry_does_not_duplicate_rows(database, bars, monkeypatch):
    original_insert = JdbcTable._insert
    monkeypatch.setattr(
        JdbcTable,
        "_insert",
        lambda self, df, table: original_insert(self, df.union(df.limit(5)), table),
    )
    database.append(bars)
    assert database.read().count() == bars.count()


def test_failed_jdbc_write_raises_and_retry_skips_committed_ranges(
    spark, database, bars
):
    database = replace(database, rows_per_commit=8)
    database._execute(
        f"CREATE TABLE {database.name} (date TIMESTAMP, company VARCHAR(100), close_price DOUBLE)"
    )
    database._execute(
        f"ALTER TABLE {database.name} ADD CONSTRAINT cheap CHECK (close_price < 3)"
    )
    with pytest.raises(Exception, match="check constraint"):
        database.append(bars)
    assert database.read().count() == 8
    database._execute(f"ALTER TABLE {database.name} DROP CONSTRAINT cheap")
    database.append(bars)
    assert database.read().count() == database.read().distinct().count() == 18
    tables_df = (
        spark.read.jdbc(database.url, "sys.systables")
        .filter("tabletype = 'T'")
        .select("tablename")
    )
    assert sorted(tables_df.collect()) == [("BAR_METRICS",), ("BAR_METRICS_LOADS",)]


def test_jdbc_merge_matches_on_exact_company_and_calendar_day(spark, database):
    def make_bars(*values):
        return spark.createDataFrame(
            values, "date timestamp_ntz, company string, close_price double"
        )

    midnight = datetime(2024, 1, 2)
    morning = datetime(2024, 1, 2, 5)
    database.append(
        make_bars(
            (morning, "a", 1.0),
            (morning, "a", 1.0),
            (midnight, "a ", 2.0),
            (midnight, "b", 3.0),
        )
    )
    database.merge(
        make_bars((midnight, "a", 4.0)), removed=make_bars((midnight, "b", None))
    )
    assert_same_rows(
        database.read().collect(), [(midnight, "a", 4.0), (midnight, "a ", 2.0)]
    )
    assert database.totals().first().companies == 2


def test_created_table_limits_company_to_fifty_characters(
    spark, database, bars, monkeypatch
):
    postgres_type = jdbc.company_type("jdbc:postgresql://host/db")
    monkeypatch.setattr(jdbc, "company_type", lambda url: postgres_type)
    database.create_if_absent(bars)
    type_query = "(SELECT CAST(columndatatype AS VARCHAR(99)) AS kind FROM sys.syscolumns WHERE columnname = 'company') c"
    assert spark.read.jdbc(database.url, type_query).collect() == [("VARCHAR(50)",)]


def test_oversized_company_names_require_quarantine_table(
    spark, tmp_path, database, bars
):
    df = bars.withColumn("company", F.concat("company", F.lit("!")))
    with pytest.raises(ValueError, match="no quarantine"):
        database.append(df)
    table = replace(database, quarantine=ParquetTable(spark, tmp_path))
    assert (
        table.append(df).count()
        == table.read().count()
        == table.quarantine.read().count()
        == 9
    )


def test_jdbc_connection_is_read_from_config_and_hidden_from_repr(spark, setting):
    # These are dummy credentials for the test.
    for name, value in {
        "url": "jdbc:x://host/db",
        "table": "prices",
        "user": "ann",
        "password": "sesame",
    }.items():
        setting(SETTING_PREFIX + name, value)
    setting(SETTING_PREFIX + "numPartitions", "12")
    table = jdbc_table_from_config(spark)
    assert (table.url, table.name, table.connections) == (
        "jdbc:x://host/db",
        "prices",
        12,
    )
    assert table.properties == {"user": "ann", "password": "sesame"}
    assert "sesame" not in repr(table) and "host" not in repr(table)
