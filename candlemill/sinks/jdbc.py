"""JDBC sink for the metrics table.

Spark commits each task separately, so a failed append would leave a partial write, and a task retried after
executor loss may insert duplicates. To avoid both, a load is split into date ranges of bounded size. Tasks write
each range to a staging table, and the database copies it to the target table in a single transaction.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.errors import AuditError
from candlemill.functions.dates import day_of
from candlemill.functions.numbers import nullify_non_finite
from candlemill.schema import BAR_KEY, CORPORATE_ACTIONS
from candlemill.sinks.parquet import ParquetTable
from candlemill.workspace import is_single_process, stage_as_parquet

MAX_COMPANY_LENGTH = 50
DEFAULT_TABLE = "bar_metrics"
SETTING_PREFIX = "spark.candlemill.jdbc."


def company_type(url: str) -> str:
    """Return the SQL type of ``company``. Derby measures length in UTF-16 code units, up to two per character."""
    return f"VARCHAR({MAX_COMPANY_LENGTH * 2 if url.startswith('jdbc:derby:') else MAX_COMPANY_LENGTH})"


@dataclass(frozen=True)
class _Range:
    first: date
    last: date
    size: int


@dataclass(frozen=True)
class _StagingTable:
    """A staging table's name and the SQL relation that returns its deduplicated rows."""

    name: str
    rows: str


@dataclass(frozen=True)
class JdbcTable:
    """A table with a ``date`` timestamp and a ``company``, accessed over at most ``connections`` connections.

    ``properties`` holds ``user``, ``password`` and any other Spark JDBC options. Rows whose company exceeds
    the column length go to ``quarantine``; without one, the load fails before writing. Metrics that
    overflowed are stored as null, since not every database supports infinity.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str = DEFAULT_TABLE
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    quarantine: ParquetTable | None = None
    batch_size: int = 10_000
    connections: int = 4
    rows_per_commit: int = 1_000_000

    def create_if_absent(self, template_df: DataFrame) -> None:
        """Create an empty table with the schema of ``template_df`` if the table does not exist."""
        self._insert(template_df.limit(0), self.name)

    def append(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Insert rows one date range at a time, creating the table if needed, and return the accepted rows.

        Each transaction logs its range in ``<name>_loads``, so a retry skips committed ranges. A load with a
        ``load_id`` is idempotent. Without one, it is identified by a checksum and tracked only until it completes.
        """
        df = self._fitting(df)
        log_table = f"{self.name}_loads"
        checksum = F.sum(
            F.xxhash64(*df.drop("created_at").columns).cast("decimal(38,0)")
        )
        load_key = uuid.uuid5(
            uuid.NAMESPACE_OID, load_id or str(df.agg(checksum).first()[0])
        ).hex
        log_writer = self.spark.range(0).select(F.lit("").alias("finished")).write
        log_writer.option("createTableColumnTypes", "finished CHAR(52)").jdbc(
            self.url, log_table, "append", self.properties
        )
        marker_col = self._column_list(log_table, ["finished"])
        committed_markers = {
            marker
            for (marker,) in self._query(
                log_table, [f"{marker_col} LIKE '{load_key}%'"]
            ).collect()
        }
        for part in self._ranges(df):
            if (
                marker := f"{load_key}{part.first}{part.last}"
            ) not in committed_markers:
                with self._staging(df, part) as staging:
                    self._execute(
                        self._copy(staging, df.columns),
                        f"INSERT INTO {log_table} VALUES ('{marker}')",
                    )
        if load_id is None:
            self._execute(
                f"DELETE FROM {log_table} WHERE {marker_col} LIKE '{load_key}%'"
            )
        return df

    def merge(self, df: DataFrame, removed: DataFrame) -> DataFrame:
        """Upsert ``df`` by company and day, replacing all matching rows, and delete the keys in ``removed``.

        Returns the accepted rows. The merge is idempotent.
        """
        df = self._fitting(df)
        deletes_df = removed.select(*BAR_KEY, F.lit(1).alias("is_removal"))
        changes_df = df.unionByName(
            stage_as_parquet(deletes_df), allowMissingColumns=True
        )
        target_date, target_company = (
            f"{self.name}.{self._column_list(self.name, [name])}" for name in BAR_KEY
        )
        for part in self._ranges(changes_df):
            with self._staging(
                changes_df.withColumn("bar_day", day_of("date")), part
            ) as staging:
                source_date, source_company, is_removal = (
                    self._column_list(staging.name, [name])
                    for name in ("bar_day", "company", "is_removal")
                )
                # Some databases ignore trailing spaces in string comparisons; appending '.' makes them significant.
                merge_condition = (
                    f"s.{source_date} = CAST({target_date} AS DATE) AND s.{source_company} = {target_company} "
                    f"AND s.{source_company} || '.' = {target_company} || '.'"
                )
                start, end = (
                    f"{{ts '{bound} 00:00:00'}}"
                    for bound in (part.first, part.last + timedelta(days=1))
                )
                self._execute(
                    f"CREATE INDEX key_{uuid.uuid4().hex[:12]} ON {staging.name} ({source_date}, {source_company})"
                )
                self._execute(
                    f"DELETE FROM {self.name} WHERE {target_date} >= {start} AND {target_date} < {end} "
                    f"AND EXISTS (SELECT 1 FROM {staging.name} s WHERE {merge_condition})",
                    f"{self._copy(staging, df.columns)} WHERE {is_removal} IS NULL",
                )
        return df

    def read(self) -> DataFrame:
        """Read the table in parallel over date ranges with similar row counts, and lowercase its column names."""
        date_col = self._column_list(self.name, ["date"])
        bounds = [f"{{ts '{bound}'}}" for bound in self._range_starts(date_col)[1:]]
        predicates = bounds and [
            f"{date_col} < {bounds[0]} OR {date_col} IS NULL",
            *(
                f"{date_col} >= {lower} AND {date_col} < {upper}"
                for lower, upper in pairwise(bounds)
            ),
            f"{date_col} >= {bounds[-1]}",
        ]
        df = self._query(self.name, predicates or None)
        return df.toDF(*map(str.lower, df.columns))

    def totals(self) -> DataFrame:
        """Return one row with the record count, company count and date range, aggregated in the database."""
        date_col, company_col = (
            self._column_list(self.name, [name]) for name in BAR_KEY
        )
        counts_sql = f"COUNT(*) AS total_records, COUNT(DISTINCT {company_col} || '.') AS companies"
        date_range_sql = (
            f"MIN({date_col}) AS earliest_date, MAX({date_col}) AS latest_date"
        )
        totals_df = self._query(
            f"(SELECT {counts_sql}, {date_range_sql} FROM {self.name}) totals"
        )
        return totals_df.toDF(*map(str.lower, totals_df.columns))

    def _fitting(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` so the connection limit does not cap its parallelism, and quarantine invalid rows."""
        df = stage_as_parquet(nullify_non_finite(df))
        is_too_long = F.coalesce(
            F.char_length("company") > MAX_COMPANY_LENGTH, F.lit(False)
        )
        rejected_df = df.filter(is_too_long).withColumn(
            "reason", F.lit("company_too_long")
        )
        if self.quarantine:
            self.quarantine.create_if_absent(rejected_df)
            self.quarantine.append(
                rejected_df.join(self.quarantine.read(), list(BAR_KEY), "left_anti")
            )
        elif not rejected_df.isEmpty():
            raise ValueError(
                f"some companies have more than {MAX_COMPANY_LENGTH} characters, and there is no quarantine"
            )
        self.create_if_absent(df)
        missing_columns = set(CORPORATE_ACTIONS) - set(
            map(str.lower, self._query(self.name).columns)
        )
        return df.filter(~is_too_long).drop(*missing_columns)

    def _ranges(self, df: DataFrame) -> list[_Range]:
        """Group whole days into ranges of at most ``rows_per_commit`` rows. A larger day gets its own range."""
        ranges = []
        for day, row_count in sorted(df.groupBy(day_of("date")).count().collect()):
            if ranges and ranges[-1].size + row_count <= self.rows_per_commit:
                ranges[-1] = _Range(ranges[-1].first, day, ranges[-1].size + row_count)
            else:
                ranges.append(_Range(day, day, row_count))
        return ranges

    @contextmanager
    def _staging(self, df: DataFrame, part: _Range) -> Iterator[_StagingTable]:
        """Yield a temporary staging table for one date range, with row IDs to deduplicate writes from task retries."""
        range_df = df.filter(day_of("date").between(part.first, part.last))
        numbered_df = range_df.withColumn(
            "row_number_in_load", F.monotonically_increasing_id()
        )
        name = f"{self.name}_{uuid.uuid4().hex[:12]}"
        self._insert(numbered_df.limit(0), name)
        try:
            self._insert(numbered_df, name)
            staging = _StagingTable(name, name)
            if self._count(staging.rows) > part.size:
                staging = _StagingTable(name, f"(SELECT DISTINCT * FROM {name}) once")
            if (staged_count := self._count(staging.rows)) != part.size:
                raise AuditError(
                    f"{part.size} rows were sent to the database, but {staged_count} arrived"
                )
            yield staging
        finally:
            self._execute(f"DROP TABLE {name}")

    def _copy(self, staging: _StagingTable, columns: list[str]) -> str:
        target_columns, source_columns = (
            self._column_list(table, columns) for table in (self.name, staging.name)
        )
        return f"INSERT INTO {self.name} ({target_columns}) SELECT {source_columns} FROM {staging.rows}"

    def _count(self, relation: str) -> int:
        return self._query(
            f"(SELECT COUNT(*) AS arrived FROM {relation}) counted"
        ).first()[0]

    def _insert(self, df: DataFrame, table: str) -> None:
        options = {
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.connections),
            "createTableColumnTypes": f"company {company_type(self.url)}",
        }
        output_df = df.withColumn("date", F.col("date").cast("timestamp_ntz"))
        output_df.write.jdbc(self.url, table, "append", {**options, **self.properties})

    def _range_starts(self, date_col: str) -> list:
        """Return each range's start date. Ranges are balanced by row count, as data is skewed toward recent dates."""
        counts_sql = f"SELECT {date_col}, COUNT(*) AS bars FROM {self.name} WHERE {date_col} IS NOT NULL GROUP BY {date_col}"
        # Safe to collect: there is only one row per date.
        daily_counts = sorted(self._query(f"({counts_sql}) per_date").collect())
        *offsets, total = accumulate(
            (row_count for _, row_count in daily_counts), initial=0
        )
        starts = {}
        for (start, _), offset in zip(daily_counts, offsets):
            starts.setdefault(offset * self.connections // total, start)
        return list(starts.values())

    def _column_list(self, table: str, names: list[str]) -> str:
        """Return a quoted column list in the casing ``table`` uses, since databases fold case differently."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        actual_names = {name.lower(): name for name in self._query(table).columns}
        return ", ".join(
            dialect.quoteIdentifier(actual_names.get(name.lower(), name))
            for name in names
        )

    def _query(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": str(self.batch_size),
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def jdbc_table_from_config(
    spark: SparkSession, quarantine: ParquetTable | None = None, **given: str
) -> JdbcTable:
    """Build a ``JdbcTable`` from the settings ``spark.candlemill.jdbc.url`` and ``spark.candlemill.jdbc.table``.

    Other settings with that prefix are treated as Spark JDBC options, such as ``user``, ``password`` or
    ``numPartitions``. Keyword arguments override settings of the same name. Without a URL, a local session gets a new
    in-memory Derby database. It runs inside the driver process, so a cluster must configure an external database.
    """
    settings = spark.conf.getAll.items()
    options = {
        key.removeprefix(SETTING_PREFIX): value
        for key, value in settings
        if key.startswith(SETTING_PREFIX)
    }
    options |= given
    url = options.pop("url", None) or create_embedded_database(spark)
    name = options.pop("table", DEFAULT_TABLE)
    connections = int(options.pop("numPartitions", JdbcTable.connections))
    return JdbcTable(spark, url, name, options, quarantine, connections=connections)


def create_embedded_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database in a local session's JVM."""
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    # Stop Derby from writing a log file to the working directory. Errors still propagate to the caller.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:bars{uuid.uuid4().hex};create=true"
