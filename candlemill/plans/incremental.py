"""Incrementally update a stored metric table with newly landed rows.

A new, late or corrected bar affects the metrics of its company's next few bars, or all of them if it is the company's
first bar. Their returns in turn affect the peer metrics of every company on those dates. Each company's series is
recomputed from its earliest incoming bar onward, and only month partitions with changed rows are rewritten.
Other companies' rows in those partitions are rewritten without a shuffle.
"""

import math
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import day_of
from candlemill.functions.numbers import rounded_pct
from candlemill.functions.windows import (
    company_window,
    cumulative_frame,
    unbounded_frame,
)
from candlemill.operators.bars import company_bars, latest_fetch_day, select_valid_rows
from candlemill.operators.keys import BROADCAST_ROWS
from candlemill.operators.metrics import (
    STANDARD_WINDOWS,
    mean_returns_by_date,
    with_date_means,
    with_previous_close,
    with_series_metrics,
    with_session_metrics,
    with_volume_ratio,
)
from candlemill.schema import BAR_FIELDS, BAR_KEY, LANDING_ORDER, METRIC_TABLE_COLUMNS
from candlemill.sinks.parquet import ParquetTable, Snapshot
from candlemill.sources.ledger import InputLedger
from candlemill.sources.tables import read_table
from candlemill.workspace import new_folder, scratch_space, stage_as_parquet

_LANDED_BAR_COLUMNS = (*LANDING_ORDER, *BAR_FIELDS)
# The other metrics are derived from the row itself or from its date's mean, so they are never shuffled.
_WINDOW_METRICS = ("previous_close", "mov_avg_14d", "volatility_7d", "avg_volume_7d")
_STORED_BAR_COLUMNS = (*_LANDED_BAR_COLUMNS, *_WINDOW_METRICS, "first_close")
_RESTATED_BAR_COLUMNS = (*BAR_KEY, *_STORED_BAR_COLUMNS, "stored_mean", "action")
_STORED_ROW_COLUMNS = (*METRIC_TABLE_COLUMNS, *LANDING_ORDER, "first_close", "month")

# Number of recent dates indexed per company: enough to cover a three-month refetch.
_NUM_RECENT_DATES = 80

_ROWS_PER_TASK = 1_000_000
_COMPRESSION = "zstd"


class MetricTable:
    """A plain Parquet table, partitioned by month, with the twelve metrics for each company and date.

    An index table, ``<path>_companies``, holds each company's first and most recent dates. It identifies the
    partitions containing the lookback rows for incoming bars, so a batch of new bars can skip older partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.rows = ParquetTable(spark, path, partition_by="month")
        self.companies = Snapshot(spark, f"{path}_companies")

    def exists(self) -> bool:
        """Return whether at least one refresh has completed."""
        return self.companies.exists()

    def read(self) -> DataFrame:
        """Read all bars with their metrics."""
        return self.rows.read().select(*METRIC_TABLE_COLUMNS)

    def refresh(
        self, landed: DataFrame, listings: DataFrame, in_order: bool = True
    ) -> DataFrame:
        """Merge newly landed rows into the table, creating it if absent, and return the upserted rows.

        Their ``action`` is ``new``, ``changed``, or ``same`` if only their metadata differs. Pass ``in_order=False``
        if a later batch may contain rows fetched earlier without also including these: the fetch time of unchanged
        bars is then updated too. A refresh that fails at any point can be completed by rerunning it.
        """
        dates = _get_landed_dates(landed, listings)
        df = self._with_peers(self._restated(landed, listings, dates, in_order))
        changes = stage_as_parquet(df.dropna(subset="action"), compression=_COMPRESSION)
        self._store(df, dates)
        return changes

    def update(
        self, landed: DataFrame, listings: DataFrame, in_order: bool = True
    ) -> None:
        """Merge like ``refresh``, without staging or returning the upserted rows."""
        dates = _get_landed_dates(landed, listings)
        self._store(
            self._with_peers(self._restated(landed, listings, dates, in_order)), dates
        )

    def history_of(self, incoming: DataFrame) -> DataFrame:
        """Return each company's stored rows, starting one lookback window before its earliest incoming bar.

        If that window extends beyond the indexed recent dates, return the company's full history.
        """
        earliest = F.col("earliest")
        lookback_size = STANDARD_WINDOWS.reach
        lookback_dates = F.slice(
            F.filter("dates", lambda day: day < earliest), 1, lookback_size
        )
        has_gap = (F.size("dates") > _NUM_RECENT_DATES) & (
            F.array_min(lookback_dates) == F.array_min("dates")
        )
        start_dates = stage_as_parquet(
            incoming.groupBy(F.col("company").alias("of"))
            .agg(F.min("date").alias("earliest"))
            .join(self.companies.read(), _company_join_condition(), "left")
            .select(
                "of",
                F.least(earliest, F.array_min(lookback_dates)).alias("since"),
                F.when(has_gap, F.array_min("dates"))
                .otherwise(earliest)
                .alias("all_from"),
                lookback_dates.alias("lead_in"),
            )
        )
        days = start_dates.select("all_from", F.explode_outer("lead_in").alias("day"))
        start_month, lookback_months = days.agg(
            F.min(_month("all_from")), F.collect_set(_month("day"))
        ).first()
        pruned = self.rows.read().filter(
            (F.col("month") >= F.lit(start_month).cast("date"))
            | F.col("month").isin(lookback_months)
        )
        join_condition = _company_join_condition() & (F.col("date") >= F.col("since"))
        return pruned.join(
            _broadcast_if_small(start_dates.select("of", "since")),
            join_condition,
            "left_semi",
        )

    def _restated(
        self, landed: DataFrame, listings: DataFrame, dates: DataFrame, in_order: bool
    ) -> DataFrame:
        """Recompute and stage each company's bars from the first to the last with an ``action``, partitioned by ``year``."""
        incoming = company_bars(landed, listings, _LANDED_BAR_COLUMNS)
        if self.exists():
            bars = _restate_changed_range(
                _merge_with_history(incoming, self.history_of(dates)), in_order
            )
        else:
            with_first_close = incoming.withColumn(
                "first_close",
                F.first("close_price").over(cumulative_frame(company_window())),
            )
            bars = _compute_series_metrics(with_first_close).withColumns(
                {"stored_mean": F.lit(None).cast("double"), "action": F.lit("new")}
            )
        return stage_as_parquet(
            bars.select(*_RESTATED_BAR_COLUMNS, F.year("date").alias("year")),
            "year",
            _COMPRESSION,
        )

    def _kept(self, restated: DataFrame) -> DataFrame:
        """Return the stored rows outside their company's restated date range."""
        date_bounds = (F.min("date").alias("since"), F.max("date").alias("until"))
        date_ranges = stage_as_parquet(
            restated.groupBy(F.col("company").alias("of")).agg(*date_bounds)
        )
        is_restated = _company_join_condition() & F.col("date").between(
            F.col("since"), F.col("until")
        )
        retained = self.rows.read().join(
            _broadcast_if_small(date_ranges), is_restated, "left_anti"
        )
        return retained.withColumns(
            {
                "stored_mean": F.col("sector_avg_return"),
                "action": F.lit(None).cast("string"),
            }
        )

    def _with_peers(self, restated: DataFrame) -> DataFrame:
        """Return all rows in the affected months with all their metrics. Unchanged rows have a null ``action``."""
        # One row per date.
        affected_dates = stage_as_parquet(
            restated.dropna(subset="action")
            .select("date", F.lit(True).alias("is_touched"))
            .distinct()
        )
        affected_months = affected_dates.agg(F.collect_set(_month("date"))).first()[0]
        retained = self._kept(restated) if affected_months and self.exists() else None

        def read_months(months: Sequence[date]) -> DataFrame:
            years = list({month.year for month in months})
            df = restated.filter(
                F.col("year").isin(years) & _month("date").isin(months)
            ).select(*_RESTATED_BAR_COLUMNS)
            return (
                df
                if retained is None
                else df.union(
                    retained.filter(F.col("month").isin(months)).select(
                        *_RESTATED_BAR_COLUMNS
                    )
                )
            )

        means = mean_returns_by_date(
            _with_row_metrics(read_months(affected_months))
        ).join(affected_dates, "date", "left")
        df = with_date_means(
            _with_row_metrics(_read_months_coalesced(read_months, affected_months)),
            means,
        )
        mean_changed = F.col("is_touched") & ~F.col("sector_avg_return").eqNullSafe(
            F.col("stored_mean")
        )
        action = F.when(
            mean_changed & ~F.col("action").eqNullSafe("new"), "changed"
        ).otherwise(F.col("action"))
        return df.withColumn("month", _month("date")).select(
            *_STORED_ROW_COLUMNS, action.alias("action")
        )

    def _store(self, df: DataFrame, dates: DataFrame) -> None:
        if self.exists():
            dates = dates.union(
                self.companies.read().select("company", F.explode("dates"))
            )
        self.rows.replace_gathered(df.drop("action"), _COMPRESSION)
        self.companies.replace(_collect_first_and_recent_dates(dates, "company"))


def _read_months_coalesced(
    read_months: Callable[[Sequence[date]], DataFrame], months: Sequence[date]
) -> DataFrame:
    """Read ``months``, coalescing so that each task covers part of one year or of a few small years.

    Each task writes one file per month, so this keeps the file count as low as a shuffle by year would.
    """
    df = read_months(months)
    year_counts = dict(df.groupBy(F.year("date")).count().collect())
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    rows_per_task, parts, years = (
        min(sum(year_counts.values()) / parallelism, _ROWS_PER_TASK),
        [],
        [],
    )
    for year in sorted(year_counts, reverse=True):
        years.append(year)
        num_tasks = math.ceil(sum(map(year_counts.get, years)) / rows_per_task)
        if num_tasks > 1 or year == min(year_counts):
            parts.append(
                read_months(
                    [month for month in months if month.year in years]
                ).coalesce(num_tasks)
            )
            years = []
    return reduce(DataFrame.union, parts) if parts else df


def _collect_first_and_recent_dates(df: DataFrame, key_col: str) -> DataFrame:
    dates_desc = F.sort_array(F.collect_set("date"), asc=False)
    indexed_dates = F.array_union(
        F.slice(dates_desc, 1, _NUM_RECENT_DATES), F.array(F.min("date"))
    )
    return df.groupBy(key_col).agg(indexed_dates.alias("dates"))


def _get_landed_dates(landed: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the first and most recent dates of each listed symbol's valid rows, as ``company`` and ``date``."""
    listed = _collect_first_and_recent_dates(select_valid_rows(landed), "symbol").join(
        listings.select("symbol", "company"), "symbol"
    )
    return stage_as_parquet(listed.select("company", F.explode("dates").alias("date")))


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _company_join_condition() -> Column:
    return F.col("company").eqNullSafe(F.col("of"))


def _month(date_col: str) -> Column:
    return F.trunc(date_col, "month")


def _compute_series_metrics(bars: DataFrame) -> DataFrame:
    """Add the series metrics. Uses the ``first_close`` column, so the input need not start at the first bar."""
    with_metrics = with_series_metrics(
        with_previous_close(bars, company_window()), company_window()
    )
    return with_metrics.withColumn(
        "cumulative_return", rounded_pct("close_price", "first_close")
    )


def _with_row_metrics(bars: DataFrame) -> DataFrame:
    """Add the series metrics derived from each bar's own fields, window metrics and ``first_close``."""
    return_cols = {
        "daily_return_pct": rounded_pct("close_price", "previous_close"),
        "cumulative_return": rounded_pct("close_price", "first_close"),
    }
    return with_session_metrics(with_volume_ratio(bars)).withColumns(return_cols)


def _differs_from_stored(*columns: str) -> Column:
    return F.struct(*columns) != F.struct(*(f"stored.{name}" for name in columns))


def _merge_with_history(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Merge incoming and stored bars, keeping the latest fetch per key. ``stored`` holds the existing row, if any."""
    stored_bar = F.struct(*(f"stored.{name}" for name in _LANDED_BAR_COLUMNS))
    return (
        history.select(
            *BAR_KEY,
            F.struct(*_STORED_BAR_COLUMNS, "sector_avg_return").alias("stored"),
        )
        .unionByName(
            incoming.select(*BAR_KEY, F.struct(*_LANDED_BAR_COLUMNS).alias("arrived")),
            allowMissingColumns=True,
        )
        .repartition("company")
        .groupBy("company", "date")
        .agg(F.max("arrived").alias("arrived"), F.max("stored").alias("stored"))
        .withColumn("bar", F.greatest("arrived", stored_bar))
        .select(
            *BAR_KEY, "bar.*", "stored", F.col("arrived").isNotNull().alias("arrived")
        )
    )


def _restate_changed_range(bars: DataFrame, in_order: bool) -> DataFrame:
    """Return each company's recomputed bars from its first change to its last. Unchanged bars have a null ``action``."""
    window = company_window()
    # An incoming bar can only be first in the window if no stored bar precedes it.
    base_close = F.when(F.col("arrived"), F.col("close_price")).otherwise(
        F.col("stored.first_close")
    )
    flagged = bars.withColumns(
        {
            "first_close": F.first(base_close).over(cumulative_frame(window)),
            "follows": F.max("arrived").over(cumulative_frame(window)),
        }
    )
    is_rebased = ~F.col("cumulative_return").eqNullSafe(
        rounded_pct("stored.close_price", "stored.first_close")
    )
    metadata_cols = ("first_close",) if in_order else ("first_close", *LANDING_ORDER)
    action = (
        F.when(F.col("stored").isNull(), "new")
        .when(
            _differs_from_stored(*BAR_FIELDS, *_WINDOW_METRICS) | is_rebased, "changed"
        )
        .when(_differs_from_stored(*metadata_cols), "same")
    )
    # Bars before the earliest incoming bar serve only as lookback rows for the window metrics.
    classified = _compute_series_metrics(flagged).withColumns(
        {
            "stored_mean": F.col("stored.sector_avg_return"),
            "action": F.when(F.col("follows"), action),
        }
    )
    change_date = F.when(F.col("action").isNotNull(), F.col("date"))
    in_range = F.col("date").between(
        F.min(change_date).over(unbounded_frame(window)),
        F.max(change_date).over(unbounded_frame(window)),
    )
    return (
        classified.select(*_RESTATED_BAR_COLUMNS, in_range.alias("within"))
        .filter("within")
        .drop("within")
    )


def incremental_metrics_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge all rows landed since the last run into the metric table, and return the new or changed rows.

    If the table does not exist, it is bootstrapped from all fetch days except the latest. Missed days and late-arriving
    rows are backfilled, so the table matches a full recomputation as long as the listings do not change.
    """
    output_dir = target or new_folder(spark, "refreshed-metrics")
    # The ledger lists files before the read, so a file that lands in between is reprocessed rather than missed.
    ledger = InputLedger(spark, f"{output_dir}/applied_files", data_dir, "daily_bars")
    landed = read_table(spark, data_dir, "daily_bars")
    listings = read_table(spark, data_dir, "listings")
    table = MetricTable(spark, f"{output_dir}/metrics")
    fetch_day = day_of("fetched_at")
    if table.exists():
        # A late row must be deduplicated against everything fetched after it, so reread all subsequent days.
        start_day = F.lit(ledger.unseen.agg(F.min(fetch_day)).first()[0]).cast("date")
    else:
        start_day = latest_fetch_day(landed)
        with scratch_space(spark):
            table.update(landed.filter(fetch_day < start_day), listings)
    changes = table.refresh(landed.filter(fetch_day >= start_day), listings)
    ledger.finish()
    return changes.filter(F.col("action") != "same").select(
        *METRIC_TABLE_COLUMNS, "action"
    )
