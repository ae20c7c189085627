"""Command-line interface: ``python -m candlemill JOB --source DATA_FOLDER --target OUTPUT_FOLDER``.

A failed job exits with a non-zero status, so a scheduler can retry it or raise an alert. Load jobs print each
run's summary as one line of JSON on standard output; all logging goes to standard error.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.analytics import (
    as_of,
    backtests,
    clipping,
    correlations,
    holes,
    landing,
    market,
    quality,
    runs,
    scorecards,
    sectors,
    series,
    signals,
)
from candlemill.models import (
    clusters,
    factor,
    forecasts,
    garch,
    peers,
    portfolios,
    sector_inference,
    suspect_bars,
)
from candlemill.plans import (
    audit,
    catch_up,
    csv_ingest,
    daily_loads,
    database,
    etl,
    feeds,
    incremental,
    maintenance,
    transform,
    validation,
)
from candlemill.session import build_session
from candlemill.sinks.parquet import ParquetTable, Snapshot
from candlemill.sources.tables import FILE_FORMATS
from candlemill.streaming import bars, metrics, monitors
from candlemill.workspace import scratch_space

log = logging.getLogger(__name__)

# Load jobs log run summaries to the ``runs`` table in the target folder, and print them for the scheduler.
LOADS = (
    etl.scheduled_etl_run,
    etl.market_etl_run,
    etl.watchlist_etl_runs,
    catch_up.catch_up_etl_runs,
    database.database_refresh_run,
)

# Check jobs take no source or target folder and only print their results.
CHECKS = (database.database_load_check,)

# Table jobs manage their own output tables in the target folder.
TABLE_JOBS = (
    *LOADS,
    etl.relational_append_load,
    csv_ingest.ingest_csv_files,
    feeds.consolidated_bars,
    validation.validate_bars,
    daily_loads.load_fetch_days,
    daily_loads.resume_stopped_load,
    incremental.incremental_metrics_refresh,
    maintenance.load_new_rows,
    maintenance.upsert_revised_bars,
    maintenance.overwrite_year_partitions,
    maintenance.compact_stored_table,
    scorecards.dashboard_snapshot,
    landing.bar_revision_history,
    garch.volatility_model_per_symbol,
    sector_inference.infer_missing_sectors,
    bars.stream_json_ingest,
    bars.stream_bar_upsert,
    metrics.stream_full_metrics,
    metrics.stream_latest_metrics,
    monitors.stream_load_audit,
    monitors.stream_landing_monitor,
    monitors.stream_missing_tickers,
)

# Report jobs return a DataFrame, which is published as the ``result`` table in the target folder.
REPORTS = (
    transform.full_metrics,
    transform.global_lag_metrics,
    transform.long_series_metrics,
    feeds.wide_to_long,
    feeds.long_to_wide,
    audit.run_summary,
    audit.load_audit,
    audit.stored_load_history,
    runs.retry_outcomes,
    runs.watchlist_membership,
    maintenance.reconcile_stored_with_landed,
    landing.unmapped_symbols,
    landing.approx_landed_coverage,
    holes.missing_trading_days,
    holes.refetch_plan,
    holes.calendar_filled_closes,
    quality.unreported_splits,
    quality.trading_halts,
    quality.ticker_changes,
    as_of.trailing_period,
    as_of.close_known_at_run,
    series.custom_window_metrics,
    series.exponential_averages,
    series.adjusted_total_return,
    series.period_bars,
    signals.volume_spikes,
    signals.opening_gap_profile,
    signals.moving_average_crossings,
    signals.outperformance_streaks,
    scorecards.yearly_scorecard,
    scorecards.max_drawdown,
    market.top_movers,
    market.market_breadth,
    market.peer_beta,
    clipping.clipped_peer_mean,
    sectors.sector_relative_performance,
    sectors.sector_index,
    sectors.approx_return_quantiles,
    correlations.watchlist_pair_correlations,
    correlations.correlation_groups,
    backtests.momentum_backtest,
    backtests.value_at_risk_backtest,
    portfolios.min_risk_portfolios,
    factor.leading_return_factor,
    peers.approx_nearest_peers,
    clusters.behaviour_clusters,
    forecasts.volatility_forecast,
    forecasts.next_bar_direction,
    suspect_bars.suspect_bar_scores,
)

# A job exposes an option only if its function has a parameter with the same name.
_OPTIONS = {
    "tickers": {
        "nargs": "+",
        "help": "the symbols to load; by default all listed ones",
    },
    "period": {"help": "how far back to load: 5d, 3mo, 20y, ytd, max and the like"},
    "file_format": {"choices": FILE_FORMATS, "help": "how the landed bars are stored"},
    "database": {
        "action": "store_true",
        "help": "load the table that spark.candlemill.jdbc.* names",
    },
    "landing": {"help": "the folder of the CSV files; by default SOURCE/csv"},
    "require_listed": {
        "action": "store_true",
        "help": "fail if a listed company has no stored row",
    },
}


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{key} needs a value, as in KEY=VALUE")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job, named after the job's function."""
    parser = argparse.ArgumentParser(
        "candlemill", description="Load, check and analyse daily price bars on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in (*TABLE_JOBS, *REPORTS, *CHECKS):
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        if job not in CHECKS:
            command.add_argument(
                "--source",
                required=True,
                dest="data_dir",
                help="the folder with the input tables",
            )
            command.add_argument(
                "--target", required=True, help="this job's own output folder"
            )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            help="a Spark setting, KEY=VALUE",
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in _OPTIONS:
                command.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **_OPTIONS[name],
                )
    return parser


def _print_json(df: DataFrame) -> None:
    for (line,) in df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job to completion and clean up its intermediate results."""
    job = args.job
    options = {
        name: value
        for name, value in vars(args).items()
        if name in inspect.signature(job).parameters
    }
    with scratch_space(spark):
        result = job(spark, **options)
        if job in REPORTS:
            table = Snapshot(spark, f"{args.target}/result")
            log.info(
                "published %d rows in %s", table.replace(result).count(), table.path
            )
        elif job in LOADS:
            run_log = ParquetTable(spark, f"{args.target}/runs").read()
            _print_json(
                run_log.filter(
                    F.col("logged_at") == run_log.agg(F.max("logged_at")).scalar()
                )
            )
        elif job in CHECKS:
            _print_json(result)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the job in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    with build_session(settings=dict(args.conf)) as spark:
        run(spark, args)
