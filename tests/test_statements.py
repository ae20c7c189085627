"""Test jobs expressible in SQL against their DuckDB reference queries, using market data with edge cases."""

import pytest

from candlemill.analytics import (
    backtests,
    market,
    scorecards,
    series,
)
from candlemill.plans import (
    catch_up,
    incremental,
    steps,
    transform,
)
from candlemill.schema import METRICS
from candlemill.streaming import bars, metrics
from tests.compare import assert_matches_sql


def job_name(job):
    return job.__name__


def test_streamed_metrics_match_full_recomputation(spark, odd_dir):
    assert_matches_sql(
        metrics.stream_full_metrics(spark, odd_dir), odd_dir, "company_metrics"
    )


@pytest.mark.parametrize("metric", METRICS)
def test_single_metric_matches_reference_column(spark, odd_dir, metric):
    assert_matches_sql(
        getattr(steps, metric)(spark, odd_dir), odd_dir, "single_metric", metric=metric
    )


@pytest.mark.parametrize(
    "job",
    (
        transform.full_metrics,
        series.custom_window_metrics,
        scorecards.dashboard_snapshot,
        backtests.momentum_backtest,
        backtests.value_at_risk_backtest,
        incremental.incremental_metrics_refresh,
    ),
    ids=job_name,
)
def test_job_matches_reference_sql_on_twenty_years_of_history(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, job.__name__)
