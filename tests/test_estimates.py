"""Test recurrences, sketches and fitted models against brute-force references or holdout data."""

import json
import math
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from candlemill.analytics import clipping, landing, sectors, series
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
from candlemill.schema import BAR_FIELDS
from candlemill.sinks.parquet import Snapshot
from candlemill.sources.history import read_symbol_bars
from candlemill.sources.tables import read_table
from candlemill.sql import render_sql
from tests.compare import assert_same_rows, returns_by_symbol, run_sql
from tests.markets import (
    make_landed_row,
    listing_rows,
    read_rows,
    make_series_rows,
    weekdays,
    write_tables,
)

DAYS = weekdays(date(2024, 1, 1), 200)
SECTORS = ("energy", "mining", "retail")


@pytest.fixture(scope="module")
def sector_dir(tmp_path_factory):
    """Write 60 variable-length series, each correlated with one of three sectors, plus duplicates and a constant series."""
    rng = np.random.default_rng(0)
    sector_returns = rng.normal(size=(len(SECTORS), len(DAYS)))
    rows, listings = make_series_rows("FLAT", DAYS, [0.0] * 199), {}
    for i in range(60):
        symbol, start = f"S{i:02d}", rng.integers(120)
        returns = (sector_returns[i % 3] + rng.normal(size=len(DAYS))) * rng.uniform(
            0.5, 3
        )
        rows += make_series_rows(symbol, DAYS[start:], returns[start + 1 :])
        listings[symbol] = (symbol.lower(), None if i < 6 else SECTORS[i % 3])
    template_rows = [row for row in rows if row["symbol"] == "S00"]
    rows += [
        make_landed_row(f"COPY{i}", row["trade_date"], row["close_price"])
        for i in range(9)
        for row in template_rows
    ]
    return write_tables(
        tmp_path_factory.mktemp("sectors"),
        daily_bars=rows,
        listings=listing_rows(listings),
    )


def reference_similarities(data_dir):
    """Return the eligible symbols and the cosine similarity matrix of their mean-centred returns."""
    eligible = {
        s: r
        for s, r in returns_by_symbol(data_dir).items()
        if len(r) >= 30 and len(set(r.values())) > 1
    }
    days = sorted({day for returns in eligible.values() for day in returns})
    vectors = np.array(
        [[returns.get(day, np.nan) for day in days] for returns in eligible.values()]
    )
    vectors = np.nan_to_num(vectors - np.nanmean(vectors, axis=1, keepdims=True))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return list(eligible), vectors @ vectors.T


def test_exponential_averages_match_recurrences(spark, odd_dir):
    query = f"SELECT symbol, date, close_price, return_pct FROM ({render_sql('symbol_bars')}) ORDER BY ALL"
    expected = []
    for symbol, day, close, return_pct in run_sql(odd_dir, query)[1]:
        if return_pct is None:
            average, variance = close, None
        else:
            average = close * 2 / 15 + average * 13 / 15
            variance = (
                return_pct**2
                if variance is None
                else return_pct**2 / 4 + variance * 3 / 4
            )
        expected.append((symbol, day, average, variance and math.sqrt(variance)))
    assert_same_rows(series.exponential_averages(spark, odd_dir).collect(), expected)


def reference_clipped_stats(day, values):
    remaining, iterations = list(map(Fraction, values)), 0
    while len(remaining) > 1:
        mean, threshold = statistics.mean(remaining), 9 * statistics.variance(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= threshold]
        if inliers == remaining:
            break
        remaining, iterations = inliers, iterations + 1
    return (
        day,
        len(values),
        statistics.fmean(values),
        len(remaining),
        statistics.fmean(remaining),
        iterations,
    )


def test_sigma_clipping_converges_and_keeps_boundary_values(spark):
    rng = np.random.default_rng(0)
    normal_returns = list(rng.normal(size=60))
    boundary_cases = [
        [c] * 17 + [c + a, c - a]
        for c, a in rng.integers(1, 2**30, size=(150, 2)) / 2**27
    ]
    returns_by_date = dict(
        zip(
            DAYS,
            (
                [*normal_returns, 9, 80, -900],
                normal_returns[:15] + [500],
                [0.1] * 30,
                [0] * 29 + [1],
                [7],
                *boundary_cases,
            ),
        )
    )
    rows = [
        (day, float(value))
        for day, values in returns_by_date.items()
        for value in values
    ]
    actual_df = clipping.compute_clipped_means(
        spark.createDataFrame(rows, "date date, return_pct double")
    )
    assert_same_rows(
        actual_df.collect(),
        [reference_clipped_stats(*item) for item in returns_by_date.items()],
    )


def test_clipped_peer_mean_matches_reference_on_landed_bars(spark, sample_dir):
    returns_by_date = defaultdict(list)
    for returns in returns_by_symbol(sample_dir).values():
        for day, value in returns.items():
            returns_by_date[day].append(value)
    expected = [reference_clipped_stats(*item) for item in returns_by_date.items()]
    assert max(row[-1] for row in expected) > 1
    assert_same_rows(clipping.clipped_peer_mean(spark, sample_dir).collect(), expected)


def test_approx_quantiles_are_within_rank_error(spark, sample_dir):
    sector_by_symbol = {
        row["symbol"]: row["sector"] for row in read_rows(sample_dir, "listings")
    }
    groups = defaultdict(list)
    for symbol, returns in returns_by_symbol(sample_dir).items():
        for day, value in returns.items():
            groups[sector_by_symbol.get(symbol) or "unknown", day.year].append(value)
    rows = sectors.approx_return_quantiles(spark, sample_dir).collect()
    assert {(row.sector, row.year): row.observations for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        for name, probability in sectors.QUANTILES.items():
            ranks = (
                np.flatnonzero(np.sort(groups[row.sector, row.year]) == row[name]) + 1
            )
            assert (
                np.abs(ranks - probability * row.observations).min()
                <= 0.001 * row.observations + 1
            )


def test_incremental_coverage_approximates_exact_counts(spark, sample_dir, tmp_path):
    rows = read_rows(sample_dir, "daily_bars")
    cutoff = datetime(2025, 5, 21, 8, 10)
    source = tmp_path / "data"
    target = str(tmp_path / "out")
    landing.approx_landed_coverage(
        spark,
        write_tables(
            source, daily_bars=[row for row in rows if row["fetched_at"] < cutoff]
        ),
        target,
    )
    write_tables(
        source, daily_bars=[row for row in rows if row["fetched_at"] >= cutoff]
    )
    days = sorted(landing.approx_landed_coverage(spark, str(source), target).collect())
    assert sum(day.records for day in days) == len(rows)
    cumulative_keys = set()
    for day in days:
        daily_keys = {
            (row["symbol"], row["trade_date"])
            for row in rows
            if row["fetched_at"].date() == day.fetch_day
        }
        cumulative_keys |= daily_keys
        exact_counts = [
            count
            for keys in (daily_keys, cumulative_keys)
            for count in (len({symbol for symbol, _ in keys}), len(keys))
        ]
        assert list(day[2:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_coverage_counts_late_rows_late_duplicates_and_compacted_files_once(
    spark, tmp_path
):
    def append_and_get_coverage(rows):
        coverage_df = landing.approx_landed_coverage(
            spark, write_tables(tmp_path, daily_bars=rows), str(tmp_path / "out")
        )
        return [
            (day.records, day.symbols_so_far) for day in sorted(coverage_df.collect())
        ]

    initial_rows = [
        make_landed_row("A", DAYS[0], 1.0, datetime(2025, 6, 2)),
        make_landed_row("B", DAYS[0], 1.0, datetime(2025, 6, 9)),
    ]
    late_rows = [
        make_landed_row("C", DAYS[0], 1.0, datetime(2025, 6, 2), bar_id=1),
        initial_rows[0],
    ]
    assert append_and_get_coverage(initial_rows) == [(1, 1), (1, 2)]
    assert append_and_get_coverage(late_rows) == [(3, 2), (1, 3)]
    for file in (tmp_path / "daily_bars.parquet").iterdir():
        file.unlink()
    assert append_and_get_coverage(initial_rows + late_rows) == [(3, 2), (1, 3)]


@pytest.mark.parametrize("market", ["odd_dir", "sector_dir"])
def test_factor_matches_leading_eigenvector(spark, request, market):
    data_dir = request.getfixturevalue(market)
    symbols, similarities = reference_similarities(data_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(similarities)
    rows = {
        row.symbol: row
        for row in factor.leading_return_factor(spark, data_dir).collect()
    }
    assert rows.keys() == set(symbols)
    assert [rows[s].loading for s in symbols] == pytest.approx(
        eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()), abs=1e-6
    )
    assert rows[symbols[0]].explained_share == pytest.approx(
        eigenvalues[-1] / len(symbols)
    )


def test_factor_does_not_overflow_on_extreme_closes(spark, tmp_path):
    closes = [10.0 + i % 3 for i in range(40)] + [1e-300, 1e300, 5.0, 1e200]
    rows = [
        make_landed_row(symbol, day, close)
        for symbol in "AB"
        for day, close in zip(DAYS, closes)
    ]
    loadings = factor.leading_return_factor(
        spark, write_tables(tmp_path, daily_bars=rows)
    ).collect()
    assert [row.loading for row in loadings] == pytest.approx([math.sqrt(0.5)] * 2)


@pytest.mark.parametrize("tile_size", [peers.TILE_SIZE, 7])
def test_nearest_peers_have_high_recall(spark, sector_dir, tile_size):
    symbols, similarities = reference_similarities(sector_dir)
    exact = {
        (a, b): similarities[i, j].round(10)
        for i, a in enumerate(symbols)
        for j, b in enumerate(symbols)
        if i != j
    }
    ranked = {
        a: sorted((b for b in symbols if b != a), key=lambda b: (-exact[a, b], b))
        for a in symbols
    }
    expected_pairs = {(a, b) for a in symbols for b in ranked[a][:5] if exact[a, b] > 0}
    rows = sorted(
        peers.find_nearest_peers(
            read_symbol_bars(spark, sector_dir), recall=0.95, tile_size=tile_size
        ).collect()
    )
    assert len(expected_pairs & {(row.symbol, row.peer) for row in rows}) >= 0.9 * len(
        expected_pairs
    )
    assert [row.similarity for row in rows] == pytest.approx(
        [exact[row.symbol, row.peer] for row in rows]
    )
    for symbol in symbols:
        peer_rows = [row for row in rows if row.symbol == symbol]
        assert [row.position for row in peer_rows] == list(range(1, 6))
        assert [row.peer for row in peer_rows] == [
            peer for peer in ranked[symbol] if peer in {row.peer for row in peer_rows}
        ]


def test_nearest_peers_cover_all_eligible_symbols_over_twenty_year_history(
    spark, sample_dir
):
    symbols, similarities = reference_similarities(sample_dir)
    np.fill_diagonal(similarities, 0)
    expected_pairs = {
        (a, symbols[i])
        for a, row in zip(symbols, similarities)
        for i in np.argsort(-row)[:5]
        if row[i] > 1e-12
    }
    actual_pairs = set(
        peers.approx_nearest_peers(spark, sample_dir).select("symbol", "peer").collect()
    )
    assert len(expected_pairs & actual_pairs) >= 0.85 * len(expected_pairs) and {
        a for a, _ in actual_pairs
    } == {a for a, _ in expected_pairs}


def assert_minimum_variance(vectors, weights):
    """Assert that the variance is within 0.001% of the minimum, using a convexity bound, and return the volatility."""
    covariance = vectors @ vectors.T * (0.9 + 0.1 * np.eye(len(vectors)))
    variance = weights @ covariance @ weights
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert 2 * (covariance @ weights).min() - variance >= 0.99999 * variance
    return math.sqrt(variance)


@pytest.mark.parametrize("count", [1, 5, 600])
def test_min_variance_solver_is_optimal_across_symbol_counts_and_scales(count):
    rng = np.random.default_rng(count)
    vectors = (
        rng.normal(size=(count, 250)) + 3 * rng.normal(size=250)
    ) * 10 ** rng.uniform(-1, 2, (count, 1))
    norms = np.linalg.norm(vectors, axis=1)
    weights, volatility = portfolios.solve_min_variance(vectors / norms[:, None], norms)
    assert volatility == pytest.approx(assert_minimum_variance(vectors, weights))


@pytest.mark.parametrize("market", ["odd_dir", "sample_dir"])
def test_every_watchlist_gets_min_variance_weights(spark, request, market):
    data_dir = request.getfixturevalue(market)
    ((latest_date,),) = run_sql(
        data_dir, f"SELECT max(date) FROM ({render_sql('symbol_bars')})"
    )[1]
    vectors, counts = {}, {}
    for symbol, returns in returns_by_symbol(data_dir).items():
        trailing_returns = np.array(
            [
                returns.get(latest_date - timedelta(days=offset), np.nan)
                for offset in range(365)
            ]
        )
        if (count := np.isfinite(trailing_returns).sum()) >= 30 and np.nanmin(
            trailing_returns
        ) < np.nanmax(trailing_returns):
            vectors[symbol], counts[symbol] = (
                np.nan_to_num(trailing_returns - np.nanmean(trailing_returns))
                / math.sqrt(count - 1),
                count,
            )
    runs = sorted(
        read_rows(data_dir, "fetch_runs"),
        key=lambda run: (run["started_at"], run["run_id"]),
    )
    watchlists = {
        run["watchlist_id"]: sorted(vectors.keys() & set(run["tickers"]))
        for run in runs
    }

    actual = (
        portfolios.min_risk_portfolios(spark, data_dir)
        .toPandas()
        .sort_values("symbol")
        .groupby("watchlist_id")
    )
    assert {key: list(rows.symbol) for key, rows in actual} == {
        key: symbols for key, symbols in watchlists.items() if symbols
    }
    for _, rows in actual:
        portfolio_vectors = np.array([vectors[symbol] for symbol in rows.symbol])
        assert list(rows.observations) == [counts[symbol] for symbol in rows.symbol]
        assert list(rows.volatility) == pytest.approx(
            np.linalg.norm(portfolio_vectors, axis=1)
        )
        assert rows.portfolio_volatility.to_numpy() == pytest.approx(
            assert_minimum_variance(portfolio_vectors, rows.weight.to_numpy())
        )


def test_garch_fit_matches_grid_search_optimum(spark, odd_dir):
    def evaluate_garch(returns, alpha, beta):
        variance = long_run_variance = statistics.fmean(value**2 for value in returns)
        loss = 0
        for value in returns:
            loss += math.log(variance) + value**2 / variance
            variance = (
                (1 - alpha - beta) * long_run_variance
                + alpha * value**2
                + beta * variance
            )
        return loss / len(returns), math.sqrt(variance)

    eligible = {
        s: list(returns.values())
        for s, returns in returns_by_symbol(odd_dir).items()
        if len(returns) >= 100
    }
    rows = garch.volatility_model_per_symbol(spark, odd_dir).collect()
    assert rows and {row.symbol: row.observations for row in rows} == {
        s: len(r) for s, r in eligible.items()
    }
    for row in rows:
        returns = eligible[row.symbol]
        assert (row.loss, row.next_volatility) == pytest.approx(
            evaluate_garch(returns, row.alpha, row.beta)
        )
        assert row.loss == pytest.approx(
            min(
                evaluate_garch(returns, a / 20, b / 20)[0]
                for a in range(20)
                for b in range(20 - a)
            )
        )


def test_clustering_has_low_inertia_and_saves_model(spark, sample_dir, tmp_path):
    rows = clusters.behaviour_clusters(spark, sample_dir, str(tmp_path)).toPandas()
    returns = returns_by_symbol(sample_dir)
    assert list(rows.typical_move) == pytest.approx(
        [np.median(np.abs([*returns[s].values()])) for s in rows.symbol]
    )
    features = rows[clusters.FEATURES].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled[rows.cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert list(distances.argmin(axis=1)) == list(rows.cluster)
    assert distances.min(axis=1).sum() <= (scaled**2).sum() / 2
    (model_path,) = tmp_path.glob("model-*")
    assert len(PipelineModel.load(str(model_path)).stages[-1].clusterCenters()) == 6


def test_sector_inference_uses_only_labels_of_other_companies(
    spark, sector_dir, tmp_path
):
    predictions_df = sector_inference.infer_missing_sectors(
        spark, sector_dir, str(tmp_path)
    )
    assert sector_inference.compute_holdout_accuracy(predictions_df) >= 0.95
    inferred_df = (
        Snapshot(spark, tmp_path / "listings")
        .read()
        .where("sector_inferred")
        .select("symbol", "sector")
    )
    assert dict(inferred_df.collect()) == {
        f"S{i:02d}": SECTORS[i % 3] for i in range(6)
    }

    mislabelled_df = read_table(spark, sector_dir, "listings").selectExpr(
        "symbol", "company", "if(symbol = 'S30', 'its own', sector) AS sector"
    )
    new_predictions_df = sector_inference.predict_sectors(
        read_symbol_bars(spark, sector_dir), mislabelled_df
    )
    assert (
        new_predictions_df.where("symbol = 'S30'").first().predicted_sector == "energy"
    )


def test_volatility_forecast_beats_naive_baseline(spark, sample_dir, tmp_path):
    rows = (
        forecasts.volatility_forecast(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index(["symbol", "date"])
    )
    returns = returns_by_symbol(sample_dir)
    cutoff = max(
        max(symbol_returns) for symbol_returns in returns.values()
    ) - timedelta(days=90)
    expected = []
    for symbol, symbol_returns in returns.items():
        days, values = list(symbol_returns), list(symbol_returns.values())
        for i in (i for i in range(6, len(days) - 7) if days[i] > cutoff):
            stddevs = (
                np.std(values[start : start + 7], ddof=1) for start in (i - 6, i + 1)
            )
            expected.append((symbol, days[i], *map(float, stddevs)))
    assert_same_rows(
        rows[["current_volatility", "actual"]].reset_index().to_numpy().tolist(),
        expected,
    )

    errors = np.log1p(rows).sub(np.log1p(rows.actual), axis=0).abs().mean()
    assert errors.predicted <= 0.9 * errors.current_volatility
    (scores_path,) = tmp_path.glob("model-*/scores.json")
    assert json.loads(scores_path.read_text()) == pytest.approx(
        {"error": errors.predicted, "baseline_error": errors.current_volatility}
    )


def test_volatility_forecast_handles_high_volatility_without_lookahead_bias(
    spark, tmp_path
):
    returns = np.random.default_rng(0).normal(scale=20, size=(40, len(DAYS) - 1))
    rows = [
        row
        for i, symbol_returns in enumerate(returns)
        for row in make_series_rows(f"S{i}", DAYS, symbol_returns)
    ]
    altered_rows = [
        {**row, "close_price": 5.0} if row["trade_date"] > DAYS[170] else row
        for row in rows
    ]

    def run_forecast(name, landed_rows):
        bars_df = read_symbol_bars(
            spark, write_tables(tmp_path / name, daily_bars=landed_rows)
        )
        return forecasts.forecast_volatility(bars_df, str(tmp_path / name / "model"))

    original = run_forecast("real", rows)
    altered = run_forecast("altered", altered_rows)
    assert original.scores["error"] <= 0.8 * original.scores["baseline_error"]
    past_predictions = [
        f.rows.where(f.rows.date <= DAYS[170]).drop("actual").collect()
        for f in (original, altered)
    ]
    assert len(past_predictions[0]) > 1000
    assert_same_rows(*past_predictions)


def test_direction_forecast_learns_mean_reversion_without_lookahead_bias(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    shocks = rng.normal(size=(12, len(DAYS)))
    mean_reverting_returns = shocks[:, 1:] - 0.7 * shocks[:, :-1]
    rows = [
        row
        for i, symbol_returns in enumerate(mean_reverting_returns)
        for row in make_series_rows(f"S{i}", DAYS, symbol_returns)
    ]
    altered_rows = [
        {**row, "close_price": 5.0} if row["trade_date"] > DAYS[170] else row
        for row in rows
    ]

    def run_forecast(name, landed_rows):
        bars_df = read_symbol_bars(
            spark, write_tables(tmp_path / name, daily_bars=landed_rows), BAR_FIELDS
        )
        return forecasts.forecast_direction(bars_df, str(tmp_path / name / "model"))

    original = run_forecast("real", rows)
    altered = run_forecast("altered", altered_rows)
    holdout = original.rows.toPandas()
    positive_scores, negative_scores = (
        holdout.probability[holdout.went_up == label].to_numpy()
        for label in (True, False)
    )
    auc = (positive_scores[:, None] > negative_scores).mean()
    log_loss = -np.log([*positive_scores, *(1 - negative_scores)]).mean()
    assert auc > 0.65 and log_loss < 0.66
    assert original.scores == pytest.approx(
        {"area_under_curve": auc, "log_loss": log_loss}, abs=1e-3
    )
    past_predictions = [
        f.rows.where(f.rows.date <= DAYS[170]).drop("went_up").collect()
        for f in (original, altered)
    ]
    assert len(past_predictions[0]) > 300
    assert_same_rows(*past_predictions)


def test_price_spike_has_highest_anomaly_score(spark, sector_dir, tmp_path):
    rows = read_rows(sector_dir, "daily_bars")
    original_row = next(
        row for row in rows if (row["symbol"], row["trade_date"]) == ("S10", DAYS[150])
    )
    spike_row = make_landed_row(
        "S10", DAYS[150], original_row["close_price"] * 100, datetime(2025, 6, 9)
    )
    source = write_tables(
        tmp_path,
        daily_bars=[*rows, spike_row],
        listings=read_rows(sector_dir, "listings"),
    )
    scores = sorted(
        suspect_bars.suspect_bar_scores(spark, source).collect(),
        key=lambda row: -row.score,
    )
    assert (scores[0].company, scores[0].date, scores[0].reason, scores[0].suspect) == (
        "s10",
        DAYS[150],
        "spike",
        True,
    )
    assert sum(row.suspect for row in scores) < len(scores) / 200


@pytest.mark.parametrize(
    "job",
    [
        clipping.clipped_peer_mean,
        clusters.behaviour_clusters,
        factor.leading_return_factor,
        forecasts.next_bar_direction,
        forecasts.volatility_forecast,
        garch.volatility_model_per_symbol,
        peers.approx_nearest_peers,
        sector_inference.infer_missing_sectors,
    ],
    ids=lambda job: job.__name__,
)
def test_insufficient_history_returns_no_rows(spark, tmp_path, job):
    source = write_tables(
        tmp_path,
        daily_bars=[make_landed_row("A", DAYS[0], 1.0)],
        listings=listing_rows({"A": ("a", None)}),
    )
    assert job(spark, source).collect() == []
