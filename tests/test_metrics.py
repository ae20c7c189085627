"""Test the twelve metrics against hand-calculated values, along with the underlying arithmetic."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlemill.functions.numbers import round_cents
from candlemill.operators.metrics import Windows, add_metrics
from candlemill.operators.rolling import with_rounded_mean
from candlemill.plans.transform import transform_landed
from candlemill.schema import (
    BAR_FIELDS,
    CORPORATE_ACTIONS,
    METRICS,
    METRIC_TABLE_COLUMNS,
)
from candlemill.sources.tables import read_table
from tests.compare import assert_same_rows

BARS = (
    (date(2024, 1, 2), "aa", 10.0, 11.0, 9.5, 10.5, 100.0),
    (date(2024, 1, 2), "bb", 50.0, 52.0, 49.0, 51.0, 1000.0),
    (date(2024, 1, 3), "aa", 10.6, 12.0, 10.0, 11.55, 300.0),
    (date(2024, 1, 3), "bb", 51.0, 51.5, 48.0, 48.45, 0.0),
    (date(2024, 1, 4), "aa", 11.0, 11.0, 0.0, 11.0, 200.0),
    (date(2024, 1, 4), "bb", 48.0, 48.0, 48.0, None, 500.0),
    (date(2024, 1, 5), "aa", 11.0, 13.0, 10.8, 12.375, 0.0),
    (date(2024, 1, 5), "bb", 49.0, 53.0, 49.0, 52.0, 500.0),
)

# Ordered by date and company, excluding the bar with a null close. 11.025 and 49.725 are rounding ties; one low is zero.
EXPECTED = {
    "previous_close": [None, None, 10.5, 51.0, 11.55, 11.0, 48.45],
    "daily_return_pct": [None, None, 10.0, -5.0, -4.76, 12.5, 7.33],
    "daily_range": [1.5, 3.0, 2.0, 3.5, 11.0, 2.2, 4.0],
    "daily_range_pct": [15.79, 6.12, 20.0, 7.29, None, 20.37, 8.16],
    "gap_pct": [None, None, 0.95, 0.0, -4.76, 0.0, 1.14],
    "mov_avg_14d": [10.5, 51.0, 11.03, 49.73, 11.02, 11.36, 50.48],
    "volatility_7d": [None, None, None, None, 10.44, 9.33, 8.72],
    "avg_volume_7d": [100.0, 1000.0, 200.0, 500.0, 200.0, 150.0, 500.0],
    "volume_ratio": [1.0, 1.0, 1.5, 0.0, 1.0, 0.0, 1.0],
    "sector_avg_return": [None, None, 2.5, 2.5, -4.76, 9.915, 9.915],
    "relative_performance": [None, None, 7.5, -7.5, 0.0, 2.59, -2.58],
    "cumulative_return": [0.0, 0.0, 10.0, -5.0, 4.76, 17.86, 1.96],
}
EXPECTED_WITH_GLOBAL_LAG = {
    **EXPECTED,
    "previous_close": [None, 10.5, 51.0, 11.55, 48.45, 11.0, 12.375],
    "daily_return_pct": [None, 385.71, -77.35, 319.48, -77.3, 12.5, 320.2],
    "gap_pct": [None, 376.19, -79.22, 341.56, -77.3, 0.0, 295.96],
    "volatility_7d": [None, None, None, 46.83, 0.04, 51.86, 38.03],
    "sector_avg_return": [385.71, 385.71, 121.065, 121.065, -77.3, 166.35, 166.35],
    "relative_performance": [None, 0.0, -198.42, 198.42, 0.0, -153.85, 153.85],
}


@pytest.fixture(scope="module")
def bars(spark):
    fields = ", ".join(f"{name} double" for name in BAR_FIELDS)
    return spark.createDataFrame(BARS[::-1], f"date date, company string, {fields}")


def collect_columns(df, columns=METRICS):
    rows = sorted(df.collect())
    return {name: [row[name] for row in rows] for name in columns}


def to_cents(value):
    return float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_metrics_match_expected_values(bars, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    metrics_df = add_metrics(bars)
    assert metrics_df.columns == list(METRIC_TABLE_COLUMNS)
    assert collect_columns(metrics_df) == EXPECTED


def test_global_lag_metrics_match_expected_values(bars):
    assert (
        collect_columns(add_metrics(bars, global_lag=True)) == EXPECTED_WITH_GLOBAL_LAG
    )


def test_entity_and_window_sizes_are_configurable(bars):
    closes_df = bars.select("date", F.col("company").alias("fund"), "close_price")
    metrics_df = add_metrics(
        closes_df, entity="fund", windows=Windows(average=2, volatility=2, volume=3)
    )
    assert collect_columns(
        metrics_df, ["mov_avg_2d", "volatility_2d", "avg_volume_3d"]
    ) == {
        "mov_avg_2d": [10.5, 51.0, 11.03, 49.73, 11.28, 11.69, 50.23],
        "volatility_2d": [None, None, None, None, 10.44, 12.2, 8.72],
        "avg_volume_3d": [None] * 7,
    }


def test_rejects_zero_window_size(bars):
    with pytest.raises(ValueError, match="at least one row"):
        add_metrics(bars, windows=Windows(average=0))


def test_dividends_and_splits_are_optional(spark, odd_dir):
    landed_df = read_table(spark, odd_dir, "daily_bars")
    listings_df = read_table(spark, odd_dir, "listings")
    actual_df = transform_landed(landed_df.drop(*CORPORATE_ACTIONS), listings_df)
    assert_same_rows(
        actual_df.collect(),
        transform_landed(landed_df, listings_df).drop(*CORPORATE_ACTIONS).collect(),
    )


def test_round_cents_matches_decimal_half_up(spark):
    rng = random.Random(0)
    ties = [rng.randrange(-(10**9), 10**9, 5) / 1000 for _ in range(2000)]
    near_ties = [
        math.nextafter(value, rng.choice((-math.inf, math.inf))) for value in ties
    ]
    values = [
        *ties,
        *near_ties,
        1.005,
        284.405,
        57.904999999999994,
        -0.004,
        123456789012.345,
        5e-324,
    ]
    rounded_df = spark.createDataFrame(
        [(value,) for value in values], "x double"
    ).select("x", round_cents(F.col("x")))
    assert [
        (value, actual)
        for value, actual in rounded_df.collect()
        if actual != to_cents(value)
    ] == []


def test_rolling_mean_uses_decimal_summation(spark):
    rng = random.Random(0)
    values = [
        None if rng.random() < 0.2 else rng.randrange(-100, 90000) / 100
        for _ in range(1500)
    ]
    values[700:704] = [1e15, 0.07, -1e15, 0.03]
    df = spark.createDataFrame(enumerate(values), "at int, x double")
    means_df = with_rounded_mean(df, "mean", "x", Window.orderBy("at"), 4)

    def compute_expected_mean(i):
        frame = [
            Decimal(repr(value))
            for value in values[max(i - 3, 0) : i + 1]
            if value is not None
        ]
        return to_cents(float(sum(frame)) / len(frame)) if frame else None

    assert [row.mean for row in sorted(means_df.collect())] == [
        compute_expected_mean(i) for i in range(len(values))
    ]


def test_metrics_handle_values_outside_decimal_range(spark):
    closes = [
        (date(2024, 1, 1 + i), "aa", close)
        for i, close in enumerate((1e30, 3e30, 1e-300, 1e300))
    ]
    metrics_df = add_metrics(
        spark.createDataFrame(closes, "date date, company string, close_price double")
    )
    assert collect_columns(metrics_df, ["mov_avg_14d"])["mov_avg_14d"] == pytest.approx(
        [1e30, 2e30, 4e30 / 3, 2.5e299]
    )
