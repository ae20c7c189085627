"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest

from candlemill.analytics import market, series
from candlemill.plans import daily_loads, steps, transform
from candlemill.sources.tables import read_table
from tests.compare import get_physical_plan


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_landed_rows_are_aggregated_before_first_shuffle(spark, odd_dir):
    operators = get_plan_operators(steps.previous_close(spark, odd_dir))
    assert operators.index("SortAggregate") < operators.index("Exchange")
    assert operators.count("Exchange") == 2


def test_transform_scans_and_shuffles_by_company_once_without_date_partitioned_window(
    spark, odd_dir
):
    metrics_df = transform.full_metrics(spark, odd_dir)
    metrics_df.collect()
    final_plan = get_physical_plan(metrics_df).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("Scan parquet") == 2
    ), "one scan for the landed rows and one for the listings"
    exchange_ids = re.findall(r"(?:Reused)?Exchange \((\d+)\)", final_plan)
    exchange_args = [
        re.search(
            rf"^\({exchange_id}\) .*\n.*\n(.*)",
            get_physical_plan(metrics_df),
            re.MULTILINE,
        )[1]
        for exchange_id in exchange_ids
    ]
    assert (
        sum(
            bool(re.search(r"hashpartitioning\(company#\d+, \d", args))
            for args in exchange_args
        )
        == 1
    )
    assert not re.search(r"windowspecdefinition\(date", get_physical_plan(metrics_df))


def test_filters_are_pushed_down_when_listings_are_too_large_to_broadcast(
    spark, sample_dir, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "64")
    loadable_df = daily_loads.get_loadable_rows(
        *(read_table(spark, sample_dir, name) for name in ("daily_bars", "listings"))
    )
    plan = get_physical_plan(
        daily_loads.get_rows_for_days(loadable_df, [date(2025, 6, 2), date(2025, 6, 4)])
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert (
        "_salt" in plan
        and "LessThan(fetched_at" in pushed_filters
        and "GreaterThan(close_price" in pushed_filters
    )


def test_top_movers_apply_partial_limit_before_shuffle_by_date(spark, odd_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(market.top_movers(spark, odd_dir)),
    )
