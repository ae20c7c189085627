"""Test that the operators for skewed keys and long series match their naive equivalents."""

import random
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlemill.analytics.as_of import get_as_of_closes
from candlemill.analytics.correlations import get_watchlist_pairs
from candlemill.analytics.landing import build_close_history
from candlemill.functions.windows import trailing_frame
from candlemill.operators.bars import normalise_columns
from candlemill.operators.blocks import BlockPartitioner, drop_overlap_rows
from candlemill.operators.components import find_connected_components
from candlemill.operators.keys import fits_broadcast, skew_aware_join
from candlemill.operators.metrics import with_global_previous_close
from candlemill.operators.reshape import group_flat_columns, unstack_symbols
from candlemill.operators.rolling import (
    rolling_max,
    rolling_min,
    rolling_sum,
    with_rolling,
)
from candlemill.plans.transform import compute_series_metrics
from candlemill.sources.frames import listings_from_mapping
from candlemill.sources.history import read_company_bars
from candlemill.sources.tables import read_table
from candlemill.workspace import stage_as_parquet
from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(0, 300, 1, 5).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, nullif(id % 7, 3))")
    )
    lookup_df = spark.range(5).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("value")
    )
    joined_df = skew_aware_join(df, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ), "the table is shuffled, not broadcast"
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def skewed(spark, setting):
    """Return a DataFrame with half its rows on one key, using 16 shuffle partitions with AQE and auto-broadcast disabled."""
    setting("spark.sql.shuffle.partitions", "16")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    return spark.range(0, 32_000, 1, 16).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id % 1000)")
    )


def test_salted_join_distributes_hot_key_from_single_partition(spark, skewed):
    assert (
        largest_partition_fraction(
            skew_aware_join(
                stage_as_parquet(skewed.coalesce(1)),
                spark.range(1000).toDF("key"),
                ["key"],
            )
        )
        < 0.25
    )


def test_salted_join_allows_predicate_pushdown(spark, skewed):
    joined_df = skew_aware_join(
        stage_as_parquet(skewed), spark.range(1000).toDF("key"), ["key"]
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(id,50\)",
        get_physical_plan(joined_df.filter("id < 50")),
    )


def test_blocks_are_balanced_with_low_overlap_and_one_shuffle(skewed):
    partitioner = BlockPartitioner(["key"], ["id"])
    lagged_df = partitioner.split(skewed, 16, lead_in=2).withColumn(
        "earlier", F.lag("id", 2).over(partitioner.window)
    )
    assert (
        largest_partition_fraction(lagged_df) < 0.1
        and lagged_df.count() < 1.03 * skewed.count()
    )
    assert (
        len(
            re.findall(r"^\(\d+\) Exchange", get_physical_plan(lagged_df), re.MULTILINE)
        )
        == 1
    )
    expected_df = skewed.withColumn(
        "earlier", F.lag("id", 2).over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        drop_overlap_rows(lagged_df).select(*expected_df.columns).collect(),
        expected_df.collect(),
    )


def test_exploded_table_with_underestimated_size_is_not_broadcast(spark):
    df = spark.range(100_000)
    assert fits_broadcast(df)
    assert not fits_broadcast(df.select(F.explode(F.array_repeat("id", 20))))


@pytest.mark.parametrize("blocks", [1, 150])
def test_series_metrics_are_independent_of_block_count(spark, odd_dir, blocks):
    events_df = read_table(spark, odd_dir, "events")
    metrics_df = compute_series_metrics(
        events_df, "event_type", "ts", "value", ["event_id"], blocks=blocks
    )
    assert_matches_sql(metrics_df, odd_dir, "long_series_metrics")


def test_global_lag_is_independent_of_block_count(spark, odd_dir):
    lagged_df = with_global_previous_close(
        read_company_bars(spark, odd_dir, ["symbol", "close_price"]), blocks=20_000
    )
    assert_matches_sql(
        lagged_df.select("date", "company", "previous_close"),
        odd_dir,
        "previous_close_global",
    )


def test_as_of_closes_and_revision_history_are_independent_of_block_count(
    spark, odd_dir
):
    landed_df = read_table(spark, odd_dir, "daily_bars")
    runs_df = read_table(spark, odd_dir, "fetch_runs")
    assert_matches_sql(
        get_as_of_closes(landed_df, runs_df, blocks=60), odd_dir, "close_known_at_run"
    )
    assert_matches_sql(
        build_close_history(landed_df, blocks=90), odd_dir, "bar_revision_history"
    )


def test_rolling_aggregates_match_native_window_frames(spark):
    df = spark.range(120).withColumn(
        "x", F.expr("if(id % 11 < 3, NULL, double(id * id % 37))")
    )
    window = Window.orderBy("id")
    sizes = (1, 2, 9, 14, 200)
    rolling_aggs = {
        f"{agg_fn.__name__}_{n}": agg_fn("x", n)
        for agg_fn in (rolling_sum, rolling_max, rolling_min)
        for n in sizes
    }
    frames = [trailing_frame(window, size) for size in sizes]
    native_aggs = [
        *(F.zeroifnull(F.sum("x").over(frame)) for frame in frames),
        *(agg_fn("x").over(frame) for agg_fn in (F.max, F.min) for frame in frames),
    ]
    assert_same_rows(
        with_rolling(df, window, rolling_aggs).collect(),
        df.select("*", *native_aggs).collect(),
    )


@pytest.mark.parametrize("edges_per_task", [2, 1000])
def test_connected_components_resolve_long_chains_across_tasks(
    spark, setting, edges_per_task
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    nodes = random.Random(0).sample(range(1000), 90)
    chain, star = nodes[:60], nodes[60:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        (chain[1], chain[0]),
    ]
    random.Random(1).shuffle(edges)
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a int, b int"), edges_per_task
    )
    expected = {
        node: min(component)
        for component in (chain, star)
        for node in component
        if node != min(component)
    }
    assert dict(components_df.collect()) == expected


def test_long_watchlists_produce_each_pair_once(spark):
    tickers = [f"S{i:02d}" for i in range(70)]
    watchlists = [
        (1, tickers),
        (1, tickers),
        (2, ["S69", None, "S00", "S69"]),
        (3, ["S01"]),
        (4, []),
    ]
    pairs_df = get_watchlist_pairs(
        spark.createDataFrame(watchlists, "watchlist_id bigint, tickers array<string>")
    )
    expected = [
        (a, b, 1 + ((a, b) == ("S00", "S69")))
        for a in tickers
        for b in tickers
        if a < b
    ]
    assert_same_rows(pairs_df.collect(), expected)


def test_source_columns_are_normalised(spark):
    download_df = spark.createDataFrame(
        [("x", 1, 2, 3)], ["Ticker", " Close", "VOLUME", "Stock Splits"]
    )
    assert normalise_columns(download_df).dtypes == [
        ("ticker", "string"),
        ("close_price", "double"),
        ("volume", "double"),
        ("stock_splits", "double"),
    ]


def test_unstacks_flat_symbol_columns(spark):
    day = date(2024, 1, 2)
    schema = "download_id int, trade_date date, `b.b_Close` int, `b.b_Volume` int, C_D_Open double, E_Close double"
    flat_df = spark.createDataFrame([(1, day, 5, 70, 2.5, None)], schema)
    unstacked_df = unstack_symbols(
        group_flat_columns(flat_df), listings_from_mapping(spark, {"B.B": "bees"})
    )
    assert_same_rows(
        unstacked_df.collect(),
        [
            (1, day, "B.B", "bees", None, None, None, 5.0, 70.0),
            (1, day, "C_D", None, 2.5, None, None, None, None),
        ],
    )


def test_unstack_rejects_input_without_symbol_columns(spark):
    with pytest.raises(ValueError, match="no symbol columns"):
        unstack_symbols(spark.range(1), listings_from_mapping(spark, {}))
