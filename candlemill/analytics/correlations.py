"""Return correlations between symbols that are requested together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.numbers import correlation
from candlemill.operators.bars import MIN_RETURNS, compute_returns
from candlemill.operators.components import find_connected_components
from candlemill.operators.keys import skew_aware_join
from candlemill.operators.requests import collect_distinct_tickers
from candlemill.sources.history import read_symbol_bars
from candlemill.sources.tables import read_table
from candlemill.workspace import stage_as_parquet

# Left-side symbols per slice. Slicing lets pair generation for a long ticker list run across multiple tasks.
_SLICE_SIZE = 32


def get_watchlist_pairs(runs: DataFrame) -> DataFrame:
    """Return the symbol pairs that share a ticker list, with the number of ``watchlists`` containing both.

    Repeated requests for the same list are deduplicated before pairs are generated.
    """
    watchlists = runs.select(
        "watchlist_id", collect_distinct_tickers().alias("symbols")
    ).filter(F.size("symbols") > 1)
    num_symbols = F.size("symbols")
    slices = watchlists.withColumn(
        "start", F.explode(F.sequence(F.lit(1), num_symbols - 1, F.lit(_SLICE_SIZE)))
    ).distinct()
    left_indices = slices.withColumn(
        "at",
        F.explode(
            F.sequence(
                "start", F.least(F.col("start") + _SLICE_SIZE - 1, num_symbols - 1)
            )
        ),
    )
    pairs = left_indices.select(
        "watchlist_id",
        F.element_at("symbols", F.col("at")).alias("symbol_a"),
        F.explode(F.slice("symbols", F.col("at") + 1, num_symbols)).alias("symbol_b"),
    )
    return pairs.groupBy("symbol_a", "symbol_b").agg(
        F.count_distinct("watchlist_id").alias("watchlists")
    )


def correlate_pairs(
    bars: DataFrame, pairs: DataFrame, min_days: int = MIN_RETURNS
) -> DataFrame:
    """Add ``common_days`` and the return ``correlation``, keeping pairs with at least ``min_days`` in common."""
    # Pack returns into one map per quarter, so the joins shuffle far fewer rows than a join on date would.
    quarterly_maps = stage_as_parquet(
        compute_returns(bars)
        .groupBy("symbol", (F.year("date") * 4 + F.quarter("date")).alias("quarter"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("date", "return_pct"))).alias(
                "returns"
            )
        )
    )
    # A symbol in many pairs is a hot key, so both joins distribute its rows across tasks by the other symbol.
    returns_a, returns_b = (
        quarterly_maps.toDF(f"symbol_{side}", "quarter", f"returns_{side}")
        for side in "ab"
    )
    with_returns_a = skew_aware_join(
        stage_as_parquet(pairs), returns_a, ["symbol_a"], spread_by=["symbol_b"]
    )
    return (
        skew_aware_join(
            with_returns_a, returns_b, ["symbol_b", "quarter"], spread_by=["symbol_a"]
        )
        .select(*pairs.columns, "returns_b", F.explode("returns_a").alias("date", "a"))
        .withColumn("b", F.try_element_at("returns_b", F.col("date")))
        .filter(F.col("b").isNotNull())
        .groupBy(*pairs.columns)
        .agg(
            F.count("*").alias("common_days"),
            correlation("a", "b").alias("correlation"),
        )
        .filter(F.col("common_days") >= min_days)
    )


def find_peer_groups(
    bars: DataFrame, pairs: DataFrame, min_correlation: float = 0.5
) -> DataFrame:
    """Group symbols into connected components of strongly correlated pairs, each labelled by its smallest symbol."""
    edges = correlate_pairs(bars, pairs.select("symbol_a", "symbol_b")).filter(
        F.col("correlation") >= min_correlation
    )
    non_root_members = find_connected_components(
        edges.select("symbol_a", "symbol_b")
    ).toDF("symbol", "group_symbol")
    group_sizes = non_root_members.groupBy("group_symbol").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = bars.select("symbol").distinct().join(non_root_members, "symbol", "left")
    labelled = members.withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
    return (
        skew_aware_join(labelled, group_sizes, ["group_symbol"], "left")
        .fillna(1)
        .select("symbol", "group_symbol", "group_size")
    )


def watchlist_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation for every pair of symbols requested in the same run.

    This shows whether a watchlist's tickers behave as peers. A pair needs returns on at least 30 common dates, and
    its correlation is null if either symbol's returns are constant over those dates.
    """
    pairs = get_watchlist_pairs(read_table(spark, data_dir, "fetch_runs"))
    return correlate_pairs(read_symbol_bars(spark, data_dir), pairs)


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive peer groups from return correlations rather than from the listings.

    Two symbols in the same ticker list are connected if their return correlation is at least 0.5. Each symbol is
    returned with the size of its connected component and the component's smallest symbol as the group label.
    """
    return find_peer_groups(
        read_symbol_bars(spark, data_dir),
        get_watchlist_pairs(read_table(spark, data_dir, "fetch_runs")),
    )
