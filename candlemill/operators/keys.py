"""Deduplication and joins for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from candlemill.schema import quoted
from candlemill.session import get_shuffle_partitions

BROADCAST_ROWS = 1_000_000

# Spark estimates sizes from compressed files. In memory, a table can be larger by up to roughly this factor.
_EXPANSION = 50

_MIN_ROWS_PER_SALT = 100


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with existing columns, regardless of their case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, plus ``extra_aggs`` computed over all of the key's rows.

    Using an aggregation instead of a window means each task shuffles one row per key, regardless of the
    number of duplicates.
    """
    value_cols = [
        name for name in df.columns if name not in (*keys, *order_cols, *extra_aggs)
    ]
    latest_row = F.max(F.struct(*order_cols, *value_cols)).alias("_last")
    aggregated_df = df.groupBy(*keys).agg(
        latest_row, *(aggregate.alias(name) for name, aggregate in extra_aggs.items())
    )
    return aggregated_df.select(*keys, "_last.*", *extra_aggs)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``. One that comes near is also counted."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes * _EXPANSION <= threshold or (
        estimated_bytes <= threshold and df.count() <= BROADCAST_ROWS
    )


def _find_skewed_keys(df: DataFrame, key_hash: Column) -> list[tuple[int, int]]:
    """Return the hash and salt count of each skewed key. There are fewer such keys than shuffle partitions."""
    key_counts = df.groupBy(key_hash.alias("key")).agg(F.count("*").alias("rows"))
    row_fraction = F.col("rows") / key_counts.agg(F.sum("rows")).scalar()
    num_salts = F.ceil(
        F.least(
            row_fraction * get_shuffle_partitions(df.sparkSession),
            F.col("rows") / _MIN_ROWS_PER_SALT,
        )
    )
    return (
        key_counts.select("key", num_salts.alias("salts"))
        .filter(F.col("salts") > 1)
        .collect()
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a skewed DataFrame to an unskewed lookup table, using an inner, left, semi or anti join.

    ``lookup_df`` is broadcast if it fits. Otherwise the keys of ``df`` are counted first, so filter it beforehand
    and stage it if it is expensive. Each skewed key is then salted in proportion to its row count, using a hash of
    ``spread_by`` (default: all atomic columns). Only the lookup rows of skewed keys are replicated, once per salt.
    """
    on = list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), on, how)
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in df.select(*on).schema)
    )
    skewed_keys = _find_skewed_keys(df, key_hash)
    if not skewed_keys:
        return df.join(lookup_df, on, how)
    hash_col, num_salts_col, salt_col = (
        unique_column_name(name, df, lookup_df) for name in ("hashed", "salts", "salt")
    )
    values_sql = ", ".join(f"({key}L, {count})" for key, count in skewed_keys)
    skewed_keys_df = F.broadcast(
        df.sparkSession.sql(f"VALUES {values_sql}").toDF(hash_col, num_salts_col)
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))

    def add_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            side_df.join(skewed_keys_df, key_hash == F.col(hash_col), "left")
            .withColumn(salt_col, salt_expr)
            .drop(hash_col, num_salts_col)
        )

    atomic_cols = (
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    )
    salted_df = add_salt(
        df, F.pmod(F.hash(*on, *(spread_by or atomic_cols)), num_salts)
    )
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)
