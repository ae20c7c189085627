"""Balanced, stable shard assignment using a consistent hashing lookup table.

The table is populated as in Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016).
Each shard has its own permutation of the slots and claims its next free slot in round-robin order. Slot counts
differ by at most one, and adding or removing a shard reassigns few slots among the other shards.
"""

import math
from collections.abc import Iterable

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.keys import unique_column_name

TABLE_SIZE = 65_537

# The table is broadcast, so its size is capped. This is enough to balance 40,000 shards to within 1%.
MAX_TABLE_SIZE = 2**22


def build_slot_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table. Order and duplicates in ``shards`` are ignored.

    ``size`` must be prime, so that every stride visits all slots, and should be at least 100 times the number of
    shards. Keep it fixed when the shards change: a different size reassigns nearly every row.
    """
    shards = sorted(set(shards))
    if not 1 <= len(shards) <= size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"need at least one shard, a slot for each, and at most {MAX_TABLE_SIZE} slots"
        )
    if size < 2 or any(size % factor == 0 for factor in range(2, math.isqrt(size) + 1)):
        raise ValueError(f"the table size must be prime, not {size}")
    next_slots = [
        xxhash.xxh64_intdigest(b"%d" % shard, seed=1) % size for shard in shards
    ]
    strides = [
        xxhash.xxh64_intdigest(b"%d" % shard, seed=2) % (size - 1) + 1
        for shard in shards
    ]
    table = [None] * size
    for num_filled in range(size):
        shard_idx = num_filled % len(shards)
        while table[next_slots[shard_idx]] is not None:
            next_slots[shard_idx] = (next_slots[shard_idx] + strides[shard_idx]) % size
        table[next_slots[shard_idx]] = shards[shard_idx]
    return table


def assign_shards(
    df: DataFrame, shards: Iterable[int], key: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on the key cast to a string, so equal keys share a shard, as do all null keys.
    Other columns, including texts of any length, pass through unchanged. Empty input returns an empty DataFrame.
    """
    slot_col = unique_column_name("slot", df)
    shard_col = unique_column_name("shard", df)
    table = pa.table(
        {
            slot_col: range(size),
            shard_col: pa.array(build_slot_table(shards, size), pa.int32()),
        }
    )
    hashed_df = df.withColumn(
        slot_col, F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size))
    )
    sharded_df = hashed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(table)), slot_col, "left"
    )
    return sharded_df.withColumns(
        {"slot": F.col(slot_col), "shard": F.col(shard_col)}
    ).drop(slot_col, shard_col)


def write_shards(sharded_df: DataFrame, target: str) -> DataFrame:
    """Write the rows to a new Parquet table partitioned by ``shard``, and return that table.

    Spark splits a large shard across several tasks and files. Fails if ``target`` already exists.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        target, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(target)
