"""Bloom filtering that keeps non-matching rows out of a join's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.keys import unique_column_name

# The filter is broadcast, so it is capped at this many 64-bit words regardless of the number of keys.
MAX_WORDS = 2**21

_KEYS_PER_WORD = 3
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``table`` and definite non-matches.

    Uses a blocked Bloom filter. Beyond roughly ten million keys the false positive rate grows, which affects
    performance but not correctness. The key must have the same type on both sides, and ``table`` is read twice.
    """
    n_words = min(table.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
    word_col = unique_column_name("word", df)
    bits_col = unique_column_name("bits", df)

    def hash_to_bit(seed: int) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.pmod(F.hash(key, F.lit(seed)), F.lit(64)),
        )

    word_index = F.pmod(F.xxhash64(key), F.lit(n_words))
    bit_mask = hash_to_bit(0)
    for seed in range(1, _BITS_PER_KEY):
        bit_mask = bit_mask.bitwiseOR(hash_to_bit(seed))
    bloom_filter = table.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col(word_col), "left")
    may_match = F.col(bits_col).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.filter(may_match).drop(word_col, bits_col), probed.filter(
        ~may_match
    ).drop(word_col, bits_col)
