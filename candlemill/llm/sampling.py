"""Bounded-size sampling for fitting models and indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DRAWS = 2**52


def bounded_sample(df: DataFrame, key: Column, size: int, total_rows: int) -> DataFrame:
    """Deterministically sample at most ``size`` distinct rows out of ``total_rows``, using a hash of ``key``.

    Rows are first filtered map-side to about twice ``size``, so the rest are never shuffled.
    """
    candidates = df.filter(
        F.pmod(F.xxhash64(key), F.lit(_DRAWS))
        < _DRAWS * 2 * size // max(total_rows, 2 * size)
    )
    return candidates.distinct().orderBy(F.xxhash64(key, F.lit(1))).limit(size)
