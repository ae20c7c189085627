"""Tests for the Bloom filter that prefilters rows before a join."""

import pytest

from candlemill.llm import key_filter
from tests.compare import get_physical_plan


@pytest.mark.parametrize(
    "max_words, most_doubtful", [(key_filter.MAX_WORDS, 1200), (2, 10_000)]
)
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, monkeypatch, no_broadcasts, max_words, most_doubtful
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    df = spark.range(10_000).selectExpr("nullif(id, 7) AS key", "'payload' AS text")
    splits = key_filter.split_by_bloom_filter(
        df, spark.range(0, 10_000, 10).toDF("key"), "key"
    )
    candidate_keys, absent_keys = (
        {row.key for row in split.collect()} for split in splits
    )
    assert (
        set(range(0, 10_000, 10)) <= candidate_keys
        and len(candidate_keys) <= most_doubtful
    )
    assert (
        len(candidate_keys) + len(absent_keys)
        == len(candidate_keys | absent_keys)
        == 10_000
    )
    assert "SortMergeJoin" not in get_physical_plan(splits[1])
