"""Tests for water-filling against a reference implementation, and for sampled sizes against their targets."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from candlemill.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    explode_repeats,
    water_fill,
    with_repeats,
)
from candlemill.llm.queries import source_mix, plan_word_mix
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def compute_expected_targets(sizes, weights, epochs=1.5, max_epochs=2):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        level = (epochs * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        limits = {source: max_epochs * sizes[source] for source in uncapped}
        over_limit = {
            source: limit
            for source, limit in limits.items()
            if level * weights[source] > limit
        }
        if not over_limit:
            return capped | {source: level * weights[source] for source in uncapped}
        capped |= over_limit
    return capped


def test_query_samples_each_source_within_half_a_document_of_target(
    spark, sample_dir, sample_documents
):
    result = source_mix(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    by_source, sizes = defaultdict(list), Counter()
    for row in result.collect():
        by_source[row.source].append(row)
    for doc in sample_documents:
        sizes[doc["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"]))
    targets = compute_expected_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    assert sum(map(len, by_source.values())) == len(sample_documents)
    for source, rows in by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2 + 1
        )
        assert {row.repeats - targets[source] // sizes[source] for row in rows} <= {
            0,
            1,
        }
        assert max(row.repeats for row in rows) <= 2


@pytest.mark.parametrize("epochs", [0.3, 1.9, 5])
def test_redistributes_excess_until_no_source_exceeds_its_limit(spark, epochs):
    sizes = {i: 3**i for i in range(8)} | {8: 0}
    weights = {i: 1.0 + i % 3 for i in range(9)}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources = spark.createDataFrame(rows, "source int, source_size long, weight double")
    actual = dict(water_fill(sources, epochs, 2).select("source", "target").collect())
    assert actual == pytest.approx(compute_expected_targets(sizes, weights, epochs))


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "a ", "é", "￮", "😀", None]
    docs = make_documents(
        spark, [(i, "x", "en", name) for i, name in enumerate(names[::-1] * 2)]
    )
    assert dict(assign_cyclic_weights(docs, (3, 1, 2)).collect()) == dict(
        zip(names, (3, 1, 2) * 3)
    )


def test_skewed_source_sampling_is_independent_of_partitioning(spark, no_broadcasts):
    source = F.when(F.col("id") % 2 == 0, "hot").otherwise(
        (F.col("id") % 7).cast("string")
    )
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), source.alias("source"), F.lit(10).alias("size")
    )
    weights = docs.select("source", F.lit(1).alias("weight")).distinct()

    def collect_sample(df, seed):
        mixed = explode_repeats(
            with_repeats(df, plan_mix(df, weights, epochs=1, seed=seed))
        )
        return set(mixed.select("source", "doc_id", "epoch").collect())

    baseline = collect_sample(docs, 1)
    assert set(Counter(row.source for row in baseline).values()) == {2500}
    assert baseline == collect_sample(docs.repartition(5), 1) != collect_sample(docs, 2)


def test_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (50, None, None, "silent")]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "size", "REPEATS", "target", "key", "_plan"
    )
    _, plan = plan_word_mix(docs)
    mixed = with_repeats(docs, plan).collect()
    assert len(mixed) == len(rows) and all(
        row["_plan"] == row.size == "extra" for row in mixed
    )
    by_source = {
        row.source: (row.source_size, row.target, row.repeats) for row in mixed
    }
    assert by_source[None] == (80, 160.0, 2) and by_source["silent"] == (0, 0.0, 0)


def test_empty_table(spark):
    assert with_repeats(*plan_word_mix(make_documents(spark, []))).collect() == []
