"""Tests for slot table balance and stability, and for writing shards to disk."""

from collections import Counter

import pytest

from candlemill.llm.queries import SHARDS, document_shards
from candlemill.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_slot_table,
    write_shards,
)
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def test_slot_table_is_balanced_and_independent_of_shard_order():
    table = build_slot_table(range(50))
    assert set(Counter(table).values()) == {TABLE_SIZE // 50, TABLE_SIZE // 50 + 1}
    assert table == build_slot_table([*reversed(range(50)), 7])


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_slot_table(range(50))
    after = build_slot_table(set(range(50)) - {17})
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    "shards, size", [(0, 7), (8, 7), (3, 49), (1, 1), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_slot_table(range(shards), size)


def test_query_writes_every_document_to_its_assigned_shard(
    spark, sample_dir, sample_documents, tmp_path
):
    assignments = document_shards(spark, sample_dir, f"{tmp_path}/shards").collect()
    table = build_slot_table(range(SHARDS))
    assert all(row.shard == table[row.slot] for row in assignments)
    stored = spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text").collect()
    assert sorted(stored) == sorted(
        (doc["doc_id"], doc["text"]) for doc in sample_documents
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == SHARDS


def test_assigns_edge_case_rows_without_shuffle(spark, no_broadcasts):
    rows = make_edge_case_rows()
    sharded = assign_shards(
        with_conflicting_columns(make_documents(spark, rows), "SHARD", "slot", "_slot"),
        range(5),
        size=101,
    )
    assert "hashpartitioning" not in get_physical_plan(sharded)
    actual = sharded.collect()
    assert len(actual) == len(rows) and all(
        row.shard in range(5) and row["_slot"] == "extra" for row in actual
    )
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row[0] for row in rows}
    )


def test_empty_table(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(make_documents(spark, []), range(3)), f"{tmp_path}/shards"
        ).collect()
        == []
    )
