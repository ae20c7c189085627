"""End-to-end pipeline tests on the sample corpus with injected synthetic documents."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from candlemill.llm.bpe import decode_ids
from candlemill.llm.queries import RANK_FILE, read_corpus_table, get_tokenizer_path
from candlemill.workspace import stage_as_parquet
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

CONFLICTING_COLUMNS = ("row", "kept", "pii", "repeats", "epoch", "size", "component_id")


def test_every_stage_takes_effect(spark, sample_dir):
    clean_text = prose(1, 200)
    pii_text = f"{prose(2)} someone@mail.example {prose(3)}"
    injected_texts = [
        clean_text,
        clean_text,
        f"{clean_text} again",
        pii_text,
        prose(4).replace(" ", "### "),
        "too short",
    ]
    injected = make_documents(
        spark,
        [(5000 + i, text, "en", "planted") for i, text in enumerate(injected_texts)],
    )
    docs = read_corpus_table(spark, sample_dir, "documents").unionByName(
        injected.withColumn("n_chars", F.length("text"))
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        results.append(docs := stage_as_parquet(stage(spark, docs, sample_dir)))
    filtered, deduplicated, masked, mixed = (result.collect() for result in results[:4])

    def get_injected_ids(rows):
        return sorted(row.doc_id - 5000 for row in rows if row.source == "planted")

    assert get_injected_ids(filtered) == [0, 1, 2, 3] and get_injected_ids(
        deduplicated
    ) == [0, 3]
    assert len(masked) == len(deduplicated) and all(
        row.n_chars == len(row.text) for row in masked
    )
    texts = {row.doc_id: row.text for row in masked}
    assert texts[5000] == clean_text and texts[5003] == pii_text.replace(
        "someone@mail.example", "[EMAIL]"
    )
    assert get_injected_ids(mixed) == [0, 0, 3, 3]
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (masked, mixed)
    )
    assert 1.45 < words_after / words_before < 1.55
    decoded = decode_ids(results[4], get_tokenizer_path(RANK_FILE)).select(
        "doc_id", "text"
    )
    assert Counter(decoded.collect()) == Counter(
        (row.doc_id, row.text) for row in mixed
    )


def test_each_stage_handles_edge_cases_and_preserves_extra_columns(spark, sample_dir):
    docs = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows()), *CONFLICTING_COLUMNS
    )
    results = {
        name: stage(spark, docs, sample_dir).collect()
        for name, stage in corpus_pipeline.STAGES
    }
    assert all(
        row[name] == "extra"
        for rows in results.values()
        for row in rows
        for name in (*CONFLICTING_COLUMNS, "a.b")
    )
    assert {row.doc_id for row in results["quality_rules"]} == {10, None}
    assert len(results["near_duplicates"]) == len(make_edge_case_rows()) - 1
    assert Counter(results["personal_data"]) == Counter(docs.collect())
    assert [row.source for row in results["source_mix"]].count(None) == 2
    assert {row.doc_id for row in results["bpe_encoding"] if not row.n_tokens} == {0, 1}


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table(),
        tmp_path / "labels.parquet",
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "decoded_sha256",
    ]
    assert result.collect() == []
