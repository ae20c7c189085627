"""Tests for token counts against the reference tokenizer libraries."""

from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from candlemill.llm.queries import (
    COUNTING_MODEL,
    document_token_counts,
    get_tokenizer_path,
)
from candlemill.llm.token_counts import build_table, count_tokens, probe_table
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def make_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


@pytest.mark.parametrize("entries", [0, 1, 1024, 3000])
def test_hash_table_finds_only_inserted_keys(entries):
    hashes = np.random.default_rng(0).integers(
        2**64, size=entries + 500, dtype=np.uint64
    )
    lengths = np.arange(entries) % 255 + 1
    assert probe_table(*build_table(hashes[:entries], lengths), hashes).tolist() == [
        *lengths,
        *[0] * 500,
    ]


def test_query_counts_tokens_per_document_without_shuffle(
    spark, sample_dir, sample_documents
):
    result = document_token_counts(spark, sample_dir)
    encode = make_reference_encoder(COUNTING_MODEL)
    assert "Exchange" not in get_physical_plan(result)
    counts = [
        (doc["doc_id"], len(doc["text"].encode()), len(encode(doc["text"])))
        for doc in sample_documents
    ]
    assert sorted(result.collect()) == sorted((*row, row[2] > 4096) for row in counts)


@pytest.mark.parametrize(
    "name", [COUNTING_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_edge_case_rows_with_table_lookup_and_tokenizer_fallback(spark, name):
    extra_texts = [" " * size + "a" + " " * size for size in range(40)]
    extra_texts += [" ", "a;\r\n \r}", "<|StartOfText|>a<|endoftext|>"]
    rows = [*make_edge_case_rows(100), *enumerate(extra_texts)]
    encode = make_reference_encoder(name)
    result = count_tokens(
        with_conflicting_columns(make_documents(spark, rows), "N_TOKENS"),
        get_tokenizer_path(name),
        table_entries=500,
    )
    actual = Counter(result.select("doc_id", "n_tokens").collect())
    assert actual == Counter((row[0], len(encode(row[1] or ""))) for row in rows)


def test_empty_table(spark):
    assert (
        count_tokens(
            make_documents(spark, []), get_tokenizer_path(COUNTING_MODEL)
        ).collect()
        == []
    )
