"""Queries that run each corpus operator on a full table and return one row of metrics per input row.

The data directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import (
    bpe,
    html_extraction,
    mixing,
    pii,
    quality,
    secret_scan,
    sharding,
)
from candlemill.llm.columns import (
    count_spans_of_kind,
    format_spans,
    text_or_empty,
    word_count,
)
from candlemill.llm.embedding_dedup import find_near_duplicate_vectors
from candlemill.llm.jaccard_join import cluster_similar_documents
from candlemill.llm.shingles import Similarity
from candlemill.llm.token_counts import count_tokens
from candlemill.sources.tables import table_path
from candlemill.workspace import new_folder, stage_as_parquet

RANK_FILE = "byte_bpe_50k.tiktoken"
COUNTING_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 64


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes")


def _span_summary_columns(spans: Column, rule_kinds: tuple[str, ...]) -> list[Column]:
    rule_spans = F.filter(spans, lambda span: span["kind"].isin(*rule_kinds))
    return [
        *(count_spans_of_kind(spans, kind).alias(f"n_{kind}") for kind in rule_kinds),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures and whether it passes the base rules and its language's calibrated cutoffs."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    measured = stage_as_parquet(quality.measure_texts(docs).drop("text"))
    cutoffs = quality.calibrate(measured, read_corpus_table(spark, data_dir, "labels"))
    measure_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.apply_cutoffs(measured, cutoffs).select(
        "doc_id", *measure_cols, "base_failed", "kept", "rejected_by"
    )


def plan_word_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-document word counts and a mix plan for 1.5 epochs, capped at two epochs per source."""
    sizes = stage_as_parquet(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return sizes, mixing.plan_mix(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        epochs=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``plan_word_mix`` samples from each document, with its source's size and target."""
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    mixed = mixing.with_repeats(
        *plan_word_mix(read_corpus_table(spark, data_dir, "documents"))
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets in each document: match counts per rule, a hash of the rule matches, and all spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    findings = secret_scan.find_secrets(
        docs, secret_scan.train_model(secret_scan.generate_labelled_samples(docs))
    )
    return findings.select(
        "doc_id", *_span_summary_columns(F.col("secrets"), secret_scan.RULE_KINDS)
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to ``SHARDS`` shards and read back each document's shard and slot from the output."""
    sharded = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), range(SHARDS)
    )
    written = sharding.write_shards(sharded, output_dir or new_folder(spark, "shards"))
    return written.select("doc_id", "shard", "slot", _n_bytes())


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a cosine threshold of 0.93, its connected component and keep flag."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.9 over three-word shingles."""
    return cluster_similar_documents(
        read_corpus_table(spark, data_dir, "documents"),
        Similarity(words=3, threshold=0.9),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the path of the container it was extracted from."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = html_extraction.extract_main_text(
        pages, html_extraction.select_consensus_paths(pages)
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``CONTEXT_TOKENS``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, get_tokenizer_path(COUNTING_MODEL, tokenizer_dir)).select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII in each document: match counts per rule, a hash of the rule matches, and all spans."""
    findings = pii.find_pii(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return findings.select(
        "doc_id", *_span_summary_columns(F.col("pii"), pii.RULE_KINDS)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(
        docs, get_tokenizer_path(RANK_FILE, tokenizer_dir), ("packed_ids", "decoded")
    ).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
