"""Detect and mask PII using rules and context patterns bootstrapped from the rule matches.

Bootstrapping follows Agichtein and Gravano, "Snowball" (2000). Email addresses, IP addresses, card numbers and phone
numbers are the seeds. Their surrounding words are patterns, such as "reach me" before a value. Patterns and values
form a corpus-wide bipartite graph that is scored iteratively: a pattern by the fraction of its occurrences that match
trusted values, and a value by the trusted patterns that match it. This discovers values that no rule covers, such as
usernames or local phone numbers, which then provide evidence for more patterns.

    masked_docs = mask_pii(find_pii(docs))
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import text_or_empty
from candlemill.llm.key_filter import split_by_bloom_filter
from candlemill.llm.ngrams import Words
from candlemill.llm.pii_mentions import CONTEXT_SEPARATORS, RULE_KINDS, masked, mentions
from candlemill.llm.tasks import chunk_udf, iter_chunks, row_udf
from candlemill.operators.keys import skew_aware_join, unique_column_name
from candlemill.workspace import stage_as_parquet

DISCOVERED_KIND = "identifier"
KINDS = (*RULE_KINDS, DISCOVERED_KIND)

_PATTERN = "struct<side string, words string>"
_MENTIONS = f"array<struct<kind string, start int, end int, value string, patterns array<{_PATTERN}>>>"

_SEPARATORS_AS_SPACES = re.sub(CONTEXT_SEPARATORS.encode(), b" ", bytes(range(256)))

# Size of the broadcast bitmap (8 MiB) that prefilters the phrases to count. Hash collisions in a corpus with many
# patterns cause extra phrases to be counted, but do not change any count.
_FILTER_BITS = 2**26

# Each task pre-aggregates its counts and flushes them once it holds more than this many phrases.
_COUNT_BATCH_SIZE = 250_000


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting patterns and values during bootstrapping."""

    # Minimum number of distinct trusted values that a pattern must match.
    min_support: int = 3
    # Minimum fraction of a pattern's occurrences that match trusted values, weighted by value confidence.
    min_confidence: float = 0.3
    # Minimum fraction of a value's mentions that a single trusted pattern must match. Prevents one mention from
    # causing a common number to be masked everywhere.
    min_share: float = 0.2
    # Maximum number of iterations. Each one moves a hop further from the seeds and increases semantic drift.
    turns: int = 4


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(text_or_empty(text), 256))


def scan_mentions(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return one row per mention per distinct text, with the text's hash (``digest``) and row count (``copies``)."""
    texts = docs.select(
        _digest(text).alias("digest"), text_or_empty(text).alias("text")
    )
    mentions_df = texts.select("digest", F.inline(row_udf(mentions, _MENTIONS)("text")))
    return stage_as_parquet(
        mentions_df.groupBy(*mentions_df.columns).agg(F.count("*").alias("copies"))
    )


def _count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each hashed unigram or bigram ``phrase``. May include filter false positives."""
    bit_index = F.pmod("phrase", F.lit(_FILTER_BITS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bitmap_words = phrases.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(mask))
    positions, values = (column.to_numpy() for column in bitmap_words.toArrow().columns)
    bitmap = np.zeros(_FILTER_BITS // 64, np.uint64)
    bitmap[positions] = values.view(np.uint64)
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def to_record_batch(counts: Counter) -> pa.RecordBatch:
        columns = [
            np.fromiter(column, np.int64, len(counts))
            for column in (counts, counts.values())
        ]
        return pa.record_batch(columns, names=["phrase", "occurrences"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for rows in iter_chunks(batch[0]):
                cleaned = [
                    data.translate(_SEPARATORS_AS_SPACES)
                    for data in batch[0][rows].cast("binary").to_pylist()
                ]
                unigrams = Words.of(pa.array(cleaned, pa.string()))
                hashes = np.concatenate(
                    [unigrams.hashes, unigrams.ngrams(2, keep_short=False).hashes]
                )
                in_filter = (
                    broadcast_bitmap.value[(hashes & (_FILTER_BITS - 1)) >> 6]
                    >> (hashes & 63)
                ) & 1
                unique_hashes, frequencies = np.unique(
                    hashes[in_filter == 1].view(np.int64), return_counts=True
                )
                counts.update(dict(zip(unique_hashes.tolist(), frequencies.tolist())))
            if len(counts) > _COUNT_BATCH_SIZE:
                yield to_record_batch(counts)
                counts.clear()
        yield to_record_batch(counts)

    partial_counts = texts.mapInArrow(count_partition, "phrase long, occurrences long")
    return partial_counts.groupBy("phrase").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _build_pattern_graph(
    texts: DataFrame, mentions_df: DataFrame, min_support: int
) -> DataFrame:
    """Build the pattern-value edges for patterns that meet ``min_support``, with totals per pattern and per value."""
    edges = mentions_df.select(
        "value", "copies", F.explode("patterns").alias("pattern")
    )
    edges = stage_as_parquet(
        edges.groupBy("pattern", "value").agg(F.sum("copies").alias("mentions"))
    )
    hash_udf = chunk_udf(
        lambda words: Words.of(words).ngrams(2, keep_short=True).hashes.view(np.int64),
        "long",
    )
    stats = edges.groupBy("pattern").agg(
        F.count("*").alias("values"), F.sum("mentions").alias("filled")
    )
    candidates = stage_as_parquet(
        stats.filter(F.col("values") >= min_support).withColumn(
            "phrase", hash_udf("pattern.words")
        )
    )
    pattern_counts = candidates.join(
        _count_phrases(texts, candidates), "phrase", "left"
    )
    patterns = stage_as_parquet(
        pattern_counts.select(
            "pattern", F.greatest("occurrences", "filled").alias("occurrences")
        )
    )
    values = mentions_df.groupBy("value").agg(
        F.sum("copies").alias("total"), (F.count("kind") > 0).alias("is_seed")
    )
    return stage_as_parquet(
        skew_aware_join(
            skew_aware_join(edges, patterns, ["pattern"]), values, ["value"]
        )
    )


def bootstrap_patterns(
    docs: DataFrame,
    mentions_df: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return trusted patterns and discovered values, with confidence scores, from the output of ``scan_mentions``."""
    graph = _build_pattern_graph(
        docs.select(text_or_empty(text).alias("text")),
        mentions_df,
        settings.min_support,
    )
    seed_edges = graph.filter("is_seed").withColumn("confidence", F.lit(1.0))
    candidate_edges = graph.filter(~F.col("is_seed"))
    precision = F.sum(F.col("confidence") * F.col("mentions")) / (
        F.max("occurrences") + 1
    )
    is_trusted = (F.col("support") >= settings.min_support) & (
        F.col("confidence") >= settings.min_confidence
    )
    value_confidence = 1 - F.product(1 - F.col("confidence"))

    trusted_edges, n_discovered = seed_edges, 0
    for _ in range(max(settings.turns, 1)):
        scored = trusted_edges.groupBy("pattern").agg(
            F.round(precision, 9).alias("confidence"), F.count("*").alias("support")
        )
        patterns = stage_as_parquet(scored.filter(is_trusted))
        values = stage_as_parquet(
            skew_aware_join(candidate_edges, patterns, ["pattern"])
            .groupBy("value")
            .agg(
                value_confidence.alias("confidence"),
                (F.max("mentions") / F.max("total")).alias("share"),
            )
            .filter(F.col("share") >= settings.min_share)
            .drop("share")
        )
        if n_discovered == (n_discovered := values.count()):
            break
        trusted_edges = seed_edges.unionByName(
            skew_aware_join(candidate_edges, values, ["value"])
        )
    return patterns, values


def find_pii(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add or replace the ``pii`` column, an array of spans with ``kind``, ``start`` and ``end``.

    Offsets are zero-based, end-exclusive and in code points. Spans are sorted in ``KINDS`` order, then by start, and
    spans from different rules may overlap. Every occurrence of a discovered value is reported. Texts are scanned in
    full; null and empty texts have no spans. All rows are preserved, identical texts get identical spans, and empty
    input yields empty output.
    """
    mentions_df = scan_mentions(docs, text)
    _, values = bootstrap_patterns(docs, mentions_df, settings, text)
    candidates = mentions_df.select("digest", "kind", "start", "end", "value")
    discovered = skew_aware_join(
        candidates.filter(F.col("kind").isNull()), values, ["value"], "left_semi"
    )
    spans = candidates.filter(F.col("kind").isNotNull()).unionByName(
        discovered.fillna(DISCOVERED_KIND, "kind")
    )

    join_key = unique_column_name("digest", docs)
    spans_col = unique_column_name("pii", docs)
    kind_rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct(kind_rank, F.struct("kind", "start", "end").alias("span"))
        )
    )
    lookup = stage_as_parquet(
        spans.groupBy(F.col("digest").alias(join_key)).agg(
            sorted_spans["span"].alias(spans_col)
        )
    )
    maybe_pii, no_pii = split_by_bloom_filter(
        docs.withColumn(join_key, _digest(text)), lookup, join_key
    )
    joined = no_pii.unionByName(
        skew_aware_join(maybe_pii, lookup, [join_key], "left", [doc_id]),
        allowMissingColumns=True,
    )
    return joined.withColumn("pii", F.coalesce(spans_col, F.array())).drop(
        join_key, spans_col
    )


def mask_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the ``pii`` spans with placeholders such as ``[EMAIL]``. Nulls and texts without spans are unchanged."""
    text_to_mask = F.when(F.size("pii") > 0, F.make_valid_utf8(text))
    return docs.withColumn(
        text, F.coalesce(row_udf(masked, "string")(text_to_mask, "pii"), text)
    )
