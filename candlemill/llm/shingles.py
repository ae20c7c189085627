"""Represent texts as sets of hashed word shingles, referred to here as tokens."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.ngrams import Words
from candlemill.llm.tasks import chunk_udf, iter_chunks
from candlemill.workspace import stage_as_parquet

# A task emits the tokens that occur in at least this many texts within a batch of _TOKEN_BATCH_SIZE tokens.
_MIN_DOCUMENT_FREQUENCY = 3
_TOKEN_BATCH_SIZE = 4_000_000

# The frequent token table is broadcast, at 9 bytes per token.
MAX_FREQUENT_TOKENS = 2**21

_SIZE_BITS = 6


@dataclass(frozen=True)
class Similarity:
    """Texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def token_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct tokens in ascending order. Long shingles, which tend to be rare, sort first."""
        shingles = Words.of(texts).ngrams(self.words, keep_short=True)
        inverted_sizes = np.maximum(2**_SIZE_BITS - 1 - shingles.sizes, 0).astype(
            np.uint64
        )
        tokens = inverted_sizes << (64 - _SIZE_BITS) | shingles.hashes >> _SIZE_BITS
        for doc_tokens in np.split(tokens, np.cumsum(shingles.counts)[:-1]):
            doc_tokens.sort()
            is_first = np.ones(len(doc_tokens), bool)
            is_first[1:] = doc_tokens[1:] != doc_tokens[:-1]
            yield doc_tokens[is_first]


def find_frequent_tokens(
    texts: DataFrame, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted frequent tokens and their levels (log-scaled document frequencies, at least 1).

    The levels only determine which of a text's tokens count as its rarest. Any ordering produces the same links.
    """

    def count_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.sort(np.concatenate(buffer))
        lag = _MIN_DOCUMENT_FREQUENCY - 1
        frequent, counts = np.unique(
            tokens[lag:][tokens[lag:] == tokens[:-lag]], return_counts=True
        )
        return pa.record_batch(
            [frequent.view(np.int64), counts + lag], names=["token", "holders"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk in iter_chunks(batch[0]):
                buffer.append(
                    np.concatenate(list(similarity.token_sets(batch[0][chunk])))
                )
                if sum(map(len, buffer)) >= _TOKEN_BATCH_SIZE:
                    yield count_buffer(buffer)
                    buffer = []
        if buffer:
            yield count_buffer(buffer)

    counts = (
        texts.select("text")
        .mapInArrow(count_partition, "token long, holders long")
        .groupBy("token")
    )
    levels_df = stage_as_parquet(
        counts.agg((2 * F.log2(F.sum("holders"))).cast("byte").alias("level"))
    )
    capacity, min_level = MAX_FREQUENT_TOKENS, 0
    for level, num_tokens in sorted(
        levels_df.groupBy("level").count().collect(), reverse=True
    ):
        if (capacity := capacity - num_tokens) < 0:
            min_level = level + 1
            break
    tokens, levels = (
        column.to_numpy()
        for column in levels_df.filter(F.col("level") >= min_level).toArrow().columns
    )
    order = np.argsort(tokens.view(np.uint64))
    return tokens.view(np.uint64)[order], levels[order]


def build_shingle_profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the token set ``size``, ``fingerprint``, ``family`` and prefix of each (``id``, ``text``) row.

    Prefix filtering: a set of size n shares at least threshold * n tokens with any match, so its rarest
    floor((1 - threshold) * n) + 1 tokens include a shared one. This prefix is returned in ``rare``, with the remainder
    in ``frequent`` if the text has too few rare tokens.

    The family is the most frequent prefix token, taking the first on ties. Like a MinHash, it is usually equal for
    near-duplicates. It also groups texts that consist mostly of the same boilerplate.
    """
    broadcast_table = texts.sparkSession.sparkContext.broadcast(
        find_frequent_tokens(texts, similarity)
    )
    numerator, denominator = similarity.ratio

    def build_profile(tokens: np.ndarray) -> tuple:
        frequent, frequent_levels = broadcast_table.value
        levels = np.zeros(len(tokens), np.int8)
        if len(frequent):
            idx = np.searchsorted(frequent, tokens) % len(frequent)
            levels = np.where(frequent[idx] == tokens, frequent_levels[idx], levels)
        prefix_idx = np.argsort(levels, kind="stable")[
            : len(tokens) * (denominator - numerator) // denominator + 1
        ]
        prefix = tokens[prefix_idx].view(np.int64)
        is_rare = levels[prefix_idx] == 0
        family = prefix[levels[prefix_idx].argmax()] if len(tokens) else None
        return (
            len(tokens),
            xxhash.xxh3_128_digest(tokens.tobytes()),
            family,
            prefix[is_rare],
            prefix[~is_rare],
        )

    profile_udf = chunk_udf(
        lambda chunk: list(map(build_profile, similarity.token_sets(chunk))),
        "size long, fingerprint binary, family long, rare array<long>, frequent array<long>",
    )
    return stage_as_parquet(
        texts.select("id", profile_udf("text").alias("profile")).select(
            "id", "profile.*"
        )
    )
