"""Compute exact token counts without encoding most of the text or shuffling pre-tokens.

A tokenizer splits a text into pre-tokens and encodes each independently, so a text's token count is the sum of their
encoded lengths. Each task looks these up in two tiers: a broadcast hash table of frequent pre-tokens, then a
per-worker cache that calls the tokenizer on a miss. The table is only an optimisation; it never changes a count.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import text_or_empty
from candlemill.llm.ngrams import hash_strings
from candlemill.llm.tasks import BoundedCache, chunk_udf, iter_chunks, cache_per_worker

# At 9 bytes per slot and two slots per entry, the largest table takes 72 MiB.
MAX_TABLE_ENTRIES = 2**22

_SAMPLE_TASKS = 4
_CACHE_MB = 96
_MAX_ENTRY_LENGTH = np.iinfo(np.uint8).max
_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class _SentencePiece:
    """Adapter for ``.model`` files. Pieces only have leading spaces, so a pre-token is spaces followed by a word."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        if (
            any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)
            or self._model.normalize("a") != f"{_SPACE}a"
        ):
            raise ValueError(
                "the model must start texts with a space and must not have pieces that span words"
            )
        self._cut = re.compile(f"{_SPACE}+[^{_SPACE}]*").findall

    def split(self, text: str) -> list[str]:
        return self._cut(self._model.normalize(text))

    def length(self, pre_token: str) -> int:
        # The encoder re-adds the leading space unless its input is empty.
        return len(self._model.encode(pre_token[1:])) or 1


class _TokenizerJson:
    """Adapter for ``.json`` files. Added tokens, including special ones, are split out first and count as one each."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._added = {token.content for token in added}
        self._cut_raw = self._cutter(
            [token.content for token in added if not token.normalized]
        )
        self._cut_normalised = self._cutter(
            [token.content for token in added if token.normalized]
        )

    @staticmethod
    def _cutter(tokens: list[str]) -> Callable[[str], list[str]]:
        pattern = "|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
        return re.compile(f"({pattern or '(?!)'})").split

    def split(self, text: str) -> list[str]:
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        raw_parts = self._cut_raw(text)
        pre_tokens = raw_parts[1::2]
        for segment in raw_parts[::2]:
            parts = self._cut_normalised(
                normaliser.normalize_str(segment) if normaliser else segment
            )
            pre_tokens += parts[1::2]
            for part in filter(None, parts[::2]):
                pre_tokens += (
                    [piece for piece, _ in pre_tokenizer.pre_tokenize_str(part)]
                    if pre_tokenizer
                    else [part]
                )
        return pre_tokens

    def length(self, pre_token: str) -> int:
        return (
            1
            if pre_token in self._added
            else len(self._tokenizer.model.tokenize(pre_token))
        )


_FORMATS = {".model": _SentencePiece, ".json": _TokenizerJson}


def build_table(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map distinct hashes to lengths in a linear probing table, at most half full. Length 0 marks an empty slot."""
    size = 2 << max(len(hashes) - 1, 0).bit_length()
    keys = np.zeros(size, np.uint64)
    values = np.zeros(size, np.uint8)
    slots = hashes % size
    while len(hashes):
        is_empty = values[slots] == 0
        keys[slots[is_empty]] = hashes[is_empty]
        inserted = is_empty & (keys[slots] == hashes)
        values[slots[inserted]] = lengths[inserted]
        hashes = hashes[~inserted]
        lengths = lengths[~inserted]
        slots = (slots[~inserted] + 1) % size
    return keys, values


def probe_table(keys: np.ndarray, values: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Look up the length for each hash, returning 0 on a miss."""
    slots = hashes % len(keys)
    pending = np.arange(len(hashes))
    while len(pending):
        probe_slots = slots[pending]
        pending = pending[
            (values[probe_slots] != 0) & (keys[probe_slots] != hashes[pending])
        ]
        slots[pending] = (slots[pending] + 1) % len(keys)
    return values[slots].astype(np.int64)


class _TokenCounter:
    """Per-worker token counter that checks the broadcast table, then falls back to a local cache."""

    def __init__(
        self, suffix: str, content: bytes, table: tuple[np.ndarray, np.ndarray]
    ):
        self._tokenizer = _FORMATS[suffix](content)
        self._table = table
        self._cache = BoundedCache(self._tokenizer.length, _CACHE_MB)

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokenized = [self._tokenizer.split(text) for text in texts.to_pylist()]
        encoded = pa.array(
            list(chain.from_iterable(pre_tokenized)), pa.large_string()
        ).dictionary_encode()
        lengths = probe_table(*self._table, hash_strings(encoded.dictionary))
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = [
            self._cache[pre_token]
            for pre_token in encoded.dictionary.take(misses).to_pylist()
        ]
        prefix_sums = np.cumsum(np.r_[0, lengths[encoded.indices.to_numpy()]])
        return np.diff(prefix_sums[np.cumsum([0, *map(len, pre_tokenized)])])


def _build_frequent_table(
    sample: DataFrame, suffix: str, content: bytes, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count frequent pre-tokens in a fixed number of tasks, merge the counts and build a table of the ``top_k``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, counts = _FORMATS[suffix](content), Counter()
        for batch in batches:
            for chunk in iter_chunks(batch[0]):
                counts.update(
                    chain.from_iterable(
                        map(tokenizer.split, batch[0][chunk].to_pylist())
                    )
                )
                if len(counts) > 4 * top_k:
                    counts = Counter(dict(counts.most_common(2 * top_k)))
        top_counts = {
            pre_token: count
            for pre_token, count in counts.most_common(top_k)
            if count > 1
        }
        hashes = hash_strings(pa.array(list(top_counts), pa.large_string())).view(
            np.int64
        )
        columns = (
            hashes,
            list(top_counts.values()),
            list(map(tokenizer.length, top_counts)),
        )
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in columns],
            names=["hash", "count", "length"],
        )

    counts_df = sample.repartition(_SAMPLE_TASKS).mapInArrow(
        count_partition, "hash long, count long, length long"
    )
    grouped = (
        counts_df.filter(F.col("length").between(1, _MAX_ENTRY_LENGTH))
        .toArrow()
        .group_by(["hash", "length"])
    )
    top_entries = grouped.aggregate([("count", "sum")]).sort_by(
        [("count_sum", "descending")]
    )[:top_k]
    return build_table(
        top_entries["hash"].to_numpy().view(np.uint64), top_entries["length"].to_numpy()
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = 2**18,
    sample_documents: int = 20_000,
    text: str = "text",
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each full text. Null and empty texts count as 0.

    ``tokenizer_path`` is a ``.model`` file for sentencepiece or a ``.json`` file for tokenizers. Counts match that
    library's output without BOS/EOS tokens, truncation or padding. Every row is counted, including duplicates, and
    empty input returns an empty DataFrame.

    The lookup table holds up to ``table_entries`` pre-tokens from about ``sample_documents`` texts, keyed by
    a 64-bit hash.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _FORMATS or not 0 <= table_entries <= MAX_TABLE_ENTRIES:
        raise ValueError(
            f"need a {' or '.join(_FORMATS)} file and at most {MAX_TABLE_ENTRIES} table entries"
        )
    content = path.read_bytes()
    fraction = sample_documents / max(docs.count(), sample_documents, 1)
    sample = (
        docs.select(text)
        .sample(fraction, seed=0)
        .select(text_or_empty(text).alias("text"))
    )
    table = _build_frequent_table(sample, path.suffix, content, table_entries)
    get_counter = cache_per_worker(
        docs.sparkSession, _TokenCounter, path.suffix, content, table
    )
    return docs.withColumn(
        "n_tokens",
        chunk_udf(lambda texts: get_counter().count(texts), "long")(
            text_or_empty(text)
        ),
    )
