"""Vectorized hashing of word n-grams for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's UTF-8 bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts: each word's hash and byte size, and each text's word count."""

    hashes: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace. Texts must not be null."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        sizes = pc.binary_length(encoded.dictionary).to_numpy()[codes]
        is_word = sizes > 0
        counts = np.bincount(
            pc.list_parent_indices(word_lists).to_numpy()[is_word], minlength=len(texts)
        )
        return cls(
            hash_strings(encoded.dictionary)[codes[is_word]], sizes[is_word], counts
        )

    def ngrams(self, n: int, keep_short: bool) -> "Words":
        """Return each text's word n-grams. With ``keep_short``, a non-empty text under ``n`` words is one n-gram."""
        counts = np.maximum(
            self.counts - n + 1, np.minimum(self.counts, int(keep_short))
        )
        # Zero-pad each text so that a short text's window does not extend into the next one.
        padded_lengths = self.counts + n - 1
        offsets = np.cumsum(padded_lengths) - padded_lengths
        total_length = int(padded_lengths.sum())
        word_hashes = np.zeros(total_length + n, np.uint64)
        word_sizes = np.zeros(total_length + n, self.sizes.dtype)
        word_indices = _ranges(offsets, self.counts)
        word_hashes[word_indices], word_sizes[word_indices] = self.hashes, self.sizes
        hashes = np.zeros(total_length, np.uint64)
        sizes = np.zeros(total_length, self.sizes.dtype)
        for shift in reversed(range(n)):
            hashes *= _ODD_MULTIPLIER
            hashes += word_hashes[shift : shift + total_length]
            sizes += word_sizes[shift : shift + total_length]
        starts = _ranges(offsets, counts)
        return Words(hashes[starts], sizes[starts], counts)


def _ranges(offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive indices starting at each ``offsets[i]``."""
    return np.arange(counts.sum()) + np.repeat(
        offsets - (np.cumsum(counts) - counts), counts
    )
