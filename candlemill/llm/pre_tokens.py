"""Split text into pre-tokens at the same boundaries as tiktoken.

The ``regex`` package and tiktoken ship separate Unicode tables. A character assigned only in the ``regex`` tables
may be classified as a letter there, while tiktoken treats it as an unassigned code point that ends a word.
"""

import sys
from functools import cache
from itertools import chain

import regex
import tiktoken

# GPT-2 pre-tokenization pattern: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONCHARACTER = "\U0010ffff"


@cache
def newer_characters() -> str:
    """Return the characters that are assigned in the ``regex`` Unicode tables but not in tiktoken's."""
    without_surrogates = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(
        encoding.encode_ordinary(regex.sub(r"[\p{Cn}\p{Co}]+", "", without_surrogates))
    ).decode()


class PreTokenizer:
    """Regex pre-tokenizer that treats the characters in ``unassigned`` as unassigned Unicode code points."""

    def __init__(self, pattern: str, unassigned: str):
        self._pattern = regex.compile(pattern)
        self._unassigned = frozenset(unassigned)
        self._stand_ins = dict.fromkeys(map(ord, unassigned), _NONCHARACTER)

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or self._unassigned.isdisjoint(text):
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(text.translate(self._stand_ins))
        ]
