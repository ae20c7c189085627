"""Extract PII mentions and candidate identifiers from a single text."""

import re
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

# Whitespace and punctuation that delimit words in a mention's context.
CONTEXT_SEPARATORS = r"""[\x09-\x0D !"#'(),.:;<=>?\[\]{}|]"""

_CONTEXT_CHARACTERS = 80
_split_context = re.compile(f"{CONTEXT_SEPARATORS}+").split
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_has_identifier_character = re.compile(r"[0-9@_]").search

# Candidate identifiers: grouped digits, or a token containing a digit, an at sign or an underscore.
_CANDIDATE = re.compile(
    r"(?<![\w.@+/-])(?:\(?[0-9]{2,6}\)?(?: [0-9][0-9-]{1,11}){1,5}(?![\w@-])|(?=[\w.+/-]*?[0-9@_])[\w.@+/-]++)"
)
_MIN_CANDIDATE_LENGTH = 5


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Regex and validator for each PII kind. The email regex also matches words without a domain, and the IP regex matches
# only at the start of a digit run, so that neither rescans a long run from every position.
_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda value: "@" in value,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}
RULE_KINDS = tuple(_RULES)


def find_rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each rule's leftmost non-overlapping matches that pass validation."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def _find_candidate_spans(
    text: str, rule_spans: Iterable[tuple[str, int, int]]
) -> Iterator[tuple[None, int, int]]:
    intervals = sorted(span[1:] for span in rule_spans)
    max_ends = list(accumulate((end for _, end in intervals), max, initial=0))
    for match in _CANDIDATE.finditer(text):
        start, end = match.start(), match.start() + len(match[0].rstrip(".+/-"))
        if (
            end - start >= _MIN_CANDIDATE_LENGTH
            and max_ends[bisect_left(intervals, (end,))] <= start
        ):
            yield None, start, end


def _extract_context_patterns(text: str, start: int, end: int) -> list[tuple[str, str]]:
    """Return the unigram and bigram before a span, and the bigram after it."""
    before, after = (
        [word for word in _split_context(context.translate(_ASCII_LOWER)) if word]
        for context in (
            text[max(start - _CONTEXT_CHARACTERS, 0) : start],
            text[end : end + _CONTEXT_CHARACTERS],
        )
    )
    contexts = [
        ("before", before[-1:], 1),
        ("before", before[-2:], 2),
        ("after", after[:2], 2),
    ]
    return [
        (side, " ".join(words)) for side, words, size in contexts if len(words) == size
    ]


def mentions(text: str) -> list[tuple]:
    """Return ``(kind, start, end, value, patterns)`` for rule matches and for candidate identifiers (kind is None)."""
    if not _has_identifier_character(text):
        return []
    rule_spans = find_rule_spans(text)
    spans = [*rule_spans, *_find_candidate_spans(text, rule_spans)]
    return [
        (kind, start, end, text[start:end], _extract_context_patterns(text, start, end))
        for kind, start, end in spans
    ]


def masked(text: str | None, spans: list[dict] | None) -> str | None:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged and use the first span's kind."""
    if not text or not spans:
        return text
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
