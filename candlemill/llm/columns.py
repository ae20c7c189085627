"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def null_safe_key(value: Column | str) -> Column:
    """Build a null-safe join key by wrapping the value in a struct with a single ``value`` field."""
    return F.named_struct(F.lit("value"), value)


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind in an array of spans."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format an array of spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
