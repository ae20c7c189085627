"""Small synthetic corpora for testing the corpus operators."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def prose(seed, num_words=80, vocabulary=50_000):
    """Generate a text of random lowercase words with few repeats."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(
        "".join("aeinorstld"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  words \n",
    "no break em\u0085next \x1c\x00 ÄÖÜ äöü 漢字 😀👩‍👩‍👧 é",
    "line\nline\n\n \nline\r\nline",
    "a a a a a",
    "it's we'll I'M <s> <|endoftext|> ▁▁x ▁ 1234567 ###$$$",
    "x" * 30_000,
    prose("long", 40_000),
]


def make_documents(spark, rows):
    """Build a DataFrame from texts, or from tuples of the leading columns of ``DOCUMENT_SCHEMA``."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row + (None, None, "en", "web")[len(row) :]))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def make_edge_case_rows(first_id=0):
    """Return rows for ``EDGE_CASE_TEXTS``, a duplicate row, and a row that is null except for its text."""
    rows = [(first_id + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [*rows, rows[4], (None, prose("unnamed"), None, None)]


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output and helper columns, plus one with a dotted name."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in (*names, "id", "_salt", "_source", "count", "a.b")
        }
    )
