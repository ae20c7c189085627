"""Tests for rule-based and bootstrapped PII detection. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from candlemill.llm.pii import (
    BootstrapSettings,
    bootstrap_patterns,
    find_pii,
    mask_pii,
    scan_mentions,
)
from candlemill.llm.pii_mentions import RULE_KINDS, find_rule_spans
from candlemill.llm.queries import pii_findings
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def reference_rule_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def collect_masked_texts(docs, **options):
    return [
        row.text
        for row in mask_pii(find_pii(docs, **options)).orderBy("doc_id").collect()
    ]


def test_rules_match_reference_regexes_on_random_strings():
    rng, kind_counts = random.Random(0), Counter()
    fragments = [
        *"a@._+-() 0129é٣",
        ".1",
        ".25",
        "256",
        "007",
        "4242",
        "4242 4242",
        "@b.c",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 25)))
        assert find_rule_spans(text) == reference_rule_spans(text), text
        kind_counts.update(span[0] for span in find_rule_spans(text))
    assert kind_counts.keys() == set(RULE_KINDS)


def test_query_reports_rule_matches(spark, sample_dir, sample_documents):
    rows = {row.doc_id: row for row in pii_findings(spark, sample_dir).collect()}
    assert len(rows) == len(sample_documents)
    for doc in sample_documents:
        spans, row = reference_rule_spans(doc["text"]), rows[doc["doc_id"]]
        serialized, kind_counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        assert row[1:6] == (
            *(kind_counts[kind] for kind in RULE_KINDS),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialized)


def test_bootstrapping_iteratively_discovers_identifiers_from_seeds(
    spark, no_broadcasts
):
    sentences = {
        f"Reach me: user{i}@mail.example": "Reach me: [EMAIL]" for i in range(8)
    }
    sentences |= {f"reach me kim_{i}x.": "reach me [IDENTIFIER]." for i in range(6)}
    sentences |= {f"nickname kim_{i}x": "nickname [IDENTIFIER]" for i in range(6)}
    sentences |= {
        f"{prefix} lee_77": f"{prefix} [IDENTIFIER]" for prefix in ("nickname", "ask")
    }
    sentences |= {"reach me (020) 555 0100": "reach me [IDENTIFIER]"}
    # "of the" precedes IP addresses too, but mostly ordinary words. A frequent number stays unmasked even though it
    # appears once in a PII context.
    sentences |= {f"of the 10.0.0.{i}": "of the [IP]" for i in range(5)}
    non_pii = [
        "of the ISO-9001",
        "reach me 10000",
        *(f"of the {prose(i, 1)} 10000" for i in range(40)),
    ]
    sentences |= dict(zip(non_pii, non_pii))

    def embed_in_prose(texts):
        return [
            f"{prose(f'a{i}', 5)} {text} {prose(f'b{i}', 5)}"
            for i, text in enumerate(texts)
        ]

    docs = make_documents(spark, embed_in_prose(sentences))
    assert collect_masked_texts(docs) == embed_in_prose(sentences.values())
    patterns, values = bootstrap_patterns(
        docs, scan_mentions(docs), BootstrapSettings(turns=1)
    )
    assert {row.pattern for row in patterns.collect()} == {
        ("before", "me"),
        ("before", "reach me"),
    }
    assert "lee_77" not in dict(values.collect())


def test_edge_case_rows(spark):
    masked_by_text = {
        "😀 a@b.example, +1 10.20.30.40 é": "😀 [EMAIL], [PHONE] é",
        "4242-4242-4242-4242": "[CARD]",
    }
    masked_by_text["1.2.3.4 x " * 3000] = "[IP] x " * 3000
    long_runs = ["9" * 200_000 + ".1.1.1", "a" * 200_000 + "@", "+1" + " " * 200_000]
    rows = [
        *make_edge_case_rows(100),
        *enumerate([*masked_by_text, *masked_by_text, *long_runs]),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "PII", "_digest", "digest", "value"
    )
    actual = mask_pii(find_pii(docs)).select("doc_id", "text", "_digest").collect()
    assert Counter(actual) == Counter(
        (row[0], masked_by_text.get(row[1], row[1]), "extra") for row in rows
    )


def test_masking_preserves_bytes_of_text_without_spans(spark):
    # The last byte is intentionally invalid UTF-8.
    df = spark.createDataFrame(
        [(b"caf\xe9", [])],
        "text binary, pii array<struct<kind string, start int, end int>>",
    )
    masked = mask_pii(df.withColumn("text", F.col("text").cast("string")))
    assert masked.select(F.col("text").cast("binary")).first()[0] == b"caf\xe9"


def test_empty_table(spark):
    assert collect_masked_texts(make_documents(spark, [])) == []
