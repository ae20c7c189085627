"""Tests for quality metrics against a reference implementation, and for the risk bound of calibrated cutoffs."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlemill.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from candlemill.llm.quality import (
    RiskTarget,
    apply_cutoffs,
    calibrate,
    measure_texts,
    prefilter_labelled,
)
from candlemill.llm.queries import quality_verdicts, read_corpus_table
from candlemill.workspace import stage_as_parquet
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated_positions = {
        i + k
        for i in range(len(words) - 2)
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for k in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def make_quality_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.mark.parametrize(
    "events, trials, rate", [(0, 59, 0.05), (3, 40, 0.2), (250, 900, 0.3), (7, 7, 0.5)]
)
def test_binomial_tails_and_bounds_are_exact(events, trials, rate):
    exact = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert binomial_cdf(events, trials, rate) == pytest.approx(exact, rel=1e-9)
    if events < trials:
        assert clopper_pearson_upper_bound(events, trials, exact) == pytest.approx(
            rate, rel=1e-6
        )


def test_query_computes_metrics_for_every_document(spark, sample_dir, sample_documents):
    rows = quality_verdicts(spark, sample_dir).collect()
    assert {
        row.doc_id: tuple(row[name] for name in BASE_METRIC_COLUMNS) for row in rows
    } == {
        doc["doc_id"]: reference_base_metrics(doc["text"]) for doc in sample_documents
    }
    assert not any(row.kept and row.base_failed for row in rows)


def test_cutoffs_generalize_to_held_out_documents(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    metrics = stage_as_parquet(
        measure_texts(read_corpus_table(spark, data_dir, "documents")).drop("text")
    )
    labels = read_corpus_table(spark, data_dir, "labels")
    verdicts = apply_cutoffs(
        metrics, calibrate(metrics, labels.filter("doc_id % 4 > 0"))
    )
    holdout = verdicts.filter("not base_failed").join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    keep_rates = dict(
        holdout.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_dropping_unlabelled_documents_does_not_change_cutoffs(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    labels = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "doc_id", F.col("doc_id").cast("int")
    )
    prefiltered = prefilter_labelled(docs, labels)
    assert (
        labels.join(prefiltered, "doc_id", "left_anti").isEmpty()
        and prefiltered.count() < 1.1 * labels.count()
    )
    expected, actual = (
        sorted(calibrate(measure_texts(df), labels).collect())
        for df in (docs, prefiltered)
    )
    assert expected == actual and any(row.cutoffs for row in expected)


def test_relaxes_cutoffs_per_stratum_to_meet_holdout_risk_target(spark):
    rng = random.Random(0)
    # Low-quality texts far outnumber good ones with as many symbols, so the proposed cutoff is too strict for "maths".
    specs = [
        ("prose", 1, 0, 2, 1500),
        ("prose", 0, 10, 30, 1500),
        ("maths", 1, 0, 30, 300),
        (None, 1, 0, 90, 20),
    ]
    rows = [
        (lang, quality, rng.randint(low, high))
        for lang, quality, low, high, count in specs
        for _ in range(count)
    ]
    docs = make_documents(
        spark,
        [
            (i, prose(i, 100) + "$" * n_symbols, lang)
            for i, (lang, _, n_symbols) in enumerate(rows)
        ],
    )
    metrics = stage_as_parquet(measure_texts(docs))
    cutoffs = calibrate(
        metrics,
        make_quality_labels(spark, [(i, row[1]) for i, row in enumerate(rows)]),
        risk=RiskTarget(0.1, 0.95),
    )

    by_stratum = {row.stratum: row for row in cutoffs.collect()}
    assert (
        by_stratum["prose"].cutoffs["symbols"]
        < 0.2
        < by_stratum["maths"].cutoffs["symbols"]
    )
    assert by_stratum[None].cutoffs is None
    maths = by_stratum["maths"]
    assert maths.risk_bound == pytest.approx(
        clopper_pearson_upper_bound(maths.n_rejected, maths.n_holdout, 0.05 / 3)
    )
    assert maths.risk_bound <= 0.1
    rejected = Counter(
        rows[row.doc_id][:2]
        for row in apply_cutoffs(metrics, cutoffs).filter("not kept").collect()
    )
    assert rejected["maths", 1] <= 30 and rejected["prose", 1] == rejected[None, 1] == 0
    assert rejected["prose", 0] > 1200


def test_edge_case_rows(spark, no_broadcasts):
    rows = make_edge_case_rows()
    metrics = measure_texts(
        with_conflicting_columns(
            make_documents(spark, rows), "KEPT", "n_words", "_stratum", "symbols"
        )
    )
    labels = make_quality_labels(
        spark, [(10, 1), (10, 1), (10, 0), (9, None), (None, 1), (99, 0)]
    )
    verdicts = apply_cutoffs(metrics, calibrate(metrics, labels)).collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in BASE_METRIC_COLUMNS)) for row in verdicts
    ) == Counter((row[0], *reference_base_metrics(row[1])) for row in rows)
    assert all(
        row.kept != row.base_failed and row["_stratum"] == row["a.b"] == "extra"
        for row in verdicts
    )


def test_empty_tables(spark):
    metrics = measure_texts(make_documents(spark, []))
    assert (
        apply_cutoffs(
            metrics, calibrate(metrics, make_quality_labels(spark, []))
        ).collect()
        == []
    )
