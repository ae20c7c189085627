"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from collections import Counter

import pytest

from candlemill.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from candlemill.llm.queries import jaccard_components
from candlemill.llm.shingles import Similarity
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def shingles(text, n):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_components(texts, n, percent):
    shingle_sets = [shingles(text, n) for text in texts]
    neighbors = [
        [
            i
            for i, right in enumerate(shingle_sets)
            if left and 100 * len(left & right) >= percent * len(left | right)
        ]
        for left in shingle_sets
    ]
    labels = list(range(len(shingle_sets)))
    while labels != (
        next_labels := [
            min(labels[i] for i in [node, *adjacent])
            for node, adjacent in enumerate(neighbors)
        ]
    ):
        labels = next_labels
    return [
        (i, len(shingle_sets[i]), labels[i], max(len(neighbors[i]) - 1, 0))
        for i in range(len(shingle_sets))
    ]


def make_overlapping_texts(seed):
    """Generate edit chains, partially connected clusters, texts sharing a long passage, and small-vocabulary texts."""
    rng, texts = random.Random(seed), []

    def apply_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = prose(
                rng.random(), rng.randint(0, 1), vocabulary=5
            ).split()
        return " ".join(words)

    for chain in range(8):
        texts.append(prose(f"{seed} {chain}", rng.choice([12, 40, 150])))
        texts += [apply_edits(texts[-1], 1) for _ in range(2)] + [texts[-1].upper()]
        for _ in range(8):
            texts.append(apply_edits(texts[-1], 1))
    for cluster in range(2):
        texts += [
            apply_edits(prose(f"crowd {cluster}", 70), rng.randint(0, 3))
            for _ in range(90)
        ]
    texts += [
        f"{prose('passage', 60)} {prose(rng.random(), rng.randint(0, 14))}"
        for _ in range(60)
    ]
    texts += [prose(rng.random(), rng.randint(1, 40), vocabulary=2) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jaccard_components(spark, sample_dir), sample_dir, "jaccard_components"
    )


@pytest.mark.parametrize(
    "words, percent, group_size", [(3, 90, 4), (5, 80, 1), (2, 50, 256)]
)
def test_components_match_brute_force(spark, words, percent, group_size):
    texts = make_overlapping_texts(words)
    result = cluster_similar_documents(
        make_documents(spark, texts),
        Similarity(words, percent / 100),
        group_size=group_size,
    )
    assert sorted(result.collect()) == [
        row[:3] for row in brute_force_components(texts, words, percent)
    ]


def test_link_counts_match_brute_force(spark, no_broadcasts):
    texts = make_overlapping_texts(0)
    result = cluster_similar_documents(
        make_documents(spark, texts), Similarity(3, 0.8), count_links=True, group_size=8
    )
    assert sorted(result.collect()) == brute_force_components(texts, 3, 80)


def test_similarity_threshold_is_inclusive(spark):
    first = prose(1, 102).split()
    second = prose(2, 102).split()
    texts = [" ".join(words) for words in (first, first[:92], second, second[:91])]
    result = cluster_similar_documents(make_documents(spark, texts), Similarity(3, 0.9))
    assert sorted(result.collect()) == [
        (0, 100, 0),
        (1, 90, 0),
        (2, 100, 2),
        (3, 89, 3),
    ]


def test_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), *make_edge_case_rows(2**40)]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "component_id", "group", "size", "_place"
    )

    def get_expected_component(doc_id, text):
        return doc_id % 2**40 if doc_id is not None and shingles(text, 5) else doc_id

    expected = [
        (row[0], len(shingles(row[1], 5)), get_expected_component(*row[:2]))
        for row in rows
    ]
    assert Counter(cluster_similar_documents(docs).collect()) == Counter(expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [*{row[2] for row in expected}, None]
    )


def test_empty_table(spark):
    assert cluster_similar_documents(make_documents(spark, [])).collect() == []
