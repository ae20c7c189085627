"""Tests of embedding deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm.binary_codes import fit_index, learn_rotation, normalize_rows
from candlemill.llm.embedding_dedup import find_near_duplicate_vectors
from candlemill.llm.queries import embedding_duplicates
from tests.llm.corpora import with_conflicting_columns


def table(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def rotate_vectors(unit_vectors, cosine, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_components(vectors, labels):
    """Return each vector's link count and connected component id by comparing all pairs."""
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component = np.arange(len(vectors))
    while (
        component
        != (min_component := np.where(adjacency, component, len(vectors)).min(axis=1))
    ).any():
        component = min_component
    return adjacency.sum(axis=1) - 1, component


def run_vector_dedup(spark, vectors, labels, **options):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return np.array(
        sorted(find_near_duplicate_vectors(table(spark, rows), **options).collect())
    ).T


@pytest.mark.parametrize("dimension, offset", [(64, 0.0), (200, 1.0), (3, 0.0)])
def test_recall_on_pairs_near_threshold(spark, dimension, offset):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.standard_normal((500, dimension)) + offset)
    vectors = np.vstack(
        [
            unit_vectors,
            3 * rotate_vectors(unit_vectors, 0.932, rng),
            rotate_vectors(unit_vectors, 0.928, rng),
        ]
    )
    labels = np.tile(np.arange(500) % 2, 3)
    _, n_links, _, _ = run_vector_dedup(spark, vectors, labels, sample_size=600)
    expected, _ = brute_force_components(vectors, labels)
    assert (n_links <= expected).all() and n_links.sum() >= 0.97 * expected.sum() >= 970


@pytest.mark.parametrize("fewest_in_crowd", [8, 10_000], ids=["as_a_crowd", "in_tiles"])
def test_duplicates_are_counted_once_across_tiles_and_hash_tables(
    spark, no_broadcasts, monkeypatch, fewest_in_crowd
):
    monkeypatch.setattr("candlemill.llm.binary_codes._FEWEST_IN_CROWD", fewest_in_crowd)
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.standard_normal((300, 64)))
    vectors = np.vstack(
        [
            unit_vectors,
            rotate_vectors(unit_vectors[[7] * 300], 0.995, rng),
            unit_vectors[[7] * 150 + [9] * 250],
        ]
    )
    labels = np.arange(len(vectors)) % 7 // 6
    ids, n_links, component, is_kept = run_vector_dedup(
        spark, vectors, labels, part_size=40
    )
    np.testing.assert_array_equal(
        [n_links, component], brute_force_components(vectors, labels)
    )
    np.testing.assert_array_equal(is_kept, ids == component)


def test_dense_cluster_is_compared_with_nearby_vectors(spark):
    rng = np.random.default_rng(4)
    center = normalize_rows(rng.standard_normal((1, 64)))
    vectors = np.vstack(
        [
            rotate_vectors(center[[0] * 150], cosine, rng)
            for cosine in (0.999, 0.985, 0.97, 0.94)
        ]
    )
    labels = np.zeros(len(vectors), int)
    _, n_links, component, _ = run_vector_dedup(spark, vectors, labels, part_size=64)
    expected, _ = brute_force_components(vectors, labels)
    assert (
        (n_links <= expected).all()
        and n_links.sum() >= 0.97 * expected.sum()
        and not component.any()
    )


def test_learned_rotation_improves_quantization_and_balances_bits():
    rng = np.random.default_rng(3)
    unit_vectors = normalize_rows(
        rng.standard_normal((2000, 16)) * np.geomspace(1, 0.1, 16) + 0.1
    )
    centered = unit_vectors - unit_vectors.mean(axis=0)
    rotation = learn_rotation(centered, np.eye(16))
    np.testing.assert_allclose(rotation @ rotation.T, np.eye(16), atol=1e-9)
    assert np.abs(centered @ rotation).sum() > 1.1 * np.abs(centered).sum()
    keys = fit_index(unit_vectors, 0.93, 0.99, len(unit_vectors)).keys(unit_vectors)
    assert np.abs((keys[:, :, None] >> np.arange(8) & 1).mean(axis=0) - 0.5).max() < 0.1


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2.1e300], 1),
        (2**40, [1.0, 2.0], 1),
    ]
    vectors = with_conflicting_columns(
        table(spark, [*rows, *duplicates, (None, [1.0, 2.0], 1)]),
        "kept",
        "vector",
        "block",
    )
    expected = [(row[0], 0, row[0], True) for row in [*rows, [None]]] + [
        (vec_id, 2, 30, vec_id == 30) for vec_id, _, _ in duplicates
    ]
    assert sorted(
        map(tuple, find_near_duplicate_vectors(vectors).collect()), key=repr
    ) == sorted(expected, key=repr)


def test_empty_table(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []


def test_query_returns_every_vector(spark, sample_dir):
    input_pdf = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    _, n_links, component, _ = np.array(
        sorted(embedding_duplicates(spark, sample_dir).collect())
    ).T
    np.testing.assert_array_equal(
        [n_links, component],
        brute_force_components(
            np.stack(input_pdf.embedding), input_pdf.label.to_numpy()
        ),
    )
