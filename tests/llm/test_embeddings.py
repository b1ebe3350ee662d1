"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from formsift.llm.embeddings import (
    CrossPolytopeHash,
    find_near_duplicate_vectors,
    rotate_vectors,
)
from tests.llm.corpus import collect_multiset


def _create_embeddings_df(spark, rows):
    rows = [(*row, "mine", "mine") for row in rows]
    schema = "vec_id long, embedding array<double>, node string, n_links string"
    return spark.createDataFrame(rows, schema).coalesce(3)


def _vectors_at_cosine_similarity(
    rng, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _random_unit_vectors(rng, n: int) -> np.ndarray:
    vectors = rng.normal(size=(n, 48))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_rotation_preserves_norms_and_angles():
    vectors = _random_unit_vectors(np.random.default_rng(0), 20)
    rotated = rotate_vectors(vectors, seed=(1, 2))
    assert rotated.shape == (20, 64)
    assert rotated @ rotated.T == pytest.approx(vectors @ vectors.T, abs=1e-5)


def test_lsh_tuning_uses_more_hashes_and_tables_for_larger_inputs():
    small, large = (CrossPolytopeHash.tuned(n, 64, 0.95, 0.99) for n in (10**4, 10**10))
    assert small.n_hashes < large.n_hashes and small.n_tables < large.n_tables


def test_finds_pairs_at_threshold_and_counts_dense_cluster_pairs_once(spark):
    rng = np.random.default_rng(1)
    near = _random_unit_vectors(rng, 400)
    far = _random_unit_vectors(rng, 200)
    centre = _random_unit_vectors(rng, 1)
    dense_cluster = _vectors_at_cosine_similarity(
        rng, centre.repeat(500, axis=0), 0.9995
    )
    above_threshold = _vectors_at_cosine_similarity(rng, near, 0.9501)
    below_threshold = _vectors_at_cosine_similarity(rng, far, 0.9499)
    vectors = np.r_[near, 3 * above_threshold, far, below_threshold, dense_cluster]
    result_df = find_near_duplicate_vectors(
        _create_embeddings_df(spark, enumerate(vectors.tolist())), tile=100
    )
    _, n_links, component_ids, is_representative = np.array(
        sorted(result_df.collect())
    ).T

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    expected = adjacency.sum(axis=1) - 1
    assert (n_links <= expected).all()
    assert n_links[:800].mean() >= 0.97
    assert (n_links[800:] == expected[800:]).all()
    assert (
        component_ids
        == np.where(n_links > 0, adjacency.argmax(axis=1), range(len(unit_vectors)))
    ).all()
    assert (is_representative == (component_ids == range(len(unit_vectors)))).all()


def test_link_counts_for_cluster_core_and_periphery_match_brute_force(spark_at_scale):
    rng = np.random.default_rng(2)
    centres = _random_unit_vectors(rng, 1).repeat(150, axis=0)
    vectors = np.concatenate(
        [
            _vectors_at_cosine_similarity(rng, centres, cosine)
            for cosine in (0.9999, 0.99, 0.96)
        ]
    )
    vectors = np.r_[vectors, vectors[::10]]
    embeddings_df = _create_embeddings_df(spark_at_scale, enumerate(vectors.tolist()))
    rows = sorted(
        find_near_duplicate_vectors(embeddings_df, recall=1 - 1e-7, tile=60).collect()
    )
    assert [row.n_links + 1 for row in rows] == (vectors @ vectors.T >= 0.95).sum(
        axis=1
    ).tolist()
    assert {row.component_id for row in rows} == {0}


def test_handles_edge_case_vectors_and_ids(spark):
    def vector_at_angle(degrees: float) -> list[float]:
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees)), 0.0]

    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    rows = list(enumerate(2 * invalid_vectors, 100))
    rows += [
        (3, vector_at_angle(0)),
        (2, vector_at_angle(10)),
        (1, vector_at_angle(20)),
        (4, [1.0, 0.0]),
        (5, [7.0]),
    ]
    rows += [(6, [0.0, 0.0, 1e300]), (6, [0.0, 0.0, 1e300]), (None, [0.0, 0.0, 1e-300])]
    rows += [(None, vector_at_angle(180))]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), 4, 5)]
    expected += [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (None, 0, None, False),
    ]
    expected += [(6, 2, 6, True), (6, 2, 6, True), (None, 2, 6, False)]
    assert collect_multiset(
        find_near_duplicate_vectors(_create_embeddings_df(spark, rows))
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(_create_embeddings_df(spark, [])).collect() == []
