"""Tests for embedding deduplication, using all-pairs cosine similarity as the reference."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.samples import to_multiset, reference_connected_components
from tidemark.llm.cross_polytope import (
    CrossPolytopeLSH,
    first_collision_bucket,
    hadamard_transform,
)
from tidemark.llm.embedding_dedup import find_near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + (1 - cosine**2) ** 0.5 * l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() / 4 for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), expected)


@pytest.mark.parametrize("length", [3, 64, 100])
def test_pairs_at_threshold_collide_and_unrelated_pairs_rarely_do(length):
    rng = np.random.default_rng(1)
    indices = np.arange(2000)
    base_vectors = l2_normalize(rng.normal(size=(len(indices), length)))
    buckets = CrossPolytopeLSH().buckets(
        np.vstack((base_vectors, make_vectors_at_cosine(base_vectors, 0.95, rng)))
    )
    assert (
        np.mean(first_collision_bucket(buckets, indices, indices + len(indices)) != 0)
        >= 0.99
    )
    assert np.mean(
        first_collision_bucket(buckets, indices, np.roll(indices, 1)) != 0
    ) < (0.01 if length > 3 else 0.3)


def test_large_corpus_uses_finer_buckets_at_same_recall():
    rng = np.random.default_rng(2)
    indices = np.arange(2000)
    base_vectors = l2_normalize(rng.normal(size=(len(indices), 64)))
    vectors = np.vstack(
        (
            base_vectors,
            make_vectors_at_cosine(base_vectors, 0.95, rng),
            make_vectors_at_cosine(base_vectors, 0.7, rng),
        )
    )
    small_corpus_buckets, large_corpus_buckets = (
        CrossPolytopeLSH(vectors=count).buckets(vectors) for count in (10**4, 10**10)
    )

    def collision_rate(buckets: np.ndarray, block: int) -> float:
        return np.mean(
            first_collision_bucket(buckets, indices, indices + block * len(indices))
            != 0
        )

    assert collision_rate(large_corpus_buckets, 1) >= 0.99
    assert (
        collision_rate(large_corpus_buckets, 2)
        < collision_rate(small_corpus_buckets, 2) / 5
    )


@pytest.mark.parametrize("probes_per_pass", [8, 7])
def test_degrees_and_components_match_brute_force(spark, no_broadcast, probes_per_pass):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(150, 64)))
    near_duplicates = make_vectors_at_cosine(base_vectors[:40], 0.97, rng)
    dense_cluster = make_vectors_at_cosine(
        np.tile(base_vectors[50], (120, 1)), 0.99, rng
    )
    below_threshold = make_vectors_at_cosine(base_vectors[60:100], 0.9499, rng)
    vectors = np.vstack(
        (
            base_vectors,
            near_duplicates,
            make_vectors_at_cosine(near_duplicates, 0.97, rng),
            dense_cluster,
            below_threshold,
            near_duplicates[[0] * 30],
            7 * dense_cluster[:5],
        )
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(ids), dtype=bool
    )
    component_ids = reference_connected_components(
        (ids[i], ids[j]) for i, j in np.argwhere(adjacency)
    )
    expected = [
        (i, degree, component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, degree in zip(ids, adjacency.sum(axis=1))
    ]
    df = spark.createDataFrame(list(zip(ids, vectors.tolist())), SCHEMA).coalesce(2)
    assert to_multiset(
        find_near_duplicate_vectors(df, block_rows=16, probes_per_pass=probes_per_pass)
    ) == to_multiset(expected)


def test_keeps_all_vectors_without_near_duplicates(spark):
    df = spark.createDataFrame(
        list(enumerate(np.eye(64)[:5].tolist())), SCHEMA
    ).coalesce(1)
    assert to_multiset(find_near_duplicate_vectors(df)) == to_multiset(
        (vec_id, 0, vec_id, True) for vec_id in range(5)
    )


def test_handles_edge_case_rows_as_documented(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    duplicate_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
        (22, None),
    ]
    other_rows = [
        (30, [1.0, 2.0, 0.0]),
        (31, [3.0]),
        (32, [5.0]),
        (33, [-5.0]),
        (None, [1.0, 2.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *duplicate_rows, *other_rows], SCHEMA
    ).coalesce(2)
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 30, 33, None)
    ]
    expected += [(vec_id, 2, 20, vec_id == 20) for vec_id, _ in duplicate_rows] + [
        (31, 1, 31, True),
        (32, 1, 31, False),
    ]
    assert to_multiset(
        find_near_duplicate_vectors(df.selectExpr("*", "1 AS node", "2 AS n_links"))
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        spark.createDataFrame([], SCHEMA).coalesce(1)
    ).isEmpty()
